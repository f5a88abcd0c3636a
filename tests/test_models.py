"""Test the ML jobs for holdout accuracy, data leakage and edge-case handling."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ledgerflow.models import queries, risk
from ledgerflow.models.anomalies import rank_anomalous_payments
from ledgerflow.models.forecast import forecast_daily_volume
from ledgerflow.models.segments import segment_customers
from ledgerflow.sources.tables import read_bank_tables
from tests.support import (
    T0,
    after,
    assert_matches_sql,
    create_bank,
    make_payment_message,
    rows,
    collect_sql_rows,
    table,
)


def run_model_job(job, sources):
    return job(sources.transactions, sources.accounts, sources.events)


def columns(df, *names):
    return np.array(rows(df, *names), dtype=float).T


def test_imputation_outperforms_mean_baseline(spark, medium_dir):
    predictions, metrics, _ = run_model_job(
        risk.impute_fraud_scores, read_bank_tables(spark, medium_dir)
    )
    actual, predicted = columns(
        predictions.filter("data_split = 'test'"), "known_score", "predicted_score"
    )
    train_mean = columns(
        predictions.filter("data_split = 'train'"), "known_score"
    ).mean()
    errors = {
        "rmse": np.sqrt(np.mean((actual - predicted) ** 2)),
        "baseline_rmse": np.sqrt(np.mean((actual - train_mean) ** 2)),
    }
    assert metrics == pytest.approx(errors)
    assert errors["rmse"] < 0.75 * errors["baseline_rmse"]


def test_classifier_has_high_auc_on_holdout_set(spark, medium_dir):
    predictions, metrics, _ = run_model_job(
        risk.classify_high_risk, read_bank_tables(spark, medium_dir)
    )
    labels, probabilities = columns(
        predictions.filter("data_split = 'test'"), "is_high_risk", "risk_probability"
    )
    auc = np.mean(probabilities[labels == 1][:, None] > probabilities[labels == 0])
    assert metrics["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert auc > 0.9


@pytest.mark.parametrize("job", [risk.impute_fraud_scores, risk.classify_high_risk])
def test_holdout_scores_do_not_leak_into_predictions(spark, small_dir, job):
    sources = read_bank_tables(spark, small_dir)
    score = col("fraud_score")
    flipped_score = when(
        (col("transaction_id") % 5 == 0) & score.between(0, 1), 1 - score
    ).otherwise(score)
    perturbed_sources = sources._replace(
        events=sources.events.withColumn("fraud_score", flipped_score)
    )
    expected, actual = [
        [row[-1] for row in rows(run_model_job(job, tables).predictions)]
        for tables in (sources, perturbed_sources)
    ]
    assert actual == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("query", "sql", "prediction"),
    [
        (queries.fraud_score_imputation, queries.KNOWN_SCORES_SQL, "predicted_score"),
        (queries.high_risk_classifier, queries.KNOWN_LABELS_SQL, "risk_probability"),
    ],
    ids=["imputation", "classifier"],
)
def test_every_edge_case_transaction_gets_a_prediction(
    spark, awkward_dir, eager_splitting, query, sql, prediction
):
    result = query(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, sql, [prediction])
    assert all(0 <= value <= 1 for (value,) in rows(result, prediction))


@pytest.mark.parametrize(
    ("job", "constant"),
    [(risk.impute_fraud_scores, 0.3), (risk.classify_high_risk, 0.0)],
)
def test_insufficient_training_data_falls_back_to_constant_prediction(
    spark, job, constant
):
    result = run_model_job(
        job,
        create_bank(
            spark,
            transactions=[(1,), (5,)],
            events=[(1, None, None, None, 0.3), (5, None, None, None, 0.9)],
        ),
    )
    assert result.model is None
    assert [row[-1] for row in rows(result.predictions)] == [constant] * 2


@pytest.mark.parametrize("job", [risk.impute_fraud_scores, risk.classify_high_risk])
def test_identical_features_predict_training_mean(spark, job):
    result = run_model_job(
        job,
        create_bank(
            spark,
            transactions=[(1,), (2,)],
            events=[(1, None, None, None, 0.1), (2, None, None, None, 0.9)],
        ),
    )
    assert [row[-1] for row in rows(result.predictions)] == pytest.approx([0.5, 0.5])


def test_segments_are_compact_and_non_empty(spark, medium_dir):
    segmented = queries.customer_segments(spark, medium_dir)
    assert_matches_sql(segmented, medium_dir, queries.BEHAVIOUR_SQL, ["segment"])

    _, count, amount, *shares, segment = columns(segmented)
    features = np.array([np.log1p(count), np.log1p(amount), *shares]).T
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    distances = np.array(
        [
            ((features - features[segment == k].mean(axis=0)) ** 2).sum(axis=1)
            for k in range(5)
        ]
    )
    assert np.mean(distances.argmin(axis=0) == segment) >= 0.97
    assert (
        distances[segment.astype(int), np.arange(len(features))].sum()
        <= 0.55 * (features**2).sum()
    )


@pytest.mark.parametrize("people", [0, 1, 3])
def test_segmentation_handles_fewer_customers_than_segments(spark, people):
    raw = create_bank(
        spark,
        accounts=[(n, n) for n in range(people)],
        transactions=[(n, n, None, 5) for n in range(people)],
    )
    assert (
        rows(segment_customers(raw.transactions, raw.accounts), "segment")
        == [(0,)] * people
    )


def test_forecast_outperforms_historical_mean(spark, medium_dir):
    historical_mean_sql = """
        SELECT transaction_type, count(*) / (DATE '{start}' - (SELECT min(transaction_ts)::DATE FROM bank_transactions))
        FROM bank_transactions WHERE transaction_ts < DATE '{start}' GROUP BY 1
    """
    forecast = rows(queries.daily_volume_forecast(spark, medium_dir))
    means = dict(
        collect_sql_rows(medium_dir, historical_mean_sql.format(start=forecast[0][1]))
    )
    assert len(forecast) == 3 * 28
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert error < 0.6 * sum(
        abs(actual - means[transaction_type])
        for transaction_type, _, actual, _ in forecast
    )


def forecast_with_monday_peaks(spark, surge=0, stray=()):
    days = [datetime(2024, 1, 1) + timedelta(days=n) for n in range(63)]
    timestamps = (
        [day for day in days for _ in range(9 if day.weekday() == 0 else 2)]
        + [days[-1]] * surge
        + list(stray)
    )
    transactions = table(
        spark,
        "bank_transactions",
        [(n, None, "deposit", None, ts) for n, ts in enumerate(timestamps)],
    )
    return forecast_daily_volume(transactions, horizon_days=7)


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    forecast = rows(forecast_with_monday_peaks(spark, surge=500, stray=[None]))
    assert [predicted for _, _, _, predicted in forecast] == pytest.approx(
        [9, *[2] * 6, *[0] * 14]
    )
    assert forecast[6][:3] == ("deposit", date(2024, 3, 3), 502)


def test_forecast_is_robust_to_an_outlier_timestamp(spark):
    forecast = rows(
        forecast_with_monday_peaks(spark, stray=[datetime(1970, 1, 1)]).filter(
            "transaction_type = 'deposit'"
        )
    )
    assert [predicted for _, _, _, predicted in forecast] == pytest.approx(
        [9, *[2] * 6], rel=0.35
    )


def test_forecast_without_history_is_zero(spark):
    forecast = forecast_daily_volume(
        table(spark, "bank_transactions", [(1, None, "transfer", None, T0)])
    )
    assert rows(forecast, "predicted_count") == [(0.0,)] * 3 * 28


def test_payments_are_ranked_by_deviation_from_user_baseline(spark):
    baselines = {"thrifty": (10, "Corner Shop"), "lavish": (9000, "Jeweller")}
    history = [
        (user, amount + n % 3, merchant, 0)
        for user, (amount, merchant) in baselines.items()
        for n in range(100)
    ]
    new_payments = {
        "all odd": ("thrifty", 9000, "Jeweller", 12),
        "odd amount": ("thrifty", 9000, "corner shop ", 0),
        "odd hour": ("lavish", 9000, "Jeweller", 12),
        "usual": ("lavish", 9001, "Jeweller", 0),
    }
    records = [(f"old{n}", T0, *fields) for n, fields in enumerate(history)]
    records += [
        (transaction_id, after(days=2), *fields)
        for transaction_id, fields in new_payments.items()
    ] * 2
    messages = [
        make_payment_message(
            seq,
            transaction_id,
            amount,
            at=day + timedelta(hours=hours),
            received_at=day,
            user_id=user,
            merchant=merchant,
        )
        for seq, (transaction_id, day, user, amount, merchant, hours) in enumerate(
            records
        )
    ]
    ranked = rank_anomalous_payments(table(spark, "queue_messages", messages))
    assert rows(ranked, "anomaly_rank", "transaction_id") == list(
        enumerate(new_payments, start=1)
    )

    _, message_id, _, body = messages[0]
    redelivered = table(
        spark, "queue_messages", [*messages, (999, message_id, after(days=9), body)]
    )
    assert rows(rank_anomalous_payments(redelivered)) == rows(ranked)
    assert rank_anomalous_payments(redelivered, new_since=T0).count() == len(
        history
    ) + len(new_payments)
    late_message = make_payment_message(
        999, "straggler", received_at=after(days=9), user_id="thrifty"
    )
    assert (
        rank_anomalous_payments(
            table(spark, "queue_messages", [*messages, late_message])
        ).count()
        == len(new_payments) + 1
    )


def test_edge_case_payments_get_finite_scores_and_consecutive_ranks(
    spark, awkward_dir, eager_splitting
):
    ranks, scores = columns(
        queries.payment_anomalies(spark, awkward_dir), "anomaly_rank", "anomaly_score"
    )
    assert list(ranks) == list(range(1, len(ranks) + 1)) != []
    assert np.isfinite(scores).all() and (np.diff(scores) <= 0).all()


def test_model_job_reports_evaluation_metrics(spark, small_dir, capsys):
    result = queries.fraud_score_imputation(spark, small_dir)
    assert "baseline_rmse" in result.schema["predicted_score"].metadata["report"]
    assert "baseline_rmse" in capsys.readouterr().err
