"""Tests for the command-line interface."""

import pytest

from ledgerflow.cli import main, discover_jobs
from ledgerflow.plans.queries import DATE_DIMENSION_SQL
from ledgerflow.streaming.queries import STORED_OUTBOUND_PAYMENTS_SQL
from tests.support import (
    Inbox,
    assert_matches_sql,
    make_payment_message,
    rows,
    collect_sql_rows,
)


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_runs_job_by_name(spark, small_dir, tmp_path):
    main(["run", "dim_dates", small_dir, "--parquet", str(tmp_path)])
    assert_matches_sql(spark.read.parquet(str(tmp_path)), small_dir, DATE_DIMENSION_SQL)
    with pytest.raises(SystemExit, match="no job named"):
        main(["run", "nothing", small_dir])


def test_builds_and_queries_warehouse(spark, small_dir, database, tmp_path):
    # Dummy salt for testing only.
    (tmp_path / "salt").write_text("pepper\n")
    main(
        [
            "warehouse",
            small_dir,
            str(tmp_path),
            database,
            "--salt-file",
            f"{tmp_path}/salt",
        ]
    )
    query = "SELECT min(length(name)) AS n FROM dim_customers"
    main(["sql", f"{tmp_path}/analytics", query, "--csv", f"{tmp_path}/answer"])
    assert rows(spark.read.csv(f"{tmp_path}/answer", header=True)) == [("64",)]


def test_payments_are_published_consumed_maintained_and_exported(
    spark, small_dir, tmp_path
):
    queue_dir, store_dir, export_dir = [
        f"{tmp_path}/{name}" for name in ("queue", "store", "export")
    ]
    main(
        [
            "publish",
            f"{small_dir}/outbound_payments.parquet",
            queue_dir,
            f"{tmp_path}/unsent",
        ]
    )
    tier_args = ["--high", "1.5", "--medium", "1"]
    main(
        [
            "consume",
            queue_dir,
            store_dir,
            f"{tmp_path}/checkpoint",
            "--once",
            "--max-messages",
            "60",
            *tier_args,
        ]
    )
    main(["redrive", store_dir])
    main(["retier", store_dir])
    main(["compact", store_dir])
    main(["export", store_dir, export_dir])
    expected = collect_sql_rows(
        small_dir,
        f"SELECT transaction_id, transaction_category FROM ({STORED_OUTBOUND_PAYMENTS_SQL})",
    )
    assert (
        rows(
            spark.read.csv(export_dir, header=True, escape='"'),
            "transaction_id",
            "transaction_category",
        )
        == expected
    )


def test_live_view_processes_queue_backlog(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "queue").add(
        [make_payment_message(1, "a", 600)], [make_payment_message(2, "a", 7)]
    )
    main(
        [
            "view",
            inbox.path,
            f"{tmp_path}/view",
            "tier-totals",
            "--once",
            "--parquet",
            f"{tmp_path}/totals",
        ]
    )
    assert rows(spark.read.parquet(f"{tmp_path}/totals")) == [
        (None, None, "standard_value", 1, 7)
    ]
