"""Entry points for running the streaming jobs on a data directory.

Each replays stored tables through the real streaming job until all input is processed, and returns the
job's output. Stateful jobs receive their input in multiple micro-batches. Each ``*_SQL`` constant is
a DuckDB reference query that the tests compare with the job's output.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, element_at, from_json, lit, split
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions import tiers
from ledgerflow.functions.times import ISO_FORMATS
from ledgerflow.operators.rows import union_labelled, attach_metrics
from ledgerflow.schemas import (
    EVENTS_TABLE,
    INPUT_SCHEMAS,
    TIMESTAMP,
    OUTBOUND_PAYMENT_SCHEMA,
    TRANSACTIONS,
    record,
)
from ledgerflow.sources.files import append_idempotent, read_parquet
from ledgerflow.sources.queries import JSON_FIELDS_SQL
from ledgerflow.sources.storage import create_scratch_folder
from ledgerflow.sources.tables import (
    read_bank_tables,
    read_json_table,
    read_table,
    repartition_small_input,
    table_path,
)
from ledgerflow.streaming import audit, maintenance, messages, queue
from ledgerflow.streaming.activity import HighValueBursts, UserSessions
from ledgerflow.streaming.aggregates import FraudAlerts, MessageArchive, PayingUsers
from ledgerflow.streaming.consumer import (
    BatchReport,
    PaymentStore,
    run_payment_pipeline,
    start_consumer,
    start_enrichment,
)
from ledgerflow.streaming.messages import EVENT_TIME_COL, PAYMENT_SCHEMA
from ledgerflow.streaming.monitoring import (
    BatchLog,
    BatchSizes,
    LatencyMonitor,
    DeliveryCounters,
    compute_delivery_lag,
    summarise_latency,
)
from ledgerflow.streaming.publisher import BULK_MESSAGES, publish, start_publisher
from ledgerflow.streaming.runtime import (
    UNTIL_DRAINED,
    MicroBatch,
    drain,
    limit_batch_size,
    start_foreach_batch,
)
from ledgerflow.streaming.sinks import repartition_by_part
from ledgerflow.streaming.star_loader import StarLoader
from ledgerflow.streaming.totals import HourlyVolume, TierTotals

_QUEUE_TABLE = "queue_messages"
_OUTBOUND_TABLE = "outbound_payments"
_SHORT_INTERVAL = timedelta(milliseconds=200)


class _PlannedFailure(Exception):
    """Raised deliberately to fail a stream and exercise recovery."""


@contextmanager
def _suppress_injected_failure() -> Iterator[None]:
    try:
        yield
    except StreamingQueryException as exc:
        if _PlannedFailure.__name__ not in str(exc):
            raise


@contextmanager
def _stop_on_exit(query: StreamingQuery) -> Iterator[StreamingQuery]:
    try:
        yield query
    finally:
        query.stop()


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, batches: int = 2
) -> DataFrame:
    return queue.replay_table(
        spark, table_path(data_dir, table), INPUT_SCHEMAS[table], batches
    )


def _replay_queue(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    return repartition_small_input(
        _replay_table(spark, data_dir, _QUEUE_TABLE, batches),
        table_path(data_dir, _QUEUE_TABLE),
    )


def _consume(deliveries: DataFrame, root: str | None = None, **options) -> PaymentStore:
    """Consume all deliveries into the store at ``root``, or into a new scratch store by default."""
    root = root or create_scratch_folder(deliveries.sparkSession, "payments")
    store = PaymentStore(deliveries.sparkSession, root)
    options |= {"max_messages": BULK_MESSAGES, "interval": UNTIL_DRAINED}
    start_consumer(
        deliveries, store, f"{root}/checkpoint", **options
    ).awaitTermination()
    return store


# Defines the CTEs parsed (all deliveries), accepted (valid deliveries) and items (latest per transaction id).
_DELIVERIES_CTE = rf"""
    WITH texts AS (SELECT seq AS id, body AS text FROM queue_messages), {JSON_FIELDS_SQL},
    typed AS (
        SELECT text_id, max(string) FILTER (name = 'transaction_id') AS transaction_id,
               max(string) FILTER (name = 'user_id') AS user_id, max(type) FILTER (name = 'amount') AS amount_type,
               max(try_cast(digits AS DECIMAL(38, 18))) FILTER (name = 'amount') AS amount,
               max(string) FILTER (name = 'currency') AS currency,
               max(string) FILTER (name = 'merchant') AS merchant,
               regexp_extract(max(string) FILTER (name = 'transaction_timestamp_utc'),
                   '^\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?$') AS iso
        FROM fields GROUP BY text_id),
    parsed AS (
        SELECT *, timezone('UTC', try_cast(if(regexp_matches(iso, 'T.*[Z+-]'), iso, iso || 'Z') AS TIMESTAMPTZ))
               AS transaction_timestamp_utc,
               CASE WHEN amount > 10000 THEN 'high_value' WHEN amount > 500 THEN 'medium_value'
                    ELSE 'standard_value' END AS transaction_category,
               CASE WHEN json IS NULL THEN 'bad_json' WHEN json_type(json) <> 'OBJECT' THEN 'not_object'
                    WHEN amount IS NULL AND amount_type <> 'BOOLEAN' THEN 'bad_amount'
                    WHEN coalesce(transaction_id, '') = '' THEN 'bad_key' END AS reject_reason
        FROM queue_messages JOIN strict ON text_id = seq LEFT JOIN typed USING (text_id)),
    accepted AS (FROM parsed WHERE reject_reason IS NULL),
    items AS (FROM accepted QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id))
"""
_PAYMENT_FIELDS = "user_id, amount, currency, merchant, transaction_timestamp_utc"

PARSED_MESSAGES_SQL = f"{_DELIVERIES_CTE} SELECT seq, transaction_id, {_PAYMENT_FIELDS}, reject_reason FROM parsed"


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived delivery into typed fields and a reject reason, if any."""
    parsed = messages.parse_messages(read_json_table(spark, data_dir, _QUEUE_TABLE))
    fields = [
        "transaction_id",
        "user_id",
        "amount",
        "currency",
        "merchant",
        EVENT_TIME_COL,
    ]
    return parsed.select("seq", *fields, "reject_reason")


TIERED_AMOUNTS_SQL = f"""
    {_DELIVERIES_CTE} SELECT seq, amount, coalesce(amount, 0) AS tiered_amount, transaction_category FROM accepted
"""


def amount_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value tier of each accepted delivery and the amount used to assign it."""
    amount = col("amount")
    return messages.get_accepted_payments(
        read_json_table(spark, data_dir, _QUEUE_TABLE)
    ).select(
        "seq",
        amount,
        tiers.default_amount(amount).alias("tiered_amount"),
        tiers.amount_category(amount).alias("transaction_category"),
    )


_FINITE_PAYMENTS_SQL = """
    FROM outbound_payments WHERE NOT coalesce(list_bool_or(list_transform(
        list_concat([amount, details.fx_rate], details.fees), lambda number: NOT isfinite(number))), false)
"""
PUBLISHED_FIELDS_SQL = f"""
    SELECT * EXCLUDE (details), details.fx_rate AS fx_rate, len(details.fees)::INT AS fee_count,
           details.memo AS memo
    {_FINITE_PAYMENTS_SQL}
"""


def _add_parsed_message(deliveries: DataFrame, without: str | None = None) -> DataFrame:
    fields = {
        field.name: field.dataType
        for field in OUTBOUND_PAYMENT_SCHEMA
        if field.name != without
    }
    schema = record(**{**fields, EVENT_TIME_COL: TIMESTAMP})
    # Spark parses ISO timestamps faster without an explicit format pattern.
    return deliveries.withColumn(
        "message", from_json("body", schema, {"timeZone": ISO_FORMATS["timeZone"]})
    )


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound payments to a new queue, and return the messages with their parsed fields."""
    root = create_scratch_folder(spark, "queue")
    publish(
        read_table(spark, data_dir, _OUTBOUND_TABLE), f"{root}/queue", f"{root}/unsent"
    )

    parsed = _add_parsed_message(
        read_parquet(spark, f"{root}/queue", INPUT_SCHEMAS[_QUEUE_TABLE])
    )
    fee_count = array_size("message.details.fees").alias("fee_count")
    detail_cols = ["message.details.fx_rate", fee_count, "message.details.memo"]
    return parsed.select("seq", "body", "message.*", *detail_cols).drop("details")


RECEIVED_FIELDS_SQL = f"SELECT * EXCLUDE (details) {_FINITE_PAYMENTS_SQL}"


def stream_continuous_publish(
    spark: SparkSession, data_dir: str, max_messages: int = 2000
) -> DataFrame:
    """Publish the outbound payments as a stream, across a restart, and return what a running consumer received."""

    def fail_before_checkpoint(batch: MicroBatch) -> None:
        raise _PlannedFailure

    root = create_scratch_folder(spark, "queue")
    payments = _replay_table(spark, data_dir, _OUTBOUND_TABLE, batches=3)
    paths = [f"{root}/{name}" for name in ("queue", "unsent", "sending")]
    received_log = BatchLog(spark, f"{root}/received", INPUT_SCHEMAS[_QUEUE_TABLE])
    write_batch = limit_batch_size(
        lambda batch: received_log.put(
            batch, repartition_by_part(batch.name, batch.rows)
        ),
        max_messages,
        side_by_side=True,
    )
    deliveries = queue.read_queue(spark, f"{root}/queue")
    with _stop_on_exit(
        start_foreach_batch(
            deliveries, write_batch, f"{root}/receiving", _SHORT_INTERVAL
        )
    ) as consumer:
        for after_send in (fail_before_checkpoint, None):
            with _suppress_injected_failure():
                start_publisher(
                    payments, *paths, interval=UNTIL_DRAINED, after_send=after_send
                ).awaitTermination()
        drain(consumer)

    batch_cols = [
        element_at(split("message_id", "-"), -2).cast("long").alias("send_batch"),
        col("batch_id").alias("receive_batch"),
        lit(max_messages).cast("long").alias("batch_limit"),
    ]
    return _add_parsed_message(received_log.read(), without="details").select(
        "seq", *batch_cols, "body", "message.*"
    )


STORED_OUTBOUND_PAYMENTS_SQL = f"""
    SELECT DISTINCT transaction_id, amount::VARCHAR::DECIMAL(38, 18) AS amount, currency, merchant,
           CASE WHEN amount > 10000 THEN 'high_value' WHEN amount > 500 THEN 'medium_value'
                ELSE 'standard_value' END AS transaction_category, transaction_timestamp_utc, user_id
    {_FINITE_PAYMENTS_SQL} AND transaction_id <> '' AND abs(amount) < 1e20
"""


def payments_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the outbound payments, consume and store them, export the table, and return it."""
    root = create_scratch_folder(spark, "payments")
    return run_payment_pipeline(
        read_table(spark, data_dir, _OUTBOUND_TABLE),
        f"{root}/queue",
        f"{root}/store",
        f"{root}/export",
    )


ENRICHED_PAYMENTS_SQL = f"""
    {_DELIVERIES_CTE} SELECT seq, transaction_id, {_PAYMENT_FIELDS}, transaction_category FROM accepted
"""


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every accepted delivery, with its tier, processing time and payload, to an output stream."""
    root = create_scratch_folder(spark, "enriched")
    deliveries = _replay_queue(spark, data_dir, batches=1)
    start_enrichment(
        deliveries, f"{root}/payments", f"{root}/checkpoint", interval=UNTIL_DRAINED
    ).awaitTermination()
    enriched = read_parquet(spark, f"{root}/payments", PAYMENT_SCHEMA)
    return enriched.select("seq", *enriched.drop("seq").columns)


CURRENT_PAYMENTS_SQL = f"{_DELIVERIES_CTE} SELECT transaction_id, seq, {_PAYMENT_FIELDS}, transaction_category FROM items"


def stream_store_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the queue into the keyed table, and return the latest record for each transaction id."""
    return (
        _consume(_replay_queue(spark, data_dir)).items().select(*PAYMENT_SCHEMA.names)
    )


QUARANTINE_SQL = f"""
    {_DELIVERIES_CTE} SELECT seq, message_id, received_at, reject_reason, body FROM parsed WHERE reject_reason IS NOT NULL
"""


def stream_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the queue, and return each quarantined delivery with its reject reason and raw body."""
    return _consume(_replay_queue(spark, data_dir, batches=1)).quarantine()


STORE_AND_QUARANTINE_SQL = f"""
    {_DELIVERIES_CTE}
    SELECT seq, message_id, 'store' AS destination, transaction_id, amount, transaction_category FROM items
    UNION ALL SELECT seq, message_id, 'quarantine', NULL, NULL, NULL FROM parsed WHERE reject_reason IS NOT NULL
"""


def stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exercise recovery: fail the consumer after it writes its second batch, restart it, and return all output."""

    def fail_before_checkpoint(report: BatchReport) -> None:
        if report.batch.number == 1:
            raise _PlannedFailure

    root = create_scratch_folder(spark, "payments")
    deliveries = _replay_queue(spark, data_dir, batches=3)
    with _suppress_injected_failure():
        _consume(deliveries, root, after_batch=fail_before_checkpoint)
    store = _consume(deliveries, root)
    outputs = union_labelled(
        {"store": store.items(), "quarantine": store.quarantine()}, "destination"
    )
    return outputs.select(
        "seq",
        "message_id",
        "destination",
        "transaction_id",
        "amount",
        "transaction_category",
    )


def _enqueue_archive(spark: SparkSession, data_dir: str, queue_path: str) -> None:
    append_idempotent(
        spark,
        queue_path,
        "archive",
        lambda: read_table(spark, data_dir, _QUEUE_TABLE),
        BULK_MESSAGES,
    )


def stream_micro_batches(
    spark: SparkSession, data_dir: str, max_messages: int = 2000
) -> DataFrame:
    """Consume the queue in micro-batches bounded by size and trigger interval, and return the batch log."""
    root = create_scratch_folder(spark, "payments")
    batch_log = BatchSizes(spark, f"{root}/batches")
    store = PaymentStore(spark, root)
    options = {
        "max_messages": max_messages,
        "interval": _SHORT_INTERVAL,
        "after_commit": batch_log.record,
    }
    with _stop_on_exit(
        start_consumer(
            _replay_queue(spark, data_dir, batches=1),
            store,
            f"{root}/checkpoint",
            **options,
        )
    ) as query:
        drain(query)
    return batch_log.read().withColumn("size_limit", lit(max_messages).cast("long"))


def stream_processing_latency(
    spark: SparkSession, data_dir: str, max_messages: int = 20_000
) -> DataFrame:
    """Replay the archive to a running consumer, and return per-payment latency and throughput against targets."""
    root = create_scratch_folder(spark, "payments")
    monitor = LatencyMonitor(spark, f"{root}/delays")
    store = PaymentStore(spark, root)
    deliveries = monitor.timed(queue.read_queue(spark, f"{root}/queue"))
    options = {
        "max_messages": max_messages,
        "interval": _SHORT_INTERVAL,
        "after_commit": monitor.record,
    }
    with _stop_on_exit(
        start_consumer(deliveries, store, f"{root}/checkpoint", **options)
    ) as consumer:
        _enqueue_archive(spark, data_dir, f"{root}/queue")
        drain(consumer)
    latencies = monitor.delays()
    return attach_metrics(latencies, "delay_us", summarise_latency(latencies))


HOURLY_OUTCOMES_SQL = f"""
    {_DELIVERIES_CTE}
    SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS received,
           count(*) FILTER (reject_reason IS NULL) AS stored,
           count(*) FILTER (reject_reason = 'bad_json') AS bad_json,
           count(*) FILTER (reject_reason = 'not_object') AS not_object,
           count(*) FILTER (reject_reason = 'bad_amount') AS bad_amount,
           count(*) FILTER (reject_reason = 'bad_key') AS bad_key
    FROM parsed GROUP BY hour_start
"""


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deliveries received, stored and rejected (by reason), per arrival hour."""
    return DeliveryCounters(spark, create_scratch_folder(spark, "counters")).catch_up(
        _replay_queue(spark, data_dir)
    )


REQUESTED_PAYMENTS_SQL = (
    f"{CURRENT_PAYMENTS_SQL} SEMI JOIN outbound_payments USING (transaction_id)"
)


def keyed_table_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current record for each outbound payment in the keyed table."""
    matched = _consume(_replay_queue(spark, data_dir)).items(
        read_table(spark, data_dir, _OUTBOUND_TABLE)
    )
    return matched.select(*PAYMENT_SCHEMA.names).drop("processed_at_utc", "payload")


def keyed_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the keyed table and return its records, which compaction leaves unchanged."""
    store = _consume(_replay_queue(spark, data_dir))
    store.table.compact()
    return (
        store.items().select(*PAYMENT_SCHEMA.names).drop("processed_at_utc", "payload")
    )


RETIERED_PAYMENTS_SQL = f"""
    {_DELIVERIES_CTE}
    SELECT transaction_id, seq, amount, transaction_category AS old_category,
           CASE WHEN amount >= 1000 THEN 'high_value' WHEN amount >= 100 THEN 'medium_value'
                ELSE 'standard_value' END AS new_category
    FROM items WHERE old_category <> new_category
"""


def keyed_table_retier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify the keyed table with inclusive tier thresholds of 100 and 1,000, and return the changed records."""
    new_tiers = tiers.Tiers(high=1000, medium=100, inclusive=True)
    changed = maintenance.retier(
        _consume(_replay_queue(spark, data_dir, batches=1)), new_tiers
    )
    new_category = col("transaction_category").alias("new_category")
    return changed.select(
        "transaction_id", "seq", "amount", "old_category", new_category
    )


REPAIRED_PAYMENTS_SQL = rf"""
    {_DELIVERIES_CTE},
    repaired AS (
        SELECT seq, transaction_id, try_cast(string AS DECIMAL(38, 18)) AS number
        FROM parsed JOIN fields USING (text_id)
        WHERE name = 'amount' AND regexp_full_match(string, ' *[+-]?\d+(\.\d+)? *') AND number IS NOT NULL
              AND transaction_id <> ''),
    writes AS (SELECT transaction_id, seq FROM repaired UNION ALL SELECT transaction_id, seq FROM accepted)
    SELECT seq, transaction_id, number AS amount,
           CASE WHEN number > 10000 THEN 'high_value' WHEN number > 500 THEN 'medium_value'
                ELSE 'standard_value' END AS transaction_category,
           seq IN (SELECT max(seq) FROM writes GROUP BY transaction_id) AS is_current
    FROM repaired
"""


def stream_reject_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and reprocess the quarantined payments whose amount arrived as a string, and return them."""
    repaired = maintenance.redrive_text_amounts(
        _consume(_replay_queue(spark, data_dir, batches=1))
    )
    return repaired.select(
        "seq", "transaction_id", "amount", "transaction_category", "is_current"
    )


TIER_TOTALS_SQL = f"""
    {_DELIVERIES_CTE}
    SELECT merchant, currency, transaction_category, count(*) AS payment_count, sum(amount) AS total_amount
    FROM items GROUP BY ALL
"""


def stream_tier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per merchant, currency and tier, accounting for redeliveries and corrections."""
    return TierTotals(spark, create_scratch_folder(spark, "tier-totals")).catch_up(
        _replay_queue(spark, data_dir)
    )


HOURLY_VOLUME_SQL = f"""
    {_DELIVERIES_CTE}
    SELECT date_trunc('hour', transaction_timestamp_utc) AS window_start, currency, count(*) AS payment_count,
           count(*) FILTER (amount > 10000) AS high_value_count, sum(amount) AS total_amount
    FROM (FROM accepted QUALIFY seq = min(seq) OVER (PARTITION BY transaction_id))
    WHERE transaction_timestamp_utc IS NOT NULL GROUP BY ALL
"""


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum new payments per event-time hour and currency, including all late-arriving data."""
    return HourlyVolume(spark, create_scratch_folder(spark, "hourly-volume")).catch_up(
        _replay_queue(spark, data_dir)
    )


_USER_PAYMENTS_SQL = """
    SELECT user_id, transaction_id, amount, transaction_timestamp_utc AS moment FROM accepted
    WHERE user_id IS NOT NULL AND transaction_timestamp_utc IS NOT NULL
"""
USER_SESSIONS_SQL = f"""
    {_DELIVERIES_CTE},
    paused AS (
        SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE AS opens
        FROM ({_USER_PAYMENTS_SQL})),
    numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY moment) AS run FROM paused)
    SELECT user_id, min(moment) AS session_start, max(moment) AS session_end,
           count(DISTINCT transaction_id) AS payment_count
    FROM numbered GROUP BY user_id, run
"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's payments into sessions separated by more than 30 minutes of inactivity."""
    return UserSessions(spark, create_scratch_folder(spark, "sessions")).catch_up(
        _replay_queue(spark, data_dir)
    )


HIGH_VALUE_BURSTS_SQL = f"""
    {_DELIVERIES_CTE},
    windowed AS (
        SELECT *, time_bucket(INTERVAL 15 MINUTE, moment) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
        FROM ({_USER_PAYMENTS_SQL}) WHERE amount > 10000)
    SELECT user_id, window_start, count(DISTINCT transaction_id) AS payment_count, max(amount) AS max_amount
    FROM windowed GROUP BY user_id, window_start HAVING payment_count >= 3
"""


def stream_high_value_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users who make three or more high-value payments within an hour."""
    return HighValueBursts(spark, create_scratch_folder(spark, "bursts")).catch_up(
        _replay_queue(spark, data_dir)
    )


MESSAGE_ARCHIVE_SQL = """
    SELECT message_id, seq AS first_seq, received_at, body, count(*) OVER message AS delivery_count,
           max(seq) OVER message AS last_seq
    FROM queue_messages WINDOW message AS (PARTITION BY message_id) QUALIFY seq = min(seq) OVER message
"""


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive queue messages deduplicated by message id, regardless of how often or how late they are redelivered."""
    return MessageArchive(spark, create_scratch_folder(spark, "archive")).catch_up(
        _replay_queue(spark, data_dir)
    )


EXACT_PAYING_USERS_SQL = f"""
    SELECT transaction_timestamp_utc::DATE, merchant, count(*), count(DISTINCT user_id)
    FROM ({ENRICHED_PAYMENTS_SQL}) WHERE transaction_timestamp_utc IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
"""


def stream_approx_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an approximate distinct count of paying users per merchant and day."""
    return PayingUsers(spark, create_scratch_folder(spark, "paying-users")).catch_up(
        _replay_queue(spark, data_dir)
    )


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the bank's transactions into the star schema, and return the fact table."""
    bank_tables = read_bank_tables(spark, data_dir)
    loader = StarLoader(
        spark,
        create_scratch_folder(spark, "analytics"),
        bank_tables.accounts,
        bank_tables.events,
    )
    return loader.catch_up(_replay_table(spark, data_dir, TRANSACTIONS.name))


FRAUD_ALERTS_SQL = """
    SELECT transaction_id, account_id, amount, transaction_ts, max(fraud_score) AS max_fraud_score
    FROM bank_transactions JOIN transaction_events USING (transaction_id)
    WHERE fraud_score BETWEEN 0.8 AND 1 GROUP BY ALL
"""


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the transaction stream with the event stream, and alert once per high-risk transaction."""
    streams = [
        _replay_table(spark, data_dir, table)
        for table in (TRANSACTIONS.name, EVENTS_TABLE)
    ]
    return FraudAlerts(spark, create_scratch_folder(spark, "alerts")).catch_up(*streams)


PAYMENT_STATUS_SQL = f"""
    {_DELIVERIES_CTE},
    sent AS (SELECT DISTINCT transaction_id, amount AS sent_amount FROM outbound_payments),
    arrived AS (SELECT transaction_id, count(*) AS deliveries FROM parsed GROUP BY ALL)
    SELECT transaction_id, sent_amount, amount AS stored_amount, coalesce(deliveries, 0) AS delivery_count,
           CASE WHEN deliveries IS NULL THEN 'missing' WHEN seq IS NULL THEN 'rejected'
                WHEN (sent_amount IS NULL AND amount IS NULL)
                     OR abs(sent_amount - amount::VARCHAR::DOUBLE) < 0.000001 THEN 'matched'
                ELSE 'differs' END AS status
    FROM sent LEFT JOIN arrived USING (transaction_id) LEFT JOIN items USING (transaction_id)
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outbound payments against deliveries to find missing, rejected and mismatched payments."""
    return audit.reconcile_payments(
        read_table(spark, data_dir, _OUTBOUND_TABLE),
        read_json_table(spark, data_dir, _QUEUE_TABLE),
    )


ITEM_HISTORY_SQL = f"""
    {_DELIVERIES_CTE}
    SELECT transaction_id, row_number() OVER versions AS version_no, seq, amount, transaction_category,
           CASE WHEN version_no = 1 THEN 'insert'
                WHEN seq > min(seq) OVER (PARTITION BY transaction_id, message_id) THEN 'redelivery'
                ELSE 'correction' END AS change_kind,
           received_at AS valid_from, lead(received_at) OVER versions AS valid_to
    FROM accepted WINDOW versions AS (PARTITION BY transaction_id ORDER BY seq)
"""


def keyed_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the version history of each stored payment, with each version's validity interval."""
    return audit.build_payment_history(read_json_table(spark, data_dir, _QUEUE_TABLE))


SORTED_LAGS_SQL = f"""
    SELECT received_at::DATE, list_sort(list(epoch_us(received_at) - epoch_us(transaction_timestamp_utc)))
    FROM ({ENRICHED_PAYMENTS_SQL}) JOIN queue_messages USING (seq)
    WHERE transaction_timestamp_utc IS NOT NULL GROUP BY 1
"""


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the lag from a payment's event time to its delivery."""
    return compute_delivery_lag(read_json_table(spark, data_dir, _QUEUE_TABLE))
