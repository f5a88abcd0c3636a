"""Customer data exports for data subject access requests (DSARs).

Each customer gets one nested JSON document, ``accounts[].transactions[].events[]``, regardless of data
volume. No task holds a full document in memory: each record is serialised as one line, with the brackets
and comma required by its position, and the lines are written in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    from_json,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    repeat,
    struct,
    to_json,
    when,
    zeroifnull,
)

from ledgerflow.functions.numbers import total_or_zero
from ledgerflow.functions.times import ISO_FORMATS
from ledgerflow.operators.rows import union_all
from ledgerflow.operators.skew import skew_join
from ledgerflow.operators.windows import lag, lead, add_window_measures
from ledgerflow.schemas import (
    TIMESTAMP_NTZ,
    COUNT,
    ID,
    MONEY,
    TEXT,
    extend_schema,
    record,
)
from ledgerflow.sources.storage import materialize
from ledgerflow.sources.tables import BankTables

_JSON_OPTIONS = {**ISO_FORMATS, "ignoreNullFields": "false"}
_MIN_ID_SENTINEL = -(2**63)
# Child array field names, indexed by the parent record's depth. Events are leaves and have no child array.
_ARRAY_FIELDS = ("accounts", "transactions", "events")
_JSON_CLOSING_BRACKETS = "]}"


def export_customer_data(requests: DataFrame, bank: BankTables, path: str) -> DataFrame:
    """Export each access requester's customer record, accounts, transactions and events, and return the lines.

    To assemble a customer's document, concatenate the files in ``<path>/customer_id=<id>`` in filename
    order. Each partition contains only that customer's data.
    """
    access_requests = (
        requests.filter(col("request_type") == "access")
        .groupBy("customer_id")
        .agg(
            count("*").alias("request_count"),
            F.min("requested_at").alias("first_requested_at"),
        )
    )
    entries = materialize(
        _build_export_entries(
            bank.customers.join(access_requests, "customer_id"), bank
        ),
        "entries",
    )
    sort_columns = ["account_id", "transaction_id", "depth", "entry_id"]
    depth = col("depth")
    with_adjacent_depths = add_window_measures(
        entries,
        ["customer_id"],
        sort_columns,
        previous_depth=lag(depth),
        next_depth=lead(depth),
    )

    comma = when(col("previous_depth") >= depth, ",")
    arrays_to_close = least(depth + 1, lit(len(_ARRAY_FIELDS))) - zeroifnull(
        "next_depth"
    )
    line = concat_ws(
        "", comma, "text", repeat(lit(_JSON_CLOSING_BRACKETS), arrays_to_close)
    ).alias("value")
    writer = (
        with_adjacent_depths.orderBy("customer_id", *sort_columns)
        .select(line, "customer_id")
        .write.partitionBy("customer_id")
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "static").text(path)
    return requests.sparkSession.read.schema(record(value=TEXT, customer_id=ID)).text(
        path
    )


def _build_export_entries(requesters: DataFrame, bank: BankTables) -> DataFrame:
    """Return one row per customer, account, transaction and event, with ``depth``, JSON ``text`` and ancestor IDs."""
    id_columns = ["customer_id", "account_id", "transaction_id"]

    def serialise_level(depth: int, df: DataFrame) -> DataFrame:
        json_text = to_json(
            struct(*df.drop(*id_columns[:depth]).columns), _JSON_OPTIONS
        )
        if depth < len(_ARRAY_FIELDS):
            json_text = regexp_replace(
                json_text, r"\}\z", f',"{_ARRAY_FIELDS[depth]}":['
            )
        return df.select(
            *id_columns[: depth + 1], lit(depth).alias("depth"), json_text.alias("text")
        )

    # Materialise these levels: each is reused, and is usually small enough to broadcast once its size is known.
    accounts = materialize(
        skew_join(bank.accounts, requesters.select(*id_columns[:1]), "customer_id"),
        "accounts",
    )
    transactions = materialize(
        bank.transactions.join(accounts.select(*id_columns[:2]), "account_id"),
        "transactions",
    )
    events = skew_join(bank.events, transactions.select(*id_columns), "transaction_id")
    entries = union_all(
        serialise_level(*level)
        for level in enumerate([requesters, accounts, transactions, events])
    )
    sort_keys = {name: coalesce(name, lit(_MIN_ID_SENTINEL)) for name in id_columns[1:]}
    return entries.withColumns({**sort_keys, "entry_id": monotonically_increasing_id()})


def summarise_export(lines: DataFrame) -> DataFrame:
    """Compute control totals for each customer's exported document."""
    customer_schema = record(
        request_count=COUNT, first_requested_at=TIMESTAMP_NTZ, name=TEXT, email=TEXT
    )
    entry_schema = extend_schema(
        customer_schema, account_id=ID, transaction_id=ID, amount=MONEY
    )
    # With closing brackets appended, every line starts with a complete JSON object. The parser ignores trailing text.
    entry = from_json(
        concat(regexp_replace("value", "^,", ""), lit(_JSON_CLOSING_BRACKETS)),
        entry_schema,
        _JSON_OPTIONS,
    )
    is_event = coalesce("request_count", "account_id", "transaction_id").isNull()
    return (
        lines.select("customer_id", inline(array(entry)))
        .groupBy("customer_id")
        .agg(
            *[F.max(name).alias(name) for name in customer_schema.names],
            count("account_id").alias("account_count"),
            count("transaction_id").alias("transaction_count"),
            count_if(is_event).alias("event_count"),
            total_or_zero(F.sum("amount")).alias("total_amount"),
        )
    )
