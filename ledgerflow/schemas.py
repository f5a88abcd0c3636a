"""Declared schemas, keys and value domains of the bank's tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ID = LongType()
COUNT = LongType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(22, 2)
HIGH_PRECISION_DECIMAL = DecimalType(38, 18)

# Values expected from the source systems.
TRANSACTION_TYPES = ("deposit", "withdrawal", "transfer")
DEVICE_TYPES = ("mobile_app", "web_browser", "atm")

PII_COLUMNS = ("name", "email", "phone", "address")


def record(**columns: DataType) -> StructType:
    """Build a struct of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of ``schema`` with ``columns`` appended."""
    return StructType([*schema, *record(**columns)])


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A relational table and its constraints.

    A child table's foreign key has the same name as its parent's primary key. Strings longer than
    ``max_lengths`` are rejected, whereas strings longer than ``cut_lengths`` are truncated.
    """

    name: str
    staged_name: str
    schema: StructType
    key: str
    parent: TableSpec | None = None
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    cut_lengths: Mapping[str, int] = field(default_factory=dict)

    def columns_of_type(self, data_type: DataType) -> list[str]:
        return [column.name for column in self.schema if column.dataType == data_type]

    @property
    def later_name(self) -> str:
        """The name of the table's next snapshot in a data directory."""
        return self.name.replace("bank_", "later_", 1)

    @property
    def staged_schema(self) -> StructType:
        """The staging schema, which adds a line number and keeps amounts and timestamps as strings."""
        columns = {
            column.name: ID if column.dataType == ID else TEXT for column in self.schema
        }
        return record(line_no=ID, **columns)


# Columns, keys and string length limits of the source database tables.
CUSTOMERS = TableSpec(
    name="bank_customers",
    staged_name="staged_customers",
    schema=record(customer_id=ID, name=TEXT, email=TEXT, phone=TEXT, address=TEXT),
    key="customer_id",
    max_lengths={"name": 100, "email": 100},
    cut_lengths={"phone": 20},
)
ACCOUNTS = TableSpec(
    name="bank_accounts",
    staged_name="staged_accounts",
    schema=record(
        account_id=ID,
        customer_id=ID,
        account_type=TEXT,
        balance=MONEY,
        opened_at=TIMESTAMP_NTZ,
    ),
    key="account_id",
    parent=CUSTOMERS,
    max_lengths={"account_type": 50},
)
TRANSACTIONS = TableSpec(
    name="bank_transactions",
    staged_name="staged_transactions",
    schema=record(
        transaction_id=ID,
        account_id=ID,
        transaction_type=TEXT,
        amount=MONEY,
        transaction_ts=TIMESTAMP_NTZ,
    ),
    key="transaction_id",
    parent=ACCOUNTS,
    max_lengths={"transaction_type": 20},
)
RELATIONAL_TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)

# Document schema of the event collection.
EVENTS_TABLE = "transaction_events"
EVENT_SCHEMA = record(
    transaction_id=ID,
    device_type=TEXT,
    ip_address=TEXT,
    geolocation=record(country=TEXT, city=TEXT),
    fraud_score=DOUBLE,
)

DELIVERY_SCHEMA = record(seq=ID, message_id=TEXT, received_at=TIMESTAMP_NTZ, body=TEXT)
OUTBOUND_PAYMENT_SCHEMA = record(
    transaction_id=TEXT,
    user_id=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    transaction_timestamp_utc=TIMESTAMP_NTZ,
    merchant=TEXT,
    details=record(fx_rate=DOUBLE, fees=ArrayType(DOUBLE), memo=TEXT),
)

INPUT_SCHEMAS = {
    **{table.name: table.schema for table in RELATIONAL_TABLES},
    **{table.later_name: table.schema for table in RELATIONAL_TABLES},
    **{table.staged_name: table.staged_schema for table in RELATIONAL_TABLES},
    EVENTS_TABLE: EVENT_SCHEMA,
    "event_documents": record(doc_id=TEXT, doc=TEXT),
    "outbound_payments": OUTBOUND_PAYMENT_SCHEMA,
    "queue_messages": DELIVERY_SCHEMA,
    "email_vault": record(token=ID, email=TEXT),
    "privacy_requests": record(
        request_id=ID, customer_id=ID, request_type=TEXT, requested_at=TIMESTAMP_NTZ
    ),
}
