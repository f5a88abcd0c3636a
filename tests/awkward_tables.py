"""Small edge-case tables that satisfy their key constraints but offer no other guarantees.

All values are synthetic, including the personal data and the deliberately malformed JSON.
Values are sampled from short lists, so that nulls, duplicates, ties and hot keys are common.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tests.support import T0

NAN, INFINITY = float("nan"), float("inf")

CUSTOMER_IDS = [-4, 0, *range(1, 36), 2**40]
ACCOUNT_IDS = [-9, 0, *range(1, 40), 2**41]
TRANSACTION_IDS = [-5, 0, *range(1, 500), 2**42]

NAMES = [
    None,
    "",
    " ",
    "Ana Vél",
    "ana vél",
    " Bo ",
    'Q "x", \\',
    "李 明7",
    "é𝐀",
    "a\r\nb",
]
EMAILS = [
    None,
    "",
    "none@branch.example",
    " None@Branch.example",
    "A@x.example ",
    "a@x.example",
]
EMAILS += [f"u{n}@x.example" for n in range(25)]
PHONES = [None, "", "n/a", "555-01", "(555) 01", *[f"+1 555 {n}" for n in range(40)]]
ACCOUNT_TYPES = [None, "", "savings", "checking", "Savings"]
TRANSACTION_TYPES = [None, "", "Deposit", *["deposit", "withdrawal", "transfer"] * 3]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "-3.10",
            "9999999999.99",
            "-9999999999.99",
            *["5.00", "7.25", "9.99"] * 5,
        ],
    ),
]
TIMESTAMPS = [
    None,
    datetime(2023, 9, 30, 23, 59, 59, 999999),
    datetime(2024, 1, 1),
    datetime(2024, 11, 3, 1, 30),
]
TIMESTAMPS += [
    T0 + timedelta(seconds=s, microseconds=m)
    for s in (0, 0, 60, 3600, 86400)
    for m in (0, 1)
]
DEVICES = [None, "", "ATM", "atm", "mobile_app", "web_browser"]
IP_ADDRESSES = [None, "", "unknown", "::1", *[f"240.0.0.{n}" for n in range(90)]]
LOCATIONS = [
    None,
    *[
        {"country": country, "city": city}
        for country in (None, "", "Ur", " UR ", "Ys")
        for city in (None, "Port")
    ],
]
FRAUD_SCORES = [
    None,
    NAN,
    INFINITY,
    -1.0,
    85.0,
    0.0,
    0.1,
    0.2,
    0.3,
    0.5,
    0.79,
    0.8,
    0.9,
    0.95,
    1.0,
]

AMOUNT_STRINGS = [
    None,
    "",
    "1e3",
    "1,5",
    ".5",
    "5.",
    "9999999999.995",
    *["1.005", " -2.675 ", "+7", "9999999999.994"] * 4,
]
TIMESTAMP_STRINGS = [
    None,
    "",
    "2024-02-30 00:00:00",
    "2024-01-01",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:00Z",
]
TIMESTAMP_STRINGS += ["2024-03-10 02:30:00", " 2025-02-01T00:00:00.5 "] * 8

INVALID_JSON_PAYLOADS = [
    None,
    "",
    "{",
    '{"transaction_id": "a"} x',
    "{'a': 1}",
    '{"a": NaN}',
    '{"a": 1,}',
    "[]",
    "7",
    "null",
    "{}",
]
JSON_AMOUNTS = [
    "null",
    "true",
    '"700"',
    '" 20000.5 "',
    '"1e3"',
    "[1]",
    "{}",
    "1e20",
    "-1",
    "500",
    "500.001",
    "1e4",
]
JSON_AMOUNTS += ["10000.01", "12345.678"] * 8
JSON_TIMESTAMPS = [
    "null",
    "5",
    '"2024-02-30T00:00:00"',
    '"2024-03-10 02:30:00"',
    '"1969-12-31T23:59:59.5"',
]
JSON_TIMESTAMPS += [
    f'"2024-03-10T{time_str}"'
    for time_str in ("02:30:00", "03:00:00Z", "09:00:00.000001+05:30", "02:44:59")
] * 4
JSON_IDS = ["null", "4", '""', '"T1"', *['"t0"'] * 20, *[f'"t{n}"' for n in range(40)]]
DOUBLES = [
    None,
    NAN,
    -INFINITY,
    1e20,
    1e-30,
    2.82879384806159e17,
    *[0.1, 0.30000000000000004, 500.0, 10000.01] * 5,
]


def generate_edge_case_tables(seed=7):
    """Generate rows for all input tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def pick_foreign_key(ids):
        return choice([None, 777_777, *[ids[3]] * 6, *rng.sample(ids, 10)])

    def make_customer_fields():
        return choice(NAMES), choice(EMAILS), choice(PHONES), choice(NAMES)

    def make_json_payload(**fields):
        members = [
            f'"{name}": {choice(values)}'
            for name, values in fields.items()
            for _ in range(choice([0, 2, *[1] * 12]))
        ]
        rng.shuffle(members)
        return (
            choice(INVALID_JSON_PAYLOADS)
            if rng.random() < 0.1
            else "{" + ", ".join(members) + "}"
        )

    def make_staged_rows(existing_ids, make_fields):
        ids = [None, None, None, *existing_ids[:8], *range(600, 606)]
        return [(line * 1000 - 5000, choice(ids), *make_fields()) for line in range(80)]

    def make_financial_fields(parent_ids, type_values):
        parent_id = choice([pick_foreign_key(parent_ids), 601, max(parent_ids) + 2])
        return (
            parent_id,
            choice([*type_values, "é" * 20, "x" * 51]),
            choice(AMOUNT_STRINGS),
            choice(TIMESTAMP_STRINGS),
        )

    def make_outbound_payment(transaction_id):
        fees = choice([None, [], [choice(DOUBLES), None, choice(DOUBLES)]])
        details = choice(
            [None, {"fx_rate": choice(DOUBLES), "fees": fees, "memo": choice(NAMES)}]
        )
        return (
            transaction_id,
            choice(NAMES),
            choice(DOUBLES),
            choice([None, "USD"]),
            choice(TIMESTAMPS),
            choice(NAMES),
            details,
        )

    def make_message_payload():
        json_values = ["null", "3", '""', *['"a"', '"\\u00e9"'] * 4]
        return make_json_payload(
            transaction_id=JSON_IDS,
            user_id=json_values,
            amount=JSON_AMOUNTS,
            currency=json_values,
            merchant=json_values,
            transaction_timestamp_utc=JSON_TIMESTAMPS,
        )

    def make_event_document():
        return make_json_payload(
            transaction_id=["12", '"12"', "12.0", "1e2", "9223372036854775808", "null"],
            device_type=['"atm"', "3", '""'],
            ip_address=['"::1"', "[]"],
            geolocation=[
                '"Port"',
                "{}",
                '{"country": 1, "a": {"b": {"c": true}}}',
                *map(json.dumps, LOCATIONS[:4]),
            ],
            fraud_score=["1", "0.25", "2.5e-1", '"0.25"'],
            **{"geolocation.city": ['"Port"', "null"]},
        )

    events = [
        (
            pick_foreign_key(TRANSACTION_IDS),
            choice(DEVICES),
            choice(IP_ADDRESSES),
            choice(LOCATIONS),
            choice(FRAUD_SCORES),
        )
        for _ in range(400)
    ]
    payments = [
        make_outbound_payment(transaction_id)
        for transaction_id in ["", *[f"t{n}" for n in range(50)]]
    ]
    tables = {
        "bank_customers": [(key, *make_customer_fields()) for key in CUSTOMER_IDS],
        "bank_accounts": [
            (
                key,
                pick_foreign_key(CUSTOMER_IDS),
                choice(ACCOUNT_TYPES),
                choice(AMOUNTS),
                choice(TIMESTAMPS),
            )
            for key in ACCOUNT_IDS
        ],
        "bank_transactions": [
            (
                key,
                pick_foreign_key(ACCOUNT_IDS[:-5]),
                choice(TRANSACTION_TYPES),
                choice(AMOUNTS),
                choice(TIMESTAMPS),
            )
            for key in TRANSACTION_IDS
        ],
        "transaction_events": events + events[:40],
        "event_documents": [(f"d{n}", make_event_document()) for n in range(120)],
        "outbound_payments": payments + payments[:10],
        "queue_messages": [
            (
                n * 2**33 - 2**35,
                f"m{choice(range(90))}",
                choice(TIMESTAMPS[1:]),
                make_message_payload(),
            )
            for n in range(400)
        ],
        "staged_customers": make_staged_rows(
            CUSTOMER_IDS,
            lambda: choice(
                [
                    make_customer_fields(),
                    (
                        "𝐀" * choice([100, 101]),
                        "e" * choice([100, 101]),
                        "𝟏" * 25,
                        None,
                    ),
                ]
            ),
        ),
        "staged_accounts": make_staged_rows(
            ACCOUNT_IDS, lambda: make_financial_fields(CUSTOMER_IDS, ACCOUNT_TYPES)
        ),
        "staged_transactions": make_staged_rows(
            TRANSACTION_IDS,
            lambda: make_financial_fields(ACCOUNT_IDS, TRANSACTION_TYPES),
        ),
        "email_vault": [(token, choice(EMAILS[1:])) for token in range(-3, 60, 2)],
        "privacy_requests": [
            (
                n,
                pick_foreign_key(CUSTOMER_IDS),
                choice([None, "Erase", "erase", "erase", "access", "access"]),
                choice(TIMESTAMPS),
            )
            for n in range(60)
        ],
    }
    for name in ("customers", "accounts", "transactions"):
        tables[f"later_{name}"] = _generate_next_snapshot(tables[f"bank_{name}"], rng)
    return tables


def _generate_next_snapshot(records, rng):
    """Generate a snapshot with random deletes and updates, plus inserts that include the previously missing parent key."""

    def mutate_record(record):
        source_records = [
            rng.choice(records) if rng.random() < 0.1 else record for _ in record
        ]
        return record[0], *[
            source_records[col_index][col_index] for col_index in range(1, len(record))
        ]

    new_records = [(key, *rng.choice(records)[1:]) for key in (777_777, 2**50)]
    return [
        mutate_record(record) for record in records if rng.random() < 0.9
    ] + new_records
