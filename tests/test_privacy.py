"""Test PII masking, hashing, tokenization, erasure and access requests. All personal data is synthetic."""

import hashlib
import json

import pytest
from pyspark.sql.functions import col

from ledgerflow.operators.skew import HOT_KEY_ROWS_SETTING
from ledgerflow.privacy import protection
from ledgerflow.privacy.access import export_customer_data, summarise_export
from ledgerflow.privacy.erasure import erase_customers
from ledgerflow.privacy.vault import TokenVault
from ledgerflow.sources.files import overwrite_parquet
from tests.support import T0, create_bank, evaluate, rows, settings, table

SAMPLE_LOCATION = {"country": "Ur", "city": "Port"}


def test_masking_handles_unicode_and_preserves_length(spark):
    cases = {
        "Ab-7 @\n": "Xx-n @\n",
        "Éß李ǅ": "Xxxx",
        "e\N{COMBINING ACUTE ACCENT}": "xx",
        "𝐀٣²": "Xn²",
        "": "",
        None: None,
    }
    assert evaluate(spark, "string", cases, protection.masked) == list(cases.values())


def test_hashing_applies_salt_and_preserves_nulls(spark):
    digests = evaluate(
        spark,
        "string",
        ["é", "", None],
        lambda text: protection.salted_hash(text, "pepper"),
    )
    assert digests == [
        hashlib.sha256(f"pepper{text}".encode()).hexdigest() for text in ("é", "")
    ] + [None]
    with pytest.raises(ValueError, match="salt"):
        protection.salted_hash(col("name"), "")


@pytest.mark.parametrize(
    "tokens", [None, (3, 1), (2**63 - 1, 2), (2**63 - 1, -(2**63))]
)
def test_tokens_are_reused_unique_and_reversible(
    spark, tmp_path, eager_splitting, tokens
):
    vault = TokenVault(spark, f"{tmp_path}/vault")
    existing_entries = [(token, "a@x") for token in tokens or ()]
    if existing_entries:
        overwrite_parquet(table(spark, "email_vault", existing_entries), vault.path)
    emails = [
        "a@x",
        "A@x",
        "",
        None,
        *["shared@x"] * 20,
        *[f"u{n}@x" for n in range(30)],
    ]
    customers = table(
        spark, "bank_customers", [(n, None, email) for n, email in enumerate(emails)]
    )

    vault.extend(customers)
    tokenized = vault.tokenize(customers)
    entries = rows(vault.entries())

    assert "email" not in tokenized.columns
    assert rows(vault.restore(tokenized), "customer_id", "email") == list(
        enumerate(emails)
    )
    assert set(existing_entries) <= set(entries)
    assert (
        len({token for token, _ in entries})
        == len(entries)
        == 33 + max(1, len(existing_entries))
    )
    assert not tokens or rows(tokenized.filter("customer_id = 0"), "email_token") == [
        (min(tokens),)
    ]
    assert not vault.extend(customers)


def test_erasure_cascades_to_events_and_vault_but_retains_shared_emails(
    spark, tmp_path
):
    raw = create_bank(
        spark,
        customers=[(1, "Ana", "own@x"), (2, "Bo", "shared@x"), (3, "Cy", "shared@x")],
        accounts=[(10, 1), (30, 3), (40, 404)],
        transactions=[(100, 10), (300, 30), (400, 40)],
        events=[
            (key, "atm", "240.0.0.1", SAMPLE_LOCATION, 0.5)
            for key in (None, 100, 100, 300, 400)
        ],
    )
    requests = [
        (1, 1, "erase"),
        (2, 1, "erase"),
        (3, 2, "erase"),
        (4, 3, "Erase"),
        (5, 404, "erase"),
        (6, None, "erase"),
    ]
    vault = table(
        spark,
        "email_vault",
        [(1, "own@x"), (2, "own@x"), (3, "shared@x"), (4, "former@x")],
    )

    result = erase_customers(
        table(spark, "privacy_requests", requests), raw, vault, str(tmp_path)
    )

    assert rows(result.customers, "customer_id", "name", "email") == [
        (1, None, None),
        (2, None, None),
        (3, "Cy", "shared@x"),
    ]
    assert (
        rows(result.events.filter("transaction_id = 100"))
        == [(100, "atm", None, None, 0.5)] * 2
    )
    assert rows(
        result.events.filter("geolocation.city = 'Port'"), "transaction_id"
    ) == [(None,), (300,), (400,)]
    assert rows(result.vault) == [(3, "shared@x"), (4, "former@x")]
    assert rows(result.receipts) == [(1, 2, 2), (2, 0, 0)]


@pytest.fixture
def export(spark, tmp_path):
    raw = create_bank(
        spark,
        customers=[(1, "Ana"), (2, "Bo"), (3, "Other")],
        accounts=[(10, 1), (11, 1), (30, 3, "other")],
        transactions=[
            *[(n, 10, "deposit", 2, T0) for n in range(12)],
            (300, 30, "other"),
        ],
        events=[*[(5, "atm", None, SAMPLE_LOCATION)] * 20, (6,), (300, "other")],
    )
    requests = table(
        spark,
        "privacy_requests",
        [(1, 1, "access", T0), (2, 1, "access"), (3, 2, "access"), (4, 3, "erase")],
    )

    def run_export():
        summary = rows(
            summarise_export(export_customer_data(requests, raw, str(tmp_path)))
        )
        assert summary == [
            (1, 2, T0, "Ana", None, 2, 12, 21, 24),
            (2, 1, None, "Bo", None, 0, 0, 0, 0),
        ]
        partition_dirs = sorted(tmp_path.glob("customer_id=*"))
        return [
            json.loads(
                "".join(file.read_text() for file in sorted(directory.glob("part-*")))
            )
            for directory in partition_dirs
        ]

    return run_export


def test_export_writes_one_nested_document_per_customer_with_only_their_data(export):
    ana, bo = export()
    assert [account["account_id"] for account in ana["accounts"]] == [10, 11]
    assert [
        len(transaction["events"]) for transaction in ana["accounts"][0]["transactions"]
    ] == [*[0] * 5, 20, 1, *[0] * 5]
    assert (
        ana["accounts"][0]["transactions"][5]["events"][0]["geolocation"]
        == SAMPLE_LOCATION
    )
    assert bo["accounts"] == [] and bo.keys() == ana.keys()
    assert "other" not in json.dumps([ana, bo]).lower()


def test_export_is_unchanged_when_split_across_tasks(spark, export, tmp_path):
    expected = export()
    with settings(
        spark,
        {
            HOT_KEY_ROWS_SETTING: "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert export() == expected
    assert len(list(tmp_path.glob("customer_id=1/part-*"))) > 2
