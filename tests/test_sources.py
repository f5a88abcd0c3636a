"""Tests for file and document I/O, the catalog and scratch storage. All names and addresses are synthetic."""

import csv
import json
import math
import os
from decimal import Decimal
from pathlib import Path
from unittest.mock import Mock

import pytest

from ledgerflow.schemas import EVENT_SCHEMA, INPUT_SCHEMAS
from ledgerflow.sources import catalog, documents, files, queries, storage
from ledgerflow.sources.tables import BANK_TABLE_NAMES
from tests.support import T0, create_df, rows, collect_sql_rows


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_overwrite_parquet_removes_stale_rows(spark, tmp_path, partition_by):
    files.overwrite_parquet(
        create_df(spark, "id int, part int", [(1, 1), (2, 2)]),
        str(tmp_path),
        partition_by,
    )
    assert rows(
        files.overwrite_parquet(
            create_df(spark, "id int, part int", [(3, 1)]), str(tmp_path), partition_by
        )
    ) == [(3, 1)]


def test_csv_export_round_trips_with_spark_and_python_readers(spark, tmp_path):
    texts = [
        "a,b",
        '"',
        "\\",
        'x\\"',
        " padded ",
        "one\ntwo",
        "one\r\ntwo",
        "\r",
        "text",
        "#李𝐀",
        "y" * 50_000,
    ]
    records = [
        (n, text, Decimal("-0.10"), T0.replace(microsecond=7))
        for n, text in enumerate([*texts, "", None])
    ]
    source_df = create_df(
        spark, "id int, text string, money decimal(12,2), at timestamp_ntz", records
    ).coalesce(1)

    round_trip_df = files.export_csv(source_df, str(tmp_path), rows_per_file=5)
    assert rows(round_trip_df) == [
        (n, text or None, amount, timestamp) for n, text, amount, timestamp in records
    ]

    exported_texts = []
    for file in sorted(tmp_path.glob("*.csv")):
        assert file.read_bytes().startswith(b'"id","text","money","at"\n"')
        with file.open(encoding="utf-8", newline="") as csv_file:
            exported_texts += [record["text"] for record in csv.DictReader(csv_file)]
    assert exported_texts == [*texts, "", ""]


def test_missing_columns_read_as_null_unless_strict(spark, tmp_path, database):
    source_df = create_df(
        spark,
        "transaction_id int, geolocation struct<country:string>",
        [(1, {"country": "Ur"})],
    )
    files.overwrite_parquet(source_df, str(tmp_path))

    registered_df = catalog.register_table(
        spark, database, "events", str(tmp_path), EVENT_SCHEMA
    )
    assert rows(registered_df) == [
        (1, None, None, {"country": "Ur", "city": None}, None)
    ]
    with pytest.raises(files.SchemaMismatchError) as exc_info:
        catalog.register_table(
            spark, database, "events", str(tmp_path), EVENT_SCHEMA, strict=True
        )
    missing_columns = ["device_type", "ip_address", "geolocation.city", "fraud_score"]
    assert exc_info.value.problems == [f"{name} is missing" for name in missing_columns]


def test_strict_read_fails_fast_on_type_mismatch(spark, tmp_path):
    files.overwrite_parquet(
        create_df(spark, "fraud_score string", [("high",)]), str(tmp_path)
    )
    with pytest.raises(
        files.SchemaMismatchError, match="fraud_score is string, not double"
    ):
        files.read_parquet(spark, str(tmp_path), EVENT_SCHEMA, strict=True)


def test_recrawl_detects_changed_and_new_datasets(spark, tmp_path):
    files.overwrite_parquet(create_df(spark, "id int", [(1,)]), f"{tmp_path}/first")
    files.overwrite_parquet(create_df(spark, "id int", [(1,)]), f"{tmp_path}/_journal")
    (tmp_path / "empty").mkdir()
    assert catalog.crawl(spark, os.path.relpath(tmp_path), "crawled") == ["first"]
    assert rows(catalog.scan_table(spark, "crawled", "first")) == [(1,)]

    files.overwrite_parquet(
        create_df(spark, "name string", [("a",), ("a",)]), f"{tmp_path}/first"
    )
    files.overwrite_parquet(
        create_df(spark, "id int, part int", [(1, 1), (2, 2), (3, 2)]),
        f"{tmp_path}/second",
        ["part"],
    )
    catalog.crawl(spark, str(tmp_path), "crawled")
    assert rows(catalog.describe_database(spark, "crawled")) == [
        ("first", "name", 1, "string", 2),
        ("second", "id", 1, "int", 3),
        ("second", "part", 2, "int", 3),
    ]


def test_raw_zone_crawl_matches_declared_schemas(spark, awkward_dir):
    expected = [
        (
            name,
            column.name,
            position,
            column.dataType.simpleString(),
            len(collect_sql_rows(awkward_dir, f"FROM {name}")),
        )
        for name in BANK_TABLE_NAMES
        for position, column in enumerate(INPUT_SCHEMAS[name], start=1)
    ]
    assert rows(queries.catalog_crawl(spark, awkward_dir)) == sorted(expected)


def test_register_table_does_not_replace_managed_table(spark, tmp_path, database):
    spark.range(3).write.saveAsTable(f"{database}.events")
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_table(spark, database, "events", str(tmp_path), EVENT_SCHEMA)
    assert catalog.scan_table(spark, database, "events").count() == 3


def test_run_sql_uses_given_database_and_preserves_current_database(
    spark, tmp_path, database
):
    files.overwrite_parquet(spark.range(20), str(tmp_path))
    catalog.register_table(spark, database, "numbers", str(tmp_path))
    assert rows(
        catalog.run_sql(
            spark,
            database,
            "SELECT count(*), '{x}' FROM numbers WHERE id < :n",
            {"n": 5},
        )
    ) == [(5, "{x}")]
    assert spark.catalog.currentDatabase() == "default"
    assert [
        catalog.preview_table(spark, database, "numbers", limit).count()
        for limit in (3, 50)
    ] == [3, 20]
    assert rows(
        catalog.preview_table(spark, database, "numbers", 2, order_by="id")
    ) == [(0,), (1,)]


def test_malformed_documents_are_quarantined_and_reload_overwrites_snapshot(
    spark, tmp_path
):
    raw_docs = [
        ("a", '{"transaction_id": 1, "geolocation": {"city": "Port"}}'),
        ("b", '{"cut'),
        ("c", None),
        ("d", "[]"),
    ]
    export_df = create_df(spark, "doc_id string, doc string", raw_docs)
    for _ in range(2):
        landed_df = documents.land_documents(
            export_df, EVENT_SCHEMA, f"{tmp_path}/events", f"{tmp_path}/unreadable"
        )
    assert rows(landed_df) == [
        ("a", 1, None, None, {"country": None, "city": "Port"}, None)
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/unreadable")) == raw_docs[1:]


def test_append_documents_writes_valid_nested_json(spark, tmp_path):
    flat_df = create_df(
        spark,
        "id bigint, city string, score double",
        [(2**60 + 1, "Port\nSide", math.nan)],
    )
    for _ in range(2):
        documents.append_documents(flat_df, {"geolocation": ["city"]}, str(tmp_path))
    stored_docs = [
        json.loads(doc)
        for (doc,) in rows(documents.read_documents(spark, str(tmp_path)))
    ]
    assert stored_docs == [{"id": 2**60 + 1, "geolocation": {"city": "Port\nSide"}}] * 2


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df, count = storage.materialize_with_count(spark.range(5), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert count == 5
    assert all(
        Path(file.removeprefix("file://")).is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.create_scratch_folder(mock_spark, "anything")


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_df = storage.materialize(spark.range(3), "lasting")
    with storage.scratch_scope():
        scratch_dir = storage.create_scratch_folder(spark, "passing")
        files.overwrite_parquet(outer_df, f"{scratch_dir}/copy")
        assert storage.size_in_bytes(spark, scratch_dir) > 0
    assert storage.size_in_bytes(spark, scratch_dir) == 0
    assert storage.materialize(outer_df, "later").count() == 3
