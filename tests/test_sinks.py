"""Tests for the streaming sink tables."""

import pytest

from ledgerflow.schemas import ID, TEXT, record
from ledgerflow.streaming.sinks import AppendTable, KeyedTable, WriteLog
from tests.support import create_df, rows

SCHEMA = record(key=TEXT, version=ID)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], writes_per_compaction=3
    )


def test_write_log_overwrites_on_retry_and_ignores_uncommitted_writes(spark, tmp_path):
    log = WriteLog(spark, str(tmp_path), SCHEMA)
    assert rows(log.read()) == []
    for name, version in [("first", 1), ("first", 2), ("unfinished", 3)]:
        log.put(name, create_df(spark, SCHEMA, [("a", version)]))
    (tmp_path / "write=unfinished" / "_SUCCESS").unlink()
    assert rows(log.read()) == [("a", 2)]


def test_auto_compaction_preserves_rows(spark, keyed):
    for batch_id in range(6):
        keyed.upsert(
            f"batch{batch_id}",
            create_df(
                spark,
                SCHEMA,
                [("falling", -batch_id), ("rising", batch_id), (None, 0)] * 2,
            ),
        )
        assert rows(keyed.read()) == [(None, 0), ("falling", 0), ("rising", batch_id)]
    assert {file.split("/")[-2] for file in keyed.read().inputFiles()} == {
        "write=base",
        "write=batch5",
    }


def test_append_is_idempotent_across_compaction(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), SCHEMA, writes_per_compaction=2)
    for batch_id in (0, 1, 1, 2, 2, 3, 3):
        append_table.put(
            f"batch{batch_id}", create_df(spark, SCHEMA, [("a", batch_id), ("copy", 0)])
        )
    assert (tmp_path / "generation=2").exists()
    assert (
        rows(append_table.read())
        == [("a", batch_id) for batch_id in range(4)] + [("copy", 0)] * 4
    )


def test_uncommitted_compaction_is_ignored(spark, keyed, tmp_path):
    keyed.put("first", create_df(spark, SCHEMA, [("a", 1)]))
    keyed.compact()
    (tmp_path / "generation=1" / "write=base" / "_SUCCESS").unlink()
    keyed.put("second", create_df(spark, SCHEMA, [("b", 1)]))
    keyed.compact()
    assert rows(keyed.read()) == [("a", 1), ("b", 1)]


def test_retried_upsert_produces_same_changes_across_compaction(spark, keyed):
    for key in ("replaced", "stale", "same"):
        keyed.put(key, create_df(spark, SCHEMA, [(key, 5)]))
    batch_df = create_df(
        spark, SCHEMA, [("replaced", 6), ("stale", 4), ("same", 5), ("new", 1)]
    )
    for _ in range(2):
        changes_df = keyed.changes("batch", keyed.upsert("batch", batch_df))
        assert rows(changes_df) == [
            ("new", 1, 1),
            ("replaced", 5, -1),
            ("replaced", 6, 1),
        ]
