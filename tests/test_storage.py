"""Tests for scratch tables, table stores and CSV files."""

import csv
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from platbook.operators.frames import create_literal_df
from platbook.session import run_concurrently
from platbook.storage import table_store
from platbook.storage.folders import Location
from platbook.storage.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_root,
    materialize,
    scratch_scope,
)
from platbook.storage.table_store import Append, Merge, Replace, TableStore
from tests.support import collect_sorted_rows, settings

EDGE_CASE_STRINGS = [
    'say "hi"',
    '"',
    "a,b",
    "back\\slash\\",
    '\\"',
    "  pad ",
    "Peña 🏠",
    "a\nb",
    "cr\rcrlf\r\n",
    "#1",
    "NA",
    None,
]


def pairs(spark, *rows):
    return create_literal_df(spark, rows, "key string, value int")


def test_scratch_tables_are_written_to_checkpoint_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        checkpoint_root(spark).removeprefix("file:") in path for path in files
    )


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, materialize, [outer_df])
        assert scoped_df.count() == 3
    assert not any(Location(spark, path).exists() for path in scoped_df.inputFiles())
    assert outer_df.count() == 3


def test_checkpoint_directory_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    assert (
        checkpoint_root(
            SimpleNamespace(
                conf={CHECKPOINT_SETTING: "hdfs:///s"}, sparkContext=context
            )
        )
        == "hdfs:///s"
    )


def test_failed_commit_leaves_all_tables_unchanged(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(
        Append("log", pairs(spark, ("a", 1))), Replace("state", pairs(spark, ("a", 1)))
    )
    failing_df = spark.range(1).selectExpr(
        "'b' AS key", "int(raise_error('stopped')) AS value"
    )
    with pytest.raises(Exception, match="stopped"):
        store.commit(
            Append("log", pairs(spark, ("b", 2))), Replace("state", failing_df)
        )
    assert (
        collect_sorted_rows(store.read("log"))
        == collect_sorted_rows(store.read("state"))
        == [("a", 1)]
    )

    store.commit(
        Append("log", pairs(spark, ("b", 2))), Replace("state", pairs(spark, ("b", 2)))
    )
    assert collect_sorted_rows(store.read("log")) == [("a", 1), ("b", 2)]
    assert collect_sorted_rows(store.read("state")) == [("b", 2)]


def test_merges_replace_whole_groups_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(table_store, "MAX_PENDING_MERGES", 2)
    store, expected = TableStore(spark, str(tmp_path)), {}
    for step, (keys, deleted_keys) in enumerate(
        [("aabd", ""), ("b", ""), ("cc", "b"), ("a", "d"), ("b", ""), ("", "c")]
    ):
        updates_df, replaced_df = (
            pairs(spark, *((key, step) for key in row_keys))
            for row_keys in (keys, keys + deleted_keys)
        )
        store.commit(
            Merge("groups", updates_df, ["key"], replaced_df if deleted_keys else None)
        )
        expected |= {
            key: [(key, step)] * keys.count(key) for key in keys + deleted_keys
        }
        assert collect_sorted_rows(store.read("groups")) == sorted(
            row for rows in expected.values() for row in rows
        )


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(table_store, "MAX_PENDING_MERGES", 1)
    store = TableStore(spark, str(tmp_path))
    store.commit(
        Replace("groups", pairs(spark, *((str(key), 0) for key in range(100))))
    )
    base_files = set(store.read("groups").inputFiles())
    store.commit(
        Merge("groups", pairs(spark), ["key"], replaced=pairs(spark, ("0", 0)))
    )
    for step in (1, 2):
        store.commit(
            Merge("groups", pairs(spark, (str(step), step), ("9", step)), ["key"])
        )
    groups_df = store.read("groups")
    assert groups_df.count() == 99 and collect_sorted_rows(
        groups_df.filter("value > 0")
    ) == [("1", 1), ("2", 2), ("9", 2)]
    assert base_files < set(groups_df.inputFiles())


def test_store_rejects_unknown_table_and_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.commit(Append("log", pairs(spark)))
    with pytest.raises(LookupError, match="other"):
        store.read("other")
    with pytest.raises(ValueError, match="columns"):
        store.commit(Append("log", spark.range(1)))
