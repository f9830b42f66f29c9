"""Streaming jobs produce the same tables regardless of arrival order, micro-batch boundaries or batch replays."""

import random
from collections.abc import Callable
from datetime import datetime
from functools import partial
from pathlib import Path

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from platbook.jobs.ingest import archive_ledger
from platbook.records import PARCEL, RECORD_TABLES
from platbook.session import get_shuffle_partitions
from platbook.sources.data_folder import DataFolder
from platbook.storage.table_store import TableStore
from platbook.streaming import feeds, pairing, queries, sql, staging, summaries
from platbook.streaming.buckets import BUCKET, lookup_by_key
from platbook.streaming.feeds import (
    archive_stream,
    run_available_now,
    replay_in_order,
    table_stream,
)
from tests import brute_force
from tests.odd_records import archive
from tests.support import (
    assert_matches_sql,
    final_plan,
    override_hot_key_threshold,
    collect_sorted_rows,
    settings,
    sort_rows,
    table,
)


class FailAfterCommitStore(TableStore):
    """A store that raises after committing when ``fail_next`` is set, forcing Spark to replay the micro-batch."""

    fail_next = False

    def commit(self, *changes) -> None:
        super().commit(*changes)
        if self.fail_next:
            self.fail_next = False
            raise InterruptedError("stopped after the commit")


@pytest.fixture
def data(spark, odd):
    return DataFolder(spark, odd)


@pytest.fixture
def store(spark, tmp_path):
    return FailAfterCommitStore(spark, str(tmp_path / "store"))


@pytest.fixture
def feed(spark, data, tmp_path):
    """Stream a table to a job in three randomly ordered batches. If a store is given, fail and replay the second."""

    def run(
        table_name: str, job: Callable, store: FailAfterCommitStore | None = None
    ) -> None:
        rows = pq.read_table(data.path(table_name))
        source = DataFolder(spark, str(tmp_path))
        indices = random.Random(1).sample(range(rows.num_rows), rows.num_rows)
        Path(source.path(table_name)).mkdir()
        for part in range(3):
            pq.write_table(
                rows.take(indices[part::3]), f"{source.path(table_name)}/{part}.parquet"
            )
            if store and part == 1:
                store.fail_next = True
                with pytest.raises(
                    StreamingQueryException, match="stopped after the commit"
                ):
                    run_available_now(job(table_stream(source, table_name)))
            run_available_now(job(table_stream(source, table_name)))

    return run


def expected_ledger(data_dir: str) -> list[tuple]:
    tables_by_archive, lines = brute_force.read_delivery(data_dir)

    def build_entry(name: str, tables: set[str] | None) -> tuple:
        if tables is None:
            return name, "unreadable", None, None, None
        archive_lines = [line for line in lines if line.archive == name]
        counts = [
            sum(
                line.is_record
                for line in archive_lines
                if line.table.startswith(family)
            )
            for family in ("asmt", "trans")
        ]
        status = "complete" if len(tables) == len(RECORD_TABLES) else "incomplete"
        return (
            name,
            status,
            *counts,
            sum(line.kind == "malformed" for line in archive_lines),
        )

    return sort_rows(build_entry(*item) for item in tables_by_archive.items())


def test_ledger_matches_reference_for_supplied_archives(spark, supplied):
    assert collect_sorted_rows(
        queries.stream_ingest_archives(spark, supplied)
    ) == expected_ledger(supplied)


def test_archives_are_staged_exactly_once(feed, layout, store, odd):
    feed(
        "bulk_archives",
        lambda stream: staging.ingest_archives(stream, layout, store),
        store,
    )
    assert collect_sorted_rows(archive_ledger(store).drop("fault")) == expected_ledger(
        odd
    )
    staged = [
        (name, *row)
        for name in RECORD_TABLES
        for row in collect_sorted_rows(store.read(name), "archive_name", "line_no")
    ]
    lines = brute_force.read_delivery(odd)[1]
    assert sorted(staged) == sorted(
        (line.table, line.archive, line.number) for line in lines if line.is_record
    )


def test_archive_files_are_ingested_from_directory(spark, layout, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a b+c%.zip").write_bytes(archive({"asmt_pool": "R1|1"}))
    run_available_now(
        staging.ingest_archives(
            archive_stream(spark, str(tmp_path / "inbox")), layout, store
        )
    )
    assert collect_sorted_rows(store.read("asmt_pool"), "archive_name", "row_id") == [
        ("a b+c%.zip", "R1")
    ]


def test_empty_file_is_recorded_as_unreadable(spark, layout, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, content in (("a.zip", archive({"asmt_pool": "R1|1"})), ("b c.zip", b"")):
        (tmp_path / "inbox" / name).write_bytes(content)
        run_available_now(staging.ingest_folder(str(tmp_path / "inbox"), layout, store))
    ledger = collect_sorted_rows(archive_ledger(store), "archive_name", "load_status")
    assert ledger == [("a.zip", "incomplete"), ("b c.zip", "unreadable")]


def test_upsert_ignores_stale_updates(feed, data, layout, store, odd):
    feed(
        "update_lines",
        lambda stream: staging.upsert_assessments(
            stream, data["asmt_main"], layout, store
        ),
        store,
    )
    assert_matches_sql(store.read(staging.ASSESSMENTS), sql.CURRENT_ASSESSMENTS, odd)


def test_monthly_volume_counts_first_version_of_each_document(feed, store, odd):
    feed("trans_main", lambda stream: summaries.monthly_volume(stream, store), store)
    totals_df = store.read(summaries.MONTHLY_VOLUME).withColumn(
        "deed_volume", F.expr("double(deed_volume)")
    )
    assert_matches_sql(totals_df, sql.MONTHLY_VOLUME, odd)


def test_late_documents_renumber_parcel_history(spark, feed, data, store, odd):
    with override_hot_key_threshold(spark, 20):
        feed(
            "trans_main",
            lambda stream: summaries.parcel_history(
                stream, data["trans_property"], store
            ),
            store,
        )
    history_df = store.read(summaries.PARCEL_HISTORY).selectExpr(
        PARCEL, f"* EXCEPT ({PARCEL}, seq, {BUCKET})"
    )
    assert_matches_sql(history_df, sql.PARCEL_DOCUMENTS, odd)


def test_late_document_reads_one_bucket_and_rewrites_only_subsequent_rows(
    spark, store, tmp_path
):
    source = DataFolder(spark, str(tmp_path))
    properties_df = table(
        spark,
        "trans_property",
        f"trans_id {PARCEL}",
        [(str(n), str(n % 2 * n)) for n in range(1_001)],
    )
    for documents in (
        [(str(n), str(1_000 + n)) for n in range(1_000)],
        [("1000", "1995")],
    ):
        table(spark, "trans_main", "trans_id recording_date", documents).write.parquet(
            source.path("trans_main"), mode="append"
        )
        run_available_now(
            summaries.parcel_history(
                table_stream(source, "trans_main"), properties_df, store
            )
        )
    written_rows = (
        ds.dataset(max(Path(store.root.path, summaries.PARCEL_HISTORY).iterdir()))
        .to_table()
        .to_pylist()
    )
    assert {row["trans_id"]: row["document_num"] for row in written_rows} == {
        "1000": 499,
        "996": 500,
        "998": 501,
    }

    hot_parcel_df = lookup_by_key(
        store.read(summaries.PARCEL_HISTORY),
        properties_df.filter("trans_id = '0'"),
        PARCEL,
    )
    scans = [
        line for line in final_plan(hot_parcel_df).splitlines() if "FileScan" in line
    ]
    assert hot_parcel_df.count() == 501 and all(
        f"({BUCKET}" in scan.partition("PushedFilters")[2] for scan in scans
    )


def test_late_documents_merge_episodes(feed, data, store, odd):
    feed(
        "trans_main",
        lambda stream: summaries.recording_episodes(
            stream, data["trans_property"], store
        ),
        store,
    )
    assert_matches_sql(
        store.read(summaries.EPISODES).drop(BUCKET), sql.RECORDING_EPISODES, odd
    )


def test_linked_properties_are_partitioned_by_zip(spark, feed, data, odd, tmp_path):
    out_dir = tmp_path / "links"
    feed(
        "trans_property",
        lambda stream: pairing.link_properties(
            stream, data["asmt_main"], data.zips(), str(out_dir)
        ),
    )
    assert_matches_sql(
        pairing.read_links(spark, str(out_dir)), sql.LINKED_PROPERTIES, odd
    )
    assert (out_dir / "rows" / "property_zip=01234").is_dir()


def test_stream_join_survives_restarts_and_emits_unmatched_documents_after_watermark(
    spark, tmp_path
):
    def create_events_df(table_name: str, *rows: tuple):
        return table(
            spark,
            table_name,
            "trans_id loaded_at",
            [(key, datetime(2020, *time_parts)) for key, time_parts in rows],
        )

    documents_df = create_events_df(
        "trans_main",
        ("lone", (1, 1)),
        ("slow", (2, 1)),
        ("late", (2, 3)),
        ("last", (6, 1)),
    )
    properties_df = create_events_df(
        "trans_property",
        ("slow", (2, 8)),
        ("late", (2, 10, 0, 0, 1)),
        ("orphan", (6, 1)),
    )
    out_dir = str(tmp_path)
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        replay_in_order(
            [documents_df, properties_df],
            partial(pairing.pair_documents, out_dir=out_dir),
            deliveries=3,
        )
        assert get_shuffle_partitions(spark) == 2000
    emitted = [("late", None), ("lone", None), ("slow", 1)]
    assert (
        collect_sorted_rows(
            pairing.read_pairs(spark, out_dir), "trans_id", "property_seq"
        )
        == emitted
    )
    for _ in range(2):
        pairing.close_pairs(documents_df, out_dir)
        assert collect_sorted_rows(
            pairing.read_pairs(spark, out_dir), "trans_id", "property_seq"
        ) == [("last", None), *emitted]


def test_replay_batches_by_row_count_and_joins_pre_epoch_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "ROWS_PER_DELIVERY", 3)
    rows = [(str(year), datetime(year, 1, 1)) for year in (1900, 1969, 1970, 2020)]
    job_calls = []

    def job(*streams):
        job_calls.append(streams)
        return pairing.pair_documents(*streams, str(tmp_path))

    replay_in_order(
        [
            table(spark, name, "trans_id loaded_at", rows)
            for name in ("trans_main", "trans_property")
        ],
        job,
    )
    assert len(job_calls) == 3
    pairs = collect_sorted_rows(
        pairing.read_pairs(spark, str(tmp_path)), "document_seq", "property_seq"
    )
    assert pairs == [(seq, seq) for seq in range(1, 5)]
