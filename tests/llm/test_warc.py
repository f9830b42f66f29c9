"""Tests for WARC reading, writing and recovery. All pages are synthetic and all archive corruption is deliberate."""

import base64
import gzip
import hashlib
import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platbook.llm import queries, warc
from platbook.llm.byte_streams import ByteStream, read_file_parts, streamed_files
from platbook.llm.warc_format import (
    CorruptRange,
    Record,
    format_record,
    get_record_terminator,
    recover_records,
    encode_without_last_byte,
)
from tests import support
from tests.llm.samples import documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "page_id long, url string, html string"


def record(record_id: int, block: bytes | None = None) -> bytes:
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{record_id}>",
        "WARC-Date": warc.UNKNOWN_DATE,
    }
    return format_record(
        fields, generate_text(record_id, 30).encode() if block is None else block
    )


def described(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 1_500),
    st.integers(0, 400),
    st.sampled_from([b"", bytes(9), b"\x1f\x8b\x08\xff"]),
)
def test_recovery_returns_all_intact_records_and_covers_every_byte(
    use_gzip, start, num_deleted, junk
):
    parts = [gzip.compress(record(i)) if use_gzip else record(i) for i in range(7)]
    original = b"".join(parts)
    damaged = original[:start] + junk + original[start + num_deleted :]
    recovered = list(recover_records(damaged))
    assert (
        b"".join(damaged[item.offset : item.offset + item.length] for item in recovered)
        == damaged
    )
    for chunk_size in (1, 7, 100):
        chunks = (
            damaged[offset : offset + chunk_size]
            for offset in range(0, len(damaged), chunk_size)
        )
        assert list(recover_records(ByteStream(chunks, len(damaged)))) == recovered

    end_offsets = [len(b"".join(parts[: i + 1])) for i in range(7)]
    intact_ids = [
        n
        for n, end in enumerate(end_offsets)
        if end <= start or end - len(parts[n]) >= start + num_deleted
    ]
    payloads = {item.payload for item in recovered if isinstance(item, Record)}
    assert (
        {generate_text(n, 30).encode() for n in intact_ids}
        <= payloads
        <= {generate_text(n, 30).encode() for n in range(7)}
    )


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (b"not an archive at all", "no_version_line"),
        (record(1).replace(b"Content-Length", b"Content Length"), "bad_header"),
        (record(1, b"0123456789").replace(b"Length: 10", b"Length: 7"), "bad_length"),
        (
            record(1, b"0123456789").replace(b"Length: 10", b"Length: 99999"),
            "truncated_record",
        ),
        (record(1, b"x" + record(9)).replace(b"xWARC", b"yWARC"), "bad_digest"),
        (gzip.compress(record(1))[:-8] + bytes(8), "corrupt_member"),
        (gzip.compress(record(1, bytes(9_000))), "oversized_member"),
        (record(1, bytes(9_000)), "oversized_record"),
    ],
)
def test_corrupt_range_reports_offset_length_and_fault(damaged, fault):
    before, corrupt_range, after = recover_records(
        record(0) + damaged + gzip.compress(record(2)), max_member_bytes=5_000
    )
    assert corrupt_range == CorruptRange(len(record(0)), len(damaged), fault)
    assert [item.fields["warc-record-id"] for item in (before, after)] == [
        "<urn:test:0>",
        "<urn:test:2>",
    ]


def test_recovery_memory_is_bounded_for_large_archives_and_corrupt_ranges():
    member = gzip.compress(record(0, random.Random(0).randbytes(1 << 16)))
    zero_block = bytes(1 << 16)
    chunks = [member] * 500 + [zero_block] * 500 + [member]
    tracemalloc.start()
    item_types = [
        type(item)
        for item in recover_records(ByteStream(chunks, sum(map(len, chunks))))
    ]
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert item_types == [Record] * 500 + [CorruptRange, Record] and peak < 2 << 20


def test_reads_raw_bytes_regardless_of_file_extension_or_content(spark, tmp_path):
    records = [record(i, random.Random(i).randbytes(3_000)) for i in range(40)]
    gzipped = b"".join(map(gzip.compress, records))
    plain = b"".join(records)
    bom = b"\xef\xbb\xbf"
    contents = [
        gzipped,
        plain,
        bom + gzipped + b"\xbb",
        bom + plain[:-9],
        b"",
        b"\xbb",
        b"\xbb\xbb\r\n",
    ]
    files = {
        f"{n}{suffix}": data
        for n, data in enumerate(contents)
        for suffix in (".warc.gz", ".warc", ".bz2", "")
    }
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)

    small_batch_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with support.settings(
        spark, small_batch_conf | {"spark.sql.files.openCostInBytes": "1"}
    ):
        entries = warc.read_archives(spark, str(tmp_path))
        actual = collect_sorted_rows(
            entries.selectExpr(
                "substring_index(archive, '/', -1)",
                "offset",
                "length",
                "fault",
                "payload",
            )
        )
    expected = [
        (
            name,
            item.offset,
            item.length,
            getattr(item, "fault", None),
            getattr(item, "payload", None),
        )
        for name, data in files.items()
        for item in recover_records(data)
    ]
    assert_same_rows(actual, expected)
    parts = read_file_parts(spark, str(tmp_path / "0.warc.gz"), [".gz"])
    assert parts.selectExpr("max(length(part))").first()[0] < len(gzipped) / 10


@pytest.mark.parametrize("size", [5, 5_000])
def test_file_size_mismatch_raises_instead_of_reporting_corrupt_range(size):
    batch = pa.record_batch(
        {"path": ["a.warc.gz"], "size": [size], "part": [record(0)]}
    )
    with pytest.raises(OSError, match="a.warc.gz"):
        [list(recover_records(content)) for _, content in streamed_files([batch])]


def test_empty_input_round_trips_to_no_pages(spark, tmp_path):
    warc.write_archives(documents(spark, [], SCHEMA), str(tmp_path / "archives"))
    assert warc.list_pages(
        warc.read_archives(spark, str(tmp_path / "archives"))
    ).isEmpty()


def test_recovers_records_within_a_single_gzip_member():
    recovered = recover_records(gzip.compress(record(0) + b"junk" + record(1)))
    assert [type(item) for item in recovered] == [Record, CorruptRange, Record]


def test_record_over_16_mib_ends_with_record_terminator():
    large_record = record(0, bytes(17 << 20))
    encoded = (
        encode_without_last_byte(large_record, 1) + get_record_terminator(1).encode()
    )
    assert gzip.decompress(encoded) == large_record
    assert [(item.offset, item.length) for item in recover_records(encoded)] == [
        (0, len(encoded))
    ]


@pytest.mark.parametrize("gzip_level", [1, None])
def test_edge_case_pages_round_trip_with_revisits_for_duplicate_payloads(
    spark, tmp_path, gzip_level
):
    edge_case_html = "é\r\n\r\nWARC/1.1\r\n\0\n"
    long_html = generate_text(1, 100_000)
    cases = [
        ((1, "http://a.example/ x\r\ny", edge_case_html), "revisit", 3),
        ((3, None, edge_case_html), "response", None),
        ((3, None, edge_case_html), "response", None),
        ((None, "", edge_case_html), "revisit", 3),
        ((4, "http://é.example/", None), "revisit", 5),
        ((5, "u", ""), "response", None),
        ((None, "u", long_html), "response", None),
    ]
    archive_dir = str(tmp_path / "archives")
    warc.write_archives(
        documents(spark, [page for page, *_ in cases], SCHEMA),
        archive_dir,
        gzip_level=gzip_level,
    )
    entries = warc.read_archives(spark, archive_dir)
    pages = warc.list_pages(entries)
    assert_same_rows(
        collect_sorted_rows(pages.drop("url")),
        [(page[0], *described(page[2]), *rest) for page, *rest in cases],
    )
    assert {("http://a.example/%20x%0D%0Ay",), ("about:blank",)} < set(
        collect_sorted_rows(pages, "url")
    )
    assert set(collect_sorted_rows(entries, "fault", "payload")) == {
        (None, html.encode()) for html in ("", edge_case_html, long_html)
    }


def test_corrupt_file_yields_intact_pages_and_quarantined_ranges(spark, tmp_path):
    pages = documents(
        spark,
        [(page_id, "u", generate_text(page_id // 2, 50)) for page_id in range(20)],
        SCHEMA,
    )
    warc.write_archives(pages, str(tmp_path / "good"), min_revisit_bytes=10_000)
    data = bytearray(
        b"".join(path.read_bytes() for path in Path(tmp_path, "good").glob("*.warc.gz"))
    )
    assert gzip.decompress(data).count(b"WARC-Type: response") == 20
    target_record = list(recover_records(bytes(data)))[7]
    data[target_record.offset + 100] ^= 0xFF
    (tmp_path / "damaged.warc.gz").write_bytes(data[:-1])

    entries = warc.read_archives(spark, str(tmp_path / "damaged.warc.gz"))
    quarantined = collect_sorted_rows(
        warc.list_quarantined_ranges(entries), "offset", "length", "fault"
    )
    assert (
        quarantined[0] == (target_record.offset, target_record.length, "corrupt_member")
        and quarantined[1][2] == "truncated_member"
    )
    assert warc.list_pages(entries).count() == 18


def test_archived_pages_query_returns_every_page(spark, supplied):
    pages = collect_sorted_rows(
        spark.read.parquet(f"{supplied}/pages.parquet"), "page_id", "html"
    )
    actual = collect_sorted_rows(
        queries.archived_pages(spark, supplied),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [(page_id, *described(html)) for page_id, html in pages]
