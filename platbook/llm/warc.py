"""Write web pages to WARC archives and read them back, tolerating corruption.

All I/O uses Spark's own writer and reader, so archives can be stored on any file system Spark supports, and failed
or retried tasks leave no partial archives. Each archive is streamed through a single task one record at a time, so
memory usage does not depend on archive size.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.llm import warc_format
from platbook.llm.batches import expand_rows
from platbook.llm.byte_streams import ByteStream, read_file_parts, streamed_files
from platbook.operators.skew import splittable_join
from platbook.session import run_concurrently
from platbook.storage.folders import Location
from platbook.storage.scratch import materialize

PAGE_ID_FIELD = "Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
RECORDS_PER_ARCHIVE = 5_000

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_ENTRY_SCHEMA = """archive string, offset long, length long, fault string, record_type string, record_id string,
    fields map<string, string>, payload_bytes long, payload binary"""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 1,
    date: str = UNKNOWN_DATE,
    records_per_archive: int = RECORDS_PER_ARCHIVE,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is written as a
    response record, and its duplicates as revisit records that refer to it. Each record is a separate gzip member,
    or uncompressed if ``gzip_level`` is None.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Spaces and control characters in URLs
    are percent-encoded. A null ID sorts lowest and is omitted from its record. Rows tied for the highest ID are all
    written as responses. Long pages are not truncated.
    """

    def to_record(
        page_id: int | None,
        url: str,
        payload: bytes,
        digest: bytes,
        canonical_id: int | None,
    ) -> Iterator[tuple]:
        is_revisit = canonical_id is not None and canonical_id != page_id
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": _record_id(page_id, digest),
            "WARC-Date": date,
            "WARC-Target-URI": _UNSAFE_IN_URI.sub(
                lambda match: quote(match[0]), url or "about:blank"
            ),
            "WARC-Payload-Digest": warc_format.format_sha1_digest(digest),
            "Content-Type": "application/http; msgtype=response",
            PAGE_ID_FIELD: page_id,
        }
        if is_revisit:
            fields["WARC-Profile"] = (
                "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
            )
            fields["WARC-Refers-To"] = _record_id(canonical_id, digest)
        record = warc_format.format_record(
            fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
        )
        yield (warc_format.encode_without_last_byte(record, gzip_level),)

    pages = pages.selectExpr("page_id", "url", "binary(coalesce(html, '')) AS payload")
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    by_digest = pages.filter(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    canonical_ids = (
        by_digest.agg(F.max("page_id").alias("keeper"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    joined = pages.join(
        materialize(canonical_ids).hint("shuffle_hash"), "digest", "left"
    )
    records = expand_rows(
        joined.select("page_id", "url", "payload", "digest", "keeper"),
        to_record,
        "record binary",
    )
    # The text writer copies string bytes verbatim, and its line separator supplies each record's last byte.
    writer = records.selectExpr("string(record)").write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(
        output_dir,
        compression="none",
        lineSep=warc_format.get_record_terminator(gzip_level),
    )

    output = Location(pages.sparkSession, output_dir)
    suffix = ".warc" if gzip_level is None else ".warc.gz"
    part_files = (name for name in output.names() if name.endswith(".txt"))
    run_concurrently(
        output.spark,
        lambda name: output.rename(name, name.removesuffix(".txt") + suffix),
        part_files,
    )


def read_archives(
    spark: SparkSession, path: str, max_member_bytes: int = warc_format.MAX_MEMBER_BYTES
) -> DataFrame:
    """Read the archives at ``path`` into one row per valid record and one per quarantined byte range.

    Every row has its ``archive``, and its ``offset`` and ``length`` in the stored file. Valid records have a null
    ``fault``, plus ``record_type``, ``record_id``, ``fields`` (keyed by lowercase name), ``payload_bytes`` and
    ``payload``. Corrupt ranges add only ``fault``. Corruption never fails the job, and empty files produce no rows.

    Files named ``*.gz`` or ``*.warc`` are streamed. Other files are loaded into memory and must be under 2 GB.
    """

    def parse_archive(archive: str, content: ByteStream) -> Iterator[tuple]:
        for item in warc_format.recover_records(content, max_member_bytes):
            if isinstance(item, warc_format.CorruptRange):
                yield archive, *item, None, None, None, None, None
            else:
                metadata = item.fields["warc-type"], item.fields["warc-record-id"]
                yield archive, item.offset, item.length, None, *metadata, item.fields, len(
                    item.payload
                ), item.payload

    return expand_rows(
        read_file_parts(spark, path, (".gz", ".warc")),
        parse_archive,
        _ENTRY_SCHEMA,
        read=streamed_files,
    )


def list_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the byte ranges that :func:`read_archives` could not parse."""
    return entries.filter("fault IS NOT NULL").select(
        "archive", "offset", "length", "fault"
    )


def list_pages(entries: DataFrame) -> DataFrame:
    """Return each response and revisit with its full payload size, unprefixed digest and ``refers_to`` page ID.

    The size and ``refers_to`` are null for a revisit whose response record is missing.
    """
    records = materialize(
        entries.filter("record_type IN ('response', 'revisit')").selectExpr(
            f"try_cast(fields['{PAGE_ID_FIELD.lower()}'] AS bigint) AS page_id",
            "fields['warc-target-uri'] AS url",
            "substring_index(fields['warc-payload-digest'], ':', -1) AS payload_digest",
            "if(record_type = 'response', record_id, fields['warc-refers-to']) AS response",
            "record_type",
            "payload_bytes",
        )
    )
    responses, revisits = (
        records.filter(F.col("record_type") == warc_type)
        for warc_type in ("response", "revisit")
    )
    response_lookup = responses.groupBy("response").agg(
        F.max("page_id").alias("refers_to"),
        F.max("payload_bytes").alias("payload_bytes"),
    )
    resolved_revisits = splittable_join(
        revisits.drop("payload_bytes"), response_lookup, ["response"], "left"
    )
    pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _record_id(page_id: int | None, digest: bytes) -> str:
    id_hash = hashlib.sha1(f"{page_id}:".encode() + digest).digest()
    return f"<{uuid.UUID(bytes=id_hash[:16], version=5).urn}>"
