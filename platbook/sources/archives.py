"""Read zip archives into DataFrames of numbered lines.

An archives DataFrame has ``archive_name`` and either ``archive_bytes`` (the content) or ``archive_uri`` (a file
of any size, opened directly by the executors).

A compressed member is not splittable, so the task reading it only decompresses it and chunks it into small
blocks. The blocks are then shuffled to distribute decoding, splitting and parsing across the cluster, even
if one archive holds most of the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.operators.frames import create_literal_df
from platbook.operators.skew import splittable_join
from platbook.session import get_shuffle_partitions
from platbook.sources import unzip
from platbook.sources.layout import MemberLayout
from platbook.sources.lines import (
    ENCODING,
    filter_member_lines,
    parse_lines,
    select_fields,
)
from platbook.sources.tables import TABLE_SCHEMAS, is_parquet
from platbook.storage.scratch import materialize

ARCHIVE_PATTERN = "*.[zZ][iI][pP]"
SOURCE_ORDER = ["archive_name", "line_no"]

# The members of each archive file are distributed across this many tasks.
TASKS_PER_FILE = 8


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return an archives DataFrame for a zip file, a folder of zip files, or a Parquet table of archive bytes."""
    if is_parquet(path):
        return spark.read.schema(TABLE_SCHEMAS["bulk_archives"]).parquet(path)
    # Unlike a scan, the file listing includes zero-byte files, which must be reported as unreadable.
    uris = spark.read.load(
        path, format="binaryFile", pathGlobFilter=ARCHIVE_PATTERN
    ).inputFiles()
    files = [(unquote(uri.rpartition("/")[2]), uri) for uri in uris]
    return create_literal_df(spark, files, "archive_name string, archive_uri string")


@dataclass(frozen=True)
class UnpackedArchives:
    """Selected archive members, decompressed once and materialized as a scratch table of blocks."""

    blocks: DataFrame

    @classmethod
    def unpack(
        cls,
        archives: DataFrame,
        members: Sequence[MemberLayout],
        block_bytes: int = unzip.BLOCK_BYTES,
    ) -> "UnpackedArchives":
        shards = 1 if "archive_bytes" in archives.columns else TASKS_PER_FILE
        tasks = archives.selectExpr(
            "*", f"{shards} AS shares", f"explode(sequence(0, {shards - 1})) AS share"
        )
        tasks = tasks.repartition(
            get_shuffle_partitions(archives.sparkSession), "archive_name", "share"
        )
        inflate = partial(
            unzip.inflate,
            wanted={member.member_name for member in members},
            block_bytes=block_bytes,
        )
        blocks = tasks.mapInArrow(inflate, unzip.BLOCK_SCHEMA)
        rebalanced = blocks.hint(
            "rebalance", "archive_name", "member_name", "first_line_no"
        )
        return cls(materialize(rebalanced, partition_by="member_name"))

    def status(self) -> DataFrame:
        """Return one row per archive with its ``fault`` (null if intact) and the selected ``members`` it contains."""
        return (
            self.blocks.filter("first_line_no IS NULL")
            .groupBy("archive_name")
            .agg(
                F.min("fault").alias("fault"),
                F.collect_set("member_name").alias("members"),
            )
        )

    def lines(self, *members: MemberLayout) -> DataFrame:
        """Return the given members' lines, numbered from 1. Archives with any corruption are excluded entirely."""
        corrupt_archives = self.blocks.filter("fault IS NOT NULL").select(
            "archive_name"
        )
        blocks = filter_member_lines(self.blocks, *members).filter(
            "first_line_no IS NOT NULL"
        )
        return (
            splittable_join(blocks, corrupt_archives, ["archive_name"], "left_anti")
            .sortWithinPartitions("archive_name", "first_line_no")
            .select(
                "*",
                F.posexplode(F.split(F.decode("block", ENCODING), "\n")).alias(
                    "offset", "line_text"
                ),
            )
            .selectExpr(
                "archive_name",
                "member_name",
                "first_line_no + offset AS line_no",
                "line_text",
            )
        )

    def records(self, member: MemberLayout) -> DataFrame:
        """Parse a member's well-formed lines into records, keeping the archive name and line number."""
        return parse_lines(self.lines(member), member, keep=SOURCE_ORDER)


def scan_member(archives: DataFrame, member: MemberLayout) -> DataFrame:
    """Read one record table directly from the archives."""
    return UnpackedArchives.unpack(archives, [member]).records(member)


def scan_columns(
    archives: DataFrame, member: MemberLayout, positions: Sequence[int]
) -> DataFrame:
    """Read a member's fields at ``positions``, using the layout's names. Other fields are not validated."""
    return select_fields(
        UnpackedArchives.unpack(archives, [member]).lines(member),
        member,
        positions,
        SOURCE_ORDER,
    )
