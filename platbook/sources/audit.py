"""Audit delivered archives for readability, missing members, and valid and malformed line counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.frames import union_all
from platbook.records import RECORD_TABLES, Records
from platbook.sources.archives import UnpackedArchives
from platbook.sources.layout import MemberLayout
from platbook.sources.lines import BLANK, validate_lines

UNREADABLE = "unreadable"

_LINE_COUNTS = {
    "line_count": "true",
    "blank_lines": f"reason = '{BLANK}'",
    "malformed_lines": f"reason <> '{BLANK}'",
    "record_lines": "reason IS NULL",
    "short_lines": "reason IS NULL AND field_count < expected_fields",
}


def audit_members(
    unpacked: UnpackedArchives, members: Sequence[MemberLayout]
) -> DataFrame:
    """Return one row per archive and record table, with the archive's ``fault`` and line counts for present members."""
    counts = (
        validate_lines(unpacked.lines(*members), members)
        .groupBy("archive_name", "member_name")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _LINE_COUNTS.items()
            )
        )
    )
    member_to_table = F.map_from_arrays(
        F.lit([member.member_name for member in members]),
        F.lit([member.table_name for member in members]),
    )
    status_sql = f"""
        CASE WHEN fault IS NOT NULL THEN '{UNREADABLE}'
             WHEN array_contains(members, member_name) THEN 'present'
             ELSE 'missing' END"""
    expected_members = (
        unpacked.status()
        .select("*", F.explode(member_to_table).alias("member_name", "table_name"))
        .withColumn("member_status", F.expr(status_sql))
    )
    return expected_members.join(
        counts, ["archive_name", "member_name"], "left"
    ).selectExpr(
        "archive_name",
        "table_name",
        "member_status",
        *(
            f"if(member_status = 'present', coalesce({name}, 0), NULL) AS {name}"
            for name in _LINE_COUNTS
        ),
        "fault",
    )


def audit_archives(
    unpacked: UnpackedArchives, records: Records, rejects: DataFrame
) -> DataFrame:
    """Return one row per archive with its load status (complete, incomplete or unreadable) and record counts."""
    kind_by_family = {"Asmt": "assessment_records", "Trans": "transaction_records"}
    labeled_dfs = [
        (kind_by_family[RECORD_TABLES[name].family], df) for name, df in records.items()
    ]
    lines = union_all(
        df.selectExpr("archive_name", f"'{kind}' AS kind")
        for kind, df in [*labeled_dfs, ("malformed_lines", rejects)]
    )
    kinds = [*kind_by_family.values(), "malformed_lines"]
    counts = lines.groupBy("archive_name").agg(
        *(F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in kinds)
    )
    status_sql = f"""
        CASE WHEN fault IS NOT NULL THEN '{UNREADABLE}'
             WHEN size(members) = {len(records)} THEN 'complete'
             ELSE 'incomplete' END AS load_status"""
    totals = (
        f"if(fault IS NULL, zeroifnull({kind}), NULL) AS {kind}" for kind in kinds
    )
    return (
        unpacked.status()
        .join(counts, "archive_name", "left")
        .selectExpr("archive_name", "fault", status_sql, *totals)
    )
