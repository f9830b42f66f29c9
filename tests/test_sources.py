"""Tests for layouts, line parsing, archives and work lists. All malformed lines and corrupt files are synthetic."""

import csv
import zipfile
from collections import Counter
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from platbook.operators.frames import create_literal_df
from platbook.records import RECORD_TABLES
from platbook.sources import queries, worklist
from platbook.sources.archives import UnpackedArchives, read_archives, scan_member
from platbook.sources.data_folder import DataFolder
from platbook.sources.layout import Field, Layout, LayoutError, MemberLayout
from platbook.sources.lines import (
    parse_lines,
    read_delimited,
    rejected_lines,
    with_declared_types,
)
from platbook.sources.tables import TABLE_SCHEMAS
from platbook.sources.worklist import ZipSelection
from tests import brute_force
from tests.odd_records import archive, member_name
from tests.support import final_plan, collect_sorted_rows, settings, sort_rows

FIELDS = (
    Field(0, "key", "char", False),
    Field(1, "text", "char", False),
    Field(2, "number", "smallint", True),
)
MEMBER = MemberLayout("sample", "Sample.txt", FIELDS, null_tokens=("", "NA"))

# Maps each input line to its parsed record or rejection reason (None for blank lines).
LINES = {
    '1|"open Peña|01': ("1", '"open Peña', 1),
    "2|a\\|NA": ("2", "a\\", None),
    "": None,
    "   ": None,
    "#3| NA|+7": ("#3", " NA", 7),
    "4|short": ("4", "short", None),
    "5|x|1|": "too_many_fields",
    '6|""|-0': ("6", '""', 0),
    "7|a\rb\x85c|": ("7", "a\rb\x85c", None),
    "8|x|1.0": "bad_integer",
    "9|x| 1": "bad_integer",
    "||": (None, None, None),
}
EXPECTED_RECORDS = [
    (line_no, *record)
    for line_no, record in enumerate(LINES.values(), 1)
    if isinstance(record, tuple)
]


def archives(spark, **contents):
    return create_literal_df(spark, contents.items(), TABLE_SCHEMAS["bulk_archives"])


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_text_files_and_archive_members_parse_identically(spark, tmp_path, ending):
    text = ending.join(LINES)
    (tmp_path / "part.txt").write_bytes((text + ending).encode("latin-1"))
    files_df = read_delimited(spark, str(tmp_path), MEMBER).orderBy("seq").drop("seq")
    assert [tuple(row) for row in files_df.collect()] == [
        record[1:] for record in EXPECTED_RECORDS
    ]
    archive_df = scan_member(
        archives(spark, a=archive({MEMBER.member_name: text})), MEMBER
    )
    assert collect_sorted_rows(archive_df.drop("archive_name")) == EXPECTED_RECORDS


def test_malformed_lines_are_rejected_with_reason(spark):
    lines_df = create_literal_df(
        spark,
        [(MEMBER.member_name, text) for text in LINES],
        "member_name string, line_text string",
    )
    expected = {
        text: reason for text, reason in LINES.items() if isinstance(reason, str)
    }
    assert (
        dict(
            collect_sorted_rows(
                rejected_lines(lines_df, [MEMBER], keep=[]), "line_text", "reason"
            )
        )
        == expected
    )


def test_source_order_is_preserved_across_file_splits(spark, tmp_path):
    for part in range(2):
        (tmp_path / f"{part}.txt").write_text(
            "".join(f"k|x|{3000 * part + number}\n" for number in range(3000))
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        records_df = read_delimited(spark, str(tmp_path), MEMBER)
        assert records_df.rdd.getNumPartitions() > 10
        assert [row.number for row in records_df.orderBy("seq").collect()] == list(
            range(6000)
        )


def test_line_numbers_are_consecutive_across_blocks(spark):
    content = archive(
        {MEMBER.member_name: "".join(f"k|x|{number}\n" for number in range(1, 2001))}
    )
    unpacked = UnpackedArchives.unpack(
        archives(spark, a=content), [MEMBER], block_bytes=100
    )
    assert unpacked.blocks.count() > 100
    assert collect_sorted_rows(unpacked.records(MEMBER), "line_no", "number") == [
        (number, number) for number in range(1, 2001)
    ]


def test_archive_directory_matches_archive_table(spark, odd, layout, tmp_path):
    archives_df = DataFolder(spark, odd)["bulk_archives"]
    for name, content in archives_df.collect():
        (tmp_path / name).write_bytes(content or b"")
    (tmp_path / "notes.txt").write_text("not an archive")
    members = layout.members()
    actual, expected = (
        UnpackedArchives.unpack(df, members)
        for df in (read_archives(spark, str(tmp_path)), archives_df)
    )
    assert collect_sorted_rows(actual.lines(*members)) == collect_sorted_rows(
        expected.lines(*members)
    )
    status_exprs = ["archive_name", "fault IS NULL"]
    assert collect_sorted_rows(
        actual.status().selectExpr(*status_exprs)
    ) == collect_sorted_rows(expected.status().selectExpr(*status_exprs))


def test_archive_queries_match_python_reference(spark, data_dir):
    tables_by_archive, lines = brute_force.read_delivery(data_dir)

    documents = [
        line for line in lines if line.table == "trans_main" and line.is_record
    ]
    expected = [
        (line.archive, line.number, *line.values.values()) for line in documents
    ]
    assert collect_sorted_rows(
        queries.archive_member_scan(spark, data_dir)
    ) == sort_rows(expected)

    parcels = [
        line for line in lines if line.table == "asmt_main" and line.kind != "blank"
    ]
    expected = [
        (line.archive, line.number, line.values["row_id"], line.values["property_zip"])
        for line in parcels
    ]
    assert collect_sorted_rows(
        queries.archive_column_scan(spark, data_dir)
    ) == sort_rows(expected)

    def audit_member(archive_name: str, table: str) -> tuple:
        if table not in (tables_by_archive[archive_name] or ()):
            return (
                "unreadable" if tables_by_archive[archive_name] is None else "missing"
            ), *[None] * 5
        counts = Counter(
            line.kind
            for line in lines
            if (line.archive, line.table) == (archive_name, table)
        )
        record_count = counts["short"] + counts["full"]
        return (
            "present",
            counts.total(),
            counts["blank"],
            counts["malformed"],
            record_count,
            counts["short"],
        )

    expected = [
        (name, table, *audit_member(name, table))
        for name in tables_by_archive
        for table in RECORD_TABLES
    ]
    assert collect_sorted_rows(
        queries.archive_member_audit(spark, data_dir)
    ) == sort_rows(expected)


def test_reads_csv_layout_with_vendor_naming_conventions(spark, tmp_path):
    names = ["RowID", "FIPS", "GarageAreaSqFt", "ImportParcelID", "Odd `Name"]
    with open(tmp_path / "layout.csv", "w", newline="") as file:
        header = ["family", "table_name", "ordinal", "field_name", "date_type"]
        types = ["uniqueidentifier", "char", "int", "bigint", "varchar"]
        fields = [
            ("XAsmt", "utGarage", *field) for field in zip(range(5), names, types)
        ]
        csv.writer(file).writerows([header, *reversed(fields)])
    options = {"family_prefix": "X", "integer_types": ["bigint"], "null_tokens": ["?"]}
    member = Layout.read(spark, str(tmp_path / "layout.csv"), **options).member(
        "asmt_garage"
    )
    record = parse_lines(
        create_literal_df(spark, [("NA|?||007|x",)], "line_text string"),
        member,
        keep=[],
    ).first()
    assert member.member_name == "XAsmt\\Garage.txt"
    expected = {
        "row_id": "NA",
        "fips": None,
        "garage_area_sq_ft": "",
        "import_parcel_id": 7,
        "odd `name": "x",
    }
    assert record.asDict() == expected


def test_reads_layout_from_workbook_sheets_and_casts_to_declared_types(spark, tmp_path):
    header = "TableName,FieldName,DateType\n"
    (tmp_path / "Asmt.csv").write_text(f"{header}utMain,RowID,char\n")
    (tmp_path / "Trans.csv").write_text(
        f"{header}utMain,TransId,bigint\nutMain,Price,money\nutMain,Day,date\n"
    )
    member = Layout.read(spark, str(tmp_path)).member("trans_main")
    records_df = parse_lines(
        create_literal_df(
            spark, [("07|1.50|2020-02-29",), ("x|UNK",)], "line_text string"
        ),
        member,
        [],
    )
    assert records_df.columns == ["trans_id", "price", "day"]
    assert collect_sorted_rows(records_df) == [
        ("07", "1.50", "2020-02-29"),
        ("x", "UNK", None),
    ]
    assert collect_sorted_rows(with_declared_types(records_df, member)) == [
        (7, Decimal("1.5"), date(2020, 2, 29)),
        (None, None, None),
    ]


def test_invalid_layout_raises_descriptive_error(spark, empty, layout):
    fields_df = DataFolder(spark, empty)["field_layout"]
    with pytest.raises(LayoutError, match="Asmt/utPool"):
        Layout(fields_df.filter("table_name <> 'utPool'")).members()
    with pytest.raises(LayoutError, match="two fields with the ordinal 0"):
        Layout(fields_df.replace(1, 0, "ordinal"))
    with pytest.raises(LayoutError, match="name twice"):
        Layout(fields_df.replace("state", "fips", "field_name")).member("trans_main")
    with pytest.raises(LayoutError, match="position 99"):
        layout.member("asmt_main").field_at(99)


def test_csv_worklist_preserves_and_restores_leading_zeros(spark, tmp_path):
    (tmp_path / "list.csv").write_text(
        "place,zipcode\na,32003\nb,01234\nc,1234\nd,\ne,32006-0037\n"
    )
    assert ZipSelection.choose(spark, "all", str(tmp_path / "list.csv")).values == (
        "01234",
        "32003",
        "32006-0037",
    )
    assert ZipSelection.choose(spark, "1234", None).values == ("01234",)


@pytest.mark.parametrize(
    "size", [worklist.MAX_FILTER_ZIPS, worklist.MAX_FILTER_ZIPS + 1]
)
def test_worklists_of_any_size_are_zero_padded_and_deduplicated(spark, size):
    zips = ZipSelection.of_frame(
        spark.range(2 * size).selectExpr(f"string(id % {size}) AS zip")
    )
    assert collect_sorted_rows(zips.frame) == [
        (f"{number:05d}",) for number in range(size)
    ]
    assert (zips.values is None) == (size > worklist.MAX_FILTER_ZIPS)


def test_small_worklist_is_pushed_down_and_large_worklist_uses_semi_join(
    spark, odd, monkeypatch
):
    data = DataFolder(spark, odd)
    filtered_df = data.zips().restrict(data["asmt_main"], "property_zip")
    assert "PushedFilters: [In(property_zip" in final_plan(filtered_df)
    monkeypatch.setattr(worklist, "MAX_FILTER_ZIPS", 2)
    joined_df = data.zips().restrict(data["asmt_main"], "property_zip")
    assert "LeftSemi" in final_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(filtered_df)
