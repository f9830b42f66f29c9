"""Tests for the ingest, slice and export stages, including reruns and restarts. All corrupt inputs are synthetic."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from platbook import cli
from platbook.jobs import full_run, queries
from platbook.jobs.ingest import (
    REJECTS_TABLE,
    InvalidArchiveError,
    archive_ledger,
    ingest,
    ingest_fields,
    get_or_build_catalog,
)
from platbook.plans.slicing import ZipSlices
from platbook.plans.sql import SALES_PANEL
from platbook.records import PARCEL
from platbook.sources.data_folder import DataFolder
from platbook.sources.layout import Layout, LayoutError, parse_positions
from platbook.sources.worklist import ZipSelection
from platbook.storage.table_store import TableStore
from tests import brute_force
from tests.odd_records import archive, make_line
from tests.support import collect_sorted_rows, sort_rows, table


def delivery(parcel: str, zipcode: str, *dates: str) -> bytes:
    """Build an archive with one parcel and one document per date."""
    parcel_fields = {PARCEL: parcel, "property_zip": zipcode}
    return archive(
        {
            "asmt_main": make_line("asmt_main", row_id=f"R{parcel}", **parcel_fields),
            "trans_main": "\n".join(
                make_line("trans_main", trans_id=parcel + date, recording_date=date)
                for date in dates
            ),
            "trans_property": "\n".join(
                make_line("trans_property", trans_id=parcel + date, **parcel_fields)
                for date in dates
            ),
        }
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def read_exported_rows(directory: Path, *columns: str) -> list[tuple]:
    records = [
        row
        for path in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    return [tuple(row[column] for column in columns) for row in records]


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "b.zip").write_bytes(
        delivery("9", "01234", "2010", "2001", "2005")
    )
    return tmp_path / "inbox"


def test_staged_table_matches_layout_schema(spark, odd):
    lines = [
        line
        for line in brute_force.read_delivery(odd)[1]
        if line.table == "asmt_building" and line.is_record
    ]
    staged_df = queries.staged_table_scan(spark, odd)
    assert staged_df.columns == ["archive_name", "line_no", *lines[0].values]
    assert collect_sorted_rows(staged_df) == sort_rows(
        (line.archive, line.number, *line.values.values()) for line in lines
    )


def test_ingest_loads_each_archive_once_and_retries_unreadable_ones(
    spark, layout, inbox, tmp_path
):
    def run_ingest() -> TableStore:
        return ingest(spark, layout, str(inbox), str(tmp_path / "out"), rows_per_file=2)

    (inbox / "a.zip").write_bytes(delivery("7", "32003", "2003")[:-30])
    (inbox / "c.zip").write_bytes(archive({"asmt_pool": "R1|one"}))
    store = run_ingest()
    assert (
        dict(collect_sorted_rows(archive_ledger(store), "archive_name", "load_status"))[
            "a.zip"
        ]
        == "unreadable"
    )
    assert collect_sorted_rows(
        store.read(REJECTS_TABLE), "archive_name", "line_no", "reason"
    ) == [("c.zip", 1, "bad_integer")]
    lines_by_file = [
        pq.read_table(path)["line_no"].to_pylist()
        for path in sorted(tmp_path.rglob("trans_main/**/*.parquet"))
    ]
    assert [lines for lines in lines_by_file if lines] == [[1, 2], [3]]

    mtimes_before = get_file_mtimes(tmp_path / "out")
    run_ingest()
    assert get_file_mtimes(tmp_path / "out") == mtimes_before

    (inbox / "a.zip").write_bytes(delivery("7", "32003", "2003"))
    run_ingest()
    assert collect_sorted_rows(store.read("trans_main"), "trans_id") == [
        ("72003",),
        ("92001",),
        ("92005",),
        ("92010",),
    ]
    ledger_rows = collect_sorted_rows(
        archive_ledger(store), "archive_name", "transaction_records"
    )
    assert ledger_rows == [("a.zip", 2), ("b.zip", 6), ("c.zip", 0)]
    assert collect_sorted_rows(get_or_build_catalog(store, {})) == [
        (1, "32003"),
        (2, "01234"),
    ]


@pytest.mark.parametrize(
    "content",
    [b"no zip", archive({"asmt_pool": "R1|one"})],
    ids=["unreadable", "malformed"],
)
def test_strict_ingest_writes_nothing_on_invalid_archive(
    spark, layout, inbox, tmp_path, content
):
    (inbox / "bad.zip").write_bytes(content)
    with pytest.raises(InvalidArchiveError, match="bad.zip"):
        ingest(spark, layout, str(inbox), str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_ingest_fails_fast_on_incomplete_layout(spark, empty, inbox, tmp_path):
    incomplete_layout = Layout(
        DataFolder(spark, empty)["field_layout"].filter("table_name <> 'utGarage'")
    )
    with pytest.raises(LayoutError, match="utGarage"):
        ingest(spark, incomplete_layout, str(inbox), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_ingest_fields_stages_separately_and_validates_only_selected_fields(
    spark, layout, inbox, tmp_path
):
    def run_ingest(*positions: int) -> TableStore:
        return ingest_fields(
            spark, layout, str(inbox), str(tmp_path / "out"), {"asmt_pool": positions}
        )

    with pytest.raises(LayoutError, match="position 99"):
        run_ingest(0, 99)
    (inbox / "c.zip").write_bytes(
        archive({"asmt_pool": "R1|+01" + "|surplus" * 20 + "\n\nR2|two\nR3"})
    )
    store = run_ingest(1, 0)
    assert collect_sorted_rows(store.read("asmt_pool")) == [
        ("c.zip", 1, "R1", 1),
        ("c.zip", 4, "R3", None),
    ]
    assert collect_sorted_rows(store.read(REJECTS_TABLE), "line_no", "reason") == [
        (3, "bad_integer")
    ]
    mtimes_before = get_file_mtimes(tmp_path / "out")
    run_ingest(0, 1)
    assert (
        get_file_mtimes(tmp_path / "out") == mtimes_before
        and not (tmp_path / "out" / "staged").exists()
    )
    assert collect_sorted_rows(run_ingest(0).read("asmt_pool"), "row_id") == [
        ("R1",),
        ("R2",),
        ("R3",),
    ]


def test_selected_fields_match_python_reference(spark, data_dir):
    layout = DataFolder(spark, data_dir).layout()
    expected = []
    selected_members = {
        name: layout.member(name).only(parse_positions(spans))
        for name, spans in queries.SELECTED_FIELDS.items()
    }
    for line in brute_force.read_delivery(data_dir)[1]:
        fields = selected_members[line.table].fields
        text = "|".join(str(line.values.get(field.name)) for field in fields)
        kind, values = brute_force.parse_line(
            text + "\r", {field.name: field.declared_type for field in fields}
        )
        if line.kind != "blank" and kind != "malformed":
            text = "|".join(
                "" if value is None else str(value) for value in values.values()
            )
            expected.append(
                (
                    line.archive,
                    line.table,
                    line.number,
                    text,
                    [*values.values()].count(None),
                )
            )
    assert collect_sorted_rows(
        queries.ingest_selected_fields(spark, data_dir)
    ) == sort_rows(expected)


def test_stored_catalog_is_reused_without_assessment_table(spark, tmp_path):
    parcels_df = table(
        spark, "asmt_main", "property_zip", [("1234",), (None,), ("01234",), ("1234",)]
    )
    for tables in ({"asmt_main": parcels_df}, {}):
        catalog_df = get_or_build_catalog(TableStore(spark, str(tmp_path)), tables)
        assert collect_sorted_rows(catalog_df) == [(1, "1234"), (2, None), (3, "01234")]


def test_full_run_resumes_after_failure_and_processes_new_archives(
    spark, layout, inbox, tmp_path, monkeypatch
):
    out_dir = tmp_path / "out"

    def run_pipeline() -> None:
        full_run.run_all_stages(
            spark, layout, str(inbox), str(out_dir), ZipSelection.of(spark, "01234")
        )

    def interrupt_export(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_run, "export_slices", interrupt_export)
        run_pipeline()
    partial_mtimes = get_file_mtimes(out_dir)
    run_pipeline()
    complete_mtimes = get_file_mtimes(out_dir)
    assert partial_mtimes.items() < complete_mtimes.items()
    run_pipeline()
    assert get_file_mtimes(out_dir) == complete_mtimes

    (inbox / "c.zip").write_bytes(delivery("10", "01234", "2020"))
    run_pipeline()
    assert read_exported_rows(
        out_dir / "csv" / "df" / "zip=01234", PARCEL, "recording_date", "trans_num"
    ) == [
        ("10", "2020", "1"),
        ("9", "2001", "1"),
        ("9", "2005", "2"),
        ("9", "2010", "3"),
    ]


def test_export_rejects_stale_slices(spark, layout, inbox, tmp_path):
    out_dir = tmp_path / "out"
    cli_args = ["--out-dir", str(tmp_path / "out"), "--zip", "01234"]
    for name in ("b.zip", "c.zip"):
        (inbox / name).write_bytes(delivery(name, "01234", "2020"))
        ingest(spark, layout, str(inbox), str(out_dir))
        cli.main(["slice", *cli_args])
    with pytest.raises(LookupError, match="behind the staged tables"):
        cli.main(["export", *cli_args])
    cli.main(["slice", *cli_args, "--refresh"])
    cli.main(["export", *cli_args])
    assert read_exported_rows(out_dir / "csv" / "df" / "zip=01234", PARCEL) == [
        ("b.zip",),
        ("c.zip",),
    ]


def test_cli_lists_and_runs_queries(spark, odd, tmp_path, capsys):
    cli.main(["list"])
    assert "sales_panel " in capsys.readouterr().out
    cli.main(
        [
            "query",
            "project_pool",
            "--data-dir",
            odd,
            "--output",
            str(tmp_path / "pools"),
        ]
    )
    assert (
        pq.read_table(tmp_path / "pools").num_rows
        == DataFolder(spark, odd)["asmt_pool"].count()
    )
