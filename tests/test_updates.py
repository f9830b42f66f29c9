"""Update jobs produce the same tables whether batches are applied together, incrementally or twice."""

import pytest
from platbook.plans.slicing import ZipSlices
from platbook.sources.data_folder import DataFolder
from platbook.storage.table_store import TableStore
from platbook.updates import sql
from platbook.updates.panel_refresh import PANEL, refresh_panel, store_panel
from tests.odd_records import member_name
from tests.support import assert_matches_sql, collect_sorted_rows, table


@pytest.fixture
def data(spark, odd):
    return DataFolder(spark, odd)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def batches(data):
    """Return the update batches in order, repeating the last one to test idempotency."""
    return [
        data["update_lines"].filter(f"batch_no = {batch_no}")
        for batch_no in (1, 2, 3, 3)
    ]


def test_incremental_panel_refresh_matches_full_rebuild(
    data, layout, store, batches, odd
):
    zips = data.zips()
    for batch_df in batches:
        store_panel(data, zips, store)
        previous_df = store.read(PANEL)
        refresh_panel(data, zips, batch_df, layout, store)
    panel_df = store.read(PANEL)
    assert_matches_sql(
        panel_df.drop("refreshed"),
        f"SELECT * EXCLUDE (refreshed) FROM ({sql.REFRESHED_PANEL})",
        odd,
    )
    assert collect_sorted_rows(panel_df) == collect_sorted_rows(previous_df)
