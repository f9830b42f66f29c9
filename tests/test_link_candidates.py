"""Tests that record linkage generates candidate parcels from narrow blocking keys."""

from platbook.linkage import probabilistic
from platbook.sources.data_folder import DataFolder
from platbook.storage.scratch import materialize


def test_descriptions_are_not_duplicated_per_blocking_key(spark, odd, monkeypatch):
    data = DataFolder(spark, odd)
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(probabilistic, "materialize", materialize_spy)
    assert (
        not probabilistic.link_properties(data).filter("candidate_count > 0").isEmpty()
    )
    max_row_count = max(
        df.count() for df in materialized_dfs if "description" in df.columns
    )
    assert max_row_count <= max(
        data["trans_property"].count(), data["asmt_main"].count()
    )
