"""Referentially consistent slices of the record tables by ZIP.

Only ``asmt_main`` and ``trans_property`` have a ZIP column. The other tables are joined to them on ``row_id`` or
``trans_id``. All selected ZIPs are sliced in one pass per table, and each row is labeled with its ``zip``.
"""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.records import LOCATION_TABLES, RECORD_TABLES, Records
from platbook.sources.worklist import ZIP, ZipSelection
from platbook.storage.scratch import materialize

KEY_LISTS = {f"{key}_list": key for key in LOCATION_TABLES}

# Maps each table in a slice to its join key.
SLICE_TABLES = {table.name: table.key for table in RECORD_TABLES.values()} | KEY_LISTS

# With at most this many ZIPs, the filter is selective enough that slicing all tables first makes the joins cheaper.
SMALL_ZIP_LIST_THRESHOLD = 5


def get_rows_in_zips(records: Records, key: str, zips: ZipSelection) -> DataFrame:
    """Filter the location table for ``key`` (``row_id`` or ``trans_id``) to the selected ZIPs and add ``zip``."""
    return zips.restrict(records[LOCATION_TABLES[key]], "property_zip").withColumn(
        ZIP, F.col("property_zip")
    )


def get_keys_in_zips(records: Records, key: str, zips: ZipSelection) -> DataFrame:
    """Return the ``row_id`` or ``trans_id`` and the ``zip`` of each row in the selected ZIPs, including duplicates."""
    return get_rows_in_zips(records, key, zips).select(key, ZIP)


class ZipSlices(Mapping[str, DataFrame]):
    """The ``SLICE_TABLES`` filtered to the selected ZIPs. A row appears once for each ZIP its key occurs in."""

    def __init__(self, records: Records, zips: ZipSelection):
        self.records = records
        self.zips = zips
        self._distinct_keys: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        key = SLICE_TABLES[table]
        if table in KEY_LISTS:
            return get_keys_in_zips(self.records, key, self.zips)
        if table == LOCATION_TABLES[key]:
            return get_rows_in_zips(self.records, key, self.zips)
        df = self.records[table]
        return df.join(self.distinct_keys(key), key).select(*df.columns, ZIP)

    def __iter__(self) -> Iterator[str]:
        return iter(SLICE_TABLES)

    def __len__(self) -> int:
        return len(SLICE_TABLES)

    def distinct_keys(self, key: str) -> DataFrame:
        """Return the distinct keys, materialized on first use. Spark broadcasts a small list, avoiding a shuffle."""
        if key not in self._distinct_keys:
            self._distinct_keys[key] = materialize(
                get_keys_in_zips(self.records, key, self.zips).distinct()
            )
        return self._distinct_keys[key]


def select_zips(records: Records, zips: ZipSelection) -> Records:
    """Return the record tables needed to build the outputs for the selected ZIPs.

    Filtering the two tables with a ZIP column is sufficient, because downstream joins restrict the others.
    """
    if zips.values is not None and len(zips.values) <= SMALL_ZIP_LIST_THRESHOLD:
        return ZipSlices(records, zips)
    filtered_tables = {
        table: zips.restrict(records[table], "property_zip")
        for table in LOCATION_TABLES.values()
    }
    return ChainMap(filtered_tables, records)
