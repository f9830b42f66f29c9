"""Read input tables from a folder of ``<name>.parquet`` files or directories, or from an ingest output folder."""

from collections.abc import Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platbook.jobs.ingest import CATALOG_TABLE, read_staged_table
from platbook.jobs.workspace import Workspace
from platbook.records import RECORD_TABLES
from platbook.sources.layout import Layout
from platbook.sources.tables import TABLE_SCHEMAS, read_control_table
from platbook.sources.worklist import ALL_LISTED, ZipSelection
from platbook.storage.folders import Location
from platbook.storage.table_store import TableStore

# Default ZIP code for single-ZIP queries.
EXAMPLE_ZIP = "32003"


class DataFolder(Mapping[str, DataFrame]):
    """A lazy mapping of table names to DataFrames. Only the tables that are accessed need to exist.

    For an ingest output folder, record tables are read from staging. The work list comes from
    ``worklist.csv`` if it exists, and defaults to every ZIP code in the catalog.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def __getitem__(self, name: str) -> DataFrame:
        if name in RECORD_TABLES and self._staged is not None:
            df = read_staged_table(self._staged, name)
            declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
            return df.to(StructType([df.schema["seq"], *declared_schema.fields[1:]]))
        if name == "zip_worklist" and self._staged is not None:
            worklist_path = Workspace(self.data_dir).worklist
            if Location(self.spark, worklist_path).exists():
                return read_control_table(self.spark, worklist_path).select("zipcode")
            return self._staged.read(CATALOG_TABLE).selectExpr(
                "property_zip AS zipcode"
            )
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    @cached_property
    def _staged(self) -> TableStore | None:
        store = TableStore(self.spark, Workspace(self.data_dir).staged)
        return store if store.version else None

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def layout(self) -> Layout:
        return Layout(self["field_layout"])

    def zips(self, zipcode: str = ALL_LISTED) -> ZipSelection:
        """Select a single ZIP code, or the folder's entire work list if ``zipcode`` is ``all``."""
        if zipcode == ALL_LISTED:
            return ZipSelection.of_worklist(self["zip_worklist"])
        return ZipSelection.of(self.spark, zipcode)
