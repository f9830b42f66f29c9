"""A Parquet table store with atomic multi-table commits.

Each change is first written to a new subdirectory of its table. The commit then creates a small manifest listing
the subdirectories that make up each table. If a run fails midway, readers still see the previous manifest and its
tables. Files are never overwritten or deleted. A store supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platbook.functions.text import sql_name
from platbook.operators.frames import union_all
from platbook.operators.skew import splittable_join
from platbook.operators.versions import upsert_groups
from platbook.session import run_concurrently
from platbook.storage.folders import Location
from platbook.storage.scratch import scratch_folder

DEFAULT_ROWS_PER_FILE = 1_000_000

# Pending merges cost a join on read, so they are compacted into one when they exceed this limit. To keep small
# merges cheap, the full table is rewritten only when the replaced keys reach this fraction of its row count.
MAX_PENDING_MERGES = 8
REWRITE_THRESHOLD = 0.25


@dataclass(frozen=True)
class Append:
    """Append rows to a table. Rows from :meth:`TableStore.sift` have already been written to ``folder``."""

    table: str
    rows: DataFrame
    folder: str | None = None


@dataclass(frozen=True)
class Replace:
    """Overwrite a table's contents with the given rows."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert rows, replacing all stored rows with matching ``keys`` without rewriting the rest of the table.

    If set, ``replaced`` lists the keys to replace. It must include every key in ``rows``, plus any keys to delete.
    """

    table: str
    rows: DataFrame
    keys: Sequence[str]
    replaced: DataFrame | None = None


type Change = Append | Replace | Merge


class TableStore:
    """Versioned tables under ``root``, read as of the latest completed commit."""

    def __init__(
        self, spark: SparkSession, root: str, rows_per_file: int = DEFAULT_ROWS_PER_FILE
    ):
        if rows_per_file < 1:
            raise ValueError(f"rows_per_file must be positive, not {rows_per_file}")
        self.spark = spark
        self.root = Location(spark, root)
        self.rows_per_file = rows_per_file
        self._known_version = sum(
            name.endswith(".json") for name in (self.root / "manifests").names()
        )

    @classmethod
    def in_scratch(
        cls, spark: SparkSession, rows_per_file: int = DEFAULT_ROWS_PER_FILE
    ) -> "TableStore":
        """Create an empty temporary store that is deleted when the enclosing scratch scope or application exits."""
        return cls(spark, scratch_folder(spark, "store"), rows_per_file)

    @property
    def version(self) -> int:
        """The number of completed commits."""
        while self._manifest_file(self._known_version + 1).exists():
            self._known_version += 1
        return self._known_version

    def __contains__(self, table: str) -> bool:
        return table in self._manifest(self.version)

    def read(self, table: str, like: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later commits.

        If the table does not exist, raise ``LookupError`` unless ``like`` supplies a schema for an empty result.
        """
        entry = self._manifest(self.version).get(table)
        if entry is not None:
            return self._rows(table, entry)
        if like is None:
            raise LookupError(f"{self.root.path} holds no table {table}")
        return like.limit(0)

    def sift(
        self, table: str, rows: DataFrame, error_col: str, order: Sequence[str]
    ) -> tuple[Append, DataFrame]:
        """Write rows in one pass, sorted by ``order``, with a separate partition for non-null ``error_col`` rows.

        Return an :class:`Append` of the valid rows, without ``error_col``, and a DataFrame of the rejected rows.
        """
        folder = self._new_folder()
        flagged = rows.withColumn("apart", F.isnotnull(error_col)).sortWithinPartitions(
            "apart", *order
        )
        flagged.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
            (self.root / table / folder).path, partitionBy="apart"
        )

        def read_partition(name: str, like: DataFrame) -> DataFrame:
            partition_dir = self.root / table / folder / name
            partition_dir.create_folder()
            return self.spark.read.schema(like.schema).parquet(partition_dir.path)

        valid_append = Append(
            table,
            read_partition("apart=false", rows.drop(error_col)),
            f"{folder}/apart=false",
        )
        return valid_append, read_partition("apart=true", rows)

    def commit(self, *changes: Change) -> None:
        """Commit the changes atomically. Pass at most one change per table."""
        version = self.version
        manifest = self._manifest(version)
        folder = self._new_folder()
        entries = run_concurrently(
            self.spark,
            lambda change: self._write(change, manifest.get(change.table), folder),
            changes,
        )
        manifest |= {change.table: entry for change, entry in zip(changes, entries)}
        self._manifest_file(version + 1).create_json(manifest)

    def _new_folder(self) -> str:
        return f"commit={self.version + 1:06d}-{uuid4().hex[:8]}"

    def _write(self, change: Change, entry: dict | None, folder: str) -> dict:
        """Write one change and return its table's new manifest entry."""
        if entry is None or isinstance(change, Replace):
            folders = [self._place(change, folder)]
            return {
                "schema": change.rows.schema.toNullable().jsonValue(),
                "folders": folders,
                "merges": [],
            }
        if (
            StructType.fromJson(entry["schema"]).simpleString()
            != change.rows.schema.simpleString()
        ):
            raise ValueError(
                f"the new rows of {change.table} differ in their columns from the stored ones"
            )
        keys = list(change.keys) if isinstance(change, Merge) else None
        if entry["merges"] and keys != entry["keys"]:
            raise ValueError(
                f"{change.table} can only be replaced, or merged into by {entry['keys']}"
            )

        if isinstance(change, Append):
            return entry | {"folders": [*entry["folders"], self._place(change, folder)]}
        if len(entry["merges"]) >= MAX_PENDING_MERGES:
            return self._write(
                self._folded(change, entry), entry | {"merges": []}, folder
            )
        merge = {
            "rows": self._save(change.rows, change.table, folder),
            "replaced": folder,
        }
        if change.replaced is not None:
            merge["replaced"] = self._save(
                change.replaced.select(*keys), change.table, f"{folder}-keys"
            )
        return entry | {"keys": keys, "merges": [*entry["merges"], merge]}

    def _folded(self, change: Merge, entry: dict) -> Merge | Replace:
        """Compact the pending merges and ``change`` into a single equivalent change."""
        table, keys = change.table, list(change.keys)
        replaced_keys = [
            self._scan(table, entry, [merge["replaced"] for merge in entry["merges"]])
        ]
        replaced_keys.append(
            change.rows if change.replaced is None else change.replaced
        )
        replaced_keys = union_all(
            rows.select(*keys) for rows in replaced_keys
        ).distinct()
        is_small = (
            replaced_keys.count()
            < REWRITE_THRESHOLD * self._scan(table, entry, entry["folders"]).count()
        )
        existing = self._rows(table, entry | {"folders": []} if is_small else entry)
        rows = upsert_groups(
            existing, change.rows, keys, change.replaced
        ).sortWithinPartitions(*keys)
        return (
            Merge(table, rows, keys, replaced_keys)
            if is_small
            else Replace(table, rows)
        )

    def _place(self, change: Change, folder: str) -> str:
        return getattr(change, "folder", None) or self._save(
            change.rows, change.table, folder
        )

    def _scan(self, table: str, entry: dict, folders: Sequence[str]) -> DataFrame:
        paths = [(self.root / table / folder).path for folder in folders]
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(
            *paths
        )

    def _save(self, rows: DataFrame, table: str, folder: str) -> str:
        rows.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
            (self.root / table / folder).path
        )
        return folder

    def _rows(self, table: str, entry: dict) -> DataFrame:
        """Merge on read: union the base data with pending merges and keep the latest version of each key's rows."""

        def scan(folders: Sequence[str], merge_no: int) -> DataFrame:
            return self._scan(table, entry, folders).withColumn(
                "_merge_no", F.lit(merge_no)
            )

        rows = scan(entry["folders"], 0)
        merges = list(enumerate(entry["merges"], 1))
        if merges:
            rows = union_all(
                [rows, *(scan([merge["rows"]], merge_no) for merge_no, merge in merges)]
            )
            replaced_keys = union_all(
                scan([merge["replaced"]], merge_no) for merge_no, merge in merges
            )
            latest_merges = replaced_keys.groupBy(*entry["keys"]).agg(
                F.max("_merge_no").alias("_last")
            )
            rows = splittable_join(rows, latest_merges, entry["keys"], "left").filter(
                "_merge_no = zeroifnull(_last)"
            )
        return rows.selectExpr(
            *map(sql_name, StructType.fromJson(entry["schema"]).names)
        )

    def _manifest(self, version: int) -> dict:
        return self._manifest_file(version).read_json() if version else {}

    def _manifest_file(self, version: int) -> Location:
        return self.root / "manifests" / f"{version:06d}.json"
