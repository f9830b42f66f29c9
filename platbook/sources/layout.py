"""Parse the vendor's field layout, which defines the schema of the headerless text files at runtime."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from platbook.functions.text import sql_name
from platbook.records import RECORD_TABLES
from platbook.sources.tables import read_control_table

# Field values that are parsed as null. They must match exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Declared types that are cast to integers. All others stay strings to preserve leading zeros and nonstandard values.
INTEGER_TYPES = ("smallint",)

# Metadata columns that the jobs add to records.
RESERVED_NAMES = (
    "archive_name",
    "line_no",
    "line_id",
    "batch_no",
    "seq",
    "zip",
    "rejection",
)

MAX_LAYOUT_FIELDS = 100_000

_WORD_BOUNDARY = re.compile("(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])")


class LayoutError(ValueError):
    """Raised when the layout is invalid or does not define the requested table or fields."""


@dataclass(frozen=True)
class Field:
    """A field in a delimited line. Positions are zero-based."""

    position: int
    name: str
    declared_type: str
    is_integer: bool


@dataclass(frozen=True)
class MemberLayout:
    """The field layout and archive member name of one record table.

    If ``is_partial`` is set, the layout covers a subset of the fields. The rest are neither read nor validated.
    """

    table_name: str
    member_name: str
    fields: tuple[Field, ...]
    null_tokens: tuple[str, ...]
    is_partial: bool = False

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    def field_at(self, position: int) -> Field:
        if not 0 <= position < len(self.fields):
            raise LayoutError(f"{self.member_name} has no field at position {position}")
        return self.fields[position]

    def only(self, positions: Collection[int]) -> "MemberLayout":
        """Return a partial layout with only the fields at ``positions``, ordered by position."""
        if not positions:
            raise LayoutError(f"no field of {self.member_name} is chosen")
        return replace(
            self,
            fields=tuple(map(self.field_at, sorted(set(positions)))),
            is_partial=True,
        )


class Layout:
    """A layout table with the columns ``family``, ``table_name``, ``field_name`` and ``date_type``.

    Fields are ordered by the ``ordinal`` column if present, otherwise by row order. Names are converted to snake
    case, so ``RowID`` becomes ``row_id``; ``spellings`` maps them back to the originals. ``family_prefix`` is the
    vendor's prefix for the family names ``Asmt`` and ``Trans``, in both the layout and the member names.
    """

    def __init__(
        self,
        df: DataFrame,
        family_prefix: str = "",
        integer_types: Collection[str] = INTEGER_TYPES,
        null_tokens: Collection[str] = NULL_TOKENS,
    ):
        ordinal_sql = (
            "int(ordinal)"
            if "ordinal" in df.columns
            else "monotonically_increasing_id()"
        )
        rows = df.selectExpr(
            "family", "table_name", ordinal_sql, "field_name", "date_type"
        ).take(MAX_LAYOUT_FIELDS + 1)
        if len(rows) > MAX_LAYOUT_FIELDS:
            raise LayoutError(
                f"a layout has at most {MAX_LAYOUT_FIELDS} fields; is this the right table?"
            )
        self._family_prefix = family_prefix
        self._integer_types = integer_types
        self._null_tokens = tuple(null_tokens)
        self._tables = defaultdict(dict)
        self.spellings: dict[str, str] = {}
        for family, table_name, ordinal, name, declared_type in rows:
            if ordinal is None or not name:
                raise LayoutError(
                    f"a field of {family}/{table_name} lacks its ordinal or its name"
                )
            declaration = _snake_case(name), declared_type
            self.spellings[declaration[0]] = min(
                name, self.spellings.get(declaration[0], name)
            )
            if (
                self._tables[family, table_name].setdefault(ordinal, declaration)
                != declaration
            ):
                raise LayoutError(
                    f"{family}/{table_name} has two fields with the ordinal {ordinal}"
                )

    @classmethod
    def read(cls, spark: SparkSession, path: str, **options) -> "Layout":
        """Read a layout from CSV, Parquet, or a folder of workbook sheets exported as ``<family>.csv``."""
        df = read_control_table(spark, path)
        columns = [
            f"{sql_name(column)} AS {sql_name(_snake_case(column))}"
            for column in df.columns
        ]
        if "family" not in map(_snake_case, df.columns):
            columns.append("substring_index(_metadata.file_name, '.', 1) AS family")
        return cls(df.selectExpr(*columns), **options)

    def member(self, table_name: str) -> MemberLayout:
        """Return the layout of one record table."""
        table = RECORD_TABLES[table_name]
        family = self._family_prefix + table.family
        vendor_table = f"ut{table.stem}"
        declarations = [
            declaration
            for _, declaration in sorted(self._tables[family, vendor_table].items())
        ]
        fields = tuple(
            Field(
                position,
                name,
                declared_type,
                is_integer=declared_type in self._integer_types,
            )
            for position, (name, declared_type) in enumerate(declarations)
        )
        if not fields:
            raise LayoutError(f"the layout lacks the table {family}/{vendor_table}")
        if len({field.name for field in fields}.difference(RESERVED_NAMES)) < len(
            fields
        ):
            raise LayoutError(
                f"{family}/{vendor_table} uses a field name twice, or one of {', '.join(RESERVED_NAMES)}"
            )
        return MemberLayout(
            table_name, f"{family}\\{table.stem}.txt", fields, self._null_tokens
        )

    def members(self) -> list[MemberLayout]:
        """Return the layouts of all seven record tables."""
        return [self.member(table_name) for table_name in RECORD_TABLES]


def parse_positions(range_spec: str) -> list[int]:
    """Expand a string of inclusive ranges, such as ``0-4,26``, into field positions."""
    ranges = (part.split("-") for part in range_spec.split(","))
    return [
        position
        for bounds in ranges
        for position in range(int(bounds[0]), int(bounds[-1]) + 1)
    ]


def _snake_case(name: str) -> str:
    return _WORD_BOUNDARY.sub("_", name).lower()
