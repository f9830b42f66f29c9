"""Shared test helpers for Spark session setup, building input tables and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from platbook.operators.frames import create_literal_df
from platbook.operators.skew import HOT_ROWS_CONFIG_KEY
from platbook.session import build_session
from platbook.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def start_session() -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def supplied_data_dir(name: str) -> str:
    """Return the path of the named data folder under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_hot_key_threshold(spark: SparkSession, threshold: int):
    """Treat keys with more than ``threshold`` rows as hot, so that small datasets exercise skew handling."""
    return settings(spark, {HOT_ROWS_CONFIG_KEY: str(threshold)})


def force_shuffle(spark: SparkSession, num_partitions: int):
    """Disable auto-broadcast joins and partition coalescing, so that small datasets run as they would on a cluster."""
    shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return settings(
        spark, shuffle_conf | {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an input table from partial rows. Missing values are null; ``seq`` defaults to the 1-based row number."""
    fields = [declaration.split() for declaration in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema(
        {column: _ARROW_TYPES[data_type] for column, data_type in fields}
    )
    rows = list(rows)
    unknown_columns = {column for row in rows for column in row} - set(schema.names)
    assert not unknown_columns, f"{name} has no columns {unknown_columns}"
    return pa.Table.from_pylist(
        [{"seq": row_number, **row} for row_number, row in enumerate(rows, 1)], schema
    )


def table(
    spark: SparkSession, name: str, columns: str = "", rows: Iterable[tuple] = ()
) -> DataFrame:
    """Build an input DataFrame from values for the space-separated ``columns``. Other columns, except ``seq``, are null."""
    records = make_arrow_table(
        name, (dict(zip(columns.split(), row, strict=True)) for row in rows)
    ).to_pylist()
    return create_literal_df(
        spark, [tuple(record.values()) for record in records], TABLE_SCHEMAS[name]
    )


def write_data_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, optionally selecting only ``columns``."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last. Floats only break ties, so that floating-point noise does not change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is None, 0 if isinstance(value, float) else value) for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB statement's result, and return the row count."""
    actual, expected = df.toArrow(), run_sql(statement, data_dir)
    assert _column_types(actual) == _column_types(
        expected
    ), f"got {_column_types(actual)}\nexpected {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sorted_table(actual), _sorted_table(expected)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for row_index, values in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                if not _values_match(*values):
                    actual_row, expected_row = (
                        result.slice(row_index, 1).to_pylist()
                        for result in (actual, expected)
                    )
                    raise AssertionError(
                        f"{name} differs: got {actual_row}\nexpected {expected_row}"
                    )
    return actual.num_rows


def final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def initial_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark chooses before execution, without runtime statistics."""
    return df._jdf.queryExecution().executedPlan().toString()


def capture_stored_plans(monkeypatch, module) -> list[str]:
    """Patch ``module.materialize`` to append each DataFrame's :func:`initial_plan` to the returned list."""
    plans = []
    original_materialize = module.materialize

    def materialize_spy(df: DataFrame) -> DataFrame:
        plans.append(initial_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return plans


def _column_types(result: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in result.schema]


def _sorted_table(result: pa.Table) -> pa.Table:
    floats_last = sorted(
        result.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return result.sort_by([(field.name, "ascending") for field in floats_last])


def _values_match(actual, wanted) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return actual == wanted
