"""Column completeness profiling and type conformance checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.text import sql_name
from platbook.functions.values import valid_amount, valid_date, valid_id
from platbook.operators.frames import (
    create_literal_df,
    union_all,
    union_with_source_label,
    filter_not_null,
)
from platbook.records import Records
from platbook.sources.layout import MemberLayout
from platbook.sources.lines import get_typed_columns

_CHECKS_TYPE = "array<struct<field_name: string, declared_type: string, value: string, misfit: boolean>>"


def cast_document_fields(documents_df: DataFrame) -> DataFrame:
    """Cast each document row's ID, date and exact price, and list the fields that fail to cast."""
    casts = {
        "trans_id": valid_id("trans_id").alias("trans_number"),
        "recording_date": valid_date("recording_date").alias("recorded_on"),
        "sales_price_amount": valid_amount("sales_price_amount").alias("price"),
    }
    invalid_fields = [
        F.when(F.isnotnull(column) & value.isNull(), column)
        for column, value in casts.items()
    ]
    return documents_df.select(
        "seq",
        *casts.values(),
        F.nullif(F.concat_ws(",", *invalid_fields), F.lit("")).alias("bad_fields")
    )


def check_type_conformance(
    records: Records, member_layouts: Sequence[MemberLayout]
) -> DataFrame:
    """Count the values that fail to parse in each populated field that the layout declares as a number or date.

    String columns accept any value, so a delivery with shifted fields loads without errors. This check detects it.
    """
    checks_by_table = {}
    for layout in member_layouts:
        checks = [
            F.struct(
                F.lit(field.name).alias("field_name"),
                F.lit(field.declared_type).alias("declared_type"),
                F.col(sql_name(field.name)).alias("value"),
                typed_column.isNull().alias("misfit"),
            )
            for field, typed_column in get_typed_columns(layout).items()
        ]
        checks_by_table[layout.table_name] = records[layout.table_name].select(
            F.inline(F.array(*checks).cast(_CHECKS_TYPE))
        )
    return (
        filter_not_null(union_with_source_label(checks_by_table, "table_name"), "value")
        .groupBy("table_name", "field_name", "declared_type")
        .agg(
            F.count("*").alias("value_count"),
            F.count_if("misfit").alias("misfit_count"),
            F.expr("min(value) FILTER (WHERE misfit) AS first_misfit"),
        )
    )


def profile_text_columns(tables: Records) -> DataFrame:
    """Compute each string column's null count, exact distinct count, maximum length and mode in one pass per table.

    Values are pre-aggregated before the shuffle, so neither constant nor unique columns overload a single task.
    """
    string_columns = {
        name: [column for column, dtype in df.dtypes if dtype == "string"]
        for name, df in tables.items()
    }
    unpivoted_df = union_with_source_label(
        {
            name: df.unpivot([], string_columns[name], "column_name", "value")
            for name, df in tables.items()
        },
        "table_name",
    )
    value_counts_df = unpivoted_df.groupBy("table_name", "column_name", "value").count()
    # Zero-count placeholder rows ensure that the columns of empty tables still appear in the profile.
    placeholders_df = create_literal_df(
        unpivoted_df.sparkSession,
        [
            (name, column, 0)
            for name, columns in string_columns.items()
            for column in columns
        ],
        "table_name string, column_name string, count bigint",
    )
    return (
        union_all([value_counts_df, placeholders_df])
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("bigint(max(length(value))) AS max_length"),
            F.expr(
                "min(struct(-count AS rarity, value)) FILTER (WHERE value IS NOT NULL) AS top"
            ),
        )
        .selectExpr(
            "* EXCEPT (top)",
            "top.value AS top_value",
            "coalesce(-top.rarity, 0) AS top_count",
        )
    )
