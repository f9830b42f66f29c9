"""Checks for null, duplicate, orphaned and skewed keys, which cause joins to drop rows or fan out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import set_digest, valid_amount
from platbook.operators.frames import union_with_source_label, filter_not_null
from platbook.operators.skew import splittable_join
from platbook.plans.assessments import BUILDING_KEY
from platbook.plans.entities import documents, get_properties_with_ids
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize

# Table name -> (expected unique key, related table that should contain a matching row, join keys).
_EXPECTED_KEYS = {
    "asmt_main": (["row_id"], "asmt_building", ["row_id"]),
    "asmt_building": (BUILDING_KEY, "asmt_main", ["row_id"]),
    "asmt_sale": (["row_id", "sale_seq_num"], "asmt_main", ["row_id"]),
    "asmt_garage": (BUILDING_KEY, "asmt_building", BUILDING_KEY),
    "asmt_pool": (BUILDING_KEY, "asmt_building", BUILDING_KEY),
    "trans_main": (["trans_id"], "trans_property", ["trans_id"]),
    "trans_property": (
        ["trans_id", "property_sequence_number"],
        "trans_main",
        ["trans_id"],
    ),
}


def audit_keys(records: Records) -> DataFrame:
    """Return one row of key integrity statistics per record table."""
    audits = {
        table: _audit_table(
            records[table], key_columns, records[related_table], join_keys
        )
        for table, (key_columns, related_table, join_keys) in _EXPECTED_KEYS.items()
    }
    return union_with_source_label(audits, "table_name")


def _audit_table(
    df: DataFrame, key_columns: list[str], related_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    related_keys_df = related_df.selectExpr(*join_keys, "true AS partnered").distinct()
    return splittable_join(
        df.groupBy(*key_columns).count(), related_keys_df, join_keys, "left"
    ).selectExpr(
        "zeroifnull(sum(count)) AS row_count",
        f"zeroifnull(sum(count) FILTER (WHERE NOT ({key_not_null}))) AS null_key_rows",
        f"count_if({key_not_null} AND count > 1) AS repeated_keys",
        f"zeroifnull(max(count) FILTER (WHERE {key_not_null})) AS max_rows_per_key",
        f"zeroifnull(sum(count) FILTER (WHERE {key_not_null} AND partnered IS NULL)) AS orphan_rows",
    )


def frequent_parcels(properties_df: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find parcels that account for more than ``min_share`` of property rows with a parcel ID. Counts are exact."""
    non_null_df = filter_not_null(properties_df, PARCEL)
    return (
        non_null_df.groupBy(PARCEL)
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("total_rows", non_null_df.select(F.count("*")).scalar())
        .filter(F.col("estimated_rows") > min_share * F.col("total_rows"))
    )


def duplicate_recordings(records: Records) -> DataFrame:
    """Find documents with the same date, class, price and parcel set, each with its group's first document ID."""
    document_parcels_df = (
        get_properties_with_ids(records).select("trans_id", PARCEL).distinct()
    )
    parcel_sets_df = document_parcels_df.groupBy("trans_id").agg(
        set_digest(PARCEL).alias("parcels")
    )
    price = valid_amount("sales_price_amount").alias("price")
    dedup_key = F.struct("parcels", "recorded_on", "data_class_stnd_code", price).alias(
        "content"
    )
    dated_documents_df = filter_not_null(documents(records), "recorded_on")
    keyed_df = materialize(
        dated_documents_df.join(parcel_sets_df, "trans_id").select(
            "trans_id", "seq", dedup_key
        )
    )
    duplicate_groups_df = (
        keyed_df.groupBy("content")
        .agg(
            F.min_by("trans_id", "seq").alias("kept_trans_id"),
            F.count("*").alias("group_size"),
        )
        .filter("group_size > 1")
    )
    return splittable_join(keyed_df, duplicate_groups_df, ["content"]).select(
        "trans_id", "kept_trans_id", "group_size"
    )
