"""The sales panel: each parcel's transactions, numbered by date and joined to its building characteristics."""

from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.values import match_flag, nulls_last
from platbook.operators.frames import filter_not_null
from platbook.operators.ordered import ChunkedGroups, with_running_total
from platbook.operators.skew import salted_many_to_many_join, splittable_join
from platbook.plans.assessments import build_characteristics
from platbook.plans.columns import (
    ASSESSOR_COORDINATES,
    PANEL_COLUMNS,
    SALE_FACT_COLUMNS,
    project,
    get_slice_join_keys,
)
from platbook.plans.slicing import select_zips
from platbook.records import LATITUDE, LONGITUDE, PARCEL, Records
from platbook.session import run_concurrently
from platbook.sources.worklist import ZipSelection
from platbook.storage.scratch import materialize

# A sale recorded under a different ZIP than its parcel's assessment does not match on this key.
# The parcel comes first because sorts are fastest when the leading key has high cardinality.
PANEL_KEY = [PARCEL, "property_zip"]

# Parcel ids sort lexicographically, so '10' comes before '9'.
HISTORY_ORDER = [PARCEL, "trans_num"]


def build_transactions(records: Records) -> DataFrame:
    """Join each document to every property it covers, keeping ``document_seq`` and ``property_seq``."""
    documents = project(records, "trans_main", seq_as="document_seq")
    properties = project(records, "trans_property", seq_as="property_seq")
    return salted_many_to_many_join(
        documents, properties, ["trans_id", *get_slice_join_keys(documents)]
    )


def select_sale_facts(transactions: DataFrame) -> DataFrame:
    """Select the panel's output and sort columns from :func:`build_transactions`, with no class or price filter."""
    return transactions.select(
        *SALE_FACT_COLUMNS, "property_zip", "document_seq", "property_seq"
    )


def rename_assessor_coordinates(characteristics: DataFrame) -> DataFrame:
    """Rename the assessor's coordinate columns so they do not collide with the recorder's."""
    return characteristics.withColumnsRenamed(ASSESSOR_COORDINATES)


def with_match_flags(linked_sales: DataFrame) -> DataFrame:
    """Flag whether the recorder's and assessor's coordinates are equal as strings, as a sanity check on the join."""
    flags = {
        "lat_match": match_flag(LATITUDE, "za_lat"),
        "long_match": match_flag(LONGITUDE, "za_long"),
    }
    return linked_sales.withColumns(flags)


def build_numbered_panel(
    materialized_facts: DataFrame, characteristics: DataFrame
) -> DataFrame:
    """Build the panel from materialized :func:`select_sale_facts` output and :func:`build_characteristics` output.

    ``trans_num`` counts rows, not sales: one sale of a parcel with two buildings takes two numbers. Rows are
    ordered by the date string, nulls last, and then by source order.

    All facts for a parcel join to the same characteristics, so both sides are numbered before the join and
    ``trans_num`` is computed from those numbers. One shuffle per side serves both the numbering and the join, and
    the wide, fanned-out rows are never shuffled or sorted. A hot parcel's facts are distributed across many tasks.
    """
    date_order = [*nulls_last("recording_date"), "document_seq", "property_seq"]
    history = ChunkedGroups(
        filter_not_null(materialized_facts, *PANEL_KEY), PANEL_KEY, date_order
    )
    facts = history.rows.withColumn("fact_no", F.row_number().over(history.window))

    parcel_attributes = rename_assessor_coordinates(
        filter_not_null(characteristics, *PANEL_KEY)
    )
    parcel_attributes = history.copy_to_pieces(parcel_attributes, "facts_before")
    parcel_groups = ChunkedGroups(
        parcel_attributes, history.partition, ["parcel_seq", "building_seq"]
    )
    parcels = with_running_total(
        parcel_groups, F.lit(1), "row_no", total="rows_per_fact"
    )

    # A splittable join costs an extra shuffle, which only pays off if a parcel has very many characteristic rows.
    join_fn = DataFrame.join if parcel_groups.cut is None else splittable_join
    trans_num = F.expr("(facts_before + fact_no - 1) * rows_per_fact + row_no")
    linked_sales = with_match_flags(
        join_fn(facts, parcels.hint("merge"), history.partition)
    )
    return linked_sales.withColumn("trans_num", trans_num).select(*PANEL_COLUMNS)


def build_panel(records: Records, zips: ZipSelection) -> DataFrame:
    """Build the sales panel for one or more ZIPs directly from the record tables."""
    return assemble_panel(select_zips(records, zips), zips.spark)


def assemble_panel(records: Records, spark: SparkSession) -> DataFrame:
    """Build the panel from all the given records, preparing the recorder and assessor inputs concurrently."""
    builders = [
        lambda: materialize(select_sale_facts(build_transactions(records))),
        lambda: build_characteristics(records),
    ]
    return build_numbered_panel(*run_concurrently(spark, call, builders))
