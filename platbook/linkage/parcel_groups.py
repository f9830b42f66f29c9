"""Grouping of directly or transitively linked parcel ids using connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platbook.functions.text import comparison_key
from platbook.linkage.missing_ids import MATCH_COLUMNS
from platbook.operators.components import connected_components, build_star_edges
from platbook.operators.frames import union_with_source_label, filter_not_null
from platbook.operators.skew import splittable_join
from platbook.plans.entities import get_properties_with_ids
from platbook.records import PARCEL, Records
from platbook.storage.scratch import materialize


def find_assemblages(records: Records) -> DataFrame:
    """Group parcels linked by shared documents, labelling each group with its smallest parcel id."""
    members = connected_components(
        build_star_edges(get_properties_with_ids(records), ["trans_id"], PARCEL)
    )
    return _label_groups(members, F.min("node")).toDF(PARCEL, "group_id", "group_size")


def find_identity_clusters(records: Records) -> DataFrame:
    """Cluster ids that refer to the same parcel, based on a shared parcel number or address within a ZIP code.

    Unlinked ids form singleton clusters. Each cluster is labelled with its smallest id, preferring the current roll.
    """
    sources = {
        table: filter_not_null(records[table], PARCEL)
        for table in ("asmt_main", "trans_property")
    }
    match_keys = F.array(*map(comparison_key, MATCH_COLUMNS.values()))
    node_keys = materialize(
        union_with_source_label(sources, "source")
        .select(
            "source",
            F.col(PARCEL).alias("node"),
            "property_zip",
            F.posexplode(match_keys).alias("kind", "key"),
        )
        .groupBy("node", "property_zip", "kind", "key")
        .agg(F.expr("max(source = 'asmt_main') AS assessed"))
    )
    key_columns = ["property_zip", "kind", "key"]
    components = connected_components(
        build_star_edges(filter_not_null(node_keys, *key_columns), key_columns, "node")
    )
    members = (
        node_keys.groupBy("node")
        .agg(F.max("assessed").alias("assessed"))
        .join(components, "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    label_expr = F.expr("coalesce(min(node) FILTER (WHERE assessed), min(node))")
    return _label_groups(members, label_expr).toDF(PARCEL, "cluster_id", "cluster_size")


def _label_groups(members: DataFrame, label_expr: Column) -> DataFrame:
    members = materialize(members)
    groups = members.groupBy("component").agg(
        label_expr.alias("name"), F.count("*").alias("size")
    )
    return splittable_join(members, groups, ["component"]).select(
        "node", "name", "size"
    )
