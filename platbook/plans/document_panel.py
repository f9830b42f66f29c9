"""A panel at document and parcel grain, with no fan-out from duplicate rows or multiple buildings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.functions.values import nulls_last, valid_amount, valid_year
from platbook.operators.frames import filter_not_null
from platbook.operators.ordered import ChunkedGroups
from platbook.operators.skew import splittable_join
from platbook.operators.versions import latest_row_per_key
from platbook.plans.assessments import BUILDING_KEY
from platbook.plans.panel import PANEL_KEY
from platbook.plans.slicing import select_zips
from platbook.records import PARCEL, Records
from platbook.sources.worklist import ZipSelection
from platbook.storage.scratch import materialize

_DOCUMENT_COLUMNS = ["trans_id", "recording_date", "sales_price_amount"]


def aggregate_buildings(buildings: DataFrame) -> DataFrame:
    """Compute the building count, total area and oldest year per ``row_id``, using each building's latest version."""
    return (
        latest_row_per_key(buildings, *BUILDING_KEY)
        .groupBy("row_id")
        .agg(
            F.count("*").alias("building_count"),
            F.sum(valid_amount("building_area_sq_ft"))
            .cast("double")
            .alias("total_area"),
            F.min(valid_year("year_built")).alias("oldest_year"),
        )
    )


def build_document_panel(records: Records, zips: ZipSelection) -> DataFrame:
    """Return one row per ZIP, assessed parcel and document, numbered by date. Duplicates resolve to the latest row."""
    selected = select_zips(records, zips)
    parcel_links = (
        filter_not_null(selected["trans_property"], *PANEL_KEY)
        .select(*PANEL_KEY, "trans_id")
        .distinct()
    )
    documents = latest_row_per_key(selected["trans_main"], "trans_id").select(
        *_DOCUMENT_COLUMNS
    )
    date_order = [*nulls_last("recording_date"), "trans_id"]
    history = ChunkedGroups(
        materialize(splittable_join(parcel_links, documents, ["trans_id"])),
        PANEL_KEY,
        date_order,
    )

    parcels = latest_row_per_key(selected["asmt_main"], *PANEL_KEY).select(
        *PANEL_KEY, "row_id"
    )
    parcels = splittable_join(
        parcels, aggregate_buildings(selected["asmt_building"]), ["row_id"], "left"
    )
    summary_exprs = [
        "row_id",
        "zeroifnull(building_count) AS building_count",
        "total_area",
        "oldest_year",
    ]
    return (
        history.rows.withColumn("place", F.row_number().over(history.window))
        .join(history.copy_to_pieces(parcels, "documents_before"), history.partition)
        .withColumn("document_num", F.expr("bigint(documents_before + place)"))
        .selectExpr(
            "property_zip", PARCEL, *_DOCUMENT_COLUMNS, *summary_exprs, "document_num"
        )
    )
