"""Entry points for running data quality reports on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from platbook.plans.entities import get_properties_with_dates, documents
from platbook.quality import coverage, fields, keys, links, sampling
from platbook.records import RECORD_TABLES
from platbook.sources.data_folder import DataFolder
from platbook.storage.table_store import Replace, TableStore


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the recorder's string fields to IDs, dates and exact amounts, and report cast failures."""
    return fields.cast_document_fields(DataFolder(spark, data_dir)["trans_main"])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column in the seven record tables to show which fields are usable."""
    data = DataFolder(spark, data_dir)
    return fields.profile_text_columns({name: data[name] for name in RECORD_TABLES})


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null, duplicate and orphaned keys that cause joins to drop rows or fan out."""
    return keys.audit_keys(DataFolder(spark, data_dir))


def frequent_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find parcels, such as timeshare resorts, whose large share of all documents skews the panel."""
    return keys.frequent_parcels(DataFolder(spark, data_dir)["trans_property"])


def duplicate_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that were recorded more than once under different IDs."""
    return keys.duplicate_recordings(DataFolder(spark, data_dir))


def worklist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-ZIP counts that show which worklist ZIPs have no data and which ZIPs the worklist omits."""
    data = DataFolder(spark, data_dir)
    return coverage.worklist_coverage(data["zip_worklist"], data)


def county_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly recording coverage per county, including gaps and undisclosed prices."""
    return coverage.county_month_coverage(documents(DataFolder(spark, data_dir)))


def approx_distinct_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct parcels with documents, by ZIP and year, from stored sketches."""
    store = TableStore.in_scratch(spark)
    store.commit(
        Replace(
            "parcel_sketches",
            coverage.parcel_sketches(
                get_properties_with_dates(DataFolder(spark, data_dir))
            ),
        )
    )
    return coverage.estimate_distinct_parcels(store.read("parcel_sketches"))


def panel_link_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each transaction property is included in the sales panel and, if not, why."""
    data = DataFolder(spark, data_dir)
    return links.link_outcomes(data, data.zips())


def coordinate_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report match counts and distances between recorder and assessor coordinates, per ZIP."""
    return links.coordinate_agreement(DataFolder(spark, data_dir))


def stratified_parcel_sample(
    spark: SparkSession, data_dir: str, share: float = 0.1, seed: int = 0
) -> DataFrame:
    """Store a deterministic ``share`` of each ZIP's parcels with all their records, and return the sampled parcels."""
    store = TableStore.in_scratch(spark)
    sampling.store_sample(DataFolder(spark, data_dir), store, share, seed)
    return store.read(sampling.SAMPLED_PARCELS_TABLE)
