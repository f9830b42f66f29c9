"""Record linkage queries over a data folder."""

from pyspark.sql import DataFrame, SparkSession

from platbook.linkage import missing_ids, parcel_groups, probabilistic
from platbook.sources.data_folder import DataFolder


def recover_parcel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing parcel ids of transaction properties by matching on assessor's parcel number or address."""
    data = DataFolder(spark, data_dir)
    return missing_ids.recover_ids(data["trans_property"], data["asmt_main"])


def fuzzy_address_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match transaction properties without a parcel id to the closest assessed address, tolerating typos."""
    data = DataFolder(spark, data_dir)
    return missing_ids.match_closest_addresses(
        data["trans_property"], data["asmt_main"]
    )


def probabilistic_parcel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the parcel and match probability for each property whose id is missing or not in the assessment roll."""
    return probabilistic.link_properties(DataFolder(spark, data_dir))


def parcel_assemblages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of parcels connected by multi-parcel documents."""
    return parcel_groups.find_assemblages(DataFolder(spark, data_dir))


def parcel_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ids that a parcel has had over time, so that its history is preserved across renumbering."""
    return parcel_groups.find_identity_clusters(DataFolder(spark, data_dir))
