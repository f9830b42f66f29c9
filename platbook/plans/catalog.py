"""The catalog of ZIPs in an assessment roll, from which users select their work list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platbook.operators.ordered import number_rows
from platbook.storage.scratch import materialize


def build_zip_catalog(parcels: DataFrame) -> DataFrame:
    """Every distinct ``property_zip``, null included, numbered from 1 in order of first appearance.

    The result keeps the ``seq`` of that appearance, so it can be stacked with new parcels and cataloged again.
    """
    first_seen = parcels.groupBy("property_zip").agg(
        F.min("seq").alias("seq"), F.lit(True).alias("in_catalog")
    )
    numbered = number_rows(
        materialize(first_seen), ["in_catalog"], ["seq"], "catalog_no"
    )
    return numbered.select("catalog_no", "property_zip", "seq")
