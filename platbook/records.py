"""Definitions of the seven record tables and their join keys.

Assessor data stores parcels in ``asmt_main`` and their buildings, sales, garages and pools in four child
tables, all joined on ``row_id``. Recorder data stores documents in ``trans_main`` and the properties they
cover in ``trans_property``, joined on ``trans_id``. The two families join on ``import_parcel_id``.

Any key can be duplicated or missing. Only ``seq``, the position in source order, uniquely identifies a row. It can
be any orderable type: a number in delivered Parquet tables, or (archive, line) in tables staged from archives.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

PARCEL = "import_parcel_id"
BUILDING_NUMBER = "building_or_improvement_number"
PARCEL_NUMBER = "unformatted_assessor_parcel_number"
ADDRESS = "property_full_street_address"
LATITUDE = "property_address_latitude"
LONGITUDE = "property_address_longitude"
TRACT_AND_BLOCK = "property_address_census_tract_and_block"

type Records = Mapping[str, DataFrame]


@dataclass(frozen=True)
class RecordTable:
    """Record table metadata: its internal name, its vendor name, and the join key within its family."""

    name: str
    family: str
    stem: str
    key: str


RECORD_TABLES = {
    table.name: table
    for table in (
        RecordTable("asmt_main", "Asmt", "Main", "row_id"),
        RecordTable("asmt_building", "Asmt", "Building", "row_id"),
        RecordTable("asmt_sale", "Asmt", "SaleData", "row_id"),
        RecordTable("asmt_garage", "Asmt", "Garage", "row_id"),
        RecordTable("asmt_pool", "Asmt", "Pool", "row_id"),
        RecordTable("trans_main", "Trans", "Main", "trans_id"),
        RecordTable("trans_property", "Trans", "PropertyInfo", "trans_id"),
    )
}

# Maps each join key to the table in its family that holds the ZIP code.
LOCATION_TABLES = {"row_id": "asmt_main", "trans_id": "trans_property"}
