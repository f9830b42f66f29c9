"""Column projections for the record tables and column order for the output tables."""

from pyspark.sql import DataFrame

from platbook.records import Records
from platbook.sources.worklist import ZIP

# Columns selected from each record table, in output order.
PROJECTED_COLUMNS = {
    "asmt_main": [
        "row_id",
        "fips",
        "import_parcel_id",
        "unformatted_assessor_parcel_number",
        "county",
        "property_full_street_address",
        "property_city",
        "property_state",
        "property_zip",
        "census_tract",
        "lot_size_acres",
        "tax_amount",
        "tax_year",
        "no_of_buildings",
        "property_address_latitude",
        "property_address_longitude",
        "property_address_census_tract_and_block",
    ],
    "asmt_building": [
        "row_id",
        "building_or_improvement_number",
        "total_rooms",
        "total_bedrooms",
        "total_calculated_bath_count",
        "total_actual_bath_count",
        "year_built",
        "effective_year_built",
        "fireplace_flag",
        "no_of_stories",
        "property_land_use_stnd_code",
        "building_quality_stnd_code",
        "building_condition_stnd_code",
    ],
    "asmt_sale": [
        "row_id",
        "sale_seq_num",
        "sales_price_amount",
        "sales_price_amount_stnd_code",
        "recording_date",
        "document_date",
    ],
    "asmt_garage": [
        "row_id",
        "building_or_improvement_number",
        "garage_stnd_code",
        "garage_area_sq_ft",
        "garage_no_of_cars",
    ],
    "asmt_pool": [
        "row_id",
        "building_or_improvement_number",
        "pool_stnd_code",
        "pool_size",
    ],
    "trans_main": [
        "trans_id",
        "fips",
        "state",
        "county",
        "recording_date",
        "sales_price_amount",
        "sales_price_amount_stnd_code",
        "data_class_stnd_code",
        "property_use_stnd_code",
    ],
    "trans_property": [
        "trans_id",
        "import_parcel_id",
        "property_sequence_number",
        "unformatted_assessor_parcel_number",
        "property_full_street_address",
        "property_city",
        "property_state",
        "property_zip",
        "property_address_latitude",
        "property_address_longitude",
        "property_address_census_tract_and_block",
    ],
}

# Transaction columns included in the sales panel.
SALE_FACT_COLUMNS = [
    "import_parcel_id",
    "recording_date",
    "sales_price_amount",
    "sales_price_amount_stnd_code",
    "property_address_latitude",
    "property_address_longitude",
    "property_use_stnd_code",
]

# Aliases for the assessor's coordinates, since the panel also includes the recorder's.
ASSESSOR_COORDINATES = {
    "property_address_latitude": "za_lat",
    "property_address_longitude": "za_long",
}


def _merge_column_lists(*column_lists: list[str]) -> list[str]:
    """Concatenate column lists in order, removing duplicates such as shared join keys."""
    return list(dict.fromkeys(column for columns in column_lists for column in columns))


BUILDING_COLUMNS = _merge_column_lists(
    PROJECTED_COLUMNS["asmt_building"],
    PROJECTED_COLUMNS["asmt_garage"],
    PROJECTED_COLUMNS["asmt_pool"],
)
CHARACTERISTIC_COLUMNS = _merge_column_lists(
    PROJECTED_COLUMNS["asmt_main"], BUILDING_COLUMNS
)
ASSESSMENT_SALE_COLUMNS = _merge_column_lists(
    CHARACTERISTIC_COLUMNS, PROJECTED_COLUMNS["asmt_sale"]
)
TRANSACTION_COLUMNS = _merge_column_lists(
    PROJECTED_COLUMNS["trans_main"], PROJECTED_COLUMNS["trans_property"]
)
LINKED_SALE_COLUMNS = _merge_column_lists(
    SALE_FACT_COLUMNS,
    [ASSESSOR_COORDINATES.get(column, column) for column in CHARACTERISTIC_COLUMNS],
)
PANEL_COLUMNS = [*LINKED_SALE_COLUMNS, "lat_match", "long_match", "trans_num"]

# The only non-string output columns.
INTEGER_COLUMNS = {
    "building_or_improvement_number",
    "sale_seq_num",
    "property_sequence_number",
    "lat_match",
    "long_match",
    "trans_num",
}


def project(records: Records, table: str, seq_as: str = "seq") -> DataFrame:
    """Select a table's projected columns, its ``seq`` aliased to ``seq_as`` and, if it is sliced, its ``zip``."""
    df = records[table]
    return df.selectExpr(
        *PROJECTED_COLUMNS[table], f"seq AS {seq_as}", *get_slice_join_keys(df)
    )


def get_slice_join_keys(df: DataFrame) -> list[str]:
    """Return the extra join key for sliced tables, which repeat a row for each ZIP its key occurs in."""
    return [ZIP] if ZIP in df.columns else []
