"""Schemas and readers for Parquet and CSV input tables."""

from pyspark.sql import DataFrame, SparkSession

# Explicit schemas avoid a schema inference job on each read, and streaming sources require them.
TABLE_SCHEMAS = {
    "field_layout": "family string, table_name string, ordinal int, field_name string, date_type string",
    "zip_worklist": "zipcode string",
    "bulk_archives": "archive_name string, archive_bytes binary",
    "update_lines": "line_id bigint, batch_no int, member_name string, line_text string, received_at timestamp_ntz",
    "asmt_main": """
        seq bigint, row_id string, fips string, import_parcel_id string, unformatted_assessor_parcel_number string,
        county string, property_full_street_address string, property_city string, property_state string,
        property_zip string, census_tract string, lot_size_acres string, tax_amount string, tax_year string,
        no_of_buildings string, property_address_latitude string, property_address_longitude string,
        property_address_census_tract_and_block string, legal_description string""",
    "asmt_building": """
        seq bigint, row_id string, building_or_improvement_number bigint, total_rooms string, total_bedrooms string,
        total_calculated_bath_count string, total_actual_bath_count string, year_built string,
        effective_year_built string, fireplace_flag string, no_of_stories string, property_land_use_stnd_code string,
        building_quality_stnd_code string, building_condition_stnd_code string, building_area_sq_ft string""",
    "asmt_sale": """
        seq bigint, row_id string, sale_seq_num bigint, sales_price_amount string,
        sales_price_amount_stnd_code string, recording_date string, document_date string, fips string""",
    "asmt_garage": """
        seq bigint, row_id string, building_or_improvement_number bigint, garage_stnd_code string,
        garage_area_sq_ft string, garage_no_of_cars string, fips string""",
    "asmt_pool": """
        seq bigint, row_id string, building_or_improvement_number bigint, pool_stnd_code string, pool_size string,
        fips string""",
    "asmt_history": """
        seq bigint, import_parcel_id string, tax_year string, fips string, property_zip string,
        assessed_value string, tax_amount string, no_of_buildings string, lot_size_acres string""",
    "trans_main": """
        seq bigint, trans_id string, fips string, state string, county string, recording_date string,
        sales_price_amount string, sales_price_amount_stnd_code string, data_class_stnd_code string,
        property_use_stnd_code string, loaded_at timestamp_ntz""",
    "trans_property": """
        seq bigint, trans_id string, import_parcel_id string, property_sequence_number bigint,
        unformatted_assessor_parcel_number string, property_full_street_address string, property_city string,
        property_state string, property_zip string, property_address_latitude string,
        property_address_longitude string, property_address_census_tract_and_block string, loaded_at timestamp_ntz""",
}


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_control_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a manually maintained table: Parquet for ``.parquet`` paths, otherwise all-string CSV with a header."""
    return (
        spark.read.parquet(path)
        if is_parquet(path)
        else spark.read.csv(path, header=True, escape='"')
    )
