"""DuckDB reference queries for the output of each stage."""

from platbook.functions.sql import listed
from platbook.jobs.legacy_export import TITLES
from platbook.plans.columns import (
    ASSESSMENT_SALE_COLUMNS,
    INTEGER_COLUMNS,
    PANEL_COLUMNS,
    TRANSACTION_COLUMNS,
)
from platbook.plans.sql import (
    LISTED_ZIPS,
    COMPAT_ASSESSMENTS_WITH_SORT_KEY,
    COMPAT_PANEL_WITH_SORT_KEY,
    COMPAT_TRANSACTIONS_WITH_SORT_KEY,
    SALES_PANEL,
    ZIP_FIRST_APPEARANCES,
    zip_slice_sql,
)
from platbook.records import LOCATION_TABLES, RECORD_TABLES
from platbook.sources.data_folder import EXAMPLE_ZIP

ZIP_CATALOG = f"SELECT catalog_no, property_zip FROM ({ZIP_FIRST_APPEARANCES})"

STAGED_ASSESSOR_SALES = "SELECT * FROM asmt_sale"

SLICED_ROWS = " UNION ALL ".join(
    f"SELECT zip, '{table.name}' AS table_name, seq, {table.key} AS record_key FROM {zip_slice_sql(table.name)}"
    for table in RECORD_TABLES.values()
)

SLICED_ROWS_OF_ONE_ZIP = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, seq, {table.key} AS record_key,
           (SELECT count(*) FROM {LOCATION_TABLES[table.key]} k
            WHERE k.{table.key} = t.{table.key} AND k.property_zip = t.zip) AS key_count
    FROM {zip_slice_sql(table.name, f"('{EXAMPLE_ZIP}')")} t
    """ for table in RECORD_TABLES.values())

SLICED_BUILDINGS = f"SELECT * FROM {zip_slice_sql('asmt_building')}"
SLICED_PARCELS_OF_ONE_ZIP = (
    f"SELECT * FROM {zip_slice_sql('asmt_main')} WHERE zip = '{EXAMPLE_ZIP}'"
)


def _empty_strings_to_null(columns: list[str]) -> str:
    """Build a select list that converts empty strings to null, since CSV does not distinguish the two."""
    return listed(
        name if name in INTEGER_COLUMNS else f"nullif({name}, '') AS {name}"
        for name in columns
    )


EXPORTED_TRANSACTIONS = f"""
    SELECT zip, row_number() OVER (PARTITION BY zip ORDER BY d.seq, p.seq) AS line_no, {_empty_strings_to_null(TRANSACTION_COLUMNS)}
    FROM trans_main d JOIN {zip_slice_sql("trans_property")} p USING (trans_id)
"""

_EXPORTED_RECORD_COLUMNS = _empty_strings_to_null(
    ["import_parcel_id", "property_full_street_address", "recording_date"]
)

EXPORTED_RECORDS = f"""
    SELECT zip, 'za' AS output_name, row_number() OVER (PARTITION BY zip ORDER BY m.seq, b.seq, s.seq) AS line_no,
           {_EXPORTED_RECORD_COLUMNS}
    FROM {zip_slice_sql("asmt_main")} m LEFT JOIN asmt_building b USING (row_id) LEFT JOIN asmt_sale s USING (row_id)
    UNION ALL
    SELECT zip, 'zt', line_no, {_EXPORTED_RECORD_COLUMNS} FROM ({EXPORTED_TRANSACTIONS})
    UNION ALL
    SELECT property_zip, 'df', row_number() OVER (PARTITION BY property_zip ORDER BY import_parcel_id, trans_num),
           {_EXPORTED_RECORD_COLUMNS}
    FROM ({SALES_PANEL})
"""

LEGACY_RECORDS = " UNION ALL ".join(
    f"""
    SELECT zip, '{file_name}' AS file_name, 0::BIGINT AS line_no, '{"|".join(map(TITLES.get, columns))}' AS record_text
    FROM {LISTED_ZIPS}
    UNION ALL
    SELECT property_zip, '{file_name}', row_number() OVER (PARTITION BY property_zip ORDER BY place),
           concat_ws('|', {listed(f"coalesce({column}::VARCHAR, '')" for column in columns)})
    FROM {subquery}
    """
    for file_name, columns, subquery in (
        ("za.csv", ASSESSMENT_SALE_COLUMNS, COMPAT_ASSESSMENTS_WITH_SORT_KEY),
        ("zt.csv", TRANSACTION_COLUMNS, COMPAT_TRANSACTIONS_WITH_SORT_KEY),
        ("df.csv", PANEL_COLUMNS, COMPAT_PANEL_WITH_SORT_KEY),
    )
)
