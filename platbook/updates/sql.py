"""DuckDB SQL reference queries for the output of the update jobs."""

from platbook.functions.sql import latest_per_key, listed
from platbook.plans.columns import PROJECTED_COLUMNS
from platbook.plans.sql import ENTITIES, LISTED_ZIPS, sales_panel_sql, zip_slice_sql
from platbook.records import LOCATION_TABLES, RECORD_TABLES
from platbook.sources.sql import LINE_TABLES, delivered_subquery

_DOCUMENT_COLUMNS = PROJECTED_COLUMNS["trans_main"]
_BUILDING_COLUMNS = [*PROJECTED_COLUMNS["asmt_building"], "building_area_sq_ft"]
_PARCEL_FIELDS = [*PROJECTED_COLUMNS["asmt_main"][1:], "legal_description"]

REJECTED_LINES = f"""
    WITH {LINE_TABLES}
    SELECT line_id, member_name, reason, field_count, expected_fields,
           if(reason = 'bad_integer', bad_field, NULL) AS bad_field, line_text
    FROM checked_lines WHERE reason IS NOT NULL
"""

MERGED_DOCUMENTS = f"""
    WITH {LINE_TABLES},
    stored AS (SELECT {listed(_DOCUMENT_COLUMNS)} FROM {latest_per_key("trans_main", "trans_id")}),
    sent AS (
        SELECT {listed(_DOCUMENT_COLUMNS)} FROM {latest_per_key(delivered_subquery("trans_main", _DOCUMENT_COLUMNS), "trans_id", order="line_id DESC")}),
    changed AS (FROM sent EXCEPT FROM stored)
    SELECT *, if(trans_id IN (SELECT trans_id FROM stored), 'update', 'insert') AS change_kind FROM changed
    UNION ALL
    SELECT *, 'none' FROM stored ANTI JOIN changed USING (trans_id)
"""

UPDATED_BUILDINGS = f"""
    WITH {LINE_TABLES},
    resent AS (
        SELECT value AS row_id, max(batch_no) AS batch_no FROM record_fields
        WHERE record_table IN ('asmt_main', 'asmt_building') AND field_name = 'row_id' GROUP BY value)
    SELECT 'staged' AS origin, seq AS origin_id, {listed(_BUILDING_COLUMNS)} FROM asmt_building ANTI JOIN resent USING (row_id)
    UNION ALL
    SELECT 'update', line_id, {listed(_BUILDING_COLUMNS)}
    FROM {delivered_subquery("asmt_building", _BUILDING_COLUMNS)} JOIN resent USING (row_id, batch_no)
"""

ASSESSMENT_CHANGES = f"""
    WITH {LINE_TABLES},
    compared AS (
        SELECT row_id, unnest({_PARCEL_FIELDS}) AS field_name, unnest([{listed(_PARCEL_FIELDS, "o")}]) AS old_value,
               unnest([{listed(_PARCEL_FIELDS, "n")}]) AS new_value
        FROM {latest_per_key("asmt_main", "row_id")} o
        JOIN {latest_per_key(delivered_subquery("asmt_main", ["row_id", *_PARCEL_FIELDS]), "row_id", order="line_id DESC")} n
            USING (row_id))
    FROM compared WHERE old_value IS DISTINCT FROM new_value
"""


def _amended_table_sql(table: str) -> str:
    delivered = f"(FROM {delivered_subquery(table, PROJECTED_COLUMNS[table])} WHERE trans_id IS NOT NULL)"
    return f"""(
        SELECT [0, seq] AS seq, {listed(PROJECTED_COLUMNS[table])} FROM {table} ANTI JOIN {delivered} USING (trans_id)
        UNION ALL
        SELECT [1, line_id], {listed(PROJECTED_COLUMNS[table])}
        FROM {delivered} QUALIFY batch_no = max(batch_no) OVER (PARTITION BY trans_id)
    )"""


REFRESHED_PANEL = f"""
    WITH {LINE_TABLES},
    amended_documents AS {_amended_table_sql("trans_main")},
    amended_properties AS {_amended_table_sql("trans_property")},
    touched AS (
        SELECT DISTINCT property_zip, import_parcel_id, true AS hit
        FROM (SELECT * EXCLUDE (seq) FROM trans_property UNION ALL BY NAME FROM amended_properties)
        WHERE trans_id IN (SELECT value FROM record_fields WHERE field_name = 'trans_id'))
    SELECT panel.*, coalesce(hit, false) AS refreshed
    FROM ({sales_panel_sql("amended_documents", "amended_properties")}) panel
    LEFT JOIN touched USING (property_zip, import_parcel_id)
"""

UNIONED_ROLLS = f"""
    WITH {ENTITIES}
    SELECT roll, seq, row_id, import_parcel_id, fips, property_zip, census_tract, tax_year, tax_amount, assessed_value,
           lot_size_acres, no_of_buildings
    FROM rolls
"""

ASSESSMENT_VERSIONS = f"""
    WITH {ENTITIES},
    changes AS (
        SELECT *, [property_zip, lot_size_acres, no_of_buildings] AS tracked,
               lag(tracked) OVER (PARTITION BY import_parcel_id ORDER BY assessment_year) AS earlier,
               tracked IS DISTINCT FROM earlier AS new
        FROM assessments),
    numbered AS (
        SELECT *, count(*) FILTER (new) OVER (PARTITION BY import_parcel_id ORDER BY assessment_year) AS version_no
        FROM changes)
    SELECT import_parcel_id, version_no, min(assessment_year) AS from_year,
           lead(from_year) OVER (PARTITION BY import_parcel_id ORDER BY version_no) - 1 AS to_year,
           count(*) AS years_seen, property_zip, lot_size_acres, no_of_buildings
    FROM numbered GROUP BY import_parcel_id, version_no, property_zip, lot_size_acres, no_of_buildings
"""


def _updated_rows_sql(table: str) -> str:
    """Build a subquery for each row's origin, key and ZIP (if the table has one) after all updates."""
    key = RECORD_TABLES[table].key
    columns = [key, *(["property_zip"] if table == LOCATION_TABLES[key] else [])]
    latest_batches = f"""(
        SELECT value AS {key}, max(batch_no) AS batch_no FROM record_fields
        WHERE record_table IN ('asmt_main', '{table}') AND field_name = '{key}' GROUP BY value)"""
    return f"""(
        SELECT 'staged' AS origin, seq AS origin_id, {listed(columns)} FROM {table} ANTI JOIN {latest_batches} USING ({key})
        UNION ALL
        SELECT 'update', line_id, {listed(columns)}
        FROM {delivered_subquery(table, columns)} JOIN {latest_batches} USING ({key}, batch_no))"""


def _updated_slices_sql(table: str) -> str:
    key = RECORD_TABLES[table].key
    rows_sql = _updated_rows_sql(LOCATION_TABLES[key])
    if table != LOCATION_TABLES[key]:
        rows_sql = f"{_updated_rows_sql(table)} JOIN (SELECT DISTINCT {key}, property_zip FROM {rows_sql}) USING ({key})"
    return f"""
        SELECT property_zip AS zip, '{table}' AS table_name, origin, origin_id, {key} AS record_key
        FROM {rows_sql} WHERE property_zip IN {LISTED_ZIPS}
    """


_SLICES_BEFORE = " UNION ALL ".join(
    f"SELECT zip, '{table}' AS table_name, 'staged' AS origin, seq AS origin_id FROM {zip_slice_sql(table)}"
    for table in RECORD_TABLES
)
_SLICES_AFTER = " UNION ALL ".join(map(_updated_slices_sql, RECORD_TABLES))

REFRESHED_SLICES = f"""
    WITH {LINE_TABLES}, old_rows AS ({_SLICES_BEFORE}), new_rows AS ({_SLICES_AFTER}),
    changed AS (
        SELECT DISTINCT zip, table_name, true AS differs FROM (FROM old_rows UNION ALL BY NAME FROM new_rows)
        GROUP BY zip, table_name, origin, origin_id HAVING count(*) = 1)
    SELECT new_rows.*, coalesce(differs, false) AS rewritten FROM new_rows LEFT JOIN changed USING (zip, table_name)
"""
