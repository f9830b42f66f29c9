"""DuckDB SQL definitions of the data quality reports."""

from platbook.functions.sql import parse_amount, date, distance, point
from platbook.plans.sql import BUILDING_KEY, ENTITIES, LISTED_ZIPS, pad_zip_sql
from platbook.records import RECORD_TABLES
from platbook.sources.sql import LINE_TABLES
from platbook.sources.tables import TABLE_SCHEMAS

TYPED_TRANSACTIONS = f"""
    SELECT seq, if(regexp_full_match(trans_id, '[0-9]{{1,18}}'), try_cast(trans_id AS BIGINT), NULL) AS trans_number,
           {date("recording_date")} AS recorded_on, {parse_amount("sales_price_amount")} AS price,
           nullif(concat_ws(',',
               if(trans_id IS NOT NULL AND trans_number IS NULL, 'trans_id', NULL),
               if(recording_date IS NOT NULL AND recorded_on IS NULL, 'recording_date', NULL),
               if(sales_price_amount IS NOT NULL AND price IS NULL, 'sales_price_amount', NULL)), '') AS bad_fields
    FROM trans_main
"""

DECLARED_TYPE_CONFORMANCE = f"""
    WITH {LINE_TABLES},
    checked AS (
        SELECT *, CASE WHEN date_type IN ('int', 'bigint') THEN NOT regexp_full_match(value, '[0-9]{{1,18}}')
                       WHEN date_type IN ('decimal', 'money') THEN {parse_amount("value")} IS NULL
                       WHEN date_type = 'date' THEN {date("value")} IS NULL END AS misfit
        FROM record_fields WHERE value IS NOT NULL)
    SELECT record_table AS table_name, field_name, date_type AS declared_type, count(*) AS value_count,
           count(*) FILTER (misfit) AS misfit_count, min(value) FILTER (misfit) AS first_misfit
    FROM checked WHERE misfit IS NOT NULL GROUP BY ALL
"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(max(n) FILTER (value IS NULL), 0) AS null_count, count(value) AS distinct_count,
           max(length(value)) AS max_length,
           first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
           coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
    FROM (SELECT {column} AS value, count(*) AS n FROM {table} GROUP BY ALL)
    """
    for table in RECORD_TABLES
    for column, data_type in map(str.split, TABLE_SCHEMAS[table].split(","))
    if data_type == "string"
)

KEY_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
           coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS null_key_rows,
           count(*) FILTER (complete AND n > 1) AS repeated_keys,
           coalesce(max(n) FILTER (complete), 0) AS max_rows_per_key,
           coalesce(sum(n) FILTER (complete AND found IS NULL), 0)::BIGINT AS orphan_rows
    FROM (SELECT {key_columns}, {key_columns.replace(",", " IS NOT NULL AND")} IS NOT NULL AS complete, count(*) AS n
          FROM {table} GROUP BY {key_columns})
    LEFT JOIN (SELECT DISTINCT {join_keys}, true AS found FROM {related_table}) USING ({join_keys})
    """
    for table, key_columns, related_table, join_keys in (
        ("asmt_main", "row_id", "asmt_building", "row_id"),
        ("asmt_building", BUILDING_KEY, "asmt_main", "row_id"),
        ("asmt_sale", "row_id, sale_seq_num", "asmt_main", "row_id"),
        ("asmt_garage", BUILDING_KEY, "asmt_building", BUILDING_KEY),
        ("asmt_pool", BUILDING_KEY, "asmt_building", BUILDING_KEY),
        ("trans_main", "trans_id", "trans_property", "trans_id"),
        (
            "trans_property",
            "trans_id, property_sequence_number",
            "trans_main",
            "trans_id",
        ),
    )
)

FREQUENT_PARCELS = """
    SELECT import_parcel_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM trans_property WHERE import_parcel_id IS NOT NULL
    GROUP BY import_parcel_id QUALIFY 1000 * estimated_rows > total_rows
"""

DUPLICATE_RECORDINGS = f"""
    WITH {ENTITIES},
    parcel_sets AS (SELECT trans_id, list(import_parcel_id ORDER BY import_parcel_id) AS ids FROM covered GROUP BY ALL)
    SELECT trans_id, min_by(trans_id, seq) OVER alike AS kept_trans_id, count(*) OVER alike AS group_size
    FROM documents JOIN parcel_sets USING (trans_id) WHERE recorded_on IS NOT NULL
    WINDOW alike AS (PARTITION BY recorded_on, data_class_stnd_code, {parse_amount("sales_price_amount")}, ids)
    QUALIFY group_size > 1
"""

WORKLIST_COVERAGE = f"""
    SELECT zip, coalesce(listings, 0) AS times_listed, coalesce(parcels, 0) AS assessment_rows,
           coalesce(properties, 0) AS property_rows
    FROM (SELECT {pad_zip_sql("zipcode")} AS zip, count(*) AS listings FROM zip_worklist GROUP BY ALL)
    FULL JOIN (SELECT property_zip AS zip, count(*) AS parcels FROM asmt_main GROUP BY ALL) USING (zip)
    FULL JOIN (SELECT property_zip AS zip, count(*) AS properties FROM trans_property GROUP BY ALL) USING (zip)
    WHERE zip IS NOT NULL
"""

COUNTY_MONTH_COVERAGE = f"""
    WITH {ENTITIES},
    dated AS (SELECT *, date_trunc('month', recorded_on)::DATE AS month_start FROM documents WHERE fips IS NOT NULL),
    calendar AS (
        SELECT fips, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
        FROM dated GROUP BY fips),
    months AS (
        SELECT fips, month_start, count(trans_id) AS document_count,
               count(*) FILTER (data_class_stnd_code = 'D') AS deed_count,
               count(*) FILTER (data_class_stnd_code = 'D' AND price > 0) AS priced_deeds,
               sum(document_count) OVER (PARTITION BY fips ORDER BY month_start) AS so_far
        FROM calendar LEFT JOIN dated USING (fips, month_start) GROUP BY fips, month_start)
    SELECT * EXCLUDE (so_far), if(document_count > 0, 0, count(*) OVER (PARTITION BY fips, so_far) - 1) AS gap_months
    FROM months
"""

PANEL_LINK_OUTCOMES = f"""
    WITH counted AS (
        SELECT *, property_zip IN {LISTED_ZIPS} AS listed,
               (SELECT count(*) FROM trans_main d WHERE d.trans_id = p.trans_id) AS documents,
               (SELECT count(*) FROM asmt_main m WHERE m.import_parcel_id = p.import_parcel_id) AS assessments,
               (SELECT count(*) FROM asmt_main m LEFT JOIN asmt_building USING (row_id)
                WHERE m.import_parcel_id = p.import_parcel_id AND m.property_zip = p.property_zip) AS parcel_rows
        FROM trans_property p)
    SELECT seq,
           CASE WHEN property_zip IS NULL THEN 'no_zip'
                WHEN NOT listed THEN 'zip_not_listed'
                WHEN documents = 0 THEN 'no_document'
                WHEN import_parcel_id IS NULL THEN 'no_parcel_id'
                WHEN assessments = 0 THEN 'parcel_unknown'
                WHEN parcel_rows = 0 THEN 'other_zip'
                ELSE 'linked' END AS outcome,
           if(outcome = 'linked', documents * parcel_rows, 0) AS panel_rows
    FROM counted
"""

COORDINATE_CONSISTENCY = f"""
    WITH pairs AS (
        SELECT property_zip, {distance("p.point", "m.point")} AS metres,
               p.property_address_latitude = m.property_address_latitude
                   AND p.property_address_longitude = m.property_address_longitude AS same_text
        FROM (SELECT *, {point()} AS point FROM trans_property) p
        JOIN (SELECT *, {point()} AS point FROM asmt_main) m USING (import_parcel_id, property_zip))
    SELECT property_zip, count(*) AS pair_count, count(*) FILTER (same_text) AS text_matches,
           count(metres) AS located_pairs, count(*) FILTER (metres <= 25) AS within_25_m,
           count(*) FILTER (metres > 1000) AS beyond_1000_m, round(max(metres))::BIGINT AS max_distance_m
    FROM pairs GROUP BY ALL
"""
