"""DuckDB reference queries for the output of the streaming jobs after all input has been processed."""

from platbook.functions.sql import date, latest_per_key, listed, number
from platbook.plans.columns import PROJECTED_COLUMNS
from platbook.plans.sql import ENTITIES, LISTED_ZIPS
from platbook.sources.sql import LINE_TABLES, delivered_subquery

STAGED_LINES = f"""
    WITH {LINE_TABLES}
    SELECT line_id, batch_no, record_table AS table_name,
           string_agg(coalesce(value, ''), '|' ORDER BY ordinal) AS record_text
    FROM record_fields GROUP BY ALL
"""

CURRENT_ASSESSMENTS = f"""
    WITH {LINE_TABLES},
    versions AS (FROM asmt_main UNION ALL BY NAME FROM {delivered_subquery("asmt_main", PROJECTED_COLUMNS["asmt_main"])})
    SELECT {listed(PROJECTED_COLUMNS["asmt_main"])}, line_id AS last_line_id
    FROM {latest_per_key("versions", "row_id", order="line_id DESC NULLS LAST, seq DESC")}
"""

TIMELY_PAIRS = """
    SELECT d.seq AS document_seq, p.seq AS property_seq, d.trans_id, recording_date, sales_price_amount,
           import_parcel_id, property_zip
    FROM trans_main d LEFT JOIN trans_property p
        ON p.trans_id = d.trans_id AND p.loaded_at BETWEEN d.loaded_at - INTERVAL 7 DAY AND d.loaded_at + INTERVAL 7 DAY
"""

LINKED_PROPERTIES = f"""
    SELECT p.seq AS property_seq, m.seq AS assessment_seq, property_zip, trans_id, import_parcel_id, row_id,
           if(p.property_address_latitude = m.property_address_latitude, 1, 0)::BIGINT AS lat_match,
           if(p.property_address_longitude = m.property_address_longitude, 1, 0)::BIGINT AS long_match
    FROM trans_property p LEFT JOIN asmt_main m USING (property_zip, import_parcel_id)
    WHERE property_zip IN {LISTED_ZIPS}
"""

MONTHLY_VOLUME = f"""
    WITH first_arrivals AS (
        SELECT *, {date("recording_date")} AS recorded_on, {number("sales_price_amount")} AS price
        FROM {latest_per_key("trans_main", "trans_id", order="loaded_at, seq")})
    SELECT fips, date_trunc('month', recorded_on)::DATE AS month_start, count(*) AS document_count,
           count(*) FILTER (data_class_stnd_code = 'D') AS deed_count,
           coalesce(sum(price) FILTER (data_class_stnd_code = 'D' AND price > 0), 0) AS deed_volume,
           count(*) FILTER (loaded_at::DATE - recorded_on > 30) AS late_count
    FROM first_arrivals WHERE fips IS NOT NULL AND recorded_on IS NOT NULL GROUP BY ALL
"""

PARCEL_DOCUMENTS = f"""
    WITH {ENTITIES}
    SELECT import_parcel_id, trans_id, recording_date, sales_price_amount, data_class_stnd_code,
           row_number() OVER (
               PARTITION BY import_parcel_id ORDER BY recording_date NULLS LAST, trans_id) AS document_num
    FROM covered JOIN documents USING (trans_id)
"""

RECORDING_EPISODES = f"""
    WITH {ENTITIES},
    recordings AS (
        SELECT DISTINCT import_parcel_id, trans_id, {date("recording_date")} AS day
        FROM trans_main JOIN covered USING (trans_id) WHERE day IS NOT NULL),
    gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY import_parcel_id ORDER BY day) AS gap FROM recordings),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY import_parcel_id ORDER BY day) AS episode FROM gaps)
    SELECT import_parcel_id, min(day) AS first_date, max(day) AS last_date, count(*) AS event_count
    FROM numbered GROUP BY import_parcel_id, episode
"""
