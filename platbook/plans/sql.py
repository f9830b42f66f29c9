"""DuckDB SQL definitions of the output tables and their intermediate steps."""

from platbook.functions.sql import date, latest_per_key, listed, number, point, year
from platbook.plans.columns import (
    ASSESSMENT_SALE_COLUMNS,
    BUILDING_COLUMNS,
    CHARACTERISTIC_COLUMNS,
    PROJECTED_COLUMNS,
    LINKED_SALE_COLUMNS,
    PANEL_COLUMNS,
    SALE_FACT_COLUMNS,
    TRANSACTION_COLUMNS,
)
from platbook.records import LOCATION_TABLES, RECORD_TABLES
from platbook.sources.data_folder import EXAMPLE_ZIP
from platbook.sources.sql import LINE_TABLES, delivered_subquery

BUILDING_KEY = "row_id, building_or_improvement_number"


def pad_zip_sql(zipcode: str) -> str:
    return f"if(length({zipcode}) < 5, lpad({zipcode}, 5, '0'), {zipcode})"


LISTED_ZIPS = f"(SELECT DISTINCT {pad_zip_sql('zipcode')} AS zip FROM zip_worklist WHERE zipcode IS NOT NULL)"


def zip_slice_sql(table: str, zips: str = LISTED_ZIPS) -> str:
    """Build a subquery that selects a record table's rows for each ZIP in ``zips``."""
    key = RECORD_TABLES[table].key
    location_sql = f"(SELECT *, property_zip AS zip FROM {LOCATION_TABLES[key]} WHERE property_zip IN {zips})"
    if table == LOCATION_TABLES[key]:
        return location_sql
    return f"(SELECT t.*, zip FROM {table} t JOIN (SELECT DISTINCT {key}, zip FROM {location_sql}) USING ({key}))"


def _projection_sql(table: str) -> str:
    return f"SELECT {listed(PROJECTED_COLUMNS[table])} FROM {table}"


def _rollup_sql(table: str, source: str, keys: str = BUILDING_KEY) -> str:
    code_column, *measure_columns = PROJECTED_COLUMNS[table][2:]
    measure_aggs = ", ".join(
        f"first({name} ORDER BY seq) FILTER ({name} IS NOT NULL) AS {name}"
        for name in measure_columns
    )
    return f"""
        SELECT {keys}, string_agg({code_column}, ',' ORDER BY seq) AS {code_column}, {measure_aggs}
        FROM {source} WHERE row_id IS NOT NULL AND building_or_improvement_number IS NOT NULL GROUP BY ALL
    """


PARCEL_COLUMNS = _projection_sql("asmt_main")
BUILDING_ATTRIBUTES = _projection_sql("asmt_building")
ASSESSOR_SALE_COLUMNS = _projection_sql("asmt_sale")
GARAGE_COLUMNS = _projection_sql("asmt_garage")
POOL_COLUMNS = _projection_sql("asmt_pool")
DOCUMENT_COLUMNS = _projection_sql("trans_main")
PROPERTY_COLUMNS = _projection_sql("trans_property")

GARAGES_PER_BUILDING = _rollup_sql("asmt_garage", "asmt_garage")
GARAGE_CODES = f"SELECT {BUILDING_KEY}, garage_stnd_code FROM ({GARAGES_PER_BUILDING})"
GARAGE_MEASURES = f"SELECT * EXCLUDE (garage_stnd_code) FROM ({GARAGES_PER_BUILDING})"
POOLS_PER_BUILDING = _rollup_sql("asmt_pool", "asmt_pool")
POOL_CODES = f"SELECT {BUILDING_KEY}, pool_stnd_code FROM ({POOLS_PER_BUILDING})"
POOL_SIZES = f"SELECT * EXCLUDE (pool_stnd_code) FROM ({POOLS_PER_BUILDING})"

BUILDINGS_WITH_GARAGES = f"SELECT * FROM ({BUILDING_ATTRIBUTES}) LEFT JOIN ({GARAGES_PER_BUILDING}) USING ({BUILDING_KEY})"

_BUILDINGS = f"""(
    SELECT * FROM asmt_building
    LEFT JOIN ({GARAGES_PER_BUILDING}) USING ({BUILDING_KEY}) LEFT JOIN ({POOLS_PER_BUILDING}) USING ({BUILDING_KEY})
)"""
_CHARACTERISTICS = f"""(
    SELECT {listed(CHARACTERISTIC_COLUMNS)}, m.seq AS parcel_seq, b.seq AS building_seq
    FROM asmt_main m LEFT JOIN {_BUILDINGS} b USING (row_id)
)"""

BUILDINGS_WITH_AMENITIES = f"SELECT {listed(BUILDING_COLUMNS)} FROM {_BUILDINGS}"
PROPERTY_CHARACTERISTICS = (
    f"SELECT {listed(CHARACTERISTIC_COLUMNS)} FROM {_CHARACTERISTICS}"
)
CHARACTERISTICS_WITH_PANEL_NAMES = f"""
    SELECT * RENAME (property_address_latitude AS za_lat, property_address_longitude AS za_long)
    FROM ({PROPERTY_CHARACTERISTICS})
"""

ASSESSMENT_SALES = f"""
    SELECT {listed(ASSESSMENT_SALE_COLUMNS)}
    FROM {_CHARACTERISTICS} LEFT JOIN ({ASSESSOR_SALE_COLUMNS}) USING (row_id) WHERE property_zip IN {LISTED_ZIPS}
"""

TRANSACTION_PROPERTIES = f"""
    SELECT {listed(TRANSACTION_COLUMNS)}
    FROM trans_main JOIN trans_property USING (trans_id) WHERE property_zip IN {LISTED_ZIPS}
"""
SALE_FACTS = f"SELECT {listed(SALE_FACT_COLUMNS)} FROM ({TRANSACTION_PROPERTIES})"

# Panel select list. Expects the aliases ``d`` (documents), ``p`` (properties) and ``c`` (characteristics).
_PANEL_VALUES = """
    c.* EXCLUDE (property_address_latitude, property_address_longitude),
    d.recording_date, d.sales_price_amount, d.sales_price_amount_stnd_code, d.property_use_stnd_code,
    p.property_address_latitude, p.property_address_longitude,
    c.property_address_latitude AS za_lat, c.property_address_longitude AS za_long,
    if(p.property_address_latitude = c.property_address_latitude, 1, 0)::BIGINT AS lat_match,
    if(p.property_address_longitude = c.property_address_longitude, 1, 0)::BIGINT AS long_match,
    if(c.import_parcel_id IS NULL, NULL, row_number() OVER (
        PARTITION BY c.property_zip, c.import_parcel_id
        ORDER BY d.recording_date NULLS LAST, d.seq, p.seq, c.parcel_seq, c.building_seq)) AS trans_num
"""


def sales_panel_sql(documents_table: str, properties_table: str) -> str:
    """Build the sales panel query for the given document and property tables."""
    return f"""
        SELECT {listed(PANEL_COLUMNS)} FROM (
            SELECT {_PANEL_VALUES}
            FROM {documents_table} d
            JOIN {properties_table} p ON p.trans_id = d.trans_id
            JOIN {_CHARACTERISTICS} c ON c.import_parcel_id = p.import_parcel_id AND c.property_zip = p.property_zip
            WHERE p.property_zip IN {LISTED_ZIPS})
    """


SALES_PANEL = sales_panel_sql("trans_main", "trans_property")
LINKED_SALES = f"SELECT {listed(LINKED_SALE_COLUMNS)} FROM ({SALES_PANEL})"
COORDINATE_MATCHES = f"""
    SELECT property_zip, import_parcel_id, property_address_latitude, property_address_longitude, za_lat, za_long,
           lat_match, long_match
    FROM ({SALES_PANEL})
"""
PARCEL_HISTORIES = f"""
    SELECT property_zip, import_parcel_id, recording_date, sales_price_amount, {BUILDING_KEY}, trans_num
    FROM ({SALES_PANEL}) ORDER BY property_zip, import_parcel_id, trans_num
"""


def _compat_slice_sql(table: str) -> str:
    """Build a subquery that slices a table by ZIP using a null-safe join to a key list that retains duplicates."""
    key = RECORD_TABLES[table].key
    return f"""(
        SELECT t.* REPLACE ([t.seq, k.seq] AS seq), k.zip
        FROM {table} t JOIN {zip_slice_sql(LOCATION_TABLES[key])} k ON t.{key} IS NOT DISTINCT FROM k.{key}
    )"""


_COMPAT_CHARACTERISTICS = f"""
    buildings AS (
        SELECT * FROM {_compat_slice_sql("asmt_building")}
        LEFT JOIN ({_rollup_sql("asmt_garage", _compat_slice_sql("asmt_garage"), f"zip, {BUILDING_KEY}")}) USING (zip, {BUILDING_KEY})
        LEFT JOIN ({_rollup_sql("asmt_pool", _compat_slice_sql("asmt_pool"), f"zip, {BUILDING_KEY}")}) USING (zip, {BUILDING_KEY})),
    described AS (
        SELECT m.* RENAME (seq AS parcel_seq), b.* EXCLUDE (row_id, zip) RENAME (seq AS building_seq)
        FROM asmt_main m LEFT JOIN buildings b ON b.zip = m.property_zip AND b.row_id IS NOT DISTINCT FROM m.row_id)
"""

# Compat tables with a ``place`` sort key that orders the rows within each ZIP's export.
COMPAT_ASSESSMENTS_WITH_SORT_KEY = f"""(
    WITH {_COMPAT_CHARACTERISTICS}
    SELECT c.*, s.* EXCLUDE (row_id, fips), (parcel_seq, building_seq, s.seq) AS place
    FROM described c
    LEFT JOIN {_compat_slice_sql("asmt_sale")} s ON s.zip = property_zip AND s.row_id IS NOT DISTINCT FROM c.row_id
    WHERE property_zip IN {LISTED_ZIPS}
)"""
COMPAT_TRANSACTIONS_WITH_SORT_KEY = f"""(
    SELECT d.*, p.* EXCLUDE (trans_id), (d.seq, p.seq) AS place
    FROM {_compat_slice_sql("trans_main")} d
    JOIN trans_property p ON p.property_zip = d.zip AND p.trans_id IS NOT DISTINCT FROM d.trans_id
)"""
COMPAT_PANEL_WITH_SORT_KEY = f"""(
    WITH {_COMPAT_CHARACTERISTICS}
    SELECT {_PANEL_VALUES}, (c.import_parcel_id, d.recording_date, d.seq, p.seq, c.parcel_seq, c.building_seq) AS place
    FROM {_compat_slice_sql("trans_main")} d
    JOIN trans_property p ON p.property_zip = d.zip AND p.trans_id IS NOT DISTINCT FROM d.trans_id
    JOIN described c ON c.property_zip = d.zip AND c.import_parcel_id IS NOT DISTINCT FROM p.import_parcel_id
)"""

COMPAT_ASSESSMENT_SALES = (
    f"SELECT {listed(ASSESSMENT_SALE_COLUMNS)} FROM {COMPAT_ASSESSMENTS_WITH_SORT_KEY}"
)
COMPAT_TRANSACTION_PROPERTIES = (
    f"SELECT {listed(TRANSACTION_COLUMNS)} FROM {COMPAT_TRANSACTIONS_WITH_SORT_KEY}"
)
COMPAT_SALES_PANEL = f"SELECT {listed(PANEL_COLUMNS)} FROM {COMPAT_PANEL_WITH_SORT_KEY}"

COMPAT_SURPLUS = f"""
    SELECT zip, coalesce(plain, 0) AS panel_rows, compat_rows, 1 - panel_rows / compat_rows AS surplus_share
    FROM (SELECT property_zip AS zip, count(*) AS compat_rows FROM ({COMPAT_SALES_PANEL}) GROUP BY ALL)
    LEFT JOIN (SELECT property_zip AS zip, count(*) AS plain FROM ({SALES_PANEL}) GROUP BY ALL) USING (zip)
"""

DOCUMENT_PANEL = f"""
    WITH totals AS (
        SELECT row_id, count(*) AS buildings, sum({number("building_area_sq_ft")}) AS total_area,
               min({year("year_built")}) AS oldest_year
        FROM {latest_per_key("asmt_building", "row_id", "building_or_improvement_number")} GROUP BY row_id)
    SELECT property_zip, import_parcel_id, trans_id, recording_date, sales_price_amount, row_id,
           coalesce(buildings, 0) AS building_count, total_area, oldest_year,
           row_number() OVER (
               PARTITION BY property_zip, import_parcel_id ORDER BY recording_date NULLS LAST, trans_id) AS document_num
    FROM (SELECT DISTINCT property_zip, import_parcel_id, trans_id FROM {zip_slice_sql("trans_property")})
    JOIN {latest_per_key("trans_main", "trans_id")} USING (trans_id)
    JOIN {latest_per_key("asmt_main", "property_zip", "import_parcel_id")} USING (property_zip, import_parcel_id)
    LEFT JOIN totals USING (row_id)
"""

PARCELS_OF_ONE_ZIP = f"SELECT * FROM asmt_main WHERE property_zip = '{EXAMPLE_ZIP}'"
PROPERTIES_OF_LISTED_ZIPS = f"SELECT * FROM {zip_slice_sql('trans_property')}"
DOCUMENTS_OF_LISTED_ZIPS = f"SELECT * FROM {zip_slice_sql('trans_main')}"
PADDED_LISTED_ZIPS = (
    f"SELECT zipcode, {pad_zip_sql('zipcode')} AS zip FROM zip_worklist"
)

ZIP_FIRST_APPEARANCES = """
    SELECT row_number() OVER (ORDER BY min(seq)) AS catalog_no, property_zip, min(seq) AS seq
    FROM asmt_main GROUP BY property_zip
"""

KEY_LISTS = " UNION ALL ".join(
    f"SELECT '{key}' AS key_name, {key} AS record_key, zip FROM {zip_slice_sql(table)}"
    for key, table in LOCATION_TABLES.items()
)

CHILDREN_OF_LISTED_ZIPS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, zip, seq, row_id FROM {zip_slice_sql(table)}"
    for table in ("asmt_building", "asmt_sale", "asmt_garage", "asmt_pool")
)

STAGED_AND_DELIVERED_GARAGES = f"""
    WITH {LINE_TABLES}
    SELECT 'staged' AS origin, * FROM asmt_garage
    UNION ALL BY NAME
    SELECT 'update' AS origin, * FROM {delivered_subquery("asmt_garage", [*PROJECTED_COLUMNS["asmt_garage"], "fips", "filler_02"])}
"""

# Common table expressions for the domain entities used by the analyses.
ENTITIES = f"""
    documents AS (
        SELECT *, {date("recording_date")} AS recorded_on, {number("sales_price_amount")} AS price
        FROM {latest_per_key("trans_main", "trans_id")}),
    covered AS (
        SELECT DISTINCT trans_id, import_parcel_id
        FROM trans_property WHERE trans_id IS NOT NULL AND import_parcel_id IS NOT NULL),
    sales AS (
        SELECT trans_id, import_parcel_id, property_zip AS zip, fips, state, recorded_on AS sale_date,
               year(recorded_on) AS sale_year, price, {point()} AS point,
               left(property_address_census_tract_and_block, 11) AS tract
        FROM documents
        JOIN {latest_per_key("(FROM trans_property WHERE import_parcel_id IS NOT NULL)", "trans_id", order="seq")}
            USING (trans_id)
        WHERE data_class_stnd_code = 'D' AND recorded_on IS NOT NULL AND price >= 1000
          AND trans_id IN (SELECT trans_id FROM covered GROUP BY trans_id HAVING count(*) = 1)),
    sale_steps AS (
        SELECT *, lag(trans_id) OVER history AS prior_trans_id, lag(sale_date) OVER history AS prior_sale_date,
               lag(price) OVER history AS prior_price, sale_date - lag(sale_date) OVER history AS holding_days,
               lead(sale_date) OVER history AS next_sale_date
        FROM sales WINDOW history AS (PARTITION BY import_parcel_id ORDER BY sale_date, trans_id)),
    parcels AS {latest_per_key("asmt_main", "import_parcel_id")},
    rolls AS (
        SELECT *, {year("tax_year")} AS assessment_year
        FROM (SELECT 'current' AS roll, * FROM asmt_main
              UNION ALL BY NAME SELECT 'history' AS roll, * FROM asmt_history)),
    assessments AS {latest_per_key("rolls", "import_parcel_id", "assessment_year", order="roll, seq DESC")}
"""
