"""DuckDB SQL reference queries for the market statistics."""

from platbook.functions.sql import parse_amount, date, latest_per_key, number, year
from platbook.linkage.sql import RECOVERED_PARCEL_IDS
from platbook.plans.sql import BUILDING_KEY, ENTITIES
from platbook.quality.sql import DUPLICATE_RECORDINGS

MARKET_SALES = f"WITH {ENTITIES} SELECT trans_id, import_parcel_id, zip, fips, sale_date, price FROM sales"

COMBINED_SALE_HISTORY = f"""
    WITH {ENTITIES},
    notes AS (
        SELECT DISTINCT import_parcel_id, coalesce({date("recording_date")}, {date("document_date")}) AS sale_date,
               {parse_amount("sales_price_amount")} AS price
        FROM asmt_sale JOIN {latest_per_key("asmt_main", "row_id")} USING (row_id)
        WHERE import_parcel_id IS NOT NULL AND sale_date IS NOT NULL AND price >= 1000),
    confirmations AS (
        SELECT import_parcel_id, trans_id, n.sale_date
        FROM sales s JOIN notes n USING (import_parcel_id) WHERE abs(s.sale_date - n.sale_date) <= 30)
    SELECT import_parcel_id, sale_date, price, trans_id,
           if(trans_id IN (SELECT trans_id FROM confirmations), 'both', 'recorder') AS origin
    FROM sales
    UNION ALL
    SELECT import_parcel_id, sale_date, price::DOUBLE, NULL, 'assessor'
    FROM notes ANTI JOIN confirmations USING (import_parcel_id, sale_date)
"""

MULTI_PARCEL_PRICE_ALLOCATION = f"""
    WITH {ENTITIES},
    shares AS (
        SELECT trans_id, import_parcel_id, price, {number("tax_amount")} AS tax, count(*) OVER deed AS parcel_count,
               bool_and(coalesce(tax > 0, false)) OVER deed AS by_tax, sum(tax) OVER deed AS total_tax
        FROM documents JOIN covered USING (trans_id) LEFT JOIN parcels USING (import_parcel_id)
        WHERE data_class_stnd_code = 'D' AND price > 0 WINDOW deed AS (PARTITION BY trans_id))
    SELECT trans_id, import_parcel_id, parcel_count, if(by_tax, 'tax', 'equal') AS basis,
           if(by_tax, price * tax / total_tax, price / parcel_count) AS allocated_price
    FROM shares WHERE parcel_count > 1
"""

PARCEL_YEAR_PANEL = f"""
    WITH {ENTITIES},
    held AS (SELECT *, unnest(generate_series(sale_year, (SELECT max(sale_year) FROM sales))) AS panel_year FROM sales)
    SELECT import_parcel_id, panel_year, count(*) FILTER (sale_year = panel_year) AS sale_count,
           max(sale_date) AS last_sale_date, last(price ORDER BY sale_date, trans_id) AS last_price,
           panel_year - max(sale_year) AS years_since_sale
    FROM held GROUP BY import_parcel_id, panel_year
"""

BUILDING_STATE_AT_SALE = f"""
    WITH {ENTITIES},
    buildings AS (
        SELECT import_parcel_id, {year("year_built")} AS built, {year("effective_year_built")} AS renovated
        FROM parcels JOIN {latest_per_key("asmt_building", "row_id", order="seq")} USING (row_id))
    SELECT trans_id, import_parcel_id, sale_date, price, built AS year_built,
           CASE WHEN built IS NULL THEN 'unknown' WHEN sale_year >= greatest(built, renovated) THEN 'as_described'
                WHEN sale_year >= built THEN 'not_yet_renovated' ELSE 'not_yet_built' END AS building_state
    FROM sales LEFT JOIN buildings USING (import_parcel_id)
"""

REPEAT_SALE_PAIRS = f"""
    WITH {ENTITIES}
    SELECT trans_id, import_parcel_id, sale_date, price, prior_trans_id, prior_sale_date, prior_price, holding_days,
           ln(price / prior_price) * 365.25 / nullif(holding_days, 0) AS annual_log_return
    FROM sale_steps WHERE prior_trans_id IS NOT NULL
"""

FLIP_RATES = f"""
    WITH {ENTITIES}
    SELECT zip, sale_year, count(*) AS sale_count, count(*) FILTER (holding_days BETWEEN 1 AND 365) AS flip_count,
           flip_count / sale_count AS flip_rate,
           median(price / prior_price) FILTER (holding_days BETWEEN 1 AND 365) AS median_price_ratio
    FROM sale_steps WHERE zip IS NOT NULL GROUP BY zip, sale_year
"""

TOP_APPRECIATING_ZIPS = f"""
    WITH {ENTITIES},
    returns AS (
        SELECT fips, zip, count(*) AS pair_count,
               median(ln(price / prior_price) * 365.25 / holding_days) AS median_return
        FROM sale_steps WHERE holding_days >= 365 AND fips IS NOT NULL AND zip IS NOT NULL GROUP BY ALL)
    SELECT fips, row_number() OVER (PARTITION BY fips ORDER BY median_return DESC, zip) AS zip_rank,
           zip, pair_count, median_return
    FROM returns WHERE pair_count >= 5 QUALIFY zip_rank <= 5
"""

HOLDING_TIME_SURVIVAL = f"""
    WITH {ENTITIES},
    spells AS (
        SELECT fips, (coalesce(next_sale_date, (SELECT max(sale_date) FROM sales)) - sale_date) // 365 AS years_held,
               count(next_sale_date) AS resold, count(*) - count(next_sale_date) AS censored
        FROM sale_steps WHERE fips IS NOT NULL GROUP BY fips, years_held),
    risks AS (
        SELECT *, (sum(resold + censored) OVER (PARTITION BY fips ORDER BY years_held DESC))::BIGINT AS at_risk
        FROM spells)
    SELECT fips, years_held, at_risk, resold, censored,
           product(1 - resold / at_risk) OVER (PARTITION BY fips ORDER BY years_held) AS survival
    FROM risks
"""

ZIP_YEAR_PRICES = f"""
    WITH {ENTITIES},
    summary AS (
        SELECT zip, sale_year, count(*) AS sale_count, avg(price) AS mean_price,
               quantile_cont(price, 0.25) AS p25_price, median(price) AS median_price,
               quantile_cont(price, 0.75) AS p75_price
        FROM sales WHERE zip IS NOT NULL GROUP BY ALL)
    SELECT s.*, s.median_price / b.median_price AS median_ratio
    FROM summary s LEFT JOIN summary b ON b.zip = s.zip AND b.sale_year = s.sale_year - 1
"""

TRAILING_MEDIAN_PRICES = f"""
    WITH {ENTITIES},
    calendar AS (
        SELECT fips, unnest(generate_series(
            date_trunc('month', min(sale_date)), max(sale_date), INTERVAL 1 MONTH))::DATE AS month_start
        FROM sales WHERE fips IS NOT NULL GROUP BY fips)
    SELECT c.fips, month_start, count(price) AS sale_count, median(price) AS median_price
    FROM calendar c LEFT JOIN sales s ON s.fips = c.fips AND date_diff('month', sale_date, month_start) BETWEEN 0 AND 11
    GROUP BY ALL
"""

_OUTLIERS_TEMPLATE = """
    centred AS (
        SELECT *, median(ln(price)) OVER (PARTITION BY zip, sale_year) AS centre
        FROM {sales} WHERE zip IS NOT NULL QUALIFY count(*) OVER (PARTITION BY zip, sale_year) >= 5),
    spread AS (SELECT *, median(abs(ln(price) - centre)) OVER (PARTITION BY zip, sale_year) AS deviation FROM centred)
    SELECT trans_id, zip, sale_year, price, exp(centre) AS typical_price,
           (ln(price) - centre) / (1.4826 * deviation) AS robust_z
    FROM spread WHERE deviation > 0 AND abs(robust_z) > 3.5
"""
PRICE_OUTLIERS = f"WITH {ENTITIES}, {_OUTLIERS_TEMPLATE.format(sales='sales')}"

STUDY_FILE_OUTCOMES = f"""
    WITH filled AS (
        SELECT p.* REPLACE (coalesce(import_parcel_id, recovered_parcel_id) AS import_parcel_id)
        FROM trans_property p LEFT JOIN ({RECOVERED_PARCEL_IDS}) USING (seq)),
    repeats AS ({DUPLICATE_RECORDINGS.replace("trans_property", "filled")}),
    {ENTITIES.replace("trans_property", "filled")},
    screened AS (
        SELECT s.*, b.seq AS building_seq,
               CASE WHEN trans_id IN (SELECT trans_id FROM repeats WHERE trans_id <> kept_trans_id) THEN 'duplicate'
                    WHEN sales_price_amount_stnd_code = 'NM' THEN 'non_market'
                    WHEN b.seq IS NULL THEN 'no_building'
                    WHEN coalesce(property_land_use_stnd_code, '') NOT IN ('RS10', 'RC20', 'RM30') THEN 'not_a_home'
                    WHEN {year("year_built")} > sale_year THEN 'built_later' END AS reason
        FROM sales s JOIN documents USING (trans_id) LEFT JOIN parcels USING (import_parcel_id)
        LEFT JOIN {latest_per_key("asmt_building", "row_id", order="seq")} b USING (row_id)),
    outliers AS (WITH {_OUTLIERS_TEMPLATE.format(sales="(FROM screened WHERE reason IS NULL)")})
    SELECT trans_id, d.fips,
           CASE WHEN s.price IS NULL THEN 'not_a_sale' WHEN trans_id IN (SELECT trans_id FROM outliers) THEN 'outlier'
                ELSE coalesce(reason, 'kept') END AS outcome,
           import_parcel_id, zip, sale_date, s.price, building_seq
    FROM documents d LEFT JOIN screened s USING (trans_id)
"""

SALES_VOLUME_ROLLUP = f"""
    WITH {ENTITIES}
    SELECT CASE grouping(state, fips, zip) WHEN 0 THEN 'zip' WHEN 1 THEN 'county' WHEN 3 THEN 'state' ELSE 'all' END
               AS geo_level,
           sale_year, state, fips, zip, count(*) AS sale_count, count(DISTINCT import_parcel_id) AS parcel_count,
           sum(price) AS total_price
    FROM sales GROUP BY sale_year, ROLLUP (state, fips, zip)
"""

TURNOVER_RATES = f"""
    WITH {ENTITIES},
    years AS (SELECT unnest(generate_series(min(sale_year), max(sale_year))) AS sale_year FROM sales)
    SELECT property_zip AS zip, sale_year, count(*) AS stock_count, count(sold) AS sold_count,
           count(sold) / count(*) AS turnover
    FROM (FROM parcels, years)
    LEFT JOIN (SELECT DISTINCT import_parcel_id, sale_year, true AS sold FROM sales) USING (import_parcel_id, sale_year)
    WHERE property_zip IS NOT NULL GROUP BY ALL
"""

HOUSING_STOCK_PROFILE = f"""
    WITH stock AS (
        SELECT property_zip AS zip, coalesce(property_land_use_stnd_code, 'unknown') AS land_use,
               {year("year_built")} AS built, {number("building_area_sq_ft")} AS area, garage, pool
        FROM {latest_per_key("asmt_building", "row_id", "building_or_improvement_number")}
        JOIN {latest_per_key("asmt_main", "row_id")} USING (row_id)
        LEFT JOIN (SELECT DISTINCT {BUILDING_KEY}, true AS garage FROM asmt_garage) USING ({BUILDING_KEY})
        LEFT JOIN (SELECT DISTINCT {BUILDING_KEY}, true AS pool FROM asmt_pool) USING ({BUILDING_KEY})
        WHERE property_zip IS NOT NULL)
    SELECT zip, land_use, count(*) AS building_count, count(*) FILTER (built < 1960) AS built_to_1959,
           count(*) FILTER (built BETWEEN 1960 AND 1989) AS built_1960_1989,
           count(*) FILTER (built > 1989) AS built_from_1990, count(*) - count(built) AS year_unknown,
           median(area) FILTER (area > 0) AS median_area, count(garage) / count(*) AS garage_share,
           count(pool) / count(*) AS pool_share
    FROM stock GROUP BY ALL
"""

CASH_PURCHASE_SHARE = f"""
    WITH {ENTITIES},
    financed AS (
        SELECT s.trans_id
        FROM documents JOIN covered USING (trans_id) JOIN sales s USING (import_parcel_id)
        WHERE data_class_stnd_code = 'M' AND recorded_on - sale_date BETWEEN 0 AND 14)
    SELECT zip, sale_year, count(*) AS sale_count, count(*) FILTER (trans_id NOT IN (FROM financed)) AS cash_count,
           cash_count / sale_count AS cash_share
    FROM sales WHERE zip IS NOT NULL GROUP BY zip, sale_year
"""

FORECLOSURE_OUTCOMES = f"""
    WITH {ENTITIES}
    SELECT f.trans_id, import_parcel_id, recorded_on AS foreclosure_date,
           last(s.price ORDER BY sale_date, s.trans_id) FILTER (sale_date <= recorded_on) AS prior_price,
           first(s.price ORDER BY sale_date, s.trans_id) FILTER (sale_date > recorded_on) AS next_price,
           min(sale_date - recorded_on) FILTER (sale_date > recorded_on) AS days_to_sale,
           next_price / prior_price AS price_ratio
    FROM (FROM documents JOIN covered USING (trans_id)) f LEFT JOIN sales s USING (import_parcel_id)
    WHERE data_class_stnd_code = 'F' AND recorded_on IS NOT NULL
    GROUP BY f.trans_id, import_parcel_id, recorded_on
"""

SALES_WITH_ASSESSMENT_AT_SALE = f"""
    WITH {ENTITIES}
    SELECT trans_id, s.import_parcel_id, sale_date, price, assessment_year, roll, tax_amount, lot_size_acres,
           no_of_buildings
    FROM sales s
    ASOF LEFT JOIN assessments a ON a.import_parcel_id = s.import_parcel_id AND assessment_year <= sale_year
"""

ASSESSMENT_RATIO_STUDY = f"""
    WITH {ENTITIES},
    ratios AS (
        SELECT s.fips, sale_year, price, {number("assessed_value")} AS assessed, assessed / price AS ratio,
               median(ratio) OVER (PARTITION BY s.fips, sale_year) AS median_ratio
        FROM sales s
        JOIN {latest_per_key("(FROM rolls WHERE roll = 'history')", "import_parcel_id", "assessment_year")} h
            ON h.import_parcel_id = s.import_parcel_id AND assessment_year = sale_year
        WHERE assessed > 0 AND s.fips IS NOT NULL)
    SELECT fips, sale_year, count(*) AS sale_count, median_ratio,
           100 * avg(abs(ratio - median_ratio)) / median_ratio AS dispersion,
           avg(ratio) / (sum(assessed) / sum(price)) AS price_related_differential
    FROM ratios GROUP BY fips, sale_year, median_ratio
"""

EFFECTIVE_TAX_RATES = f"""
    WITH {ENTITIES},
    billed AS (
        SELECT p.fips, import_parcel_id, price, {number("tax_amount")} AS tax
        FROM parcels p JOIN sales USING (import_parcel_id)
        WHERE p.fips IS NOT NULL AND tax > 0 AND {year("tax_year")} - sale_year BETWEEN 0 AND 2
        QUALIFY row_number() OVER (PARTITION BY import_parcel_id ORDER BY sale_date DESC, trans_id DESC) = 1),
    fifths AS (
        SELECT *, ceil(5 * row_number() OVER (PARTITION BY fips ORDER BY price, import_parcel_id)
                       / count(*) OVER (PARTITION BY fips))::BIGINT AS price_fifth
        FROM billed)
    SELECT fips, price_fifth, count(*) AS parcel_count, median(tax / price) AS median_rate FROM fifths GROUP BY ALL
"""
