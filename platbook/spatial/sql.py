"""DuckDB reference queries for the spatial analyses, using brute-force pairwise distances."""

from platbook.functions.sql import distance, point
from platbook.plans.sql import ENTITIES

COMPARABLE_SALES = f"""
    WITH {ENTITIES},
    pairs AS (
        SELECT s.trans_id, c.trans_id AS comp_trans_id, c.sale_date AS comp_date, c.price AS comp_price,
               round({distance("s.point", "c.point")})::BIGINT AS distance_m
        FROM sales s JOIN sales c ON c.sale_date BETWEEN s.sale_date - 365 AND s.sale_date - 1
        WHERE c.import_parcel_id <> s.import_parcel_id)
    SELECT trans_id,
           row_number() OVER (PARTITION BY trans_id ORDER BY distance_m, comp_date DESC, comp_trans_id) AS comp_rank,
           comp_trans_id, distance_m, comp_price
    FROM pairs WHERE distance_m <= 500 QUALIFY comp_rank <= 5
"""

NEARBY_FORECLOSURES = f"""
    WITH {ENTITIES},
    sites AS (
        SELECT import_parcel_id AS foreclosed, {point()} AS point, recorded_on
        FROM trans_property JOIN documents USING (trans_id) WHERE data_class_stnd_code = 'F'),
    pairs AS (
        SELECT trans_id, foreclosed, round({distance("s.point", "f.point")}) AS metres
        FROM sales s JOIN sites f ON recorded_on BETWEEN sale_date - 365 AND sale_date - 1
        WHERE foreclosed <> import_parcel_id AND metres <= 250)
    SELECT trans_id, count(DISTINCT foreclosed) FILTER (metres <= 100) AS parcels_within_100_m,
           count(DISTINCT foreclosed) AS parcels_within_250_m
    FROM sales LEFT JOIN pairs USING (trans_id) WHERE point IS NOT NULL GROUP BY trans_id
"""

REPAIRED_ZIPS = rf"""
    WITH assessed AS (
        SELECT seq, property_zip, {point()} AS point,
               coalesce(regexp_full_match(property_zip, '[0-9]{{5}}') AND property_zip <> '00000', false) AS good,
               regexp_replace(trim(property_zip, ' '), '-[0-9]{{4}}\z', '') AS cut,
               nullif(if(regexp_full_match(cut, '[0-9]{{4,5}}'), lpad(cut, 5, '0'), NULL), '00000') AS tidied
        FROM asmt_main),
    pairs AS (
        SELECT b.seq, g.seq AS donor, g.property_zip, round({distance("b.point", "g.point")}) AS metres
        FROM assessed b, assessed g WHERE NOT b.good AND g.good AND metres <= 250),
    neighbours AS (SELECT seq, first(property_zip ORDER BY metres, donor) AS borrowed FROM pairs GROUP BY seq)
    SELECT seq, property_zip, coalesce(tidied, borrowed) AS repaired_zip,
           CASE WHEN tidied IS NOT NULL THEN 'format' WHEN borrowed IS NOT NULL THEN 'neighbour' ELSE 'none' END
               AS repaired_by
    FROM assessed LEFT JOIN neighbours USING (seq) WHERE NOT good
"""

ZIP_TRACT_CROSSWALK = f"""
    WITH {ENTITIES}
    SELECT property_zip, fips, census_tract, count(*) AS parcel_count,
           parcel_count / sum(parcel_count) OVER (PARTITION BY property_zip) AS share_of_zip,
           parcel_count / sum(parcel_count) OVER (PARTITION BY fips, census_tract) AS share_of_tract,
           row_number() OVER (PARTITION BY fips, census_tract ORDER BY parcel_count DESC, property_zip) = 1
               AS is_main_zip
    FROM parcels WHERE property_zip IS NOT NULL AND fips IS NOT NULL AND census_tract IS NOT NULL
    GROUP BY property_zip, fips, census_tract
"""
