"""DuckDB SQL reference queries for rule-based record linkage."""

from string import ascii_lowercase, ascii_uppercase

from platbook.functions.sql import letters_and_digits

_MATCH_KEYS = f"""
    {letters_and_digits("unformatted_assessor_parcel_number")} AS number_key,
    {letters_and_digits("property_full_street_address")} AS address_key
"""

RECOVERED_PARCEL_IDS = f"""
    WITH assessed AS (SELECT import_parcel_id AS id, property_zip, {_MATCH_KEYS} FROM asmt_main WHERE id IS NOT NULL)
    SELECT seq,
           CASE WHEN len(by_number) = 1 THEN by_number[1] WHEN len(by_address) = 1 THEN by_address[1] END
               AS recovered_parcel_id,
           CASE WHEN len(by_number) = 1 THEN 'parcel_number' WHEN len(by_address) = 1 THEN 'address'
                WHEN by_number IS NULL AND by_address IS NULL THEN 'none' ELSE 'ambiguous' END AS matched_by
    FROM (SELECT seq, property_zip, {_MATCH_KEYS} FROM trans_property WHERE import_parcel_id IS NULL)
    LEFT JOIN (SELECT property_zip, number_key, list(DISTINCT id) AS by_number FROM assessed GROUP BY ALL)
        USING (property_zip, number_key)
    LEFT JOIN (SELECT property_zip, address_key, list(DISTINCT id) AS by_address FROM assessed GROUP BY ALL)
        USING (property_zip, address_key)
"""

_NORMALIZED_ADDRESS = f"""
    trim(regexp_replace(
        translate(property_full_street_address, '{ascii_lowercase}', '{ascii_uppercase}'), ' +', ' ', 'g'
    ), ' ') AS address,
    nullif(regexp_extract(address, '^[0-9]+'), '') AS house
"""

FUZZY_ADDRESS_LINKS = f"""
    WITH pairs AS (
        SELECT p.seq, m.import_parcel_id, p.address AS typed, m.address AS known
        FROM (SELECT *, {_NORMALIZED_ADDRESS} FROM trans_property WHERE import_parcel_id IS NULL) p
        JOIN (SELECT *, {_NORMALIZED_ADDRESS} FROM asmt_main WHERE import_parcel_id IS NOT NULL) m USING (property_zip, house)),
    -- DuckDB counts edits in bytes, so the characters of each pair are first mapped to single bytes.
    measured AS (
        SELECT seq, import_parcel_id, array_to_string(list_distinct(string_split(typed || known, '')), '') AS letters,
               array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes,
               levenshtein(translate(typed, letters, bytes), translate(known, letters, bytes)) AS edit_distance
        FROM pairs QUALIFY edit_distance = min(edit_distance) OVER (PARTITION BY seq))
    SELECT seq, min(import_parcel_id) AS matched_parcel_id, edit_distance,
           count(DISTINCT import_parcel_id) AS tied_parcels
    FROM measured WHERE edit_distance <= 3 GROUP BY seq, edit_distance
"""
