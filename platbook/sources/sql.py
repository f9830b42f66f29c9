"""DuckDB reference SQL for the queries on update lines."""

from platbook.plans.columns import INTEGER_COLUMNS, PROJECTED_COLUMNS
from platbook.records import RECORD_TABLES
from platbook.sources.layout import NULL_TOKENS

_MEMBERS = ", ".join(
    f"('{table.family}\\{table.stem}.txt', '{table.name}', '{table.family}', 'ut{table.stem}')"
    for table in RECORD_TABLES.values()
)

# ``checked_lines`` has one row per non-blank line; ``record_fields`` has one row per field of a well-formed line.
LINE_TABLES = rf"""
    members(member_name, record_table, family, table_name) AS (VALUES {_MEMBERS}),
    split_lines AS (
        SELECT *, string_split(regexp_replace(line_text, '\r\z', ''), '|') AS fields
        FROM (SELECT DISTINCT line_id, batch_no, member_name, line_text FROM update_lines)
        WHERE NOT regexp_full_match(line_text, ' *\r?')),
    line_fields AS (
        SELECT line_id, batch_no, record_table, ordinal, field_name, date_type, date_type = 'smallint' AS is_integer,
               if(fields[ordinal + 1] IN {NULL_TOKENS}, NULL, fields[ordinal + 1]) AS value
        FROM split_lines JOIN members USING (member_name) JOIN field_layout USING (family, table_name)),
    line_checks AS (
        SELECT line_id, count(*) AS expected_fields,
               min_by(field_name, ordinal)
                   FILTER (is_integer AND NOT regexp_full_match(value, '[+-]?[0-9]{{1,18}}')) AS bad_field
        FROM line_fields GROUP BY line_id),
    checked_lines AS (
        SELECT *, len(fields) AS field_count,
               CASE WHEN expected_fields IS NULL THEN 'unknown_member'
                    WHEN len(fields) > expected_fields THEN 'too_many_fields'
                    WHEN bad_field IS NOT NULL THEN 'bad_integer' END AS reason
        FROM split_lines LEFT JOIN line_checks USING (line_id)),
    record_fields AS (
        SELECT * REPLACE (if(is_integer, try_cast(value AS BIGINT)::VARCHAR, value) AS value)
        FROM line_fields WHERE line_id IN (SELECT line_id FROM checked_lines WHERE reason IS NULL))
"""


def delivered_subquery(table: str, columns: list[str]) -> str:
    """Build a subquery on ``LINE_TABLES`` that returns one row per well-formed line of a record table."""
    select_list = ", ".join(
        f"(max(value) FILTER (field_name = '{name}'))::{'BIGINT' if name in INTEGER_COLUMNS else 'VARCHAR'} AS {name}"
        for name in columns
    )
    return f"(SELECT line_id, batch_no, {select_list} FROM record_fields WHERE record_table = '{table}' GROUP BY ALL)"


def _delivered_table_sql(table: str) -> str:
    return f"WITH {LINE_TABLES} SELECT * EXCLUDE (batch_no) FROM {delivered_subquery(table, PROJECTED_COLUMNS[table])}"


DELIVERED_PROPERTIES = _delivered_table_sql("trans_property")
DELIVERED_ASSESSOR_SALES = _delivered_table_sql("asmt_sale")
DELIVERED_BUILDINGS = _delivered_table_sql("asmt_building")

DOCUMENT_FIELDS_BY_POSITION = f"""
    WITH {LINE_TABLES}
    SELECT line_id, max(value) FILTER (ordinal = 0) AS trans_id, max(value) FILTER (ordinal = 6) AS recording_date,
           max(value) FILTER (ordinal = 7) AS sales_price_amount
    FROM line_fields WHERE record_table = 'trans_main' GROUP BY line_id
"""
