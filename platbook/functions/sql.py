"""DuckDB SQL equivalents of the column functions.

Each package has a ``sql`` module with reference implementations of its queries in plain DuckDB SQL, written for
readability rather than scale. They define the expected results, and the tests compare the Spark jobs against them.
"""


def number(text: str, data_type: str = "DOUBLE") -> str:
    return rf"if(regexp_full_match({text}, '-?[0-9]{{1,12}}(\.[0-9]{{1,8}})?'), try_cast({text} AS {data_type}), NULL)"


def parse_amount(text: str) -> str:
    return number(text, "DECIMAL(20, 8)")


def year(text: str) -> str:
    is_valid = (
        f"regexp_full_match({text}, '[0-9]{{4}}') AND {text} BETWEEN '1700' AND '2099'"
    )
    return f"if({is_valid}, try_cast({text} AS BIGINT), NULL)"


def date(text: str) -> str:
    is_valid = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {text} BETWEEN '1900' AND '2100'"
    return f"if({is_valid}, try_cast({text} AS DATE), NULL)"


def point(
    latitude: str = "property_address_latitude",
    longitude: str = "property_address_longitude",
) -> str:
    lat, lon = number(latitude), number(longitude)
    is_valid = (
        f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND NOT ({lat} = 0 AND {lon} = 0)"
    )
    return f"CASE WHEN {is_valid} THEN {{'lat': {lat}, 'lon': {lon}}} END"


def distance(start: str, end: str) -> str:
    haversine = f"""
        pow(sin(radians({end}.lat - {start}.lat) / 2), 2)
        + cos(radians({start}.lat)) * cos(radians({end}.lat)) * pow(sin(radians({end}.lon - {start}.lon) / 2), 2)
    """
    return f"(6371000 * (2 * asin(sqrt(if({haversine} > 1, 1, {haversine})))))"


def letters_and_digits(text: str) -> str:
    return f"nullif(upper(regexp_replace({text}, '[^A-Za-z0-9]', '', 'g')), '')"


def latest_per_key(table: str, *keys: str, order: str = "seq DESC") -> str:
    """Build a subquery that keeps the first row per key by ``order``, excluding rows with a null key column."""
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return f"(SELECT * FROM {table} WHERE {keys_not_null} QUALIFY {row_number} = 1)"


def listed(columns, alias: str | None = None) -> str:
    """Build a comma-separated select list, optionally qualified with a table alias."""
    return ", ".join(f"{alias}.{column}" if alias else column for column in columns)
