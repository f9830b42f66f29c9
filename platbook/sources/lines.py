"""Parse pipe-delimited lines from any source into records with named, typed columns.

A lines DataFrame has a ``line_text`` column, plus ``member_name`` if it mixes tables. The format has no header,
quoting, escaping or trimming. One trailing CR is stripped, and a line that is then empty or all spaces is
*blank*. A line is *malformed* if it has more fields than its layout or an invalid value in an integer field.
Lines with too few fields are valid and are padded with nulls.

Layouts can have hundreds of fields, so the per-field expressions are built as SQL strings and passed to Spark
in one call.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platbook.functions.text import sql_name, sql_string
from platbook.functions.values import valid_amount, valid_date, valid_id
from platbook.sources.layout import Field, MemberLayout

ENCODING = "ISO-8859-1"
SEPARATOR = "|"
INTEGER_FORMAT = r"\A[+-]?[0-9]{1,18}\z"

BLANK = "blank"
UNKNOWN_MEMBER = "unknown_member"
TOO_MANY_FIELDS = "too_many_fields"
BAD_INTEGER = "bad_integer"

REJECT_COLUMNS = [
    "member_name",
    "reason",
    "field_count",
    "expected_fields",
    "bad_field",
    "line_text",
]

_TYPE_PARSERS = {
    "int": valid_id,
    "bigint": valid_id,
    "decimal": valid_amount,
    "money": valid_amount,
    "date": valid_date,
}


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read uncompressed text files as ``seq`` (source order) and ``line_text``. Large files are split across tasks."""
    return spark.read.text(path, lineSep="\n").select(
        F.struct(
            "_metadata.file_path",
            "_metadata.file_block_start",
            F.monotonically_increasing_id().alias("position"),
        ).alias("seq"),
        F.decode(F.col("value").cast("binary"), ENCODING).alias("line_text"),
    )


def read_delimited(spark: SparkSession, path: str, member: MemberLayout) -> DataFrame:
    """Read one record table from a file or folder of uncompressed delimited text."""
    return parse_lines(read_text_lines(spark, path), member, keep=["seq"])


def filter_member_lines(lines: DataFrame, *members: MemberLayout) -> DataFrame:
    """Return the lines that belong to the given members."""
    return lines.filter(
        F.col("member_name").isin([member.member_name for member in members])
    )


def parse_lines(
    lines: DataFrame, member: MemberLayout, keep: Sequence[str]
) -> DataFrame:
    """Parse each well-formed line into a record with the ``keep`` columns followed by all layout fields."""
    well_formed = _with_fields(lines).filter(
        f"size(fields) <= {len(member.fields)} AND {_first_invalid_field_sql(member)} IS NULL"
    )
    field_exprs = [
        f"{_typed_field_sql(member, field)} AS {sql_name(field.name)}"
        for field in member.fields
    ]
    return well_formed.filter("fields IS NOT NULL").selectExpr(*keep, *field_exprs)


def parse_or_reject(
    lines: DataFrame, member: MemberLayout, keep: Sequence[str]
) -> DataFrame:
    """Combine :func:`parse_lines` and :func:`rejected_lines` for one member, splitting each line only once.

    Each non-blank line yields the record columns and a ``rejection`` struct, which is null for well-formed lines.
    """
    num_fields = len(member.fields)
    too_many_fields = "false" if member.is_partial else f"size(fields) > {num_fields}"
    rejection_sql = f"""if({too_many_fields} OR bad_field IS NOT NULL, struct(
        member_name, if({too_many_fields}, '{TOO_MANY_FIELDS}', '{BAD_INTEGER}') AS reason,
        bigint(size(fields)) AS field_count, {"bigint(NULL)" if member.is_partial else f"{num_fields}L"} AS expected_fields,
        if({too_many_fields}, NULL, bad_field) AS bad_field, line_text), NULL) AS rejection"""
    field_exprs = [
        f"{_typed_field_sql(member, field)} AS {sql_name(field.name)}"
        for field in member.fields
    ]
    validated = (
        _with_fields(lines)
        .filter("fields IS NOT NULL")
        .selectExpr("*", f"{_first_invalid_field_sql(member)} AS bad_field")
    )
    return validated.selectExpr(*keep, *field_exprs, rejection_sql)


def with_declared_types(records: DataFrame, member: MemberLayout) -> DataFrame:
    """Cast numeric and date fields to their declared types, using null for invalid values.

    Intended for ad hoc analysis. The jobs themselves use strings, which compare and sort differently.
    """
    return records.withColumns(
        {field.name: column for field, column in get_typed_columns(member).items()}
    )


def get_typed_columns(member: MemberLayout) -> dict[Field, Column]:
    """Map each string field that is declared as a number or date to its cast expression."""
    convertible = (
        field
        for field in member.fields
        if field.declared_type in _TYPE_PARSERS and not field.is_integer
    )
    return {
        field: _TYPE_PARSERS[field.declared_type](sql_name(field.name))
        for field in convertible
    }


def select_fields(
    lines: DataFrame,
    member: MemberLayout,
    positions: Sequence[int],
    keep: Sequence[str],
) -> DataFrame:
    """Select the fields at ``positions`` from each non-blank line, splitting only up to the last requested field."""
    fields = [member.field_at(position) for position in positions]
    field_exprs = [
        f"{_typed_field_sql(member, field)} AS {sql_name(field.name)}"
        for field in fields
    ]
    return (
        _with_fields(lines, limit=max(positions) + 2)
        .filter("fields IS NOT NULL")
        .selectExpr(*keep, *field_exprs)
    )


def validate_lines(lines: DataFrame, members: Sequence[MemberLayout]) -> DataFrame:
    """Validate each line of a multi-table DataFrame against its member's layout.

    Adds ``table_name``, ``field_count``, ``expected_fields``, ``bad_field`` and the failure ``reason``,
    which is null for well-formed lines.
    """

    def build_member_case(build_sql) -> Column:
        cases = " ".join(
            f"WHEN {sql_string(member.member_name)} THEN {build_sql(member)}"
            for member in members
        )
        return F.expr(f"CASE member_name {cases} END")

    annotated = _with_fields(lines).withColumns(
        {
            "table_name": build_member_case(
                lambda member: sql_string(member.table_name)
            ),
            "field_count": F.expr("bigint(array_size(fields))"),
            "expected_fields": build_member_case(
                lambda member: f"{len(member.fields)}L"
            ),
            "bad_field": build_member_case(_first_invalid_field_sql),
        }
    )
    reason_sql = f"""
        CASE WHEN fields IS NULL THEN '{BLANK}'
             WHEN table_name IS NULL THEN '{UNKNOWN_MEMBER}'
             WHEN field_count > expected_fields THEN '{TOO_MANY_FIELDS}'
             WHEN bad_field IS NOT NULL THEN '{BAD_INTEGER}' END"""
    bad_field_sql = "CASE WHEN field_count <= expected_fields THEN bad_field END"
    return annotated.withColumns(
        {"reason": F.expr(reason_sql), "bad_field": F.expr(bad_field_sql)}
    ).drop("fields")


def rejected_lines(
    lines: DataFrame, members: Sequence[MemberLayout], keep: Sequence[str]
) -> DataFrame:
    """Return the non-blank lines that fail validation, with their raw text and rejection reason."""
    return (
        validate_lines(lines, members)
        .filter(f"reason <> '{BLANK}'")
        .select(*keep, *REJECT_COLUMNS)
    )


def record_text(member: MemberLayout) -> Column:
    """Serialize a parsed record to a canonical line, with nulls as empty strings and integers unpadded."""
    values = ", ".join(f"string({sql_name(name)})" for name in member.names)
    return F.expr(f"array_join(array({values}), '{SEPARATOR}', '')")


def null_fields(member: MemberLayout) -> Column:
    """Count the null fields in a parsed record."""
    null_checks = ", ".join(f"{sql_name(name)} IS NULL" for name in member.names)
    return F.expr(f"bigint(size(array_remove(array({null_checks}), false)))")


def _with_fields(lines: DataFrame, limit: int = -1) -> DataFrame:
    """Split each line into a ``fields`` array column, which is null for blank lines."""
    text_sql = r"if(endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"
    fields_sql = rf"if(line_text RLIKE r'\A *\r?\z', NULL, split({text_sql}, r'\{SEPARATOR}', {limit}))"
    # Wrapping the split in a generator evaluates it once per line instead of once per filter that references it.
    return lines.withColumn("fields", F.explode(F.array(F.expr(fields_sql))))


def _text_field_sql(member: MemberLayout, field: Field) -> str:
    raw = f"get(fields, {field.position})"
    if not member.null_tokens:
        return raw
    return (
        f"if({raw} IN ({', '.join(map(sql_string, member.null_tokens))}), NULL, {raw})"
    )


def _typed_field_sql(member: MemberLayout, field: Field) -> str:
    text = _text_field_sql(member, field)
    return (
        f"if({text} RLIKE r'{INTEGER_FORMAT}', try_cast({text} AS bigint), NULL)"
        if field.is_integer
        else text
    )


def _first_invalid_field_sql(member: MemberLayout) -> str:
    """Build SQL that returns the name of the first invalid integer field, or null if all are valid."""
    checks = [
        f"if({_text_field_sql(member, field)} NOT RLIKE r'{INTEGER_FORMAT}', {sql_string(field.name)}, NULL)"
        for field in member.fields
        if field.is_integer
    ]
    return f"coalesce({', '.join([*checks, 'string(NULL)'])})"
