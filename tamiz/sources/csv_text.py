"""Parsing of uploaded CSV files stored in a text column, each with its own header.

Each line is one record, so a malformed line can't corrupt subsequent lines. All parsing uses JVM
regular expressions, with possessive quantifiers to keep matching time linear in the line length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructType

from tamiz.functions import sql, text

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "\ufeff"


def _split_fields(line: str) -> str:
    """Build SQL that splits a line into fields, preserving quotes. Yields null unless it is one RFC 4180 record."""
    is_plain = rf"""NOT contains({line}, '"') AND NOT contains({line}, '\r')"""
    extracted_fields = f"regexp_extract_all(concat(',', {line}), {sql.literal(f',({_FIELD_PATTERN})')})"
    return f"CASE WHEN {is_plain} THEN split({line}, ',') WHEN {text.matches(line, _RECORD_PATTERN)} THEN {extracted_fields} END"


def _prevent_pushdown(expression: str) -> str:
    """Wrap an expression in a generator to block predicate pushdown, which would evaluate it again."""
    return f"explode(array({expression}))"


def _unquote(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""IF(startswith({field}, '"'), {unquoted}, {field})"""


def _with_headers(uploads: DataFrame) -> DataFrame:
    """Return each file's `lines`, `header_line` number (0 if none) and parsed `header` (null if malformed)."""
    content = f"nvl(substr(csv_text, IF(startswith(csv_text, {sql.literal(_BYTE_ORDER_MARK)}), 2, 1)), '')"
    header = f"transform({_split_fields('get(lines, header_line - 1)')}, field -> {_unquote('field')})"
    return (
        uploads.selectExpr(
            "file_id",
            "dataset",
            rf"split(replace({content}, '\r\n', '\n'), '\n') AS lines",
        )
        .selectExpr(
            "*",
            "int(array_position(transform(lines, line -> line != ''), true)) AS header_line",
        )
        .selectExpr("*", f"{_prevent_pushdown(header)} AS header")
    )


def header_names(uploads: DataFrame) -> DataFrame:
    """Return each header field with its sanitised name, flagging names that are empty or duplicated within the file."""
    sanitized_names = (
        f"transform(header, field -> {text.sanitize_column_name('field')})"
    )
    return (
        _with_headers(uploads)
        .selectExpr("file_id", "header", f"{sanitized_names} AS names")
        .selectExpr(
            "*", f"transform(names, name -> {text.ascii_lower('name')}) AS folded"
        )
        .selectExpr(
            "file_id", "names", "folded", "posexplode(header) AS (place, raw_name)"
        )
        .selectExpr(
            "file_id",
            "place + 1 AS position",
            "raw_name",
            "names[place] AS name",
            "names[place] = '' OR size(array_remove(folded, folded[place])) < size(folded) - 1 AS unusable",
        )
    )


def parse_lines(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Parse uploads into one row per data line, plus one marker row per file (`is_data` false).

    `reason` is the rejection reason for a line or header, or null if it is accepted. `places` holds
    the 1-based header position of each column in `schema`, or 0 if the column is missing from the file.
    """
    lowercase_names = f"transform(header, field -> {text.ascii_lower(text.sanitize_column_name('field'))})"
    positions = sql.array(
        f"int(array_position(folded, {sql.literal(name.lower())}))"
        for name in schema.names
    )
    reason = """CASE WHEN header_line > 0 AND width IS NULL THEN 'bad_header'
                     WHEN is_data AND fields IS NULL THEN 'malformed'
                     WHEN is_data AND size(fields) > width THEN 'too_many_fields' END"""
    file_columns = ["file_id", "dataset", "width", "places"]
    return (
        _with_headers(uploads)
        .selectExpr("*", f"{lowercase_names} AS folded")
        .selectExpr("*", "array_size(header) AS width", f"{positions} AS places")
        .selectExpr(*file_columns, "header_line", "posexplode(lines) AS (place, line)")
        .where("line != '' OR (header_line = 0 AND place = 0)")
        .selectExpr(
            "*",
            "line != '' AND place >= header_line AS is_data",
            f"{_prevent_pushdown(_split_fields('line'))} AS fields",
        )
        .selectExpr(
            *file_columns,
            "place + 1 AS line_no",
            "is_data",
            "line",
            "fields",
            f"{reason} AS reason",
        )
    )


def select_typed_rows(lines: DataFrame, schema: StructType) -> DataFrame:
    """Convert accepted lines to typed rows. `schema` must match the one passed to `parse_lines`."""
    keys = ["file_id", "line_no", "dataset"]
    extract_exprs, cast_exprs = [], []
    for index, field in enumerate(schema):
        column = sql.name(field.name)
        value = _unquote(f"get(fields, places[{index}] - 1)")
        convert = (
            text.number
            if isinstance(field.dataType, DoubleType)
            else text.unless_missing
        )
        extract_exprs.append(f"{text.strip_whitespace(value)} AS {column}")
        cast_exprs.append(f"{convert(column)} AS {column}")
    return (
        lines.where("is_data AND reason IS NULL")
        .selectExpr(*keys, *extract_exprs)
        .selectExpr(*keys, *cast_exprs)
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return each rejected line with its reason. A malformed header is included along with its file's data lines."""
    return lines.where("reason IS NOT NULL").select(
        "file_id", "line_no", "dataset", "reason", "line"
    )


def summarize_file_status(lines: DataFrame) -> DataFrame:
    """Return each file's status and its counts of accepted and rejected data lines."""
    return lines.groupBy("file_id", "dataset").agg(
        *sql.columns(
            status="""CASE WHEN any(reason <=> 'bad_header') THEN 'bad_header'
                           WHEN any(is_data) THEN 'loaded' ELSE 'empty' END""",
            n_accepted="count_if(is_data AND reason IS NULL)",
            n_rejected="count_if(is_data AND reason IS NOT NULL)",
        )
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all accepted values, for each file and header position."""
    cells = (
        lines.selectExpr(
            "file_id", "fields", "width", "is_data AND reason IS NULL AS accepted"
        )
        .selectExpr(
            "file_id", "fields", "accepted", "explode(sequence(1, width)) AS position"
        )
        .selectExpr("*", "IF(accepted, get(fields, position - 1), NULL) AS field")
        .selectExpr("*", f"{text.strip_whitespace(_unquote('field'))} AS bare")
        .selectExpr(
            "file_id", "position", "accepted", f"{text.unless_missing('bare')} AS value"
        )
    )
    return cells.groupBy("file_id", "position").agg(
        *sql.columns(
            inferred_type=text.infer_type("value"),
            n_values="count(value)",
            n_null="count_if(accepted) - count(value)",
            n_not_numeric=f"count_if(NOT {text.matches('value', text.NUMBER_PATTERN)})",
        )
    )
