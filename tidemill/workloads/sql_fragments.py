"""DuckDB SQL fragments shared by the workloads' ``sql`` modules."""

WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"


def select_lines(folder: str) -> str:
    """Build a subquery that selects the archived file lines for a folder."""
    return f"(SELECT file_name, line_no, line_text FROM file_lines WHERE folder = '{folder}')"


def select_json_objects(source: str, column: str) -> str:
    """Select the rows of ``source`` where ``column`` is a JSON object, parsed as ``j``."""
    parsed = f"CASE WHEN json_valid({column}) THEN {column} END::JSON"
    return (
        f"(FROM (SELECT *, {parsed} AS j FROM {source}) WHERE json_type(j) = 'OBJECT')"
    )


def select_topic_messages(topic: str) -> str:
    """Select the well-formed messages of an archived topic, with the payload parsed as ``j``."""
    return select_json_objects(
        f"(FROM topic_messages WHERE topic = '{topic}')", "payload"
    )


def extract_json_integer(document: str, path: str, data_type: str = "BIGINT") -> str:
    """Extract a JSON integer field, or null. A plain cast would round fractional values."""
    parsed = f"try_cast({document}->>'$.{path}' AS {data_type})"
    return f"if(json_type({document}, '$.{path}') LIKE '%BIGINT', {parsed}, NULL)"


def strip_whitespace(expr: str) -> str:
    """Strip leading and trailing whitespace from a string."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def try_cast_integer(expr: str, data_type: str = "BIGINT") -> str:
    """Cast a string to an integer, or null if invalid."""
    parsed = f"try_cast({expr} AS {data_type})"
    return f"if(regexp_full_match({expr}, ' *[+-]?[0-9]+ *'), {parsed}, NULL)"


def try_cast_double(expr: str) -> str:
    """Cast a string to a double, or null if invalid or non-finite."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def try_cast_date(expr: str, pattern: str = r"\d{4}-\d\d-\d\d") -> str:
    """Cast a string to a date, or null if it is invalid or does not match ``pattern``."""
    well_formed = f"regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%'"
    return f"if({well_formed}, try_cast({expr} AS DATE), NULL)"


def try_cast_timestamp(expr: str) -> str:
    """Cast a string with an optional time zone offset to a UTC timestamp, or null if invalid."""
    has_offset = rf"regexp_matches({expr}, 'T.*(Z|[+-][\d:]+)$')"
    with_offset = f"make_timestamp(epoch_us(try_cast({expr} AS TIMESTAMPTZ)))"
    parsed = f"if({has_offset}, {with_offset}, try_cast({expr} AS TIMESTAMP))"
    pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?"
    return f"if(regexp_full_match({expr}, '{pattern}'), {parsed}, NULL)"


def cast_decimal(expr: str, scale: int = 6) -> str:
    """Cast a double to a decimal via its string representation. NaN becomes null."""
    return f"try_cast(({expr})::VARCHAR AS DECIMAL(26, {scale}))"


def round_quotient(
    numerator: str, denominator: str, scale: int, round_func: str = "round"
) -> str:
    """Divide two decimals and round. Both are scaled to integers to keep rounding ties exact."""
    dividend, divisor = (
        f"(({operand}) * 1000000)::HUGEINT" for operand in (numerator, denominator)
    )
    return f"({round_func}({dividend} * {10**scale} / nullif({divisor}, 0), 0) / {10**scale})"
