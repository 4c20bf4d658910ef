"""Strict JSON parsing of the nine reading fields, without loss of precision.

A message is valid if it is exactly one RFC 8259 object. Fields are its top-level keys, matched
case-sensitively, and duplicate keys resolve to the last value. Numbers, and strings in JSON number format,
are truncated toward zero; any other value, or one that overflows 32 bits, is invalid.

This module works around three limitations of ``from_json``: it ignores content after the first value, parses
fractions as doubles, and rejects very long keys. The functions here take the names of string columns.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    json_object_keys,
    least,
    length,
    lit,
    map_entries,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from skyledger.schemas import READING_FIELDS

# By default the parser fails at 1,000 levels of nesting or 1,000 digits, both of which RFC 8259 allows.
_UNLIMITED_PARSER_OPTIONS = dict.fromkeys(
    ("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)
)
# Serializing a nested value back to a string also has a depth limit, which is not configurable.
_MAX_SAFE_DEPTH = 900
# The key length limit is not configurable either. Messages of up to this many bytes cannot exceed it.
_MAX_SAFE_BYTES = 50_000
# Upper bound, in characters, on the length of any key that is looked up.
_MAX_KEY_LENGTH = 64
_STRICT_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
    **_UNLIMITED_PARSER_OPTIONS,
}

_DECIMAL_PATTERN = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+"
_NUMBER_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?+\d++)?+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Skips string literals, so that group 2 only captures numbers that are member values.
_NEXT_NUMBER_MEMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+{_NUMBER_PATTERN}))*+:\s*+)({_NUMBER_PATTERN})'
# As above, but captures either a numeric value in group 2 or the content of a string value in group 3.
_NEXT_SCALAR_MEMBER_PATTERN = rf'\G((?:[^":]++|{_STRING_PATTERN}|:(?!\s*+[-\d"]))*+:\s*+)(?:({_NUMBER_PATTERN})|"((?:[^"\\]++|\\.)*+)")'
_SCALAR_MARKER = "="
# Matches only well-formed keys. Those with an invalid escape or raw control character are left for the parser to reject.
_LONG_KEY_PATTERN = (
    rf'"(?=(?:[^"\\]|\\u....|\\.){{{_MAX_KEY_LENGTH + 1}}}+)'
    r'(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"(?=\s*+:)'
)
_NEXT_LONG_KEY_PATTERN = (
    rf'\G((?:[^"]++|(?!{_LONG_KEY_PATTERN}){_STRING_PATTERN})*+){_LONG_KEY_PATTERN}'
)
_MAX_DIGITS_BY_TYPE = {"INT": 10, "BIGINT": 19}


def _may_round_up(text: str) -> Column:
    """Check whether a number in 32-bit range could round up to an integer as a double, which requires six nines."""
    return expr(f"contains({text}, '999') AND contains(replace({text}, '.'), '999999')")


def parse_fast_path(text: str) -> Column:
    """Parse the nine fields as doubles, plus a corrupt-record field ``fault`` that is null on success.

    Returns null for messages that the fast path does not support: those with a closing brace before the end, a
    number that might round up, or quoted numbers, each of which would incur the cost of a parser exception.
    """
    is_flat = expr(
        f"octet_length(substring_index({text}, '}}', 1)) + 1 = octet_length({text})"
    )
    use_fast_path = is_flat & ~_may_round_up(text) & ~col(text).contains('"id":"')
    schema = ", ".join(f"{name} DOUBLE" for name in READING_FIELDS)
    return when(
        use_fast_path,
        from_json(text, f"{schema}, fault STRING", _STRICT_PARSER_OPTIONS),
    )


def parse_with_envelope(text: str, fields: Sequence[str] = READING_FIELDS) -> Column:
    """Parse the ``fields`` of any message as strings, wrapped in an envelope for :func:`unwrap_envelope`.

    The message is placed in an array followed by its hash, a sentinel that the parser reaches only if the message
    terminates correctly. Numbers that might round up are quoted first to preserve their precision.
    """
    lossless_json = when(
        _may_round_up(text), regexp_replace(text, _NEXT_NUMBER_MEMBER_PATTERN, '$1"$2"')
    ).otherwise(col(text))
    envelope = concat(
        lit('{"items":['),
        lossless_json,
        expr(f"""concat(',{{"seal":"', xxhash64({text}), '"}}]}}')"""),
    )
    fields_ddl = ", ".join(f"{name}: STRING" for name in (*fields, "seal"))
    return from_json(
        envelope,
        f"items ARRAY<STRUCT<{fields_ddl}>>, fault STRING",
        _STRICT_PARSER_OPTIONS,
    )


def unwrap_envelope(
    envelope: str, text: str, fields: Sequence[str] = READING_FIELDS
) -> Column:
    """Extract ``fields`` as a string array from a :func:`parse_with_envelope` result; null for an invalid message."""
    message = f"get({envelope}.items, 0)"
    checksum = f"get({envelope}.items, 1).seal"
    is_valid = f"{envelope}.fault IS NULL AND size({envelope}.items) = 2 AND {checksum} = string(xxhash64({text}))"
    field_exprs = ", ".join(f"{message}.{name}" for name in fields)
    return expr(f"IF({is_valid} AND {message} IS NOT NULL, array({field_exprs}), NULL)")


def blank_long_keys(text: str) -> Column:
    """Replace long keys at any depth with empty strings if the message could exceed the parser's key length limit.

    This affects neither the extracted fields nor whether the message is well-formed.
    """
    is_oversized = octet_length(text) > _MAX_SAFE_BYTES
    return when(
        is_oversized, regexp_replace(text, _NEXT_LONG_KEY_PATTERN, '$1""')
    ).otherwise(col(text))


def _may_exceed_max_depth(text: str) -> Column:
    open_bracket_count = length(text) - length(translate(text, "[{", ""))
    return (octet_length(text) > _MAX_SAFE_DEPTH) & (
        open_bracket_count > _MAX_SAFE_DEPTH
    )


def _truncate_nesting(text: str, levels: int) -> Column:
    tokens = regexp_extract_all(
        text, lit(rf'[\[\]{{}}]|(?:[^"\[\]{{}}]++|{_STRING_PATTERN})++|"'), 0
    )

    def consume_token(acc: Column, token: Column) -> Column:
        depth = acc.depth + when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        output = when(
            least(depth, acc.depth) <= levels, concat(acc.kept, token)
        ).otherwise(acc.kept)
        return struct(depth.alias("depth"), output.alias("kept"))

    return aggregate(
        tokens, struct(lit(0).alias("depth"), lit("").alias("kept")), consume_token
    ).kept


def limit_nesting_depth(text: str, levels: int = 1) -> Column:
    """Empty arrays and objects nested deeper than ``levels`` if the message could exceed the serializer's depth limit.

    Such messages are validated before truncation and return null if malformed. Keys must be within the length limit.
    """
    truncated = when(
        from_json(text, "fault STRING", _STRICT_PARSER_OPTIONS).fault.isNull(),
        _truncate_nesting(text, levels),
    )
    return when(_may_exceed_max_depth(text), truncated).otherwise(col(text))


def top_level_keys(text: str) -> Column:
    """Return the top-level keys of a valid message in full, regardless of length.

    ``json_object_keys`` has limits that are not configurable. When it fails, the object is rewritten as an array of
    alternating keys and values, because the parser accepts values of any length.
    """
    depth_limited = when(
        _may_exceed_max_depth(text), _truncate_nesting(text, 1)
    ).otherwise(col(text))
    tokens = regexp_extract_all(
        depth_limited, lit(rf'\G(?:[^"]++|{_STRING_PATTERN})'), 0
    )
    array_tokens = transform(
        tokens,
        lambda token: when(token.startswith('"'), token).otherwise(
            translate(token, "{:}", "[,]")
        ),
    )
    keys_and_values = from_json(
        array_join(array_tokens, ""), "ARRAY<STRING>", _UNLIMITED_PARSER_OPTIONS
    )
    return coalesce(
        json_object_keys(text),
        F.filter(keys_and_values, lambda _, index: index % 2 == 0),
    )


def mark_scalars(text: str, levels: int) -> Column:
    """Rewrite numeric and string member values as strings with a marker prefix. Keys must be within the length limit.

    This preserves numeric precision and distinguishes strings from objects. Nesting up to ``levels`` is retained.
    """
    return regexp_replace(
        limit_nesting_depth(text, levels),
        _NEXT_SCALAR_MEMBER_PATTERN,
        f'$1"{_SCALAR_MARKER}$2$3"',
    )


def members(text: Column) -> Column:
    """Return a JSON object's ``key`` and ``value`` strings in order, including duplicate keys; null for non-objects."""
    return map_entries(
        from_json(
            when(text.rlike(r"^\s*\{"), text),
            "MAP<STRING, STRING>",
            _UNLIMITED_PARSER_OPTIONS,
        )
    )


def extract_scalar_sql(marked_value: str) -> str:
    """Build SQL that strips the marker added by :func:`mark_scalars`. Unmarked values yield an empty string."""
    return f"regexp_extract({marked_value}, '(?s)^{_SCALAR_MARKER}(.*)')"


def scale_number(text: str, power: int) -> Column:
    """Multiply a JSON number string by ``10 ** power`` without loss of precision. Returns null for other input."""
    exponent = coalesce(
        nullif(regexp_extract(text, "[eE](.*)", 1), lit("")), lit("0")
    ).try_cast("int")
    scaled = concat(
        regexp_extract(text, "^[^eE]*", 0),
        lit("e"),
        (exponent.cast("long") + power).cast("string"),
    )
    return when(col(text).rlike(rf"^{_NUMBER_PATTERN}\z"), scaled)


def number_to_double_sql(text: str) -> str:
    """Build SQL that casts a JSON number string to a double, normalizing -0.0. Other input or overflow yields null."""
    double_expr = f"try_cast({text} AS DOUBLE)"
    return rf"IF({text} RLIKE r'^{_NUMBER_PATTERN}\z' AND abs({double_expr}) < DOUBLE('Infinity'), {double_expr} + 0D, NULL)"


def number_to_int_sql(text: str, sql_type: str = "INT") -> str:
    """Build SQL that truncates a JSON number string toward zero, exactly. Other input or overflow yields null.

    ``sql_type`` is INT or BIGINT. Exponents are applied by shifting the decimal point within the digits.
    """
    digits = f"regexp_replace({text}, '[-.]|[eE].*', '')"
    significant_digits = f"trim(LEADING '0' FROM {digits})"
    exponent = f"try_cast(regexp_extract({text}, '[eE](.*)') AS DOUBLE)"
    decimal_pos = f"length(regexp_extract({text}, '[0-9]+', 0)) - length({digits}) + length({significant_digits}) + {exponent}"
    sign = f"IF(startswith({text}, '-'), '-', '')"
    return rf"""CASE
        WHEN {text} RLIKE r'^{_DECIMAL_PATTERN}\z' THEN try_cast(substring_index({text}, '.', 1) AS {sql_type})
        WHEN {text} IS NULL OR {text} NOT RLIKE r'^{_NUMBER_PATTERN}\z' THEN NULL
        WHEN {significant_digits} = '' OR {decimal_pos} <= 0 THEN 0
        WHEN {decimal_pos} <= {_MAX_DIGITS_BY_TYPE[sql_type]} THEN try_cast({sign} || rpad({significant_digits}, INT({decimal_pos}), '0') AS {sql_type})
    END"""


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_lower_sql(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
