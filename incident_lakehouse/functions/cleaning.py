"""Column expressions that clean raw feed text into typed values.

Every rule is a Spark SQL expression built from native functions, so whole
Silver projections stay inside whole-stage code generation, and each column's
rule reaches the JVM in one call (a projection of dozens of columns is planned
in milliseconds).  Each parser first checks the trimmed text against a strict
pattern and then casts, so the result does not depend on how lenient Spark's
own casts are (for example ``'2024'`` is not a timestamp here and ``'12.0'``
is not an integer).

The public functions take a column name and return a
:class:`~pyspark.sql.Column`; the ``*_sql`` functions take and return SQL
expression text, for composing rules.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 characters with the Unicode White_Space property, in code point order:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Arrow forms normalised in attack chains: the mis-decoded UTF-8 arrow
# (U+00E2 U+2020 U+2019) first, then the arrow itself (U+2192).
MISDECODED_ARROW = "\u00e2\u2020\u2019"
ARROW = "\u2192"
CHAIN_SEPARATOR = " -> "

# Number and time shapes accepted by the parsers.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
SPECIAL_DOUBLE_PATTERN = r"^(?i)(nan|[+-]?inf|[+-]?infinity)$"
TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
NON_LETTER = r"([^\p{L}])"
WHITESPACE_RUN = r"(?U)\s+"

MONEY_TYPE = "decimal(38,9)"


def literal(text: str) -> str:
    """``text`` as a Spark SQL string literal; non-ASCII and control characters escaped."""
    out = []
    for ch in text:
        if ch in "\\'":
            out.append("\\" + ch)
        elif ord(ch) < 0x20 or ord(ch) > 0x7E:
            out.append(f"\\u{ord(ch):04x}")
        else:
            out.append(ch)
    return "'" + "".join(out) + "'"


def ref(name: str) -> str:
    """SQL reference to a column by name."""
    return "`" + name.replace("`", "``") + "`"


_WS = literal(UNICODE_WHITESPACE)


def clean_text_sql(x: str) -> str:
    return f"nullif(btrim(CAST({x} AS STRING), {_WS}), '')"


def clean_upper_sql(x: str) -> str:
    return f"upper({clean_text_sql(x)})"


def clean_lower_sql(x: str) -> str:
    return f"lower({clean_text_sql(x)})"


def clean_title_sql(x: str) -> str:
    # initcap only starts words after a space: mark every non-letter with a
    # following space, title-case, then remove the marks.
    marked = f"regexp_replace({clean_lower_sql(x)}, {literal(NON_LETTER)}, '$1 ')"
    return f"regexp_replace(initcap({marked}), {literal(NON_LETTER + ' ')}, '$1')"


def normalize_chain_sql(x: str) -> str:
    text = f"replace(CAST({x} AS STRING), {literal(MISDECODED_ARROW)}, {literal(CHAIN_SEPARATOR)})"
    text = f"replace({text}, {literal(ARROW)}, {literal(CHAIN_SEPARATOR)})"
    return clean_text_sql(f"regexp_replace({text}, {literal(WHITESPACE_RUN)}, ' ')")


def parse_decimal_sql(x: str, dtype: str = MONEY_TYPE) -> str:
    t = clean_text_sql(x)
    return f"CASE WHEN {t} RLIKE {literal(DECIMAL_PATTERN)} THEN try_cast({t} AS {dtype}) END"


def parse_long_sql(x: str) -> str:
    t = clean_text_sql(x)
    return f"CASE WHEN {t} RLIKE {literal(INTEGER_PATTERN)} THEN try_cast({t} AS BIGINT) END"


def parse_double_sql(x: str) -> str:
    t = clean_text_sql(x)
    return (f"CASE WHEN {t} RLIKE {literal(DECIMAL_PATTERN)} OR {t} RLIKE {literal(SPECIAL_DOUBLE_PATTERN)} "
            f"THEN try_cast({t} AS DOUBLE) END")


def parse_bool_sql(x: str) -> str:
    t = f"lower({clean_text_sql(x)})"
    return f"CASE WHEN {t} = 'true' THEN true WHEN {t} = 'false' THEN false END"


def parse_timestamp_sql(x: str) -> str:
    t = clean_text_sql(x)
    return f"CASE WHEN {t} RLIKE {literal(TIMESTAMP_PATTERN)} THEN try_cast({t} AS TIMESTAMP) END"


def parse_date_sql(x: str) -> str:
    return f"to_date({parse_timestamp_sql(x)})"


def _column(sql_rule, name: str) -> Column:
    return F.expr(sql_rule(ref(name)))


def clean_text(name: str) -> Column:
    """Text as string, trimmed of all Unicode whitespace, blank as NULL."""
    return _column(clean_text_sql, name)


def clean_upper(name: str) -> Column:
    return _column(clean_upper_sql, name)


def clean_lower(name: str) -> Column:
    return _column(clean_lower_sql, name)


def clean_title(name: str) -> Column:
    """Lower case, then upper-case each letter at the start or after a non-letter.

    ``'gold-plus'`` gives ``'Gold-Plus'``.
    """
    return _column(clean_title_sql, name)


def normalize_chain(name: str) -> Column:
    """Attack chain: both arrow forms become ``' -> '``, whitespace runs one space."""
    return _column(normalize_chain_sql, name)


def parse_decimal(name: str) -> Column:
    """Plain or exponent number to decimal(38,9); anything else (``$1,234``, ``N/A``) NULL."""
    return _column(parse_decimal_sql, name)


def parse_long(name: str) -> Column:
    """Optional sign and digits to bigint; ``'12.0'`` and overflow give NULL."""
    return _column(parse_long_sql, name)


def parse_double(name: str) -> Column:
    """Numbers, NaN and Infinity to double; anything else NULL."""
    return _column(parse_double_sql, name)


def parse_bool(name: str) -> Column:
    """``true``/``false`` in any case; ``yes``, ``1`` and the rest give NULL."""
    return _column(parse_bool_sql, name)


def parse_timestamp(name: str) -> Column:
    """ISO-8601 date or date-time text to a timestamp, offsets converted to UTC.

    A bare date is midnight in the session zone (UTC in every job).  Impossible
    calendar dates such as ``2019-02-30`` and any other text give NULL.
    """
    return _column(parse_timestamp_sql, name)


def parse_date(name: str) -> Column:
    """The UTC calendar date of :func:`parse_timestamp`."""
    return _column(parse_date_sql, name)


def present(name: str) -> Column:
    """True when the trimmed text is not blank."""
    return F.expr(f"{clean_text_sql(ref(name))} IS NOT NULL")


def empty_as_null(c: Column | str) -> Column:
    """Field text kept exactly, an empty field as NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col.cast("string"), F.lit(""))
