"""Column expressions that turn raw report text into typed values.

Every function here returns a ``Column`` built from Spark's own expressions,
so the work stays inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ";"

# Field texts that mean "missing" in the reports, besides the empty string:
# the usual missing-value markers written by spreadsheet and CSV tools.
MISSING_TOKENS = (
    "NA", "NaN", "nan", "-NaN", "-nan", "N/A", "n/a", "NULL", "null", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# One field of a `;`-separated line, each preceded by a separator: plain text and
# quoted parts, which may hold separators. A quote that is never closed is text.
_FIELD_PATTERN = ';((?:[^;"]++|"[^"]*+"|")*+)'
# The quoted part that opens a field; doubled quotes inside stand for one.
_QUOTED_START = '^"([^"]*+(?:""[^"]*+)*+)"'

# Replacement character that a decoder writes for undecodable bytes.
REPLACEMENT_CHAR = "\ufffd"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(field: Column) -> Column:
    """Strip the quotes of the part that opens a field and undouble its inner quotes.

    Text after the closing quote stays, as do quotes within an unquoted field.
    """
    part = F.regexp_extract(field, _QUOTED_START, 1)
    rest = field.substr(F.length(part) + 3, F.length(field))
    opened = F.concat(F.replace(part, F.lit('""'), F.lit('"')), rest)
    return F.when(field.rlike(_QUOTED_START), opened).otherwise(field)


def split_fields(line) -> Column:
    """Split a report line into its fields.

    Lines without a quote character (the vast majority) take the plain
    ``split``; lines with quotes take a quote-aware extraction in which a
    ``;`` inside quotes does not separate and a doubled quote is a quote.
    Empty fields are kept, so the array size is the line's field count.
    """
    line = _col(line)
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(SEPARATOR), line), F.lit(_FIELD_PATTERN), F.lit(1)),
        unquote,
    )
    return F.when(F.instr(line, '"') == 0, F.split(line, SEPARATOR, -1)).otherwise(quoted)


def field_count(line) -> Column:
    """Number of fields of a line, counting empty ones, honouring quotes."""
    line = _col(line)
    plain = F.length(line) - F.length(F.replace(line, F.lit(SEPARATOR), F.lit(""))) + 1
    return F.when(F.instr(line, '"') == 0, plain).otherwise(F.size(split_fields(line)))


def null_if_missing(value) -> Column:
    """Null for an empty field or a missing-value token; other text unchanged."""
    value = _col(value)
    return F.when((value == "") | value.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(value)


def normalize_header_name(name) -> Column:
    """Header name as the reports are addressed: trimmed, spaces to ``_``.

    Case, accents and other characters are kept.
    """
    return F.replace(F.trim(_col(name)), F.lit(" "), F.lit("_"))


def header_names(header) -> Column:
    """Normalized names of a raw header line, in file order."""
    return F.transform(F.split(_col(header), SEPARATOR, -1), normalize_header_name)


def name_position(names, name: str) -> Column:
    """1-based position of ``name`` in an array of names, null when absent."""
    pos = F.array_position(_col(names), name)
    return F.when(pos > 0, pos.cast("int"))


# Two numbers and a four-digit year from 1 on; any other text matches without groups.
_DATE_PATTERN = r"(?s)^(?:([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})|.*)\z"


def _parse_date(text, year_month_day: str) -> Column:
    # names the text once: Spark would evaluate it again at every mention
    return F.regexp_replace(_col(text), _DATE_PATTERN, year_month_day).try_cast("date")


def parse_day_first(text) -> Column:
    """A date written day/month/four-digit year, one- or two-digit day and month.

    Any other text, and impossible dates such as 31/02, give null. The parts are
    cast in year-month-day order rather than through a pattern parser, so the
    result never depends on the session's parser policy.
    """
    return _parse_date(text, "$3-$2-$1")


def parse_month_first(text) -> Column:
    """A date written month/day/four-digit year; otherwise as ``parse_day_first``."""
    return _parse_date(text, "$3-$1-$2")


# Integer text: optional sign and digits; decimal text additionally allows a
# '.' point, an exponent and surrounding white space. Anything else, such as a
# decimal comma ('12,5'), 'inf' or 's/d', is not a number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def coerce_integer(text) -> Column:
    """Long value of integer text, else null (including out-of-range text)."""
    text = _col(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def coerce_decimal(text) -> Column:
    """Double value of decimal text (sign, '.', exponent, padding allowed), else null.

    A number too large for a double is null, not infinity.
    """
    text = _col(text)
    number = F.when(text.rlike(DECIMAL_PATTERN), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def coerce_plain_decimal(text) -> Column:
    """Double value of plain decimal text (sign and '.' point only), else null."""
    text = _col(text)
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))
