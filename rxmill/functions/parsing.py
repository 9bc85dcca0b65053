"""Strict parsers for typed fields in input files.

Spark's casts are too lenient (they accept exponents, tabs and partial dates), so each value must
first match a regex. Surrounding spaces are ignored; blank or malformed text parses to null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxmill.functions import ColumnOrName, as_column

INTEGER_PATTERN = r"[+-]?\d+"
DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)"
TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"

# Accepted date formats and the regex that validates each. Year 0000 is rejected.
DATE_PATTERNS = {
    "yyyy-MM-dd": r"(?!0000)\d{4}-\d{2}-\d{2}",
    "M/d/yyyy": r"\d{1,2}/\d{1,2}/(?!0000)\d{4}",
    "d-MMM-yyyy": r"\d{1,2}-[A-Za-z]{3}-(?!0000)\d{4}",
}

_PATTERN_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": DECIMAL_PATTERN,
    "timestamp_ntz": TIMESTAMP_PATTERN,
}


def _null_unless_matches(text: ColumnOrName, pattern: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(rf"^{pattern}\z"), trimmed)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in any accepted format; month names are English and case-insensitive."""
    return F.coalesce(
        *(
            F.try_to_date(_null_unless_matches(text, pattern), fmt)
            for fmt, pattern in DATE_PATTERNS.items()
        )
    )


def parse_field(text: ColumnOrName, data_type: str) -> Column:
    """Parse the text as ``data_type``. Decimals round half up; strings are returned unchanged."""
    if data_type == "string":
        return as_column(text)
    if data_type == "date":
        return parse_date(text)
    return _null_unless_matches(
        text, _PATTERN_BY_TYPE[data_type.partition("(")[0]]
    ).try_cast(data_type)


def is_unparseable(text: ColumnOrName, parsed: Column) -> Column:
    """Check whether the text is non-blank but ``parsed`` is null. Never returns null."""
    return parsed.isNull() & F.coalesce(F.trim(text) != "", F.lit(False))
