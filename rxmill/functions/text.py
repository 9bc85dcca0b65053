"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxmill.functions import ColumnOrName, as_column

# Digits in the labeler, product and package segments of a National Drug Code.
NDC_SEGMENT_WIDTHS = (5, 4, 2)


def normalize_text(text: ColumnOrName) -> Column:
    """Convert to Unicode upper case and trim surrounding spaces. Tabs are kept."""
    return F.trim(F.upper(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text, F.lit(""))


def is_palindrome(value: ColumnOrName) -> Column:
    """Check whether the value, as a string, equals its reverse. Case, spaces and accents matter."""
    text = as_column(value).cast("string")
    return text == F.reverse(text)


def normalize_ndc(code: ColumnOrName) -> Column:
    """Normalize an NDC to 5-4-2 format, restoring leading zeros or hyphens; null if invalid."""
    hyphenated = F.regexp_replace(F.trim(code), r"^(\d{5})(\d{4})(\d{2})\z", "$1-$2-$3")
    segments = F.split(hyphenated, "-")
    padded = [
        F.lpad(F.get(segments, i), width, "0")
        for i, width in enumerate(NDC_SEGMENT_WIDTHS)
    ]
    return F.when(
        hyphenated.rlike(r"^\d{1,5}-\d{1,4}-\d{1,2}\z"), F.concat_ws("-", *padded)
    )
