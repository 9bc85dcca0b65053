"""Checksum validation for account and licence numbers, as SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _base36_values(text: Column) -> Column:
    """Map digits to 0-9 and letters to 10-35, skipping all other characters."""
    chars = F.regexp_extract_all(text, F.lit("[0-9A-Za-z]"), 0)
    return F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def passes_luhn(digits: Column) -> Column:
    """Validate a payment card's Luhn checksum, which doubles every second digit from the right."""

    def luhn_value(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return (
        _array_sum(F.transform(F.reverse(_base36_values(digits)), luhn_value)) % 10 == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's mod-97 checksum (ISO 13616). Spaces are ignored."""
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(_base36_values(rotated), F.lit(0), update_remainder) == 1


def passes_weighted_checksum(digits: Column, *weights: int) -> Column:
    """Check whether the weighted digit sum is a multiple of ten, cycling through ``weights``."""
    weight_array = F.array(*map(F.lit, weights))
    weighted = F.transform(
        _base36_values(digits), lambda digit, i: digit * weight_array[i % len(weights)]
    )
    return _array_sum(weighted) % 10 == 0
