"""Column expression helpers for operators that run entirely in the JVM."""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Appending to an array copies it, so running totals are built in blocks of this many values.
_SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    A plain column is not enough: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing columns with the same names.

    The struct is evaluated once per row, regardless of downstream projections or filters.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_columns = [name for name in df.columns if name.lower() not in field_names]
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in other_columns), fields
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid4().hex}"


def to_char_class(characters: Iterable[str]) -> str:
    """Escape ASCII characters for a regex character class. Java matches these faster than ranges."""
    return "".join(f"\\x{ord(character):02x}" for character in characters)


def _prefix_sums(values: Column, initial: Column) -> Column:
    def append_total(acc: Column, value: Column) -> Column:
        return F.concat(acc, F.array(F.element_at(acc, -1) + value))

    return F.aggregate(values, F.array(initial), append_total)


def running_totals(array_col: Column) -> Column:
    """Return the inclusive cumulative sums of an integer array."""

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        block_sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return let(
            _prefix_sums(block_sums, F.lit(0)),
            lambda offsets: F.flatten(
                F.transform(
                    blocks,
                    lambda block, i: F.slice(
                        _prefix_sums(block, offsets[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    return let(let(array_col, split_into_blocks), accumulate_blocks)


def find_all(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = F.length
) -> Column:
    """Find all leftmost, non-overlapping matches. ``pattern`` must never match the empty string.

    Each match is a struct with its ``value``, its ``start`` and exclusive ``end`` as measured by
    ``length_fn``, and the text ``before`` and ``after`` it, up to the adjacent matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return F.transform(
            running_totals(segment_lengths),
            lambda end, i: F.struct(
                values[i].alias("value"),
                (end - length_fn(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, 0), build_matches_or_empty)
