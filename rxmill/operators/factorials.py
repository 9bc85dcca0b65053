"""Exact factorials beyond 20!, the limit of Spark's built-in function."""

from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmill.sources.inline import inline_table

MAX_FACTORIAL_INPUT = 1000


def with_factorial(df: DataFrame, column: str) -> DataFrame:
    """Add ``factorial`` as a decimal string; null unless the input is an integer from 0 to 1000.

    Values come from a broadcast lookup table with a fixed size of 1.2 MB.
    """
    factorials = accumulate(range(1, MAX_FACTORIAL_INPUT + 1), mul, initial=1)
    lookup = inline_table(
        df.sparkSession,
        enumerate(map(str, factorials)),
        "_argument bigint, factorial string",
    )
    join_condition = F.col(column) == F.col("_argument")
    return df.join(F.broadcast(lookup), join_condition, "left").drop("_argument")
