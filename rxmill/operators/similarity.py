"""Fuzzy matching of strings within edit distance 1, without pairwise comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Hash longer variants before the shuffle so that space stays linear in the string's length.
_MAX_UNHASHED_VARIANT_LENGTH = 48


def find_single_edit_edges(df: DataFrame) -> DataFrame:
    """Return edges between strings that differ by one inserted, deleted or substituted code point.

    Each string is indexed by itself and by every variant with one code point deleted. Two strings
    are one edit apart if and only if one is a variant of the other, or deleting the same position
    from both gives the same variant. Each string therefore needs only one edge per variant, and
    no edge needs verification. The edges give the same connected components as all matching pairs.

    The number of strings per variant is bounded by its length and the alphabet, not by table size.

    Args:
        df: One ``node`` per distinct ``block`` and ``text``. Only strings with the same blocking
            key (``block``) are linked.
    """
    delete_pos = F.col("cut")
    variant = F.when(delete_pos == 0, F.col("text")).otherwise(
        F.overlay("text", F.lit(""), delete_pos, 1)
    )
    variant_hash = F.when(
        F.length(variant) > _MAX_UNHASHED_VARIANT_LENGTH, F.sha2(variant, 256)
    )
    variants_df = df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length("text")))
    ).select("node", "block", "cut", F.coalesce(variant_hash, variant).alias("variant"))
    exact_match_node = F.min(F.when(delete_pos == 0, F.col("node"))).over(
        Window.partitionBy("block", "variant")
    )
    substitution_node = F.min("node").over(
        Window.partitionBy("block", "variant", "cut")
    )
    edges_df = variants_df.select(
        F.col("node").alias("src"),
        F.coalesce(exact_match_node, substitution_node).alias("dst"),
    )
    return edges_df.where(F.col("src") != F.col("dst"))
