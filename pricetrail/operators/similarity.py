"""An exact Jaccard self-join using prefix and positional filtering (Xiao et al., 2008; Wang et al., 2012).

When tokens are sorted by ascending frequency, two similar sets must share tokens in their prefixes.
Candidate pairs are generated by joining on signatures of those prefixes, so sets are not paired just
because they share frequent tokens such as "deluxe edition".
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    md5,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from pricetrail.functions.evaluation import optimizer_barrier
from pricetrail.operators.joins import lookup_join
from pricetrail.sources.workspace import materialize

# Sets up to this size use token-pair signatures, which stay selective even when no single token is rare.
# Larger sets would produce too many pairs, so they use single-token signatures.
_PAIR_SIGNATURE_SIZE = 100


def _sort_tokens_by_frequency(sets_df: DataFrame) -> DataFrame:
    tokens_df = sets_df.select("id", explode("tokens").alias("token"))
    frequencies_df = lookup_join(
        tokens_df, tokens_df.groupBy("token").count(), ["token"]
    )
    return frequencies_df.groupBy("id").agg(
        sort_array(collect_list(struct("count", "token"))).alias("ranked")
    )


def _build_signatures(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (id, size, signature, reach), where ``reach`` is the maximum overlap starting at that signature."""
    size = col("size")
    shared_tokens = col("shared")
    first_index = col("first")
    second_index = col("second")
    min_overlap = ceil(size * threshold.numerator / threshold.denominator).cast("int")
    # Drop tokens that occur in only one set, since they cannot contribute to an overlap.
    sorted_df = _sort_tokens_by_frequency(sets_df).select(
        "id",
        F.size("ranked").alias("size"),
        F.filter("ranked", lambda entry: entry["count"] > 1)["token"].alias("shared"),
    )
    max_first_index = F.size(shared_tokens) - min_overlap
    prefix_df = sorted_df.withColumn(
        "first", explode(when(max_first_index >= 0, sequence(lit(0), max_first_index)))
    )

    # Emit both signature types if a matching set could fall on the other side of the size limit.
    use_single_tokens = (min_overlap == 1) | (
        size * threshold.denominator > _PAIR_SIGNATURE_SIZE * threshold.numerator
    )
    use_token_pairs = size <= _PAIR_SIGNATURE_SIZE
    second_indices = sequence(
        when(use_single_tokens, first_index).otherwise(first_index + 1),
        when(
            use_token_pairs, least(max_first_index + 1, F.size(shared_tokens) - 1)
        ).otherwise(first_index),
    )
    return prefix_df.withColumn("second", explode(second_indices)).select(
        "id",
        "size",
        xxhash64(shared_tokens[first_index], shared_tokens[second_index]).alias(
            "signature"
        ),
        (
            F.size(shared_tokens)
            - second_index
            + (second_index > first_index).cast("int")
        ).alias("reach"),
    )


def find_similar_pairs(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (name_a, name_b, similarity) for all pairs with a Jaccard similarity of at least ``threshold``.

    ``sets_df`` must have a unique ``name`` and an array of distinct ``tokens``. Results are complete and exact.
    """

    def meets_threshold(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return (
            overlap * threshold.denominator
            >= (size_a + size_b - overlap) * threshold.numerator
        )

    # Use hashes in place of names and tokens, since each set explodes into many rows.
    hashed_tokens = transform("tokens", lambda token: xxhash64(token)).alias("tokens")
    sets_df = materialize(
        sets_df.select(unhex(md5("name")).alias("id"), "name", hashed_tokens)
    )
    signatures_df = _build_signatures(sets_df, threshold)
    # Probe from the smaller set of each pair: it must share more of its tokens, so fewer of its signatures
    # qualify. This prevents large groups of related titles from joining on their common stem.
    probe_df = signatures_df.filter(
        meets_threshold(col("reach"), col("size"), col("size"))
    )
    candidates_df = (
        probe_df.toDF("id_a", "size_a", "signature", "reach_a")
        .join(signatures_df.toDF("id_b", "size_b", "signature", "reach_b"), "signature")
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(
            meets_threshold(least("reach_a", "reach_b"), col("size_a"), col("size_b"))
        )
        .select("id_a", "id_b")
        .distinct()
    )
    pairs_df = candidates_df.join(sets_df.toDF("id_a", "name_a", "a"), "id_a").join(
        sets_df.toDF("id_b", "name_b", "b"), "id_b"
    )
    pairs_df = pairs_df.withColumn(
        "overlap", optimizer_barrier(F.size(array_intersect("a", "b")))
    )
    overlap = col("overlap")
    size_a = F.size("a")
    size_b = F.size("b")
    return pairs_df.filter(meets_threshold(overlap, size_a, size_b)).select(
        least("name_a", "name_b").alias("name_a"),
        greatest("name_a", "name_b").alias("name_b"),
        (overlap / (size_a + size_b - overlap)).alias("similarity"),
    )
