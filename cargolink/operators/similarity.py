"""Exact string similarity joins.

Both joins generate a few blocking keys per string, chosen so that similar strings always share one
and dissimilar strings rarely do. An equi-join on the keys yields candidate pairs, which are then
verified with the full metric.

Throughout, ``queries`` and ``references`` each have one column of distinct non-null strings and are
read more than once. Their output columns are named ``typed`` and ``known``, respectively.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    xxhash64,
    zeroifnull,
)

from cargolink.functions.text import trigrams
from cargolink.operators.joins import salted_join
from cargolink.sources.scratch import stage

# Reference strings up to this length use deletion keys; longer ones use segment keys.
MAX_SHORT_TEXT_LENGTH = 40


def edit_distance_join(
    queries: DataFrame, references: DataFrame, max_edits: int
) -> DataFrame:
    """Return all pairs whose Levenshtein distance, ``edits``, is at most ``max_edits``.

    Two such strings become equal after deleting up to ``max_edits`` characters from each. Deletion
    keys are highly selective, but too numerous for long strings. Those are split into
    ``max_edits + 1`` segments instead, one of which must occur in the other at a nearby offset.
    """
    queries = queries.toDF("typed")
    references = references.toDF("known")
    is_short = F.length("known") <= MAX_SHORT_TEXT_LENGTH
    query_keys = generate_deletion_keys(
        queries.where(F.length("typed") <= MAX_SHORT_TEXT_LENGTH + max_edits),
        "typed",
        max_edits,
    ).unionByName(
        _generate_segment_keys(
            queries.where(F.length("typed") > MAX_SHORT_TEXT_LENGTH - max_edits),
            "typed",
            max_edits,
            max_edits,
        )
    )
    reference_keys = generate_deletion_keys(
        references.where(is_short), "known", max_edits
    ).unionByName(
        _generate_segment_keys(references.where(~is_short), "known", max_edits, 0)
    )
    return (
        _shuffle_join_keys(query_keys, reference_keys)
        .select(
            "typed", "known", levenshtein("typed", "known", max_edits).alias("edits")
        )
        .where(col("edits") >= 0)
        .distinct()
    )


def generate_deletion_keys(
    df: DataFrame, text_col: str, max_deletions: int
) -> DataFrame:
    """Emit a row per way to delete up to ``max_deletions`` characters, hashed into ``key``."""
    variants = _repartition_across_cores(df).withColumns(
        {"_rest": col(text_col), "_cut": F.length(text_col) + 1}
    )
    for _ in range(max_deletions):
        # Delete right to left so no set of positions is generated twice; position 0 is a no-op.
        positions = sequence(lit(0), greatest(col("_cut") - 1, lit(0)))
        position = col("_cut")
        remainder = concat(left("_rest", position - 1), substr("_rest", position + 1))
        variants = variants.withColumn("_cut", explode(positions)).withColumn(
            "_rest", remainder
        )
    return variants.select(*df.columns, xxhash64("_rest").alias("key"))


def trigram_join(
    queries: DataFrame, references: DataFrame, threshold: float
) -> DataFrame:
    """Return all pairs whose trigram sets have a Jaccard ``similarity`` of at least ``threshold``.

    Uses prefix filtering. A matching pair shares at least that fraction of either set, so with both
    sets sorted by ascending frequency, the rarest shared trigram falls in a short prefix of each.
    Only those prefixes become join keys, which keeps trigrams of very common words out of the join.
    """
    min_jaccard = Fraction(threshold).limit_denominator(1000)
    texts = queries.toDF("text").withColumn("is_known", lit(False))
    texts = texts.unionByName(references.toDF("text").withColumn("is_known", lit(True)))
    grams = _repartition_across_cores(texts).withColumn(
        "gram", explode(trigrams(col("text")))
    )
    gram_counts = grams.where("is_known").groupBy("gram").count()
    sorted_grams = sort_array(
        collect_list(struct(zeroifnull("count").alias("count"), "gram"))
    )
    gram_sets = stage(
        salted_join(grams, gram_counts, "gram", "left")
        .groupBy("is_known", "text")
        .agg(sorted_grams["gram"].alias("grams"))
    )

    def get_prefix_keys(df: DataFrame, name: str) -> DataFrame:
        size = F.size("grams")
        max_unmatched = size - ceil(
            size * min_jaccard.numerator / min_jaccard.denominator
        )
        prefix = posexplode(F.slice("grams", 1, (max_unmatched + 1).cast("int")))
        keys = df.select("text", size, prefix)
        return keys.toDF(name, f"{name}_size", f"{name}_skipped", "key")

    query_sets = gram_sets.where(~col("is_known"))
    reference_sets = gram_sets.where("is_known")
    # Positional filter: the shorter suffix starting at the rarest shared trigram bounds the overlap.
    max_overlap = least(
        col("typed_size") - col("typed_skipped"),
        col("known_size") - col("known_skipped"),
    )
    candidates = (
        _shuffle_join_keys(
            get_prefix_keys(query_sets, "typed"),
            get_prefix_keys(reference_sets, "known"),
        )
        .where(
            _meets_jaccard_threshold(
                max_overlap, col("typed_size") + col("known_size"), min_jaccard
            )
        )
        .select("typed", "known")
        .distinct()
    )
    for name, side_df in (("typed", query_sets), ("known", reference_sets)):
        full_sets = side_df.select("text", "grams").toDF(name, f"{name}_set")
        candidates = salted_join(candidates, full_sets, name)
    overlap = F.size(array_intersect("typed_set", "known_set"))
    total_size = F.size("typed_set") + F.size("known_set")
    return candidates.where(
        _meets_jaccard_threshold(overlap, total_size, min_jaccard)
    ).select("typed", "known", (overlap / (total_size - overlap)).alias("similarity"))


def _shuffle_join_keys(query_keys: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Force a sort-merge join: Spark underestimates the exploded keys and may broadcast them."""
    return salted_join(query_keys, reference_keys.hint("merge"), "key")


def _meets_jaccard_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _generate_segment_keys(
    df: DataFrame, text_col: str, max_edits: int, tolerance: int
) -> DataFrame:
    """Generate segment keys, letting string length and offsets vary by up to ``tolerance``."""
    num_segments = max_edits + 1
    deltas = sequence(lit(-tolerance), lit(tolerance))
    length = F.length(text_col) + col("_growth")
    start = floor(length * col("_segment") / num_segments)
    end = floor(length * (col("_segment") + 1) / num_segments)
    segment = substring(col(text_col), start + col("_shift") + 1, end - start)
    return (
        df.withColumn("_growth", explode(deltas))
        .withColumn("_shift", explode(deltas))
        .withColumn("_segment", explode(sequence(lit(0), lit(max_edits))))
        .select(*df.columns, xxhash64(length, "_segment", segment).alias("key"))
    )


def _repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to use every core, as Spark's size estimates miss the fan-out into keys."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
