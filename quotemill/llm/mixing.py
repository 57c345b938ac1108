"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). Each source's target is
first filled with as many full copies of the source as fit. For the remainder, each document gets an
inclusion probability and is ranked by random odds divided by its inclusion odds. The sample is a
prefix of that ranking. Its size is fixed in advance, in units of the ``size`` column, so a source
misses its target by at most half a document. If every size is 1, the row count is fixed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.tasks import materialise
from quotemill.operators.scans import with_running_aggregate, with_global_running_total
from quotemill.operators.skew import salted_join

MAX_COPIES = 3
# Tables with one row per source are broadcast up to this many sources.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = documents.select("source").distinct().withColumn("key", _source_key())
    weight_index = (F.col("place") - 1) % len(weights)
    return with_global_running_total(sources, "place", F.lit(1), "key").select(
        "source",
        F.get(F.lit(list(map(float, weights))), weight_index.cast("int")).alias(
            "weight"
        ),
    )


def with_copy_counts(
    documents: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_copies: int = MAX_COPIES,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of ``doc_id``, ``source``, ``size``.

    A budget of ``share`` times the total size is allocated across sources by ``weights`` (rows of
    ``source`` and ``weight``). Each target is capped at ``max_copies`` times the source size, and
    the excess is redistributed by weight. Within a source, inclusion probabilities are proportional
    to ``preference``. By default they grow with the logarithm of the size, so very short documents
    are the most likely to be dropped.

    Null is treated as a regular source, and sources without a positive weight get no copies. A null
    size counts as 0, and rows without a positive preference are sampled last. Sampling is
    deterministic in ``doc_id`` and ``seed``, so reruns are reproducible and duplicate rows get the
    same copy count. All rows and columns are preserved, except that existing columns with the three
    output names are overwritten.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    preference = F.log2(size + 2) if preference is None else preference
    candidates = documents.select(
        F.struct("*").alias("document"),
        _source_key().alias("key"),
        size.alias("size"),
        F.greatest(preference.cast("double"), F.lit(1e-12)).alias("preference"),
        _hash_to_uniform(F.xxhash64("doc_id", F.lit(seed))).alias("draw"),
    )
    doc_stats = materialise(candidates.drop("document"))
    quotas = materialise(_compute_quotas(doc_stats, weights, share, max_copies))
    can_broadcast = quotas.count() <= BROADCAST_SOURCES

    def join_and_rank(df: DataFrame, source_quotas: DataFrame) -> DataFrame:
        if can_broadcast:
            return df.join(F.broadcast(source_quotas), "key").withColumn(
                "rank", _pareto_rank()
            )
        return salted_join(df, source_quotas, ["key"]).withColumn(
            "rank", _pareto_rank()
        )

    quotas = materialise(
        quotas.join(
            _find_sample_cutoffs(join_and_rank(doc_stats, quotas)), "key", "left"
        )
    )
    is_sampled = F.coalesce(
        F.struct("rank", "draw") <= F.col("last_drawn"), F.lit(False)
    )
    document = (
        F.col("document")
        .withField("source_size", F.col("source_size"))
        .withField("target", F.col("target"))
        .withField("copies", F.col("whole_copies") + is_sampled.cast("int"))
    )
    return (
        join_and_rank(candidates, quotas)
        .select(document.alias("document"))
        .select("document.*")
    )


def mix(documents: DataFrame, weights: DataFrame, **kwargs) -> DataFrame:
    """Mix sources by word count, repeating each row unchanged per :func:`with_copy_counts`."""
    size = word_count(F.col("text")).alias("size")
    sized_documents = documents.select(
        F.struct("*").alias("row"), "doc_id", "source", size
    )
    repeated_rows = F.array_repeat("row", F.col("copies").cast("int"))
    return with_copy_counts(sized_documents, weights, **kwargs).select(
        F.inline(repeated_rows)
    )


def _source_key() -> Column:
    """Build a non-null join key that sorts the null source last."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))


def _hash_to_uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(hash_col, 12) + 0.5) / 2.0**52


def _compute_quotas(
    doc_stats: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size and target, and split the target into full copies and a remainder."""
    weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialise(
        doc_stats.groupBy("key")
        .agg(
            F.sum("size").alias("source_size"),
            # Sum as decimals so the result does not depend on row order.
            F.sum((F.col("size") * F.col("preference")).cast("decimal(38,12)")).alias(
                "mass"
            ),
        )
        .join(weights, "key", "left")
        .withColumn("weight", F.greatest(F.col("weight").cast("double"), F.lit(0.0)))
        .withColumn("most", F.col("source_size") * max_copies)
    )
    target = F.least(
        F.col("weight") * _solve_water_filling(sources, share), F.col("most")
    )
    whole_copies = F.zeroifnull(F.floor(F.try_divide(target, F.col("source_size"))))
    return sources.select(
        "key",
        "source_size",
        F.col("mass").cast("double"),
        target.alias("target"),
        whole_copies.alias("whole_copies"),
        (target - whole_copies * F.col("source_size")).alias("remainder"),
    )


def _solve_water_filling(sources: DataFrame, share: float) -> float:
    """Find the target size per unit weight, raising it until no more sources reach their cap."""
    level = 0.0
    while True:
        is_capped = F.col("most") <= F.col("weight") * level
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, F.col("most")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * total_size - capped_size) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _pareto_rank() -> Column:
    """Return random odds divided by inclusion odds. An inclusion probability of 1 gives rank 0."""
    raw_prob = F.try_divide(F.col("remainder") * F.col("preference"), F.col("mass"))
    inclusion_prob = F.least(F.greatest(raw_prob, F.lit(1e-100)), F.lit(1.0))
    return F.col("draw") / (1 - F.col("draw")) * (1 - inclusion_prob) / inclusion_prob


def _find_sample_cutoffs(ranked: DataFrame) -> DataFrame:
    """Find the cutoff rank per source that brings the sample size closest to the remainder."""
    ranked = ranked.filter("remainder > 0").select(
        "key", "size", "remainder", "rank", "draw"
    )
    return (
        with_running_aggregate(
            ranked,
            "reached",
            F.sum,
            F.col("size"),
            keys=["key"],
            order=["rank", "draw"],
        )
        .filter("reached - size / 2 <= remainder")
        .groupBy("key")
        .agg(F.max(F.struct("rank", "draw")).alias("last_drawn"))
    )
