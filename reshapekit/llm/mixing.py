"""Resample sources to target weights by entropy balancing, using only DataFrame operations.

Each document has ``max_copies`` slots in the mix. Among all sampling distributions that meet each
source's target word count in expectation, the maximum-entropy one scales the odds of filling a
slot by ``exp(tilt * size)``, with one tilt per source. That tilt minimises the convex dual

    sum over documents of max_copies * log(1 + exp(tilt * size))  -  tilt * target.

A document's sampling *rate* (expected number of copies) is ``max_copies * logistic(tilt * size)``.
Long documents therefore deviate most from the baseline rate, ``max_copies / 2``, as they bring a
source to its target with the fewest changes. Rates are then rounded to integer copy counts.

Documents with the same source and size form a *stratum* with a single rate, so Newton's method
runs on the table of strata. A source has at most ``sqrt(2 * words)`` strata, regardless of its
row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reshapekit.llm.common.rows import doc_id_as_long, repeat_rows, text_or_empty
from reshapekit.operators.positional import with_row_ids_by_key
from reshapekit.storage import Scratch, materialize

_WORD = r"[^\x20\x09-\x0D]+"

# Newton's method stops once every source is this close to its target, relative to the source size.
_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with NULL last."""
    sort_keys = [F.col("source").isNull(), F.col("source")]
    ranked = with_row_ids_by_key(
        docs.select("source").distinct(), "rank", [], sort_keys
    )
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("rank") % len(weights)).cast("int")
    )
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    A row's size is its word count. A total of ``budget`` times the corpus size is allocated to
    sources in proportion to ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_copies`` times the source's size, and the excess is redistributed to the other sources.
    NULL is treated as a regular source. Sources without a positive weight and rows without words
    get no copies. Duplicate rows are counted separately. Ties are broken by a row hash, so the
    result is deterministic.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``rate``, ``copies``
    and ``content``, a hash that distinguishes rows with the same id.
    """
    size = F.regexp_count(text_or_empty(), F.lit(_WORD)).cast("bigint")
    with Scratch(docs.sparkSession, "mix") as scratch:
        doc_sizes = scratch.store(
            docs.select(
                doc_id_as_long(), _content_hash(), _source(), size.alias("size")
            )
        )
        strata = scratch.store(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("n"))
        )
        targets = _compute_source_targets(strata, weights, budget, max_copies, scratch)
        rates = _solve_sampling_rates(strata, targets, max_copies, scratch)
        quotas = materialize(_round_up_quotas(rates), "quotas")
        sort_keys = [F.xxhash64("doc_id", "content"), "doc_id", "content"]
        ranked = materialize(
            with_row_ids_by_key(doc_sizes, "draw", ["source", "size"], sort_keys),
            "draws",
        )

    copies = F.floor("rate") + (F.col("draw") < F.col("rounded_up")).cast("int")
    return ranked.join(quotas, ["source", "size"]).select(
        "doc_id",
        F.col("source.name").alias("source"),
        "size",
        "source_size",
        "target",
        "rate",
        copies.alias("copies"),
        "content",
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, preserving all columns."""
    plan = plan_mix(docs, weights, budget, max_copies)
    copy_counts = plan.groupBy(F.struct("doc_id", "content").alias("key")).agg(
        F.sum("copies").alias("copies")
    )
    return repeat_rows(docs, F.struct(doc_id_as_long(), _content_hash()), copy_counts)


def _source() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct(F.col("source").alias("name")).alias("source")


def _content_hash() -> Column:
    return F.xxhash64("source", F.col("source").isNull(), "text").alias("content")


def _compute_source_targets(
    strata: DataFrame,
    weights: DataFrame,
    budget: float,
    max_copies: int,
    scratch: Scratch,
) -> DataFrame:
    """Allocate the budget by water-filling and return ``source``, ``source_size`` and ``target``."""
    weights = weights.filter(F.col("weight") > 0).groupBy(_source())
    sources, metrics = scratch.store_measured(
        strata.groupBy("source")
        .agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
        .join(
            weights.agg(F.sum("weight").cast("double").alias("weight")),
            "source",
            "left",
        )
        .fillna(0.0, ["weight"]),
        words=F.sum("source_size"),
    )
    cap = (F.col("source_size") * max_copies).cast("double")
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = cap <= weight * scale
        n_capped, allocated, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            break
        scale = max(
            scale, (budget * metrics["words"] - (allocated or 0)) / uncapped_weight
        )
        prev_n_capped = n_capped
    return sources.select(
        "source", "source_size", F.least(cap, weight * scale).alias("target")
    )


def _solve_sampling_rates(
    strata: DataFrame, targets: DataFrame, max_copies: int, scratch: Scratch
) -> DataFrame:
    """Return the strata with their source-level columns and sampling ``rate``.

    Each Newton step is a single aggregation over all sources. A source's expected word count is
    convex for negative tilts and concave for positive ones, so steps from zero never overshoot.
    """
    size = F.col("size").cast("double")
    target = F.col("target")
    rate = (
        F.when((size == 0) | (target == 0), 0.0)
        .when(target >= F.col("source_size") * max_copies, float(max_copies))
        .otherwise(max_copies / (1 + F.exp(-F.col("tilt") * size)))
    )
    expected_words = F.col("n") * size * rate
    gradient = F.sum(expected_words) - target
    curvature = F.sum(expected_words * size * (1 - rate / max_copies))
    newton_step = F.coalesce(F.try_divide("gradient", "curvature"), F.lit(0.0))

    state = targets.withColumn("tilt", F.lit(0.0))
    for _ in range(_MAX_NEWTON_STEPS):
        next_state, metrics = scratch.store_measured(
            strata.join(state, "source")
            .groupBy(*state.columns)
            .agg(gradient.alias("gradient"), curvature.alias("curvature"))
            .withColumn("tilt", F.col("tilt") - newton_step),
            miss=F.max(F.try_divide(F.abs("gradient"), "source_size")),
        )
        state = next_state.select(*state.columns)
        if (metrics["miss"] or 0) <= _TOLERANCE:
            # Round the rate so that floating-point summation order cannot affect the copy counts.
            return strata.join(state, "source").withColumn("rate", F.round(rate, 7))
    raise ArithmeticError(f"The rates did not settle in {_MAX_NEWTON_STEPS} steps.")


def _round_up_quotas(rates: DataFrame) -> DataFrame:
    """Add ``rounded_up``, the number of rows in each stratum whose copy count is rounded up.

    Systematic rounding in descending size order misses the target by less than the longest
    document. The residual is then corrected by flipping the rounding direction of the shortest
    eligible documents.
    """
    size = F.col("size")
    n = F.col("n")
    rounded_up = F.col("rounded_up")
    base_copies = F.floor("rate")
    fraction = F.col("rate") - F.floor("rate")
    source_window = Window.partitionBy("source")
    longest_first = source_window.orderBy(size.desc())
    shortest_first = source_window.orderBy(size)

    gap = F.col("target") - F.sum(size * (n * base_copies + rounded_up)).over(
        source_window
    )
    n_adjustable = (
        F.when(fraction == 0, 0)
        .when(F.col("gap") > 0, n - rounded_up)
        .otherwise(rounded_up)
    )
    adjustable_words = size * F.col("movable")
    remaining_gap = F.abs("gap") - (
        F.sum(adjustable_words).over(shortest_first) - adjustable_words
    )
    n_adjusted = F.greatest(
        F.lit(0), F.least("movable", F.round(F.try_divide(remaining_gap, size)))
    )
    return (
        rates.withColumn("due", F.round(F.sum(n * fraction).over(longest_first)))
        .withColumn("rounded_up", F.col("due") - F.lag("due", 1, 0).over(longest_first))
        .withColumn("gap", gap)
        .withColumn("movable", n_adjustable)
        .withColumn(
            "rounded_up", (rounded_up + F.signum("gap") * n_adjusted).cast("bigint")
        )
        .select("source", "size", "source_size", "target", "rate", "rounded_up")
    )
