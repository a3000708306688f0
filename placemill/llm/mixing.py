"""Curriculum-based data mixing, with source weights that change over the course of training.

A *schedule* is a source's list of weights at evenly spaced points from the start of training to
the end. At each point the weights of all sources are normalised to shares, which are linearly
interpolated between points. A share's integral is the source's cumulative *demand* for tokens.

Each source's documents are read in a deterministic shuffled order, repeated every epoch. A copy of
a document is selected if demand reaches its midpoint, and its training position is the point at
which that happens. Each source therefore misses its target by at most half a document.

Empty input returns an empty plan. Other document columns may have any names.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from placemill.llm.corpus import deduplicate_by_id, stored, word_count
from placemill.llm.running import with_shuffled_running_total
from placemill.operators.joins import lookup

MAX_EPOCHS = 3


def compute_document_sizes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Materialise each document's ``doc_id``, ``source`` and ``size`` in words (0 for null text).

    Ids are handled as in ``corpus.deduplicate_by_id``.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    sizes = docs.select(id_col, source_col, word_count(docs[text_col]))
    return stored(sizes.toDF("doc_id", "source", "size"), "document-sizes")


def plan_mix(
    sizes: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document from ``compute_document_sizes`` is used in training.

    ``schedules`` has one row of ``source`` and ``weights`` per source, with equal-length lists. A
    total of ``budget`` times the corpus size is split in proportion to the schedules' integrals.
    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    to the other sources by weight.

    Adds ``source_size``, the source's ``target``, the words ``taken``, and the ``positions`` of the
    copies, from 0 at the start of training to 1 at the end. Null is treated as a regular source.
    Null or negative weights count as 0. Sources without a schedule and documents without words are
    never selected.
    """
    source_targets = stored(
        _allocate_budget(sizes, _compute_shares(schedules), budget, max_epochs),
        "source-targets",
    )
    shuffled = with_shuffled_running_total(
        sizes, "source", col("size"), ["doc_id"], "before", seed
    )
    joined = lookup(
        shuffled.withColumn("key", struct("source")),
        source_targets,
        "key",
        salt_by="doc_id",
    )

    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("before") + col("size") / 2,
    )
    selected = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected, lambda midpoint: _invert_cumulative_demand(midpoint / col("target"))
    )
    return joined.select(
        *sizes.columns,
        "source_size",
        "target",
        (col("size") * size(selected)).alias("taken"),
        positions.alias("positions"),
    )


def sort_in_training_order(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row of ``docs`` per planned copy, globally sorted by position and then by id.

    After the rows are written, ``corpus.with_stored_position`` recovers that order as a column.
    """
    docs = deduplicate_by_id(docs, id_col, text_col)
    keyed_docs = docs.select(docs[id_col].alias("doc_id"), struct("*").alias("row"))
    copies = keyed_docs.join(
        plan.select("doc_id", explode("positions").alias("position")), "doc_id"
    )
    return copies.orderBy("position", "doc_id").select("row.*")


def sharpening_schedules(weights: DataFrame, strength: float = 0.25) -> DataFrame:
    """Build schedules from ``source`` and ``weight`` that start more uniform and end more peaked.

    Each starts a fraction ``strength`` of the way towards the mean weight and ends equally far in
    the opposite direction, so it averages to the original weight. ``strength`` is reduced if an
    endpoint would be negative.
    """
    mean_weight, min_weight = weights.agg(avg("weight"), F.min("weight")).first()
    if mean_weight is not None and mean_weight > min_weight:
        strength = min(strength, min_weight / (mean_weight - min_weight))
    shift = strength * (lit(mean_weight) - col("weight"))
    endpoints = array(col("weight") + shift, col("weight") - shift)
    return weights.select("source", endpoints.alias("weights"))


def _compute_shares(schedules: DataFrame) -> DataFrame:
    """Compute the normalised ``shares`` and cumulative ``areas`` under them per source ``key``."""
    weights = transform(
        "weights", lambda weight: greatest(weight.cast("double"), lit(0.0))
    )
    weights = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    # Wrap the source in a struct to make the join key null-safe.
    keyed = schedules.select(struct("source").alias("key"), weights.alias("weights"))
    keyed = stored(keyed.filter("size(weights) > 0").distinct(), "schedules")

    points = (
        keyed.select(posexplode("weights")).groupBy("pos").agg(F.sum("col"), count("*"))
    )
    points, n_sources = sorted(points.collect()), keyed.select("key").distinct().count()
    if any(n_weights != n_sources for _, _, n_weights in points):
        raise ValueError(
            "Give each source one schedule, and all schedules the same length"
        )
    totals = lit([total or 1.0 for _, total, _ in points]).cast("array<double>")

    shares = col("shares")
    areas = aggregate(
        sequence(lit(1), size(shares) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(acc, acc[i - 1] + (shares[i - 1] + shares[i]) / 2),
    )
    normalised = zip_with("weights", totals, lambda weight, total: weight / total)
    return keyed.select("key", normalised.alias("shares")).withColumn("areas", areas)


def _allocate_budget(
    sizes: DataFrame, shares: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the token budget by closed-form water-filling over one row per source.

    Sources saturate in ascending order of limit / weight. Assuming that exactly the first i are
    saturated gives a candidate level (tokens per unit weight) for each i. The true level is the
    maximum of these.
    """
    sources = sizes.groupBy(struct("source").alias("key")).agg(
        F.sum("size").alias("source_size")
    )
    weight = coalesce(element_at("areas", -1), lit(0.0))
    limit = max_epochs * col("source_size")
    window = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "key")
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def subtract_preceding(total: Column, used: Column) -> Column:
        return total - coalesce(F.sum(used).over(preceding_rows), lit(0))

    remaining_tokens = subtract_preceding(
        budget * F.sum("source_size").over(all_rows), limit
    )
    level = try_divide(
        remaining_tokens, subtract_preceding(F.sum(weight).over(all_rows), weight)
    )
    levels = sources.join(shares, "key", "left").withColumn(
        "level", when(weight > 0, level)
    )
    target = least(
        limit.cast("double"), weight * zeroifnull(F.max("level").over(all_rows))
    )
    return levels.withColumn("target", target).drop("level")


def _invert_cumulative_demand(demand_fraction: Column) -> Column:
    """Find when demand reaches this fraction of its total by solving the segment's quadratic."""
    shares, areas = col("shares"), col("areas")
    n_segments = size(shares) - 1
    target_area = demand_fraction * areas[n_segments]
    segment = greatest(
        size(F.filter(areas, lambda area: area < target_area)) - 1, lit(0)
    )
    remainder = target_area - areas[segment]
    share = shares[segment]
    target_share = sqrt(
        greatest(share**2 + 2 * (shares[segment + 1] - share) * remainder, lit(0.0))
    )
    return (
        segment + zeroifnull(try_divide(2 * remainder, share + target_share))
    ) / n_segments
