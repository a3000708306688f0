"""Naive Bayes text classification using aggregations and joins, for any vocabulary or class count.

MLlib's implementation requires one vector per example, which would collect all texts for a hot key
into a single row. This one sums the evidence from any number of texts using partial aggregation.
Counts and weights are integers, so results do not depend on partitioning.

Per-class word frequencies are smoothed towards the overall frequencies. A word's log odds then
decompose into a gain, which is 0 if the word never occurred in the class, and a cost that depends
only on the class. The model is therefore sparse, with one row per observed word-class pair.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    exp,
    explode,
    explode_outer,
    expr,
    isnull,
    log,
    log1p,
    lower,
    when,
    zeroifnull,
)

from placemill.functions.text import extract_matches
from placemill.operators.joins import lookup
from placemill.operators.sizing import estimate_partition_count
from placemill.sources.scratch import materialize

# Weights are fixed-point log odds in units of one millionth.
WEIGHT_SCALE = 1e6

# Fraction of the overall training word counts added to each class as pseudocounts.
SMOOTHING = 0.3

# A word with this many occurrences gets half weight, so rare words have little influence.
SHRINKAGE_COUNT = 50

# Maximum number of weights to broadcast, taken from the most frequent words.
MAX_BROADCAST_WEIGHTS = 250_000


def explode_words(text: Column | str) -> Column:
    """Explode text into one row per lowercase word, or a single null if it has no words."""
    return explode_outer(extract_matches(lower(text), r"[\p{L}\p{M}]+")).alias("word")


def fit_word_weights(counts: DataFrame) -> DataFrame:
    """Compute the total ``count`` and the gain (``weight``) for each ``word`` and ``label`` pair.

    Each word also gets a row with a null label, whose weight is the word's shrinkage factor.
    """
    pair_counts = (
        counts.groupBy("word", "label").agg(F.sum("count").alias("count")).dropna()
    )
    total = col("total")
    word_window = Window.partitionBy("word")
    pair_counts = pair_counts.withColumns(
        {
            "total": F.sum("count").over(word_window),
            "first_label": F.min("label").over(word_window),
        }
    )
    shrinkage = WEIGHT_SCALE * total / (total + SHRINKAGE_COUNT)
    gain = shrinkage * log1p(col("count") / (SMOOTHING * total))
    # Emit both row types from one explode, since a union would compute the pair counts twice.
    is_word_row = col("is_word_row")
    word_row_flags = expr("IF(label = first_label, array(false, true), array(false))")
    return pair_counts.withColumn("is_word_row", explode(word_row_flags)).select(
        "word",
        when(~is_word_row, col("label")).alias("label"),
        when(is_word_row, total).otherwise(col("count")).alias("count"),
        when(is_word_row, shrinkage).otherwise(gain).cast("int").alias("weight"),
    )


def fit_class_stats(labels: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute each class's ``n_examples`` and per-word ``cost``, given one ``label`` per example."""
    word_totals = weights.groupBy("label").agg(F.sum("count").alias("n_words"))
    corpus_size = word_totals.filter("label IS NULL").select("n_words").scalar()
    cost = zeroifnull(log1p(col("n_words") / (SMOOTHING * corpus_size)))
    class_counts = labels.groupBy("label").agg(count("*").alias("n_examples"))
    return class_counts.join(word_totals, "label", "left").select(
        "label", "n_examples", cost.alias("cost")
    )


def predict_class_probabilities(
    counts: DataFrame, key: str, weights: DataFrame, class_stats: DataFrame
) -> DataFrame:
    """Predict the probability (``chance``) of each ``label`` per key from ``word`` and ``count``.

    A key with an in-vocabulary word gets a row for every class, including classes that share none
    of its words. The better the input is clustered by key, the less data is shuffled.
    """
    partial_gains = _partial_gains(counts, key, weights, class_stats.count())
    partial_gains = partial_gains.repartition(estimate_partition_count(counts), key)
    gains = partial_gains.groupBy(key, "label").agg(
        (F.sum("gain") / WEIGHT_SCALE).alias("gain")
    )
    # Each key has one null-label row. Explode it to add a zero-gain row for every class.
    label = col("label")
    all_labels = class_stats.agg(collect_list("label")).scalar()
    output_labels = when(label.isNull(), array_append(all_labels, label)).otherwise(
        array(label)
    )
    exploded = gains.withColumn("named", explode(output_labels))
    label_gain = F.sum(when(label.eqNullSafe(col("named")), col("gain")).otherwise(0))
    gains = exploded.groupBy(key, col("named").alias("label")).agg(
        label_gain.alias("gain")
    )
    # A fixed ordering makes floating-point sums deterministic.
    key_window = Window.partitionBy(key).orderBy("label")
    key_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_word_count = F.max(when(isnull("label"), col("gain"))).over(key_window)
    return (
        lookup(gains, class_stats, "label")
        .withColumn(
            "score",
            col("gain") - effective_word_count * col("cost") + log("n_examples"),
        )
        .withColumn("odds", exp(col("score") - F.max("score").over(key_window)))
        .select(
            key, "label", (col("odds") / F.sum("odds").over(key_window)).alias("chance")
        )
        .filter("label IS NOT NULL")
    )


def _partial_gains(
    counts: DataFrame, key: str, weights: DataFrame, n_classes: int
) -> DataFrame:
    """Return partial ``gain`` rows that sum to the total for each ``key`` and ``label``.

    A shuffle join on the word would scatter a key's words across partitions and then shuffle each
    back once per class. Common words make up most of any text, so their weights are broadcast and
    only the remaining words are shuffled.
    """
    top_words = (
        weights.filter("label IS NULL").orderBy(desc("count"), "word").select("word")
    )
    top_words = top_words.limit(MAX_BROADCAST_WEIGHTS // (n_classes + 1))
    common_words, weights = broadcast(
        materialize(top_words, "common-words")
    ), weights.drop("count")
    gain = col("count").cast("long") * col("weight")
    common_matches = counts.join(
        broadcast(weights.join(common_words, "word", "left_semi")), "word"
    )
    rare_sides = (
        side.join(common_words, "word", "left_anti") for side in (counts, weights)
    )
    rare_gains = lookup(*rare_sides, "word", "inner").select(
        key, "label", gain.alias("gain")
    )
    return (
        common_matches.groupBy(key, "label")
        .agg(F.sum(gain).alias("gain"))
        .union(rare_gains)
    )
