"""Models that predict categories and ratings from review text, to reduce language model calls.

Each model is saved as a table of word weights, a table of classes, and one row of test metrics.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    sqrt,
    struct,
    substring,
    when,
)

from placemill.functions.measures import parse_star_rating
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.joins import lookup, with_salt
from placemill.operators.sizing import repartition_small_input, estimate_partition_count
from placemill.operators.word_weights import (
    predict_class_probabilities,
    fit_class_stats,
    fit_word_weights,
    explode_words,
)
from placemill.plans.ledger.entries import is_valid_code, ledger_categories
from placemill.plans.ledger.state import read_ledger
from placemill.plans.run import Run
from placemill.sources.scratch import materialize
from placemill.sources.tables import BRAND_REVIEWS, Table

MIN_STARS, MAX_STARS = 1, 5

_WEIGHTS_DDL = "word string, label {}, count bigint, weight int"
_CLASSES_DDL = "label {}, n_examples bigint, cost double"

CATEGORY_WEIGHTS = Table("category_weights", _WEIGHTS_DDL.format("string"))
CATEGORY_CLASSES = Table("category_classes", _CLASSES_DDL.format("string"))
CATEGORY_MODEL = Table(
    "category_model",
    "commonest_label string, n_test bigint, accuracy double, commonest_label_accuracy double",
)
CATEGORY_PREDICTIONS = Table(
    "category_predictions",
    "code string, label string, data_split string, predicted string, confidence double",
)
RATING_WEIGHTS = Table("rating_weights", _WEIGHTS_DDL.format("double"))
RATING_CLASSES = Table("rating_classes", _CLASSES_DDL.format("double"))
RATING_MODEL = Table(
    "rating_model",
    "n_train bigint, mean_label double, n_test bigint, rmse double, mean_label_rmse double",
)
RATING_PREDICTIONS = Table(
    "rating_predictions",
    "row_id bigint, label double, data_split string, predicted double",
)


def with_data_split(df: DataFrame) -> DataFrame:
    """Add ``data_split``, holding out 3/16 of brands for testing so no brand spans train and test."""
    is_held_out = substring("code", 1, 1).isin("0", "1", "2")
    split = (
        when(isnull("label"), "unlabelled").when(is_held_out, "test").otherwise("train")
    )
    return df.withColumn("data_split", split)


def predict_categories(
    counts: DataFrame, weights: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the most likely category and its probability for each code with an in-vocabulary word."""
    top_class = F.max(struct("chance", "label"))
    by_code = predict_class_probabilities(counts, "code", weights, classes).groupBy(
        "code"
    )
    return by_code.agg(
        top_class["label"].alias("predicted"), top_class["chance"].alias("confidence")
    )


def predict_ratings(
    reviews: DataFrame, weights: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the expected rating for each ``row_id`` whose review has an in-vocabulary word."""
    # Each task holds a sum per review and class, so the partition size must be bounded.
    texts = reviews.select("row_id", "review").repartition(
        estimate_partition_count(reviews), "row_id"
    )
    counts = texts.select("row_id", explode_words("review"), lit(1).alias("count"))
    # Cast to decimal so that the sum doesn't depend on row order.
    weighted_rating = (col("chance") * col("label")).cast("decimal(12, 10)")
    by_review = predict_class_probabilities(counts, "row_id", weights, classes).groupBy(
        "row_id"
    )
    return by_review.agg(
        F.round(F.sum(weighted_rating), 6).cast("double").alias("predicted")
    )


def brand_category_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the categories assigned by the language model, and predict one for every brand.

    Brands with no in-vocabulary words fall back to the majority class.
    """
    run = Run(spark, data_dir, out_dir)
    labels = ledger_categories(read_ledger(run).entries).toDF("code", "label")
    counts = _word_counts(_load_valid_reviews(run), materialize(labels, "labels"))
    counts = with_data_split(materialize(counts, "word-counts"))
    brands = counts.select("code", "label", "data_split").distinct()
    brands = materialize(brands, "labelled-brands")
    train_brands = brands.filter("data_split = 'train'")

    with run.store.batch("category_model") as batch:
        train_counts = counts.filter("data_split = 'train'")
        batch.replace(CATEGORY_WEIGHTS, fit_word_weights(train_counts))
        batch.replace(
            CATEGORY_CLASSES,
            fit_class_stats(train_brands, batch.read(CATEGORY_WEIGHTS)),
        )
        weights = batch.read(CATEGORY_WEIGHTS)
        classes = batch.read(CATEGORY_CLASSES)
        majority_label, majority_share = classes.selectExpr(
            "max_by(label, (n_examples, label))", "max(n_examples) / sum(n_examples)"
        ).first()
        majority_label = lit(majority_label).cast("string")
        predicted = predict_categories(
            counts.select("code", "word", "count"), weights, classes
        )
        predictions = brands.join(predicted, "code", "left")
        fallbacks = {
            "predicted": coalesce("predicted", majority_label),
            "confidence": coalesce("confidence", lit(majority_share)),
        }
        batch.replace(CATEGORY_PREDICTIONS, predictions.withColumns(fallbacks))

        test_predictions = batch.read(CATEGORY_PREDICTIONS).filter(
            "data_split = 'test'"
        )
        metrics = test_predictions.agg(
            majority_label.alias("commonest_label"),
            count("*").alias("n_test"),
            _accuracy(col("predicted")).alias("accuracy"),
            _accuracy(majority_label).alias("commonest_label_accuracy"),
        )
        batch.replace(CATEGORY_MODEL, metrics)
    return run.store.read(CATEGORY_PREDICTIONS)


def review_rating_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a rating model on review text, and predict each review's expected star rating.

    Reviews with no in-vocabulary words fall back to the mean of the training labels.
    """
    run = Run(spark, data_dir, out_dir)
    rated = with_column_no_pushdown(
        repartition_small_input(_load_valid_reviews(run)),
        "rating",
        parse_star_rating("star"),
    )
    label = when(col("rating").between(MIN_STARS, MAX_STARS), col("rating"))
    reviews = with_data_split(rated.withColumn("label", label))
    train_reviews = reviews.filter("data_split = 'train'")
    n_train, mean_label = train_reviews.agg(
        count("*"), F.round(avg("label"), 9)
    ).first()
    mean_label = lit(mean_label).cast("double")

    with run.store.batch("rating_model") as batch:
        examples = train_reviews.withColumn("label", F.round("label"))
        train_counts = examples.select(
            "label", explode_words("review"), lit(1).alias("count")
        )
        batch.replace(RATING_WEIGHTS, fit_word_weights(train_counts))
        batch.replace(
            RATING_CLASSES, fit_class_stats(examples, batch.read(RATING_WEIGHTS))
        )
        predicted_ratings = predict_ratings(
            reviews, batch.read(RATING_WEIGHTS), batch.read(RATING_CLASSES)
        )
        predictions = reviews.join(predicted_ratings, "row_id", "left")
        predicted = coalesce("predicted", mean_label)
        batch.replace(
            RATING_PREDICTIONS, predictions.withColumn("predicted", predicted)
        )

        test_predictions = batch.read(RATING_PREDICTIONS).filter("data_split = 'test'")
        metrics = test_predictions.agg(
            lit(n_train).cast("long").alias("n_train"),
            mean_label.alias("mean_label"),
            count("*").alias("n_test"),
            _rmse(col("predicted")).alias("rmse"),
            _rmse(mean_label).alias("mean_label_rmse"),
        )
        batch.replace(RATING_MODEL, metrics)
    return run.store.read(RATING_PREDICTIONS)


def _load_valid_reviews(run: Run) -> DataFrame:
    return run.load(BRAND_REVIEWS).filter(is_valid_code() & (col("review") != ""))


def _word_counts(reviews: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each ``word`` by ``code`` and ``label``. Hot codes are salted and yield partial counts.

    Reviews are shuffled before being exploded into words, so far fewer rows are shuffled.
    """
    texts = with_salt(
        reviews.select("row_id", "code", "review"), "code", salt_by="row_id"
    )
    texts = lookup(texts, labels, "code", salt_by="row_id")
    partitioned = texts.repartition(
        estimate_partition_count(reviews), "piece"
    ).sortWithinPartitions("piece")
    words = partitioned.select("piece", "code", "label", explode_words("review"))
    return words.groupBy(words.columns).count().drop("piece")


def _accuracy(predicted: Column) -> Column:
    return avg(predicted.eqNullSafe(col("label")).cast("int"))


def _rmse(predicted: Column) -> Column:
    return sqrt(avg(F.pow(predicted - col("label"), 2)))
