"""Pipeline that converts raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves its input columns, regardless of their names.

All stages treat null text as empty and return an empty table for empty input. From the second
stage on, rows with a null id are dropped and rows that share an id are treated as one document,
until the mix stage intentionally repeats documents.

The mix output is stored in training order. The last stage records that order in the ``position``
column and sorts by it. Spark does not guarantee file read order, so once the output is written,
read the files in name order or sort by ``position``.
"""

from pyspark.sql import DataFrame, SparkSession

from placemill.llm import mixing, pieces, quality
from placemill.llm.corpus import with_stored_position, read_table, stored
from placemill.llm.exact import drop_exact_duplicates
from placemill.llm.jaccard import drop_near_duplicates
from placemill.llm.queries import CLEAN, EXACT_DEDUP_OPTIONS, mix_plan, quality_model


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents using the model trained on the labels in ``sf_dir``."""
    return quality.select(docs, quality_model(spark, sf_dir), min_grade=CLEAN)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs, **EXACT_DEDUP_OPTIONS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of a document in the curriculum, in training order."""
    return mixing.sort_in_training_order(docs, mix_plan(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, ``decoded`` text and training ``position``."""
    positioned_df = with_stored_position(docs, "doc_id", "text")
    return pieces.encode(positioned_df, round_trip=True, order_col="position")


STAGES = [
    ("quality", keep_clean),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)
