"""Run the operators with their production settings on the tables in a data directory.

The results are audit tables: one narrow row per record, with digests in place of long values.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    crc32,
    floor,
    forall,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    row_number,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    when,
    xxhash64,
    zip_with,
)

from placemill.llm import language_model, mixing, pieces, quality, sharding, whitening
from placemill.llm.corpus import with_stored_position, read_table, stored
from placemill.llm.embeddings import near_duplicate_vectors
from placemill.llm.exact import exact_duplicates
from placemill.llm.importance import importance_resample
from placemill.llm.jaccard import near_duplicates
from placemill.llm.repeats import remove_repeats
from placemill.llm.token_counts import count_tokens
from placemill.sources.scratch import scratch_folder

N_SHARDS = 24

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, TOXIC, CLEAN = 0, 1, 2

# Deduplicate ignoring ASCII case, and keep the newest document (largest id).
EXACT_DEDUP_OPTIONS = {"keep": "largest", "ignore_ascii_case": True}

# Maximum number of tokens in one training sequence.
CONTEXT_TOKENS = 2048

RESAMPLING_SEED = 7

# Scale (steps per unit) and offset used to quantize vectors to integers before whitening.
GRID_STEPS, GRID_OFFSET = 64, 1_000_000


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicated 200-byte passages and report what was removed per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return pieces.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(1)
    model, scores = language_model.train_and_score(docs, is_learned=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade all documents, marking as ``kept`` those more likely clean than junk or toxic."""
    docs = read_table(spark, data_dir, "documents")
    return quality.grade(docs, quality_model(spark, data_dir), min_grade=CLEAN)


def shard_manifest(
    spark: SparkSession, data_dir: str, map_dir: str | None = None
) -> DataFrame:
    """Assign documents to shards balanced by byte size, and number them (``slot``) within each.

    Identical texts are co-located unless their total size exceeds a shard. Given the ``map_dir`` of
    a previous run, documents keep their shard assignment as far as balancing allows.
    """
    text = coalesce("text", lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
    )
    records = stored(records, "shard-records")
    key_cols = (col("content"), col("doc_id"))
    map_dir = map_dir or scratch_folder(spark, "slot-maps")
    slot_map = sharding.update_slot_map(
        records, *key_cols, col("size"), map_dir, N_SHARDS
    )
    sharded = records.withColumn("shard", slot_map.shard(*key_cols))
    return sharding.number_within_shards(sharded, "shard", "slot").select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        slot_map.slot(*key_cols).alias("virtual_slot"),
        lit(slot_map.version).alias("map_version"),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors with a cosine similarity of at least 0.9, regardless of their labels."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the mix, and where in training order.

    Both come from the sorted mix: ``ranks`` holds the zero-based positions of a document's copies.
    """
    docs = read_table(spark, data_dir, "documents")
    plan = stored(mix_plan(docs), "mix-plan")
    mix = stored(
        mixing.sort_in_training_order(docs, plan).select("doc_id"), "training-order"
    )
    by_document = with_stored_position(mix, "doc_id").groupBy("doc_id")
    doc_ranks = by_document.agg(sort_array(collect_list("position")).alias("ranks"))
    ranks = coalesce("ranks", array())
    return plan.join(doc_ranks, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size(ranks)).alias("taken"),
        "positions",
        ranks.alias("ranks"),
    )


def shingle_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the documents that share 80% or more of their five-word shingles."""
    members = near_duplicates(read_table(spark, data_dir, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    return exact_duplicates(
        read_table(spark, data_dir, "documents"), **EXACT_DEDUP_OPTIONS
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_like_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 25% of the documents by importance resampling, with the benchmark as the target."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return importance_resample(docs, target, seed=RESAMPLING_SEED)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize and whiten the vectors, returning one row per vector and leading component.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared, or null on
    64-bit overflow. A vector with an element that overflows is treated as non-finite.
    """

    def quantize(value: Column) -> Column:
        scaled = GRID_STEPS * value.cast("double")
        return when(F.abs(scaled) < 2.0**62, floor(scaled) + GRID_OFFSET)

    vectors = read_table(spark, data_dir, "embeddings")
    embedding = col("embedding")
    quantized = vectors.select(
        "vec_id", transform(embedding, quantize).alias("embedding")
    )
    quantized = stored(quantized, "grid-points")
    model = whitening.fit(quantized)
    quantized = quantized.filter(
        (size(embedding) == len(model.mean)) & forall(embedding, isnotnull)
    )
    sums = quantized.select(posexplode(embedding)).groupBy("pos").agg(try_sum("col"))
    sums = lit([total for _, total in sorted(sums.collect())]).cast("array<long>")
    n = lit(model.n).cast("long")
    diffs = zip_with(
        embedding, sums, lambda x, total: try_subtract(try_multiply(n, x), total)
    )
    deviation = aggregate(
        diffs,
        lit(0).cast("long"),
        lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
    )
    error = whitening.identity_error(model.apply(quantized))
    whitened = model.apply(
        quantized.withColumn("deviation", deviation), keep=("vec_id", "deviation")
    )
    return whitened.select("*", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        col("col").alias("whitened"),
        lit(model.explained.tolist())
        .cast("array<double>")[col("pos")]
        .alias("explained"),
        lit(error).alias("identity_error"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit a quality model on the labels table, ignoring labels that don't determine a grade."""
    is_good = col("quality") > 0
    is_toxic = col("toxic") > 0
    grade = (
        when(~is_good, JUNK)
        .when(is_good & is_toxic, TOXIC)
        .when(is_good & ~is_toxic, CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return quality.fit(read_table(spark, data_dir, "documents"), ratings)


def mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a curriculum that starts with a more uniform mix and averages to ``SOURCE_WEIGHTS``."""
    sizes = mixing.compute_document_sizes(docs)
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    weights = sizes.select("source").distinct().withColumn("weight", weight)
    return mixing.plan_mix(sizes, mixing.sharpening_schedules(weights))
