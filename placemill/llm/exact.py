"""Exact deduplication: group by a 128-bit content hash, then verify byte by byte."""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from placemill.llm.corpus import (
    select_texts_with_unique_ids,
    deduplicate_by_id,
    stored,
    exclude_ids,
)
from placemill.operators.bloom import apply_bloom_filter
from placemill.operators.joins import lookup

# Groups are salted into chunks of about this many bytes, each with a copy of the canonical text.
CHUNK_BYTES = 64 * 1024

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    ignore_ascii_case: bool = False,
    hash_bits: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.

    ``keep`` selects the canonical document among duplicates: the "smallest" or "largest" id. Texts
    are grouped by the first ``hash_bits`` bits of their SHA-256, then compared with their group's
    canonical text. Hash collisions are regrouped by full text, so the result is exact for any
    ``hash_bits``.

    Null text is treated as the empty string. Ids are handled as in ``corpus.deduplicate_by_id``.
    Empty input yields empty output, and other columns are ignored regardless of their names.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ValueError(f"keep must be one of {', '.join(_KEEP_AGGREGATES)}")
    texts = select_texts_with_unique_ids(docs, id_col, text_col)
    normalise = partial(_normalise_texts, ignore_ascii_case=ignore_ascii_case)
    aggs = [
        _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
    ]

    digests = normalise(texts).select(
        "doc_id",
        sha2("text", 256).alias("text_sha256"),
        octet_length("text").alias("n_bytes"),
    )
    digests = stored(digests, "text-digests")
    hashed = digests.withColumn(
        "hash", unhex(substring("text_sha256", 1, hash_bits // 4))
    )
    n_chunks = least(F.sum(col("n_bytes") + 8) / CHUNK_BYTES, count("*") / 16)
    groups = hashed.groupBy("hash").agg(*aggs, ceil(n_chunks).alias("n_pieces"))
    members = lookup(hashed, groups.filter("group_size > 1"), "hash", "inner")
    members = stored(
        members.select("doc_id", "keep_id", "group_size", "n_pieces"), "hash-groups"
    )

    # The members table grows with the corpus, so broadcast only a bounded-size Bloom filter. It
    # drops most unique texts before the shuffle, and a shuffle hash join avoids sorting the rest.
    candidates = apply_bloom_filter(texts, "doc_id", members)
    with_texts = candidates.join(members.hint("shuffle_hash"), "doc_id")
    collisions = stored(_find_hash_collisions(normalise(with_texts)), "collisions")
    if not collisions.isEmpty():
        verified = members.join(collisions, "doc_id", "left_anti").withColumnRenamed(
            "keep_id", "leader"
        )
        members = _regroup(verified, "leader", aggs).union(
            _regroup(collisions, "text", aggs)
        )
    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(members, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, with all their columns."""
    flagged = exact_duplicates(docs, id_col=id_col, text_col=text_col, **options)
    duplicate_ids = stored(flagged.filter("NOT kept").select("doc_id"), "exact-copies")
    return exclude_ids(deduplicate_by_id(docs, id_col, text_col), id_col, duplicate_ids)


def _normalise_texts(rows: DataFrame, ignore_ascii_case: bool) -> DataFrame:
    """Lowercase the ASCII letters in ``text`` if ``ignore_ascii_case`` is set.

    Uses Arrow: Spark's ``lower`` also changes non-ASCII letters, and ``translate`` is far slower.
    """
    if not ignore_ascii_case:
        return rows

    def lowercase_ascii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            col_idx = batch.schema.get_field_index("text")
            yield batch.set_column(
                col_idx, batch.field(col_idx), pc.ascii_lower(batch["text"])
            )

    return rows.mapInArrow(lowercase_ascii, rows.schema)


def _find_hash_collisions(members: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` of rows that differ from their hash group's canonical text."""
    members = stored(members, "group-texts").withColumnRenamed("keep_id", "leader")
    canonical_texts = members.filter("doc_id = leader").select(
        "leader",
        col("text").alias("leader_text"),
        explode(expr("sequence(0L, n_pieces - 1)")).alias("piece"),
    )
    salted = members.withColumn("piece", pmod(xxhash64("doc_id"), "n_pieces"))
    joined = salted.join(canonical_texts, ["leader", "piece"])
    return joined.filter("text != leader_text").select("doc_id", "text")


def _regroup(members: DataFrame, key: str, aggs: list[Column]) -> DataFrame:
    groups = members.groupBy(key).agg(*aggs)
    joined = lookup(members.select("doc_id", key), groups, key, salt_by="doc_id")
    return joined.select("doc_id", "keep_id", "group_size")
