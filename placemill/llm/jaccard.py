"""Near duplicates by exact Jaccard similarity of word shingles, with a grouped prefix join.

Shingles are ordered from rare to frequent, counted over all documents. Two sets can only be similar
enough if their first few shingles, the *prefixes*, overlap. Sets with the same size and prefix form
a *group*. Pairs are filtered between groups, and only then expanded to members and verified
(Bouros, Ge and Mamoulis, "Spatio-textual similarity joins", 2012).

A large cluster of near copies has far too many pairs, and its connectedness needs few of them. So
a first round tries each set against a few central ones only. The second round tries all remaining
candidates, which are those not yet connected. No link that would join two clusters is lost.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    explode,
    lit,
    md5,
    posexplode,
    size,
    struct,
    to_json,
    unhex,
)

from placemill.llm.arrays import (
    Grouping,
    combine_hashes,
    distinct,
    build_list_array,
    sizes_to_offsets,
    ranges,
)
from placemill.llm.corpus import (
    select_texts_with_unique_ids,
    deduplicate_by_id,
    stored,
    exclude_ids,
)
from placemill.llm.parcels import Shards, answers, message_schema, unpack_counts
from placemill.llm.tiles import BOTH, LEFT, RIGHT, replicate_to_tiles
from placemill.llm.words import TokenizedTexts, read_blocks, word_blocks
from placemill.operators.components import connected_components_by_min_node
from placemill.operators.joins import lookup

THRESHOLD = 0.8
SHINGLE_WORDS = 5

# The groups under one shingle are paired in tiles with about this many a side.
TILE_ROWS = 256

# Counts only order the shingles. Short keys that collide make a shingle look less rare, no more.
_COUNT_KEY_BYTES = 4

_SHINGLE_SET_SCHEMA = """doc_id long, size long, digest binary, n_private long, prefix array<long>,
    commonness double, shingles array<long>"""

# What the sets of one group have in common.
_SIGNATURE_COLUMNS = ["size", "n_private", "prefix", "commonness"]


class NearDuplicates(NamedTuple):
    """``members`` has one row per document, and ``links`` the verified pairs that connect them.

    members: ``doc_id``, ``n_shingles``, ``set_id`` (the smallest id with the same shingles) and
    ``component_id`` (the smallest id that links lead to).
    links: the set ids ``a`` and ``b``, and their ``jaccard`` similarity.
    """

    members: DataFrame
    links: DataFrame


def near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_rows: int = TILE_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> NearDuplicates:
    """Cluster the documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Words are lower-cased from A to Z, and shingles are known by 64-bit hashes. A text with fewer
    words than a shingle is one shingle. A null text or one without words has none and links with
    nothing. Ids follow ``corpus.one_per_id``. An empty table gives empty ones, and other columns
    are ignored, whatever their names.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError("threshold must be in (0, 1], and shingle_words at least 1")
    least = Fraction(threshold).limit_denominator(10_000)
    sets = _shingle_sets(
        select_texts_with_unique_ids(docs, id_col, text_col), shingle_words, least
    )
    open_sets = sets.filter("digest IS NOT NULL")
    verified = partial(_verify_pairs, sets=open_sets, least=least)

    distinct_sets = open_sets.groupBy("digest", *_SIGNATURE_COLUMNS).agg(
        F.min("doc_id").alias("set_id")
    )
    group = unhex(md5(to_json(struct(*_SIGNATURE_COLUMNS))))
    distinct_sets = stored(distinct_sets.withColumn("group", group), "distinct-sets")

    links = verified(_central_pairs(distinct_sets, least))
    labelled = stored(_with_component_labels(distinct_sets, links), "labelled-sets")
    candidates = stored(_pairs_across_labels(labelled, least, tile_rows), "candidates")
    if not candidates.isEmpty() and not (bridges := verified(candidates)).isEmpty():
        links = links.union(bridges)
        labelled = _with_component_labels(distinct_sets, links)

    labels = labelled.select("digest", "set_id", "label")
    linked = lookup(open_sets.select("doc_id", "size", "digest"), labels, "digest")
    alone = sets.filter("digest IS NULL").select("doc_id", "size", "doc_id", "doc_id")
    members = linked.select("doc_id", "size", "set_id", "label").union(alone)
    return NearDuplicates(
        members.toDF("doc_id", "n_shingles", "set_id", "component_id"), links
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """The row with the smallest id of each cluster of ``near_duplicates``, with all its columns."""
    members = near_duplicates(docs, id_col=id_col, text_col=text_col, **options).members
    dropped = stored(
        members.filter("doc_id != component_id").select("doc_id"), "near-copies"
    )
    return exclude_ids(deduplicate_by_id(docs, id_col, text_col), id_col, dropped)


def _shingle_sets(texts: DataFrame, width: int, least: Fraction) -> DataFrame:
    """Each document's set size and, if it can have a partner at all, its prefix and shingles.

    The ``n_private`` shingles that no other document has come first in the order. They match
    nothing and are left out of ``prefix``. If that leaves nothing, as for most documents, the
    ``digest`` is null and no shingles are kept. ``commonness`` is the prefix's mean rank.
    """
    blocks = word_blocks(texts)
    shards = Shards.holding(
        blocks.agg(F.sum("n_words")).first()[0] or 0, _COUNT_KEY_BYTES
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, words in read_blocks(batches):
            keys, counts = np.unique(
                np.concatenate(_shingles(words, width)), return_counts=True
            )
            yield shards.parcels(keys, block, counts=counts)

    def rank(parcels: pa.Table) -> pa.Table:
        keys, cuts = shards.keys(parcels)
        equal = Grouping(keys)
        counts = equal.reduce(np.add, unpack_counts(parcels["counts"]))
        return answers(
            parcels, cuts, ranks=equal.expand((3 * np.log2(counts)).astype(np.uint8))
        )

    def take_prefixes(block: pa.Table, replies: pa.Table) -> pa.Table:
        ((_, doc_ids, words),) = read_blocks([block])
        ranks = unpack_counts(replies.sort_by("shard")["ranks"]).astype(np.uint8)
        return _build_prefix_table(doc_ids, _shingles(words, width), ranks, least)

    counted = blocks.mapInArrow(count, message_schema("keys", "counts")).groupBy(
        "shard"
    )
    ranks = stored(counted.applyInArrow(rank, message_schema("ranks")), "shingle-ranks")
    ranked = blocks.groupBy("block").cogroup(ranks.groupBy("block"))
    return stored(
        ranked.applyInArrow(take_prefixes, _SHINGLE_SET_SCHEMA), "shingle-sets"
    )


def _shingles(words: TokenizedTexts, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text. A short text is filled up with zeros."""
    room = np.maximum(words.sizes, width)
    starts = sizes_to_offsets(room)
    hashes = tokens = np.zeros(starts[-1], np.uint64)
    tokens[ranges(starts[:-1], words.sizes)] = words.hashes[words.numbers]
    for length in range(1, width):
        hashes = combine_hashes(hashes[:-1], tokens[length:])
    ends = starts[:-1] + np.where(words.sizes > 0, room - width + 1, 0)
    return [
        distinct(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _build_prefix_table(
    doc_ids: pa.Array,
    sets: list[np.ndarray],
    distinct_ranks: np.ndarray,
    least: Fraction,
) -> pa.Table:
    shingles = np.concatenate(sets)
    sizes = np.array([len(members) for members in sets])
    ranks = Grouping(shingles).expand(distinct_ranks)
    bounds = sizes_to_offsets(sizes)
    n_private = np.diff(sizes_to_offsets(ranks == 0)[bounds])
    may_miss = sizes * (least.denominator - least.numerator) // least.denominator
    prefix_sizes = np.maximum(np.minimum(may_miss + 1, sizes) - n_private, 0)

    digests = [None] * len(sets)
    prefixes = [shingles[:0]]
    commonness = np.zeros(len(sets))
    for row in np.flatnonzero(prefix_sizes):
        own_ranks = ranks[bounds[row] : bounds[row + 1]]
        rarest = np.argsort(own_ranks, kind="stable")[: may_miss[row] + 1]
        prefixes.append(sets[row][rarest[n_private[row] :]])
        commonness[row] = own_ranks[rarest].mean()
        digests[row] = xxhash.xxh3_128_digest(sets[row])
    is_open = prefix_sizes > 0
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "n_private": n_private,
            "prefix": build_list_array(
                np.concatenate(prefixes).view(np.int64), prefix_sizes
            ),
            "commonness": commonness,
            "shingles": build_list_array(
                shingles[is_open.repeat(sizes)].view(np.int64), sizes * is_open
            ),
        }
    )


def _build_postings(groups: DataFrame, *carried: str) -> DataFrame:
    """Per shingle (``bucket``) of each prefix: the one ``before`` it, and how many ``remain``."""
    return groups.select("*", posexplode("prefix").alias("at", "bucket")).selectExpr(
        "bucket",
        "member",
        "size",
        "get(prefix, at - 1) AS before",
        "size - n_private - at AS remain",
        *carried,
    )


def _passes_positional_filter(a: Column, b: Column, least: Fraction) -> Column:
    """Whether enough remains of two sets, if the shingle they met under is their first common one.

    This implies the usual filter on the two sizes.
    """
    return _meets_threshold(
        F.least(a["remain"], b["remain"]), a["size"] + b["size"], least
    )


def _meets_threshold(common: Column, both_sizes: Column, least: Fraction) -> Column:
    return common * least.denominator >= (both_sizes - common) * least.numerator


def _group_sets(sets: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """The groups, each named ``member`` after its smallest set, and the group of each set."""
    smallest = F.min("set_id").alias("member")
    groups = sets.groupBy(*keys, *_SIGNATURE_COLUMNS).agg(smallest)
    names = sets.groupBy(*keys).agg(smallest)
    return groups, lookup(sets.select(*keys, "set_id"), names, keys).select(
        "member", "set_id"
    )


def _central_pairs(sets: DataFrame, least: Fraction) -> DataFrame:
    """Each set with its group's first, and with the most central group under each shingle.

    That is the group whose rarest shingles are the commonest: in a cluster, the unedited original.
    """
    groups, membership = _group_sets(sets, "group")
    postings = _build_postings(groups, "commonness")
    entry = struct("commonness", "member", "size", "remain")
    centres = postings.groupBy("bucket").agg(
        F.max(entry).alias("centre"), F.count("*").alias("n_groups")
    )
    met = lookup(postings, centres.filter("n_groups > 1"), "bucket", "inner")
    passing = met.filter(_passes_positional_filter(entry, col("centre"), least))
    group_pairs = passing.selectExpr("member", "centre.member AS centre").distinct()
    pairs = lookup(membership, group_pairs, "member", "inner").select(
        "centre", "set_id"
    )
    pairs = pairs.union(membership).toDF("one", "other").filter("one != other")
    return pairs.selectExpr("least(one, other) a", "greatest(one, other) b").distinct()


def _pairs_across_labels(sets: DataFrame, least: Fraction, tile_rows: int) -> DataFrame:
    """All candidates that are not yet connected. Groups are split by label for this."""
    groups, membership = _group_sets(sets, "group", "label")
    tiles = stored(
        replicate_to_tiles(_build_postings(groups, "label"), tile_rows), "prefix-tiles"
    )
    left, right = (
        tiles.filter(col("side") != other).select(
            "bucket", "tile", struct("*").alias(name)
        )
        for name, other in (("x", RIGHT), ("y", LEFT))
    )
    x, y = col("x"), col("y")
    group_pairs = (
        left.join(right, ["bucket", "tile"])
        .filter((x["label"] != y["label"]) & _passes_positional_filter(x, y, least))
        .filter((x["side"] != BOTH) | (x["member"] < y["member"]))
        # Two groups that share the shingle before have met there already.
        .filter(coalesce(x["before"] != y["before"], lit(True)))
        .selectExpr(
            "least(x.member, y.member) one", "greatest(x.member, y.member) other"
        )
        .distinct()
    )
    pairs = lookup(group_pairs, membership.toDF("one", "x"), "one", "inner")
    pairs = lookup(pairs, membership.toDF("other", "y"), "other", "inner")
    return pairs.selectExpr("least(x, y) a", "greatest(x, y) b")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    for end in "ab":
        shingles = sets.select("doc_id", "shingles").toDF(end, f"of_{end}")
        pairs = lookup(pairs, shingles, end, "inner")
    # The generator keeps the intersection from being computed again for each mention.
    common = explode(array(size(array_intersect("of_a", "of_b")).cast("long")))
    both_sizes = size("of_a").cast("long") + size("of_b")
    measured = pairs.select("a", "b", both_sizes.alias("sizes"), common.alias("common"))
    links = measured.filter(_meets_threshold(col("common"), col("sizes"), least))
    return stored(
        links.selectExpr("a", "b", "common / (sizes - common) jaccard"), "links"
    )


def _with_component_labels(sets: DataFrame, links: DataFrame) -> DataFrame:
    labels = connected_components_by_min_node(links).toDF("set_id", "label")
    return sets.join(labels, "set_id", "left").withColumn(
        "label", coalesce("label", "set_id")
    )
