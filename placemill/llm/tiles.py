"""Partition the pairwise comparisons within each bucket into tiles of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from placemill.operators.joins import lookup

LEFT, BOTH, RIGHT = -1, 0, 1


def replicate_to_tiles(postings: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each (``bucket``, ``member``, ``label``) row to the tiles where it is compared.

    Members with the same label are known to match and need no comparison; a null label means
    unknown. Every other pair in a bucket is compared in exactly one ``tile``, with ``side`` either
    LEFT and RIGHT or BOTH for both. A tile has at most about ``block_rows`` rows per side.

    Buckets with nothing to compare are dropped. A label with many members gets dedicated blocks
    that are never paired with each other, so the cost of a large duplicate group is linear. Members
    with the same smaller label may still share a tile, and the caller skips those pairs.
    """
    label, own_block = col("label"), col("_block")
    own_entry = F.filter(
        "_layout", lambda entry: entry["owner"].isNull() | (entry["owner"] == label)
    )[0]
    block_index = pmod(xxhash64("member"), own_entry["n_blocks"])

    def needs_comparison(entry: Column) -> Column:
        return (entry["n_blocks"] > 0) & coalesce(
            entry["owner"] != own_block["owner"], lit(True)
        )

    other_block = struct("_part.owner", col("_number").alias("number"))
    return (
        lookup(
            postings, _compute_block_layouts(postings, block_rows), "bucket", "inner"
        )
        .withColumn(
            "_block",
            struct(own_entry["owner"].alias("owner"), block_index.alias("number")),
        )
        .withColumn("_part", explode(F.filter("_layout", needs_comparison)))
        .withColumn("_number", explode(expr("sequence(0L, _part.n_blocks - 1)")))
        .select(
            *postings.columns,
            xxhash64(sort_array(array(own_block, other_block)).cast("string")).alias(
                "tile"
            ),
            when(own_block < other_block, LEFT)
            .when(own_block > other_block, RIGHT)
            .otherwise(BOTH)
            .alias("side"),
        )
    )


def _compute_block_layouts(postings: DataFrame, block_rows: int) -> DataFrame:
    """Return block counts per bucket: one entry per large label, then one shared by the rest."""
    label, count = col("label"), col("count")
    is_large = label.isNotNull() & (count > block_rows)

    def build_layout_entry(owner: Column, n_rows: Column) -> Column:
        return struct(owner.alias("owner"), ceil(n_rows / block_rows).alias("n_blocks"))

    dedicated = collect_list(when(is_large, build_layout_entry(label, count)))
    shared = build_layout_entry(
        lit(None).cast("long"), F.sum(when(is_large, 0).otherwise(count))
    )
    n_groups = F.sum(when(label.isNull(), count).otherwise(1))
    return (
        postings.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(
            array_append(dedicated, shared).alias("_layout"),
            n_groups.alias("n_strangers"),
        )
        .filter("n_strangers > 1")
        .drop("n_strangers")
    )
