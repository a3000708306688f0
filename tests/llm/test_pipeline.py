import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

import corpus_pipeline
from placemill.llm.corpus import read_table, stored
from placemill.llm.pieces import Vocabulary
from placemill.llm.queries import mix_plan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def clean_texts(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    clean_df = docs_df.join(labels_df, "doc_id").filter(
        "quality = 1 AND toxic = 0 AND n_chars > 2000"
    )
    return [row.text for row in clean_df.orderBy("doc_id").take(6)]


def run_pipeline_stages(spark, docs_df, data_dir):
    """Return doc_id counts after each stage, asserting all but the last preserve the columns."""
    id_counts, columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stored(stage(spark, docs_df, data_dir), name)
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.select("doc_id").collect()
        )
    return id_counts


def test_pipeline_applies_each_stage_and_handles_edge_cases(
    spark, sample_dir, clean_texts
):
    low_quality_text = " ".join(f"{word.upper()}!!" for word in clean_texts[2].split())
    near_duplicate = apply_random_edits(random.Random(0), clean_texts[1], 2)
    texts = dict(enumerate(clean_texts)) | {
        10: low_quality_text,
        11: clean_texts[0],
        12: near_duplicate,
    }
    rows = [
        (doc_id, text, None, "ab"[doc_id % 2], None) for doc_id, text in texts.items()
    ]
    rows += [
        (100 + n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(99, " ".join(clean_texts[5].split()[::-1] * 300), None, "long", None)]
    rows += [rows[3], (None, clean_texts[4], None, None, None)]
    id_counts = run_pipeline_stages(
        spark, with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)), sample_dir
    )

    def get_tracked_ids(stage):
        return sorted(
            doc_id for doc_id in id_counts[stage].elements() if doc_id in texts
        )

    assert get_tracked_ids("quality") == [0, 1, 2, 3, 3, 4, 5, 11, 12]
    assert get_tracked_ids("exact_dedup") == [1, 2, 3, 4, 5, 11, 12]
    assert get_tracked_ids("near_dedup") == [1, 2, 3, 4, 5, 11]
    assert (
        id_counts["mix"].keys() <= id_counts["near_dedup"].keys()
        and 1 < max(id_counts["mix"].values()) <= 3
    )
    assert id_counts["tokenize"] == id_counts["mix"]


def test_tokens_are_written_in_mix_plan_order(spark, sample_dir, configured, tmp_path):
    # The first and fourth sources have the same weight and size, so their positions tie.
    rows = [(n, f"made up {n}", None, "abcd"[n % 4], None) for n in range(400)]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENT_SCHEMA)).withColumn(
        "_metadata", lit("x")
    )
    planned = sorted(
        (position, row.doc_id)
        for row in mix_plan(docs_df).collect()
        for position in row.positions
    )
    assert len({position for position, _ in planned}) < len(planned)
    with configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mixed_df = stored(
            corpus_pipeline.mix_sources(spark, docs_df, sample_dir), "mix"
        )
        corpus_pipeline.tokenize(spark, mixed_df, sample_dir).write.parquet(
            str(tmp_path / "tokens")
        )
    files = sorted(tmp_path.glob("tokens/part-*"))
    written = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 3 and len(mixed_df.inputFiles()) > 3
    assert [row["doc_id"] for row in written] == [doc_id for _, doc_id in planned]
    assert [row["position"] for row in written] == list(range(len(planned)))

    unmaterialized_df = corpus_pipeline.tokenize(
        spark, docs_df.orderBy(desc("doc_id")), sample_dir
    )
    assert [row.doc_id for row in unmaterialized_df.collect()] == list(range(400))[::-1]


def test_empty_input_returns_no_rows(spark, sample_dir):
    assert not any(
        run_pipeline_stages(
            spark, table(spark, [], DOCUMENT_SCHEMA), sample_dir
        ).values()
    )


def test_sample_documents_are_deduplicated_and_tokenized(spark, sample_dir):
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    tokenizer = Vocabulary().library
    assert len(rows) > len(texts) / 2
    assert [row.position for row in rows] == list(range(len(rows)))
    assert len({row.doc_id for row in rows}) == len({row.decoded for row in rows})
    assert all(row.ids == tokenizer.encode(texts[row.doc_id]) for row in rows)
