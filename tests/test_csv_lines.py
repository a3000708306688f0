"""Compare CSV parsing across input splits to a sequential reader. Malformed files are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import spark_partition_id

from placemill.sources import csv_lines
from placemill.sources.csv_lines import read_records
from tests.support.csv_by_hand import reference_records
from tests.support.plans import get_physical_plan
from tests.support.rows import read_table

# Lines that continue, open, close or corrupt a quoted field, or close one and open the next.
LINES = [
    *("a,b", "", 'a,""b'),
    *('a,"b', 'é,"""'),
    *('b",c', 'b",c\r'),
    *('b"c', '"a","b"'),
    *('b","c', 'b,"', '"'),
]


def small_split_settings(n_bytes):
    prefix = "spark.sql.files"
    return {
        f"{prefix}.maxPartitionBytes": str(n_bytes),
        f"{prefix}.openCostInBytes": "0",
    }


@pytest.mark.parametrize(
    "split_bytes, block_lines", [(150, 2**18), (10**6, 1), (10**6, 3), (10**6, 99)]
)
def test_records_match_sequential_reader_regardless_of_split_boundaries(
    spark, configured, tmp_path, monkeypatch, split_bytes, block_lines
):
    monkeypatch.setattr(csv_lines, "BLOCK_LINES", block_lines)
    rng = random.Random(block_lines)
    expected = []
    n_lines = 0
    for name in ("a.csv", "b.csv.gz", "c.csv"):
        long_record = [
            'x,"opens',
            *["goes on"] * 60,
            rng.choice(['ends"', 'spoils"it']),
        ]
        lines = [
            *rng.choices(LINES, k=200),
            *long_record,
            *rng.choices(LINES, k=200),
            '"a',
        ]
        content = "\n".join(lines)
        (tmp_path / name).write_bytes(
            (gzip.compress if "gz" in name else bytes)(content.encode())
        )
        expected += reference_records(content, n_lines)
        n_lines += len(lines)
    with configured(small_split_settings(split_bytes)):
        assert sorted(read_records(spark, str(tmp_path)).collect()) == expected


def test_single_faq_file_is_read_by_multiple_jvm_tasks(
    spark, configured, sample_dir, tmp_path
):
    content = "\n".join(
        row["csv_record"] or "" for row in read_table(sample_dir, "faq_lines")
    )
    path = tmp_path / "questions.csv"
    path.write_bytes(content.encode())
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(small_split_settings(8000) | no_coalesce_conf):
        records_df = read_records(spark, str(path))
        assert not any(
            marker in get_physical_plan(records_df) for marker in ("Python", "Arrow")
        )
        rows = records_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:2] for row in rows) == reference_records(
        content.removeprefix("\ufeff")
    )
    assert (
        any("\n" in row.record for row in rows) and len({row.task for row in rows}) > 4
    )


def test_each_line_is_a_record_when_multi_line_is_disabled(spark, configured, tmp_path):
    (tmp_path / "rows.csv").write_bytes("\n".join(LINES).encode())
    with configured(small_split_settings(16)):
        records_df = read_records(spark, str(tmp_path), multi_line=False)
        assert sorted(records_df.collect()) == list(enumerate(LINES))


def test_empty_file_yields_no_records(spark, tmp_path):
    (tmp_path / "rows.csv").touch()
    assert read_records(spark, str(tmp_path)).count() == 0
