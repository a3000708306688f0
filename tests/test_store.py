"""Test the output store, scratch folders and CSV I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placemill.operators.columns import MissingColumnsError
from placemill.plans.brands.faq import FAQ_RECORDS, SITE_FAQ, faq_format_job
from placemill.plans.brands.main_file import BRAND_EXPORT, brand_export_job
from placemill.plans.reviews.archive import REVIEW_ARCHIVE, review_csv_append
from placemill.sources import store as store_module
from placemill.sources.csv_files import read_lenient_csv
from placemill.sources.intake import LEGACY_COLUMN_NAMES, read_source
from placemill.sources.scratch import scratch_folder
from placemill.sources.store import ConcurrentRunError, Store
from placemill.sources.tables import BRANDS, SEARCHES, Table
from tests.support.pages import code
from tests.support.rows import assert_same_rows, read_table, run_reference_sql

NUMBERS = Table("numbers", "id bigint")
VALUES = Table("values", "id bigint, value int", key=("id",))
TEXTS = Table("texts", "first string, last string", format="csv")


@pytest.fixture
def store(spark, out_dir):
    return Store(spark, out_dir)


def stored_ids(store):
    return sorted(row.id for row in store.read(NUMBERS).collect())


def test_append_replace_and_compact(spark, store):
    assert stored_ids(store) == []
    steps = [
        ("append", 2, [0, 1]),
        ("append", 1, [0, 0, 1]),
        ("replace", 0, []),
        ("append", 1, [0]),
    ]
    for write_mode, n_rows, expected in steps:
        with store.batch("numbers") as batch:
            getattr(batch, write_mode)(NUMBERS, spark.range(n_rows))
        assert stored_ids(store) == expected
    assert len(store.unused_folders(NUMBERS)) == 2
    store.compact(NUMBERS)
    assert stored_ids(store) == [0]
    assert len(store.live_folders(NUMBERS)) == 1


def test_failed_batch_commits_no_rows(spark, store):
    with pytest.raises(MissingColumnsError), store.batch("both") as batch:
        batch.append_all({NUMBERS: spark.range(3), VALUES: spark.range(3)})
    assert stored_ids(store) == []
    assert len(store.unused_folders(NUMBERS)) == 1


def test_second_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(ConcurrentRunError), store.batch("job") as slow_batch:
        slow_batch.append(NUMBERS, spark.range(3))
        with store.batch("job") as fast_batch:
            fast_batch.append(NUMBERS, spark.range(1))
    assert stored_ids(store) == [0]


def test_upsert_keeps_one_row_per_key_and_limits_batch_count(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_BATCHES", 2)
    expected = {}
    for i in range(5):
        with store.batch("values") as batch:
            batch.upsert(
                VALUES, spark.range(i, i + 2).selectExpr("id", f"{i} AS value")
            )
        expected |= {i: i, i + 1: i}
        assert sorted(store.read(VALUES).collect()) == sorted(expected.items())
        assert len(store.live_folders(VALUES)) <= 2
    assert store.read_keys(VALUES, spark.range(4, 5)).collect() == [(4, 4)]


def test_scratch_folder_uses_shared_checkpoint_dir(spark):
    assert scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "x")


edge_case_text = st.text(
    st.sampled_from(',"\\\r\n\t #\x00\x1a') | st.characters(codec="utf-8"), max_size=8
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(edge_case_text | st.none(), edge_case_text), min_size=40, max_size=80
    )
)
def test_arbitrary_text_round_trips_through_csv(spark, rows):
    store = Store(spark)
    with store.batch("texts") as batch:
        batch.append(TEXTS, spark.createDataFrame(rows, TEXTS.ddl))
    expected = [{"first": first or None, "last": last or None} for first, last in rows]
    assert_same_rows(store.read(TEXTS), expected)


def test_review_archive_round_trip(spark, data_dir, out_dir):
    reviews = read_table(data_dir, "brand_reviews")
    expected = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in reviews
    ]
    assert_same_rows(review_csv_append(spark, data_dir, out_dir), expected)
    months = {
        f"{row['scraped_at']:%Y_%m}" if row["scraped_at"] else "undated"
        for row in reviews
    }
    assert sorted(Store(spark, out_dir).labels()) == [
        f"reviews_{month}" for month in sorted(months)
    ]
    header = ",".join(f'"{name}"' for name in REVIEW_ARCHIVE.columns).encode()
    assert all(
        path.read_bytes().startswith(header)
        for path in Path(out_dir).rglob("part-*.csv")
    )


def test_lenient_csv_pads_short_records_and_skips_long_records(spark, tmp_path):
    # Synthetic input with a byte order mark, an invalid UTF-8 byte and malformed records.
    content = b'\xef\xbb\xbfcode,a,b\r\n1,x,"y,""z""\nz"\r\n2,\xff\r\n3,x,y,z\r\n4,x,y,z,z\r\n5,x,y\r\n'
    (tmp_path / "rows.csv").write_bytes(content)
    df = read_lenient_csv(spark, str(tmp_path / "rows.csv"))
    assert df.columns == ["row_id", "code", "a", "b"]
    expected = [
        ("1", "x", 'y,"z"\nz'),
        ("2", "\N{REPLACEMENT CHARACTER}", None),
        ("5", "x", "y"),
    ]
    assert [row[1:] for row in sorted(df.collect())] == expected


def test_csv_columns_are_cast_to_table_schema(spark, tmp_path):
    (tmp_path / "queries.csv").write_text(
        'query,zoom,links\ncafe,14.0,"[""a""]"\nbar,near,[\n'
    )
    searches_df = read_source(
        spark, str(tmp_path / "queries.csv"), SEARCHES, ["query_text"]
    )
    assert searches_df.schema.simpleString() == SEARCHES.schema.simpleString()
    rows = (
        searches_df.orderBy("search_id").select("query_text", "zoom", "links").collect()
    )
    assert rows == [("cafe", 14, ["a"]), ("bar", None, None)]


def test_faq_job_reads_csv_and_overwrites_output_on_rerun(
    spark, make_data, tmp_path, out_dir
):
    source = tmp_path / "questions.csv"
    for questions in ("xyz", "aaba"):
        source.write_text(
            "code,map_url,question,answer\n"
            + "".join(f"{code(1)},u,{question},yes\n" for question in questions)
        )
        faq_df = faq_format_job(spark, make_data(), out_dir, str(source))
    answers = faq_df.filter("type = 'Answer'").orderBy("line_id").collect()
    assert [row.section for row in answers] == ["Q4.A1", "Q4.A2", "Q3.A1", "Q4.A3"]
    (folder,) = Store(spark, out_dir).live_folders(SITE_FAQ)
    output_df = spark.read.csv(folder, header=True)
    assert (output_df.columns, output_df.count()) == (
        ["code", "type", "section", "likes", "content"],
        8,
    )


def test_brand_export_preserves_split_phones_and_bare_embed_urls(spark, tmp_path):
    row = dict.fromkeys(BRAND_EXPORT.columns[1:], "1")
    row |= {
        "phone": "02838291234",
        "phone_code": "999.0",
        "emble": "https://maps.example/embed",
    }
    (tmp_path / "main.csv").write_text(f"{','.join(row)}\n{','.join(row.values())}\n")
    brand = brand_export_job(
        spark, str(tmp_path), source=str(tmp_path / "main.csv")
    ).first()
    assert (brand.phone_code, brand.phone, brand.emble) == (
        "999",
        row["phone"],
        row["emble"],
    )


def test_brand_export_accepts_legacy_column_names_and_rejects_missing_columns(
    spark, odd_dir, tmp_path, out_dir
):
    renames = {
        current: legacy for legacy, current in LEGACY_COLUMN_NAMES[BRANDS].items()
    }
    legacy_df = spark.read.parquet(f"{odd_dir}/brands.parquet").withColumnsRenamed(
        renames
    )
    legacy_df.write.parquet(str(tmp_path / "older"))
    legacy_df.drop("star").write.parquet(str(tmp_path / "lacking"))
    exported_df = brand_export_job(spark, odd_dir, source=str(tmp_path / "older"))
    assert_same_rows(exported_df, run_reference_sql(odd_dir, "brand_export"))
    with pytest.raises(MissingColumnsError, match="rating"):
        brand_export_job(spark, odd_dir, out_dir, str(tmp_path / "lacking"))
    assert not Path(out_dir).exists()


def test_malformed_faq_csv_yields_same_rows_as_table_source(
    spark, make_data, tmp_path, out_dir
):
    # Synthetic input that mixes valid records with extra fields and unclosed quotes.
    suffixes = [
        "q1,a1",
        "q2,a2,,extra",
        '"q3,a3',
        "q4,a4",
        '"q5","two\r\nlines"',
        '"q6',
    ]
    records = [f"{code(1)},u,{suffix}" for suffix in suffixes]
    source = tmp_path / "questions.csv"
    source.write_bytes("\n".join(["code,map_url,question,answer", *records]).encode())
    data_dir = make_data(faq_lines=[{"csv_record": record} for record in records])
    csv_faq_df = faq_format_job(spark, data_dir, out_dir, str(source))
    assert_same_rows(
        csv_faq_df.drop("line_id"), faq_format_job(spark, data_dir).drop("line_id")
    )
    questions = csv_faq_df.filter("type = 'Question'").orderBy("line_id").collect()
    assert [row.content for row in questions] == ["q1", "q4", "q5"]
    failed_rows = (
        Store(spark, out_dir).read(FAQ_RECORDS, "failed").orderBy("line_id").collect()
    )
    assert [row.bad_record for row in failed_rows] == [
        records[1],
        records[2],
        records[5],
    ]
