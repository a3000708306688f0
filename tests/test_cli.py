"""End-to-end CLI tests, from CSV import to job output."""

import shutil

import pytest

from placemill import cli
from tests.support.pages import code


@pytest.fixture
def placemill(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_cli(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_list_shows_job_options_and_descriptions(placemill):
    assert (
        "image_filter_job(source, min_general, min_menu)\n    Give each"
        in placemill("list")
    )


def test_import_then_run_without_ledger(spark, placemill, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "saved"
    (tmp_path / "reviews.csv").write_text(
        f"code,content\n{code(1)},a b\n{code(1)},c d\n"
    )
    placemill("import", "brand_reviews", tmp_path / "reviews.csv", "--data", data_dir)
    placemill(
        "run",
        "grouped_reviews",
        "--data",
        data_dir,
        "--set",
        "max_words=3",
        "--save",
        output_dir,
    )
    assert spark.read.parquet(str(output_dir)).collect() == [(code(1), "a b c", 2, 4)]
    assert "overview" in placemill("run", "pending_content", "--data", data_dir)


def test_import_lists(placemill, tmp_path):
    (tmp_path / "top.csv").write_text("category\nEateries \n")
    (tmp_path / "sub.csv").write_text(
        "category,sub_category\nEateries,Soup\nEateries,Grill\nEateries,Soup \n"
    )
    file_args = (
        f"category={tmp_path / 'top.csv'}",
        f"subcategory={tmp_path / 'sub.csv'}",
    )
    placemill("import-lists", *file_args, "--data", tmp_path)
    assert "|Eateries|[Soup, Grill]|" in placemill(
        "run", "category_option_lists", "--data", tmp_path
    )


def test_nested_columns_are_serialized_as_json_in_csv(
    spark, placemill, odd_dir, tmp_path
):
    placemill(
        "run",
        "category_option_lists",
        "--data",
        odd_dir,
        "--save",
        tmp_path / "lists.csv",
    )
    output_df = spark.read.csv(str(tmp_path / "lists.csv"), header=True, escape='"')
    assert ("Lodgings", '["Inn"]', "[]") in output_df.collect()


def test_follow(placemill, odd_dir, tmp_path):
    (tmp_path / "brands.parquet").mkdir()
    shutil.copy(f"{odd_dir}/brands.parquet", tmp_path / "brands.parquet")
    placemill(
        "follow",
        "brand_lookup",
        "--data",
        odd_dir,
        "--inbox",
        tmp_path,
        "--out",
        tmp_path / "out",
    )
    assert code(1) in placemill(
        "show", "brand_lookup", "--out", tmp_path / "out", "--rows", 99
    )


def test_secret_header_is_passed_only_to_intended_service(
    placemill, tmp_path, monkeypatch
):
    calls = []
    _, *senders = cli.SERVICE_JOBS["export"]
    spy_job = (
        lambda run, *services, **options: calls.append((services, options)),
        *senders,
    )
    monkeypatch.setitem(cli.SERVICE_JOBS, "export", spy_job)
    dir_args = "--data", tmp_path, "--out", tmp_path / "out"
    placemill(
        "call",
        "export",
        *dir_args,
        "--secret-header",
        "Key=NAME",
        "--set",
        "reviews=false",
    )
    ((services, options),) = calls
    assert [service.send.__self__.secret_headers for service in services] == [
        {},
        {"Key": "NAME"},
    ]
    assert options == {"reviews": False} and services[0].attempts is None


def test_rejects_unknown_option(placemill, odd_dir):
    with pytest.raises(SystemExit):
        placemill("run", "review_stats", "--data", odd_dir, "--set", "limit=1")
