"""Load the FAQ file, tolerating malformed records, and tag its records for the site."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, when

from placemill.functions.csv_record import (
    unquote_field,
    split_raw_fields,
    get_record_error,
)
from placemill.functions.text import before, delete, null_to_empty, replace
from placemill.operators.columns import with_column_no_pushdown
from placemill.operators.ranking import number_subgroups
from placemill.operators.sizing import repartition_small_input
from placemill.plans.ledger.entries import SUCCESS, is_valid_code, route_by
from placemill.plans.run import Run
from placemill.provider import ORIGINAL, TRANSLATED
from placemill.sources.csv_files import parse_and_validate_csv
from placemill.sources.intake import conform_to_schema
from placemill.sources.scratch import materialize
from placemill.sources.tables import FAQ_LINES, Table

FIELDS = ["code", "map_url", "question", "answer"]
_HEADERS = [",".join(FIELDS), "\N{ZERO WIDTH NO-BREAK SPACE}" + ",".join(FIELDS)]

FAQ_RECORDS = Table(
    "faq_records",
    """line_id bigint, code string, map_url string, question string, answer string,
    problem string, bad_record string, route string""",
    route_by="route",
)
SITE_FAQ = Table(
    "site_faq",
    "code string, type string, section string, likes string, content string",
    "csv",
)
TAGGED_FAQ = Table("tagged_faq", f"line_id bigint, {SITE_FAQ.ddl}")


def parse_records(lines: DataFrame) -> DataFrame:
    """Split CSV records into fields, padding short ones and setting ``problem`` on malformed ones.

    Empty lines and headers are skipped.
    """
    record = col("csv_record")
    fields = col("fields")
    records = repartition_small_input(lines).filter(~record.isin("", *_HEADERS))
    split_records = with_column_no_pushdown(records, "fields", split_raw_fields(record))
    error = get_record_error(record, fields, len(FIELDS))
    values = (
        unquote_field(get(fields, index)).alias(name)
        for index, name in enumerate(FIELDS)
    )
    return split_records.select("line_id", *values, error.alias("problem"), record)


def parse_valid_records(lines: DataFrame) -> DataFrame:
    return parse_records(lines).filter("problem IS NULL").select("line_id", *FIELDS)


def clean_records(records: DataFrame) -> DataFrame:
    """Filter to valid codes, extract translated text if present, and strip line breaks and tabs."""
    text_columns = (
        _clean_text(col(name)).alias(name) for name in ("question", "answer")
    )
    return records.filter(is_valid_code()).select("line_id", "code", *text_columns)


def tag_records(records: DataFrame) -> DataFrame:
    """Unpivot each record into a question row and an answer row, linked by their section tags.

    A question is tagged with the number of its last record within its code, so the questions
    a, a, b, a give Q4, Q4, Q3, Q4. Their answers are Q4.A1, Q4.A2, Q3.A1 and Q4.A3.
    """
    cleaned = materialize(clean_records(records), "questions")
    numbered = number_subgroups(cleaned, "code", "question", "line_id")
    return numbered.selectExpr(
        "line_id",
        "code",
        """stack(2, 'Question', 'Q' || subgroup_end, '', question,
                    'Answer', 'Q' || subgroup_end || '.A' || subgroup_rank, '', answer
        ) AS (type, section, likes, content)""",
    )


def store_records(run: Run, source: str | None) -> DataFrame:
    """Validate and store records from a table of lines or a .csv file; return the valid ones."""
    if source and source.endswith(".csv"):
        parsed = parse_and_validate_csv(run.spark, source, "line_id")
        parsed = parsed.withColumnsRenamed(
            {"_problem": "problem", "_record": "bad_record"}
        )
        parsed = conform_to_schema(parsed, FAQ_RECORDS, ["code", "question", "answer"])
    else:
        if source:
            run.use_source(FAQ_LINES, source, ["csv_record"])
        parsed = parse_records(run.load(FAQ_LINES)).withColumnRenamed(
            "csv_record", "bad_record"
        )
    is_valid = isnull("problem")
    routing = {
        "bad_record": when(~is_valid, col("bad_record")),
        "route": route_by(is_valid),
    }
    with run.store.batch("faq_load") as batch:
        batch.replace(FAQ_RECORDS, parsed.withColumns(routing))
    return run.store.read(FAQ_RECORDS, SUCCESS).select("line_id", *FIELDS)


def faq_csv_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Load the FAQ file permissively, quarantining malformed records with the error reason."""
    return store_records(Run(spark, data_dir, out_dir), source)


def faq_format_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
) -> DataFrame:
    """Overwrite the site's CSV of tagged questions and answers.

    ``source`` may name another table of unparsed lines, or the FAQ file itself as a .csv.
    Its malformed records are then quarantined as in ``faq_csv_load``.
    """
    run = Run(spark, data_dir, out_dir)
    records = (
        store_records(run, source)
        if source
        else parse_valid_records(run.load(FAQ_LINES))
    )
    with run.store.batch("faq_format") as batch:
        batch.replace(TAGGED_FAQ, tag_records(records))
        batch.replace(SITE_FAQ, batch.read(TAGGED_FAQ))
    return run.store.read(TAGGED_FAQ)


def _clean_text(text: Column) -> Column:
    translation = replace(before(text, ORIGINAL), f"{TRANSLATED} ")
    # A standalone 'And' is the page's placeholder for removed text.
    selected_text = when(text.contains(TRANSLATED), translation).when(
        text != "And", text
    )
    return null_to_empty(delete(selected_text, r"[\r\n\t]"))
