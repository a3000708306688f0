"""Translate brand names written in non-Latin scripts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, get_json_object

from placemill.operators.joins import anti_join
from placemill.plans.brands.main_file import (
    NAME_TRANSLATIONS,
    english_name,
    with_clean_names,
    with_translations,
)
from placemill.plans.run import Run
from placemill.services.calls import Service
from placemill.services.slices import REFUSED_CALLS, call_in_slices, get_refused_calls
from placemill.sources.tables import BRANDS, Table

TRANSLATED_BRANDS = Table(
    "translated_brands", f"{BRANDS.ddl}, needs_translation boolean"
)


def translate_names(run: Run, service: Service) -> DataFrame:
    """Store the brands with a cleaned ``englishname`` and return those that needed translation.

    Each distinct name is translated once and cached across brands and runs. If a request fails,
    the brand keeps its previous translation and the next run retries.
    """

    def build_outputs(responses: DataFrame) -> dict:
        parsed = responses.withColumn(
            "translation", get_json_object("body", "$.translatedText")
        )
        return {
            NAME_TRANSLATIONS: parsed.filter("http_status = 200 AND translation != ''"),
            REFUSED_CALLS: get_refused_calls(responses, "translation", "clean_name"),
        }

    names = (
        with_clean_names(run.load(BRANDS))
        .filter("needs_translation")
        .select("clean_name")
    )
    untranslated = anti_join(
        names.distinct(), run.store.read(NAME_TRANSLATIONS), "clean_name"
    )
    call_in_slices(
        run.store,
        "name_translation",
        service,
        untranslated,
        ["clean_name"],
        build_outputs,
    )

    with run.store.batch("translated_brands") as batch:
        brands = with_translations(run.load(BRANDS), run.store.read(NAME_TRANSLATIONS))
        resolved_name = english_name(coalesce("translation", "englishname"))
        batch.replace(
            TRANSLATED_BRANDS, brands.withColumn("englishname", resolved_name)
        )
    stored = run.store.read(TRANSLATED_BRANDS).filter("needs_translation")
    return stored.select("row_id", "code", "orignalname", "englishname")
