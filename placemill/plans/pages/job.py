"""Shared page job logic: find pending codes, parse their pages, write output and ledger entries."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode, when

from placemill.operators.joins import prefilter
from placemill.plans.ledger.entries import FAILED, SUCCESS, route_by
from placemill.plans.ledger.pending import get_pending_records
from placemill.plans.ledger.state import Ledger, read_ledger
from placemill.plans.pages.captures import fill_missing_captures
from placemill.plans.run import Run
from placemill.sources.store import Batch
from placemill.sources.tables import JOB_LEDGER, PAGE_CAPTURES, Table


@dataclass(frozen=True)
class PageJob:
    """A job that parses the captured pages of the codes in ``source`` into ``output``.

    ``extract`` takes the pending rows (``row_id`` plus the ``needs`` columns) and the captures.
    It returns rows with a ``route`` column that selects the success or failed table. Codes with no
    output rows stay pending. ``companions`` derive additional tables from the extracted rows, and
    ``target_key`` returns the join key that matches a pending row to its captures.
    """

    name: str
    source: Table
    needs: tuple[str, ...]
    output: Table
    extract: Callable[[DataFrame, DataFrame], DataFrame]
    companions: dict[Table, Callable[[DataFrame], DataFrame]] = field(
        default_factory=dict
    )
    target_key: Callable[[], Column] = lambda: col("code")

    def pending(self, source: DataFrame, ledger: Ledger) -> DataFrame:
        return get_pending_records(
            source.select("row_id", *self.needs), ledger, self.name
        )

    def process(
        self,
        run: Run,
        batch: Batch,
        source: DataFrame,
        by_place: DataFrame | None = None,
    ) -> None:
        """Process the pending codes in ``source``, writing to the job's tables and the ledger.

        ``by_place`` provides fallback captures for pages that were not captured under a code.
        """
        ledger = read_ledger(run)
        pending = self.pending(source, ledger)
        captures = prefilter(
            run.load(PAGE_CAPTURES),
            "target_key",
            lambda: pending.withColumn("target_key", self.target_key()),
        )
        if by_place is not None:
            places = source.select("row_id", "code", "place_id")
            codes = get_pending_records(places, ledger, self.name)
            captures = fill_missing_captures(captures, by_place, codes)
        batch.append(self.output, self.extract(pending, captures))
        batch.create_routes(self.output, (SUCCESS, FAILED))
        output_df = batch.read(self.output)
        outcomes = output_df.selectExpr("code AS record_key", "route AS outcome")
        derived = {
            table: derive(output_df) for table, derive in self.companions.items()
        }
        batch.append_all(
            {JOB_LEDGER: ledger.new_entries(self.name, outcomes), **derived}
        )

    def run(self, run: Run, by_place: DataFrame | None = None) -> None:
        with run.store.batch(self.name) as batch:
            self.process(run, batch, run.load(self.source), by_place)

    def launch(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        source: str | None,
    ) -> Run:
        """Run the job, using the ``source`` file as input if provided."""
        run = Run(spark, data_dir, out_dir)
        if source:
            run.use_source(self.source, source, self.needs)
        self.run(run)
        return run


def explode_routed(
    df: DataFrame, items: Column, is_valid: Column, position_col: str, *keep_cols: str
) -> DataFrame:
    """Explode ``items`` into one 'success' row per ``item``, numbered from 1, where ``is_valid``.

    Every other input row produces one 'failed' row at position 0, with a null item.
    """
    routed = df.select(*keep_cols, route_by(is_valid), items.alias("items"))
    output_items = when(col("route") == SUCCESS, col("items")).otherwise(
        array(lit(None))
    )
    return routed.select(
        *keep_cols, "route", posexplode(output_items).alias("index", "item")
    ).selectExpr(
        *keep_cols,
        f"IF(route = '{SUCCESS}', index + 1, 0) AS {position_col}",
        "item",
        "route",
    )
