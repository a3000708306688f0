"""Read view of the job ledger: the compacted state plus entries logged since compaction.

Duplicate entries don't affect whether a key is finished or its latest category. A partially
compacted file can therefore be read in full, and results stay consistent throughout a compaction.
Fully compacted files are never read again and can be archived.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    struct,
)

from placemill.plans.instalments import read_summary_checkpoint
from placemill.plans.ledger.entries import (
    JOB_NAMES,
    SUCCESS,
    get_finished_keys,
    route_by,
)
from placemill.plans.run import Run
from placemill.sources.buckets import read_bucketed
from placemill.sources.files import Folder
from placemill.sources.tables import JOB_LEDGER, Table

# Struct equality is null-safe for fields, so a job's null keys get one row like any other key.
LEDGER_STATE = Table(
    "ledger_state",
    """key struct<job_name: string, record_key: string>, n_entries bigint, n_successes bigint,
    last_entry_id bigint, last_success struct<entry_id: bigint, category: string>,
    last_logged_at timestamp""",
    bucket_by="key",
)

_KEY = "_ledger_key"


@dataclass(frozen=True)
class Ledger:
    """A snapshot of the job ledger. Without a compacted ``state``, ``recent`` holds all entries."""

    run: Run
    recent: DataFrame
    state: DataFrame | None = None
    last_folded_id: int = 0

    @property
    def entries(self) -> DataFrame:
        """Recent entries plus each compacted key's latest success, or its latest entry if none."""
        if self.state is None:
            return self.recent
        compacted_entries = self.state.select(
            coalesce("last_success.entry_id", "last_entry_id").alias("entry_id"),
            "key.*",
            route_by(col("n_successes") > 0).alias("outcome"),
            "last_success.category",
            col("last_logged_at").alias("logged_at"),
        )
        return self.recent.unionByName(compacted_entries)

    def unfinished(
        self, df: DataFrame, job_name: str, retry_failed: bool = False
    ) -> DataFrame:
        """Return rows whose ``code`` the job has not finished. Codes must be unique in ``df``."""
        finished = get_finished_keys(
            self.recent, job_name, outcome=SUCCESS if retry_failed else None
        )
        return self.not_folded(
            df.join(finished, "code", "left_anti"), job_name, retry_failed
        )

    def not_folded(
        self, df: DataFrame, job_name: Column | str, retry_failed: bool = False
    ) -> DataFrame:
        """Like ``unfinished``, but check only the compacted state. Only ``df`` is shuffled."""
        if self.state is None:
            return df
        return self._join(
            df, state_key(lit(job_name), "code"), "left_anti", retry_failed
        )

    def finished_among(self, df: DataFrame, job_name: str, key_col: str) -> DataFrame:
        """Return a superset of the finished ``key_col`` values in ``df``. Handles skewed keys."""
        finished = get_finished_keys(self.recent, job_name, key_col)
        if self.state is None:
            return finished
        lookup_keys = df.select(key_col).distinct()
        return finished.union(
            self._join(lookup_keys, state_key(lit(job_name), key_col), "left_semi")
        )

    def new_entries(self, job_name: str, outcomes: DataFrame) -> DataFrame:
        """Build ledger entries from ``record_key``, ``outcome`` and an optional ``category``.

        Entry IDs continue from the highest existing ID, including those in archived files.
        """
        constants = {"job_name": lit(job_name), "logged_at": current_timestamp()}
        if "category" not in outcomes.columns:
            constants["category"] = lit(None).cast("string")
        entries = outcomes.distinct().withColumns(constants)
        last_id = self.recent.select(
            greatest(F.max("entry_id"), lit(self.last_folded_id))
        )
        job_index = JOB_NAMES.index(job_name)
        return self.run.continuing(
            JOB_LEDGER, entries, outcomes.columns, job_index, last_id
        )

    def _join(
        self, df: DataFrame, join_key: Column, how: str, successes_only: bool = False
    ) -> DataFrame:
        """Join ``df`` to the compacted state. Null record keys never match, as with raw entries."""
        state = self.state.filter("key.record_key IS NOT NULL")
        if successes_only:
            state = state.filter("n_successes > 0")
        state_keys = state.selectExpr(f"key AS {_KEY}").hint("merge")
        return df.withColumn(_KEY, join_key).join(state_keys, _KEY, how).drop(_KEY)


def read_ledger(run: Run) -> Ledger:
    """Read the current ledger, ignoring any state that the next compaction would discard."""
    folders = run.store.live_folders(LEDGER_STATE)
    checkpoint = (
        read_summary_checkpoint(run, JOB_LEDGER, LEDGER_STATE, folders[-1])
        if folders
        else None
    )
    if checkpoint is None:
        return Ledger(run, run.load(JOB_LEDGER))
    state = read_bucketed(run.spark, Folder(run.spark, folders[-1]), LEDGER_STATE)
    return Ledger(
        run, run.load(JOB_LEDGER, skipping=checkpoint.paths), state, checkpoint.last_id
    )


def state_key(job_name: Column, record_key: str) -> Column:
    return struct(job_name.alias("job_name"), col(record_key).alias("record_key"))
