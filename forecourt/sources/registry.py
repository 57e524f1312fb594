"""The persistent advert registry: adverts, their status history, search groups and the run log."""

import socket
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import DecimalType

from forecourt import schemas
from forecourt.functions.utc import timestamp_literal
from forecourt.operators import outcomes
from forecourt.operators.audit import process_log
from forecourt.operators.frames import filter_by_keys, union_all
from forecourt.schemas import INT, LONG, TEXT, table
from forecourt.sources import filesystem
from forecourt.sources.snapshots import ChangeSet, SnapshotStore
from forecourt.sources.tables import input_path

CORE_TABLES = ("ads", "ads_archive", "ad_groups", "process_log")
REGISTRY_TABLES = {
    **{name: schemas.INPUT_TABLES[name] for name in CORE_TABLES},
    "process_ends": schemas.PROCESS_ENDS,
    "pending_reports": outcomes.OUTCOME_SCHEMA,
    "retired_ads": schemas.ADS,
    "frontier": table(source_id=TEXT, year=INT, price_min=INT, page_num=INT, state=INT),
    "frontier_progress": table(
        source_id=TEXT, total_cells=LONG, cells_left=LONG, progress=DecimalType(6, 3)
    ),
}

# Surrogate key columns, mapped to the tables in which their values may already be in use.
ID_TABLES = {
    "ads_id": ("ads", "ads_archive"),
    "ad_group_id": ("ad_groups",),
    "row_id": ("ads_archive",),
    "process_log_id": ("process_log",),
}

# `ads` is compacted once pending reports reach both this many batches and this fraction of its row count.
BATCHES_PER_FOLD = 16
SHARE_TO_FOLD = 0.1


@dataclass(frozen=True)
class Run:
    """A single job run. `now` is the timestamp applied to everything the run writes."""

    run_id: int
    now: datetime
    _started: float = field(
        default_factory=time.monotonic, init=False, repr=False, compare=False
    )

    def clock(self) -> datetime:
        """Return `now` plus the run's elapsed time."""
        return self.now + timedelta(seconds=time.monotonic() - self._started)


class Registry(SnapshotStore):
    """The registry stored under `root`. A new registry is seeded from whichever core tables exist in `data_dir`.

    Jobs only append. Scrape outcomes are staged in `pending_reports` and merged into `ads` on read, so the cost of
    a write is proportional to the size of the change, and the finder and the scraper can run concurrently.
    """

    def __init__(
        self, spark: SparkSession, root: str, data_dir: str | None = None
    ) -> None:
        super().__init__(spark, root, REGISTRY_TABLES)
        if data_dir:
            paths = {name: input_path(data_dir, name) for name in CORE_TABLES}
            self.start_from(
                {
                    name: path
                    for name, path in paths.items()
                    if filesystem.exists(spark, path)
                }
            )

    def read(self, name: str) -> DataFrame:
        """Read a table as of the current snapshot. For `ads`, merge in all pending reports."""
        if name == "ads" and "pending_reports" in self.folders:
            return outcomes.merge_outcomes(
                super().read("ads"), super().read("pending_reports")
            )
        return super().read(name)

    def outcome_changes(self, reports: DataFrame) -> ChangeSet:
        """Build the changes that archive each classified attempt and apply it to its advert.

        Attempts on retired adverts are still archived.
        """
        all_ads = super().read("ads").unionByName(self.read("retired_ads"))
        visited_ads = filter_by_keys(all_ads, col("ads_id"), reports.select("ads_id"))
        archive_rows = outcomes.build_archive_rows(
            visited_ads, reports, self.next_id("row_id")
        )
        return ChangeSet(
            append={
                "ads_archive": archive_rows,
                "pending_reports": outcomes.select_effective_outcomes(archive_rows),
            }
        )

    def merge_appends(self) -> None:
        """Compact appended folders, and rewrite `ads` if enough reports are pending. Defer on a write conflict."""
        if len(self.folders.get("pending_reports", ())) >= BATCHES_PER_FOLD:
            ads = super().read("ads")
            reports = self.read("pending_reports")
            if reports.count() >= SHARE_TO_FOLD * ads.count():
                compacted = {
                    "ads": self.read("ads"),
                    "pending_reports": reports.limit(0),
                }
                with suppress(FileExistsError):
                    self.commit(
                        compacted,
                        {
                            "retired_ads": ads.join(
                                outcomes.retired_ids(reports), "ads_id", "left_semi"
                            )
                        },
                    )
        super().merge_appends()

    def next_id(self, column: str) -> int:
        """Return the highest id in use plus one.

        The high-water mark is saved with the next snapshot, so that later calls scan only the folders written since.
        """
        cached = self.notes.get(column, {"highest": 0, "scanned": []})
        folders = {name: self.folders.get(name, []) for name in ID_TABLES[column]}
        unscanned_dfs = [
            self._read(name, sorted(set(paths) - set(cached["scanned"])))
            for name, paths in folders.items()
        ]
        new_max_id = (
            union_all(df.select(column) for df in unscanned_dfs)
            .agg(F.max(column))
            .first()[0]
        )
        max_id = max(new_max_id or 0, cached["highest"])
        self.notes[column] = {
            "highest": max_id,
            "scanned": [path for paths in folders.values() for path in paths],
        }
        return max_id + 1

    def ads_with_visit_counts(self) -> DataFrame:
        """Return each advert with `n_archived`, its row count in the archive."""
        visit_counts = (
            self.read("ads_archive")
            .groupBy("ads_id")
            .agg(count("*").alias("n_archived"))
        )
        return (
            self.read("ads")
            .join(visit_counts, "ads_id", "left")
            .fillna({"n_archived": 0})
        )

    def runs(self) -> DataFrame:
        """Return one row per run, with its end time if it has finished."""
        return process_log(self.read("process_log"), self.read("process_ends"))

    def _record(self, run: Run, **values: Column) -> DataFrame:
        return (
            self.spark.range(run.run_id, run.run_id + 1, numPartitions=1)
            .toDF("process_log_id")
            .withColumns(values)
        )

    def _start_record(self, run: Run, description: str) -> ChangeSet:
        start_record = self._record(
            run,
            process_desc=lit(description),
            db_user=lit(self.spark.sparkContext.sparkUser()),
            host=lit(socket.gethostname()),
            start_date=timestamp_literal(run.now),
            end_date=lit(None).cast(schemas.TIMESTAMP),
        )
        return ChangeSet(append={"process_log": start_record})

    def new_run(self, description: str, now: datetime) -> Run:
        """Create a run and log its start. The id is unique even if other runs start concurrently."""
        self.update(
            lambda: self._start_record(
                Run(self.next_id("process_log_id"), now), description
            )
        )
        return Run(self.read_last_write("process_log").first().process_log_id, now)

    def start_run(self, run: Run, description: str) -> None:
        """Log the start of a run, unless `new_run` or an earlier attempt of the same run already did."""
        self.refresh()
        if (
            self.read("process_log")
            .filter(col("process_log_id") == run.run_id)
            .isEmpty()
        ):
            self.update(lambda: self._start_record(run, description))

    def finish_run(self, run: Run, build_changes: Callable[[], ChangeSet]) -> None:
        """Commit a run's changes and end time atomically, so that it takes effect if and only if it finishes."""

        def build_final_changes() -> ChangeSet:
            replace, append, notes = build_changes()
            return ChangeSet(
                replace,
                {
                    **append,
                    "process_ends": self._record(
                        run, end_date=timestamp_literal(run.clock())
                    ),
                },
                notes,
            )

        self.update(build_final_changes)
