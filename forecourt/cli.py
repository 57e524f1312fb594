"""Run the ETL jobs that load stored advert pages into tables, and run reports on those tables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.utc import as_utc
from forecourt.plans import (
    lake_jobs,
    lake_upkeep,
    listings_job,
    registry_jobs,
    site_b_job,
)
from forecourt.plans.status import live_status
from forecourt.queries.catalog import catalog
from forecourt.session import build_session, new_scratch_path, storage_scope
from forecourt.settings import Settings, load_settings
from forecourt.sources.card_files import pack_card_files, read_cards
from forecourt.sources.lake import Lake, preview_tables
from forecourt.sources.landing import run_folder_name
from forecourt.sources.live import build_live_folder
from forecourt.sources.registry import Registry, Run
from forecourt.sources.tables import (
    input_path,
    read_input_stream,
    read_pages,
    write_table,
)
from forecourt.sources.warehouse import copy_warehouse_table
from forecourt.streaming import (
    etl,
    landing_delays,
    monitors,
    price_alerts,
    registry_merge,
)
from forecourt.streaming.runner import Schedule

log = logging.getLogger("forecourt")

# Monitor name -> (streaming job, output store factory, input tables).
MONITORS = {
    "deliveries": (monitors.dedup_cards, monitors.open_monitor, ["cards"]),
    "hourly_intake": (monitors.hourly_intake, monitors.open_monitor, ["cards"]),
    "scrape_sessions": (
        monitors.scrape_sessions,
        monitors.open_monitor,
        ["ads_archive"],
    ),
    "landing_delays": (
        landing_delays.landing_delays,
        landing_delays.open_delays,
        ["ads_archive", "cards"],
    ),
}

# Output directories of the streaming and batch jobs, relative to `base`.
LAKES = ("stream_data", "batch_data")


@dataclass(frozen=True)
class Commands:
    """CLI command handlers. Each public method is a subcommand, and its parameters define the options."""

    spark: SparkSession
    settings: Settings

    def _pages(self, name: str) -> DataFrame:
        return read_pages(self.spark, self.settings.data_dir, name)

    def _stream(self, name: str) -> DataFrame:
        return read_input_stream(
            self.spark, self.settings.data_dir, name, self.settings.max_files
        )

    def _lake(self, name: str) -> Lake:
        return Lake(self.spark, self.settings.folder(name), self.settings.file_format)

    def _registry(self) -> Registry:
        return Registry(
            self.spark, self.settings.folder("registry"), self.settings.data_dir
        )

    def _schedule(
        self, name: str, once: bool, state_partitions: int | None = None
    ) -> Schedule:
        trigger_seconds = None if once else self.settings.trigger_seconds
        return Schedule(
            self.settings.folder(f"checkpoints/{name}"),
            trigger_seconds,
            state_partitions,
        )

    def find_ads(self, now: datetime, run_id: int | None) -> None:
        """Register the adverts found on stored site A search pages, and save the remaining searches."""
        registry = self._registry()
        run = Run(run_id, now) if run_id else registry.new_run("finder", now)
        discovered_df = registry_jobs.discover_ads(
            self._pages("search_pages"), registry, run, self.settings.site_a
        )
        log.info("Run %d registered %d adverts", run.run_id, discovered_df.count())

    def scrape_ads(
        self, now: datetime, run_id: int | None, most_urgent: int | None
    ) -> None:
        """Write a card to the landing zone for each due advert with a stored page; record outcomes in the registry."""
        registry = self._registry()
        settings = self.settings
        run = Run(run_id, now) if run_id else registry.new_run("scraper", now)
        pages_df = self._pages("advert_pages")
        df = registry_jobs.refresh_ads(
            pages_df,
            registry,
            settings.landing,
            run,
            settings.refresh_hours,
            most_urgent,
        )
        log.info("Run %d attempted %d adverts", run.run_id, df.count())

    def merge_attempts(self, once: bool) -> None:
        """Merge the stream of worker scrape attempts into the registry and its archive."""
        attempts_df = self._stream("scrape_attempts")
        schedule = self._schedule("registry", once)
        registry_merge.merge_attempts(
            attempts_df, self._registry(), schedule
        ).awaitTermination()

    def pack_files(self) -> None:
        """Add newly landed card files to the packed table."""
        pack_card_files(self.spark, self.settings.landing, self.settings.packed)

    def batch_etl(self, now: datetime) -> None:
        """Load landed card files into the batch lake. Existing rows from archived or marked files are retained."""
        lake = self._lake("batch_data")
        settings = self.settings
        lake_jobs.batch_etl(
            settings.source,
            lake,
            now,
            settings.on_valid,
            settings.on_rejected,
            settings.tables,
        )
        if settings.preview:
            preview_tables(lake.read("card_direct"), settings.tables)

    def stream_etl(self, once: bool) -> None:
        """Ingest card files into the streaming lake and the warehouse as they arrive."""
        settings = self.settings
        stream_settings = etl.StreamSettings(
            source=settings.source,
            lake=self._lake("stream_data"),
            schedule=self._schedule("stream_data", once),
            warehouse=settings.warehouse,
            warehouse_table=settings.warehouse_table,
            max_files=settings.max_files,
            tables=settings.tables,
            on_valid=settings.on_valid,
            on_rejected=settings.on_rejected,
            preview=settings.preview,
        )
        etl.stream_etl(stream_settings).awaitTermination()

    def rebuild_lake(self, now: datetime) -> None:
        """Reprocess all stored site A pages into a separate lake, e.g. after a parser fix."""
        lake_jobs.pages_to_lake(
            self._pages("advert_pages"), self._lake("rebuilt_data"), now
        )

    def compact_lake(self, lake: str) -> None:
        """Compact a lake's small files. The lake must have no concurrent writers."""
        lake_upkeep.compact_lake(
            self._lake(lake), self.settings.compacted_file_mib << 20
        )

    def recover_cards(self, lake: str, now: datetime) -> None:
        """Load quarantined files written as Python literals into a lake. The lake must have no concurrent writers."""
        cards_df = lake_upkeep.recover_cards(
            self.settings.source, self._lake(lake), now
        )
        log.info(
            "%d of %d corrupt records hold a card",
            cards_df.filter("not corrupt").count(),
            cards_df.count(),
        )

    def status(self, lake: str, now: datetime) -> None:
        """Print the registry backlog and a market summary from the given lake."""
        registry = Registry(self.spark, self.settings.folder("registry"))
        if not registry.version:
            registry = Registry(
                self.spark,
                new_scratch_path(self.spark, "registry"),
                self.settings.data_dir,
            )
        live_status(registry, self._lake(lake), now, self.settings.refresh_hours).show(
            vertical=True
        )

    def upsert_listings(self) -> None:
        """Upsert landed cards into the listings table, keeping the latest listing per advert."""
        listings_job.upsert_listings(
            read_cards(self.spark, self.settings.source),
            self.settings.folder("listings"),
        )

    def site_b_etl(self, now: datetime) -> None:
        """Parse stored site B pages into landed card files and CSV tables."""
        page_dfs = self._pages("search_pages"), self._pages("site_b_pages")
        site_b_job.site_b_etl(
            *page_dfs, self.settings.base, run_folder_name(now), self.settings.site_b
        )

    def copy_table(self, table: str) -> None:
        """Check the warehouse connection by overwriting TABLE_copy with TABLE."""
        if not self.settings.warehouse:
            raise SystemExit("The settings have no [warehouse] section.")
        log.info(
            "Copied %d rows",
            copy_warehouse_table(self.spark, self.settings.warehouse, table).count(),
        )

    def monitor(self, name: str, once: bool) -> None:
        """Run the streaming query that maintains one of the crawl monitoring tables."""
        settings = self.settings
        folder = settings.folder(f"monitors/{name}")
        schedule = self._schedule(name, once, settings.state_partitions)
        if name == "alerts":
            cards_path = input_path(settings.data_dir, "cards")
            store = price_alerts.open_alerts(self.spark, folder)
            query = price_alerts.price_alerts(
                cards_path, store, schedule, accept_late=settings.accept_late_cards
            )
        else:
            job, open_store, input_tables = MONITORS[name]
            query = job(
                *map(self._stream, input_tables),
                open_store(self.spark, folder),
                schedule,
            )
        query.awaitTermination()

    def report(self, query: str, now: datetime, output: str | None) -> None:
        """Run a predefined query on the live registry and lakes, then show the first rows or write the full result."""
        query_fn = catalog()[query]
        registry = Registry(self.spark, self.settings.folder("registry"))
        live_dir = build_live_folder(
            self.settings.data_dir, registry, [self._lake(name) for name in LAKES]
        )
        result_df = query_fn(
            self.spark,
            live_dir,
            **{"now": now} if "now" in signature(query_fn).parameters else {},
        )
        if output:
            write_table(
                result_df, output, self.settings.file_format, mode="errorifexists"
            )
        else:
            result_df.show(truncate=False)


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp to a UTC datetime, assuming UTC if no time zone is given."""
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    current_time = datetime.now(UTC).replace(microsecond=0)
    option_specs = {
        "now": (
            "--now",
            dict(
                type=moment,
                default=current_time,
                help="the time of the run (default: the clock)",
            ),
        ),
        "run_id": (
            "--run-id",
            dict(
                type=int, help="the id of a stopped run to retry (default: a new one)"
            ),
        ),
        "most_urgent": (
            "--most-urgent",
            dict(type=int, metavar="N", help="only the N most urgent adverts"),
        ),
        "once": (
            "--once",
            dict(action="store_true", help="stop when the waiting input is used up"),
        ),
        "output": (
            "--output",
            dict(metavar="FOLDER", help="a new folder for the whole result"),
        ),
        "table": ("table", dict(metavar="TABLE")),
        "name": ("name", dict(choices=[*MONITORS, "alerts"])),
        "lake": (
            "--lake",
            dict(choices=LAKES, default=LAKES[0], help="default: %(default)s"),
        ),
        "query": (
            "query",
            dict(
                choices=catalog(),
                metavar="QUERY",
                help="one of those that `list` prints",
            ),
        ),
    }
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__)
    parser.add_argument(
        "--settings",
        default="forecourt.toml",
        metavar="FILE",
        help="default: %(default)s",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Print the ready-made queries.").set_defaults(
        action=None
    )
    for name, action in vars(Commands).items():
        if not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=action.__doc__, description=action.__doc__
            )
            subparser.set_defaults(action=action)
            for flag, kwargs in map(
                option_specs.get, list(signature(action).parameters)[1:]
            ):
                subparser.add_argument(flag, **kwargs)
    return parser


def main(
    argv: Sequence[str] | None = None,
    start: Callable[..., SparkSession] = build_session,
) -> None:
    """Run a CLI command. `start` creates the SparkSession from an application name and Spark config."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    action = options.pop("action")
    settings_file = options.pop("settings")
    if action is None:
        print(
            "\n".join(f"{name:30}{query.__doc__}" for name, query in catalog().items())
        )
        return
    try:
        settings = load_settings(settings_file)
    except (OSError, ValueError) as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = start(f"forecourt {action.__name__}", settings.spark)
    with storage_scope(spark):
        action(Commands(spark, settings), **options)
