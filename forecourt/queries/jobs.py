"""End-to-end batch jobs that read from input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index, when

from forecourt import schemas
from forecourt.operators.cards import card_tokenized, tokenize
from forecourt.operators.frames import flatten_lists, union_all
from forecourt.operators.outcomes import SCRAPED, classify_outcomes
from forecourt.plans import (
    lake_jobs,
    lake_upkeep,
    listings_job,
    registry_jobs,
    site_b_job,
    status,
)
from forecourt.queries.defaults import FINDER_RUN, NOW, SCRAPER_RUN
from forecourt.queries.streams import backlog_settings
from forecourt.session import checkpointed, new_scratch_path
from forecourt.sources.card_files import CardFolder, PackedFiles, read_cards
from forecourt.sources.lake import Lake
from forecourt.sources.landing import landing_partition_columns, run_folder_name
from forecourt.sources.registry import Registry, Run
from forecourt.sources.tables import read_input, read_pages
from forecourt.streaming import etl


def batch_etl(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Load pending card files into a new lake and read back its typed table."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake_jobs.batch_etl(PackedFiles.among(data_dir), lake, now)
    return lake.read("card_tokenized")


def discover_ads(
    spark: SparkSession, data_dir: str, now: datetime = NOW, run_id: int = FINDER_RUN
) -> DataFrame:
    """Run the finder on the stored search pages and return the newly registered adverts."""
    registry = Registry(spark, new_scratch_path(spark, "registry"), data_dir)
    return registry_jobs.discover_ads(
        read_pages(spark, data_dir, "search_pages"), registry, Run(run_id, now)
    )


def refresh_ads(
    spark: SparkSession, data_dir: str, now: datetime = NOW, run_id: int = SCRAPER_RUN
) -> DataFrame:
    """Run the scraper on the stored pages and return each attempt's outcome and landing partition."""
    registry = Registry(spark, new_scratch_path(spark, "registry"), data_dir)
    landing = CardFolder(new_scratch_path(spark, "landing"))
    pages = read_pages(spark, data_dir, "advert_pages")
    attempts = registry_jobs.refresh_ads(pages, registry, landing, Run(run_id, now))
    registered_ads = registry.read("ads").select("ads_id", lit(True).alias("remains"))
    landing_cols = {
        "card_id": col("card_id"),
        **landing_partition_columns(col("title"), col("price_primary")),
    }
    return attempts.join(registered_ads, "ads_id", "left").select(
        "ads_id",
        "url",
        "ad_status",
        col("remains").isNotNull().alias("registered"),
        *(
            when(col("ad_status") == SCRAPED, column).alias(name)
            for name, column in landing_cols.items()
        ),
    )


def find_while_scraping(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Interleave a finder run with a scraper run on a shared registry and return the resulting adverts."""
    registry_path = new_scratch_path(spark, "registry")
    scraper_registry = Registry(spark, registry_path, data_dir)
    scraper_run = Run(SCRAPER_RUN, now)
    first_new_id = scraper_registry.next_id("ads_id")
    due_adverts = registry_jobs.select_due_adverts(scraper_registry, scraper_run)
    search_pages, advert_pages = (
        read_pages(spark, data_dir, name) for name in ("search_pages", "advert_pages")
    )
    registry_jobs.discover_ads(
        search_pages, Registry(spark, registry_path), Run(FINDER_RUN, now)
    )
    landing = CardFolder(new_scratch_path(spark, "landing"))
    registry_jobs.scrape_adverts(
        due_adverts, advert_pages, scraper_registry, landing, scraper_run
    )

    existing_id = when(col("ads_id") < first_new_id, col("ads_id")).alias(
        "earlier_ads_id"
    )
    adverts = Registry(spark, registry_path).ads_with_visit_counts()
    return adverts.select(
        "source_id", "card_url", existing_id, *schemas.ADS.names[3:], "n_archived"
    )


def live_status(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the merge, finder, scraper and stream in sequence, reporting registry and lake status after each stage."""
    registry = Registry(spark, new_scratch_path(spark, "registry"), data_dir)
    settings = backlog_settings(spark, PackedFiles.among(data_dir), now)
    landing = CardFolder(new_scratch_path(spark, "landing"))
    search_pages, advert_pages = (
        read_pages(spark, data_dir, name) for name in ("search_pages", "advert_pages")
    )
    attempts = classify_outcomes(read_input(spark, data_dir, "scrape_attempts"))
    stages = {
        "start": lambda: lake_jobs.load_lake(
            read_input(spark, data_dir, "cards"), settings.lake.merged_batches(), now
        ),
        "merged": lambda: registry.update(lambda: registry.outcome_changes(attempts)),
        "found": lambda: registry_jobs.discover_ads(
            search_pages, registry, Run(FINDER_RUN, now)
        ),
        "scraped": lambda: registry_jobs.refresh_ads(
            advert_pages, registry, landing, Run(SCRAPER_RUN, now)
        ),
        "streamed": lambda: etl.stream_etl(settings).awaitTermination(),
    }
    reports = []
    for stage, run_job in stages.items():
        run_job()
        report = status.live_status(registry, settings.lake, now)
        reports.append(checkpointed(report.select(lit(stage).alias("stage"), "*")))
    return union_all(reports)


def recover_card_files(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Load the card files, recover those marked corrupt only because of their syntax, and return each outcome."""
    source = PackedFiles.among(data_dir)
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake_jobs.batch_etl(source, lake, now)
    outcome = (
        when(col("corrupt"), "unreadable")
        .when(col("is_valid"), "valid")
        .otherwise("rejected")
    )
    ordered_cols = [
        name for name in schemas.CARD_DIRECT.names if name in schemas.CARD.names
    ]
    cards = flatten_lists(lake_upkeep.recover_cards(source, lake, now))
    return cards.select("input_file_name", outcome.alias("outcome"), *ordered_cols)


def crawl_to_lake(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the finder, scraper and batch ETL in sequence and return the typed cards for the due adverts."""
    base_path = new_scratch_path(spark, "crawl")
    registry = Registry(spark, f"{base_path}/registry", data_dir)
    lake = Lake(spark, f"{base_path}/lake")
    landing = CardFolder(base_path, json_lines=True)
    registry_jobs.discover_ads(
        read_pages(spark, data_dir, "search_pages"), registry, Run(FINDER_RUN, now)
    )
    registry_jobs.refresh_ads(
        read_pages(spark, data_dir, "advert_pages"),
        registry,
        landing,
        Run(SCRAPER_RUN, now),
    )
    lake_jobs.batch_etl(landing, lake, now)
    return lake.read("card_tokenized")


def site_b_etl(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Run the site B ETL job and read back its card table from CSV."""
    pages = [
        read_pages(spark, data_dir, name) for name in ("search_pages", "site_b_pages")
    ]
    return site_b_job.site_b_etl(
        *pages, new_scratch_path(spark, "site-b"), run_folder_name(now)
    )["card"]


def pages_to_lake(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Rebuild the lake from all stored site A pages and return one typed row per valid page."""
    lake = Lake(spark, new_scratch_path(spark, "lake"))
    lake_jobs.pages_to_lake(read_pages(spark, data_dir, "advert_pages"), lake, now)
    page_id = substring_index("input_file_name", lake_jobs.PAGE_FILE_PREFIX, -1).cast(
        "long"
    )
    typed_cards = card_tokenized(tokenize(lake.read("card_direct")), "input_file_name")
    return typed_cards.select(page_id.alias("page_id"), *schemas.CARD_TOKENIZED.names)


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest listings from the loaded cards, then upsert the newly landed card files."""
    listings_path = new_scratch_path(spark, "listings")
    listings_job.upsert_listings(read_input(spark, data_dir, "cards"), listings_path)
    return listings_job.upsert_listings(
        read_cards(spark, PackedFiles.among(data_dir)), listings_path
    )
