"""Run the table-backed streaming queries until all available input is processed, and return their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from forecourt.queries.defaults import NOW
from forecourt.session import new_scratch_path
from forecourt.sources.card_files import CardSource, PackedFiles
from forecourt.sources.lake import Lake
from forecourt.sources.registry import Registry
from forecourt.sources.snapshots import SnapshotStore
from forecourt.sources.tables import input_path, read_input_stream
from forecourt.sources.warehouse import Warehouse, deduplicate_replayed_batches
from forecourt.streaming import etl, monitors
from forecourt.streaming.landing_delays import landing_delays, open_delays
from forecourt.streaming.price_alerts import open_alerts, price_alerts
from forecourt.streaming.registry_merge import merge_attempts
from forecourt.streaming.runner import Schedule


def _backlog_schedule(store: SnapshotStore) -> Schedule:
    """Build a schedule with a single-use checkpoint, so state partitions can match the cluster's parallelism."""
    return Schedule(
        f"{store.root}/checkpoint", None, store.spark.sparkContext.defaultParallelism
    )


def backlog_settings(
    spark: SparkSession, source: CardSource, now: datetime = NOW
) -> etl.StreamSettings:
    """Build settings that load a source's backlog into a new lake and warehouse, with no trigger interval."""
    output_dir = new_scratch_path(spark, "stream")
    return etl.StreamSettings(
        source=source,
        lake=Lake(spark, f"{output_dir}/lake"),
        schedule=Schedule(
            f"{output_dir}/checkpoint", None, spark.sparkContext.defaultParallelism
        ),
        warehouse=Warehouse(output_dir + "/warehouse/{table}"),
        load_time=now,
    )


def stream_etl(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Stream the pending card files into a new lake and warehouse, and return the warehouse table."""
    settings = backlog_settings(spark, PackedFiles.among(data_dir), now)
    etl.stream_etl(settings).awaitTermination()
    return deduplicate_replayed_batches(
        settings.warehouse.read(spark, settings.warehouse_table)
    )


def stream_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the valid and rejected card counts per micro-batch, and return the totals."""
    settings = backlog_settings(spark, PackedFiles.among(data_dir))
    etl.stream_batch_counts(settings).awaitTermination()
    totals = [zeroifnull(F.sum(name)).alias(name) for name in ("n_valid", "n_rejected")]
    return settings.lake.read("batch_counts").agg(
        *totals, count("*").alias("n_batches")
    )


def stream_dedup_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the card stream to one row per visit, even when cards are redelivered or arrive late."""
    store = monitors.open_monitor(spark, new_scratch_path(spark, "deliveries"))
    monitors.dedup_cards(
        read_input_stream(spark, data_dir, "cards"), store, _backlog_schedule(store)
    ).awaitTermination()
    return store.read("deliveries")


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count total, rejected and late cards per scrape hour."""
    store = monitors.open_monitor(spark, new_scratch_path(spark, "hourly-intake"))
    monitors.hourly_intake(
        read_input_stream(spark, data_dir, "cards"), store, _backlog_schedule(store)
    ).awaitTermination()
    return store.read("hourly_intake")


def stream_scrape_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the visits of each scraper run to show when workers stall."""
    store = monitors.open_monitor(spark, new_scratch_path(spark, "scrape-sessions"))
    archive = read_input_stream(spark, data_dir, "ads_archive")
    monitors.scrape_sessions(
        archive, store, _backlog_schedule(store)
    ).awaitTermination()
    return store.read("scrape_sessions")


def stream_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the scrape and card streams to measure each card's landing delay."""
    store = open_delays(spark, new_scratch_path(spark, "landing-delays"))
    archive = read_input_stream(spark, data_dir, "ads_archive")
    cards = read_input_stream(spark, data_dir, "cards")
    landing_delays(archive, cards, store, _backlog_schedule(store)).awaitTermination()
    return store.read("landing_delays")


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a newly landed card shows a price change."""
    store = open_alerts(spark, new_scratch_path(spark, "price-alerts"))
    price_alerts(
        input_path(data_dir, "cards"), store, _backlog_schedule(store)
    ).awaitTermination()
    return store.read("alerts")


def stream_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed scrape attempts into the registry, and return each advert with its archive row count."""
    registry = Registry(spark, new_scratch_path(spark, "registry"), data_dir)
    attempts = read_input_stream(spark, data_dir, "scrape_attempts")
    merge_attempts(attempts, registry, _backlog_schedule(registry)).awaitTermination()
    return registry.ads_with_visit_counts()
