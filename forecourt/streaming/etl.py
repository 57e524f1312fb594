"""Streaming ETL: clean card files as they arrive and load them into the lake and the warehouse."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.cards import batch_counts, card_tokenized, tokenize
from forecourt.operators.frames import repartition_for_parsing
from forecourt.plans.lake_jobs import load_lake
from forecourt.session import file_listing_settings, session_settings, storage_scope
from forecourt.sources.card_files import (
    CardFolder,
    CardSource,
    PackedFiles,
    pack_card_files,
    parse_card_files,
)
from forecourt.sources.dispositions import (
    KEEP,
    archive_files,
    validate_actions,
    file_dispositions,
)
from forecourt.sources.lake import Batches, Lake, preview_tables
from forecourt.sources.warehouse import Warehouse, load_warehouse_batch
from forecourt.streaming.folder_stream import FolderStream
from forecourt.streaming.runner import Schedule

log = logging.getLogger(__name__)

RunningStream = StreamingQuery | FolderStream

# A batch needs only about one task, but the Spark jobs that write it take seconds to plan, start and commit.
# To amortize that overhead, up to this many batches of a landing folder's backlog share the same jobs.
BATCHES_AT_ONCE = 64


@dataclass(frozen=True)
class StreamSettings:
    """Settings for the streaming job.

    `tables` selects clean tables by name; the raw table and the rejects are always written. `on_valid` and
    `on_rejected` set the action taken on processed files. `load_time` defaults to the current time for each batch.
    `max_files` limits the files per batch: card files for a landing folder, or Parquet files for a packed table.
    With no trigger interval or preview, the pending batches of a landing folder are written together.
    """

    source: CardSource
    lake: Lake
    schedule: Schedule
    warehouse: Warehouse | None = None
    warehouse_table: str = "card_tokenized"
    max_files: int = 100
    tables: str | None = None
    on_valid: str = KEEP
    on_rejected: str = KEEP
    load_time: datetime | None = None
    preview: bool = False

    def __post_init__(self) -> None:
        validate_actions(self.on_valid, self.on_rejected)

    @property
    def keeps_files(self) -> bool:
        """Whether all processed files are left in place."""
        return self.on_valid == self.on_rejected == KEEP


def _log_counts(tokenized: DataFrame, lake: Batches) -> None:
    counts_by_batch = {
        entry.batch_id: entry for entry in batch_counts(tokenized, "batch_id").collect()
    }
    # A batch of empty files has no cards, but still gets an entry with zero counts.
    entries = [
        counts_by_batch.get(batch_id, (batch_id, 0, 0)) for batch_id in lake.batch_ids
    ]
    counts = pa.table(list(zip(*entries)), ["batch_id", "n_valid", "n_rejected"])
    lake.write({"batch_counts": lake.spark.createDataFrame(counts)})
    for entry in entries:
        log.info("Batch %d: %d valid and %d rejected cards", *entry)


def _write_batch(
    files: DataFrame, lake: Batches, stream_id: str, settings: StreamSettings
) -> None:
    cards = load_lake(
        parse_card_files(files),
        lake,
        settings.load_time or datetime.now(UTC),
        settings.tables,
    )
    if settings.preview:
        preview_tables(lake.read("card_direct"), settings.tables)
    if settings.warehouse:
        has_lossless_copy = lake.file_format != "csv" and lake.is_written(
            "card_tokenized"
        )
        tokenized = (
            lake.read("card_tokenized")
            if has_lossless_copy
            else card_tokenized(tokenize(cards), "batch_id")
        )
        load_warehouse_batch(
            tokenized,
            settings.warehouse,
            settings.warehouse_table,
            stream_id,
            col("batch_id"),
        )
    if not settings.keeps_files:
        lake.last.write(
            {
                "file_dispositions": file_dispositions(
                    cards, files, settings.on_valid, settings.on_rejected
                )
            }
        )
    _log_counts(cards, lake)


def write_micro_batch(
    files: DataFrame, batch_ids: range, stream_id: str, settings: StreamSettings
) -> None:
    """Write a trigger's batches, and only then move their source files. Any failure replays all of the batches.

    Each file has a `batch_id`. The entries in `batch_counts` are written last and act as the commit marker.
    A replay before the commit overwrites the batches' own partitions. A replay after it must not, since some files may
    already have been moved. A single manifest, stored with the last batch, lists all the moves.
    """
    lake = settings.lake.batches(stream_id, batch_ids)
    if not lake.is_written("batch_counts"):
        with storage_scope(lake.spark):
            _write_batch(files, lake, stream_id, settings)
    if settings.source.base and not settings.keeps_files:
        archive_files(lake.last.read("file_dispositions"), settings.source.base)


def _assign_batch_ids(
    files: DataFrame, trigger_id: int, schedule: Schedule
) -> tuple[DataFrame, range]:
    """Add `batch_id` to a trigger's files and return them with the range of assigned ids.

    Each `pack` is one batch. Without a `pack` column, all files form a single batch.
    """
    packs = []
    batch_ids = range(trigger_id, trigger_id + 1)
    if "pack" in files.columns:
        packs = sorted(row.pack for row in files.select("pack").distinct().collect())
        batch_ids = schedule.batch_ids(
            files.sparkSession, trigger_id, max(len(packs), 1)
        )
    first_id = lit(batch_ids.start).cast("long")
    if len(batch_ids) == 1:
        return (
            repartition_for_parsing(files.drop("pack")).withColumn(
                "batch_id", first_id
            ),
            batch_ids,
        )
    batched_files = files.withColumn(
        "batch_id", first_id + array_position(lit(packs), col("pack")) - 1
    )
    return repartition_for_parsing(batched_files.drop("pack"), "batch_id"), batch_ids


def _start_stream(
    settings: StreamSettings,
    batch_handler: Callable[[DataFrame, range, str, StreamSettings], None],
) -> RunningStream:
    spark = settings.lake.spark
    source = settings.source
    schedule = settings.schedule
    stream_id = schedule.stream_id(spark)

    def on_trigger(files: DataFrame, trigger_id: int) -> None:
        batch_handler(
            *_assign_batch_ids(files, trigger_id, schedule), stream_id, settings
        )

    def start_query(files: DataFrame) -> StreamingQuery:
        return schedule.start(spark, files.writeStream.foreachBatch(on_trigger))

    if not isinstance(source, CardFolder):
        return start_query(source.read_stream(spark, settings.max_files))
    packed = PackedFiles(f"{schedule.checkpoint}/packed")
    pack_files = partial(pack_card_files, spark, source, packed, settings.max_files)
    pack_files()
    n_packs = (
        BATCHES_AT_ONCE
        if schedule.trigger_seconds is None and not settings.preview
        else 1
    )
    with session_settings(spark, file_listing_settings(spark)):
        query = start_query(
            packed.read_stream(spark, n_packs).withColumn(
                "pack", col("_metadata.file_path")
            )
        )
    return (
        query
        if schedule.trigger_seconds is None
        else FolderStream(query, pack_files, schedule.trigger_seconds or 1)
    )


def stream_etl(settings: StreamSettings) -> RunningStream:
    """Start the streaming job. Across all its batches, it writes the same rows to the lake as the batch job."""
    return _start_stream(settings, write_micro_batch)


def _count_micro_batch(
    files: DataFrame, batch_ids: range, stream_id: str, settings: StreamSettings
) -> None:
    _log_counts(
        tokenize(parse_card_files(files)), settings.lake.batches(stream_id, batch_ids)
    )


def stream_batch_counts(settings: StreamSettings) -> RunningStream:
    """Start a stream that only records each batch's valid and rejected card counts in the `batch_counts` table."""
    return _start_stream(settings, _count_micro_batch)
