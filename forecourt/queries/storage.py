"""Queries that write cards in each supported storage layout and read back the result."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct, to_json

from forecourt import schemas
from forecourt.operators import cards
from forecourt.operators.frames import flatten_lists, union_all
from forecourt.queries.defaults import NOW
from forecourt.session import new_scratch_path
from forecourt.sources import card_files, dispositions, lake, landing, warehouse
from forecourt.sources.dispositions import ARCHIVE
from forecourt.sources.tables import (
    input_path,
    materialize,
    read_input,
    read_table,
    write_table,
)


def _read_cards_with_lineage(
    spark: SparkSession, data_dir: str, now: datetime
) -> DataFrame:
    return cards.with_lineage(read_input(spark, data_dir, "cards"), now)


def card_direct(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Write the raw table of unmodified cards with lineage columns."""
    raw_cards = cards.card_direct(_read_cards_with_lineage(spark, data_dir, now))
    return flatten_lists(materialize(raw_cards, new_scratch_path(spark, "card-direct")))


def write_csv_table(
    spark: SparkSession, data_dir: str, now: datetime = NOW
) -> DataFrame:
    """Export the raw table as CSV, with arrays serialised as JSON. Null strings are returned as ''."""
    raw_cards = cards.card_direct(_read_cards_with_lineage(spark, data_dir, now))
    return flatten_lists(
        materialize(raw_cards, new_scratch_path(spark, "csv-export"), "csv")
    ).fillna("")


def write_landing(spark: SparkSession, data_dir: str, now: datetime = NOW) -> DataFrame:
    """Write cards to the landing zone as JSON, partitioned by run, model year and price band."""
    landing_folder = card_files.CardFolder(new_scratch_path(spark, "landing"))
    writable_cards = landing.filter_writable_cards(read_input(spark, data_dir, "cards"))
    landing.write_landing(writable_cards, landing_folder, landing.run_folder_name(now))
    return landing.read_landing(spark, landing_folder).select(
        *card_files.FOLDER_LEVELS,
        "card_id",
        "url",
        "title",
        "price_primary",
        "comment",
        "scrap_date"
    )


def write_partitioned_table(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    path: str | None = None,
    file_format: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = ("year", "price_range"),
    num_files: int | None = None,
) -> DataFrame:
    """Write the typed table, partitioned by model year and price band by default, to enable partition pruning."""
    typed_cards = cards.card_tokenized(
        cards.tokenize(_read_cards_with_lineage(spark, data_dir, now)), "price_range"
    )
    path = path or new_scratch_path(spark, "partitioned-cards")
    write_table(typed_cards, path, file_format, mode, partition_by, num_files=num_files)
    stored_cards = read_table(spark, path, typed_cards.schema, file_format)
    return stored_cards.select(
        "year",
        "price_range",
        "card_id",
        "vehicle",
        "price_usd",
        "VIN",
        "milage",
        "scrap_date",
    )


def write_selected_tables(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    selection: str | None = "card_direct;card_gallery;card_price_history;Card_Info",
    file_format: str = "parquet",
) -> DataFrame:
    """Write only the tables named in `selection` (exact match) and report write status and row counts for all six."""
    target = lake.Lake(spark, new_scratch_path(spark, "lake"), file_format)
    lake.write_tables(_read_cards_with_lineage(spark, data_dir, now), target, selection)
    return lake.row_counts(target, cards.CARD_TABLES)


def preview_tables(
    spark: SparkSession,
    data_dir: str,
    now: datetime = NOW,
    selection: str | None = None,
) -> DataFrame:
    """Print the first rows of the lake tables without truncation and return those rows as JSON."""
    previews = lake.preview_tables(
        _read_cards_with_lineage(spark, data_dir, now), selection
    )
    return union_all(
        df.select(lit(name).alias("table_name"), to_json(struct("*")).alias("row_json"))
        for name, df in previews.items()
    )


def file_dispositions(
    spark: SparkSession,
    data_dir: str,
    on_valid: str = ARCHIVE,
    on_rejected: str = ARCHIVE,
) -> DataFrame:
    """Write a manifest of each landed file's destination. No files are moved."""
    files = card_files.PackedFiles.among(data_dir).read(spark)
    tokenized_cards = cards.tokenize(card_files.parse_card_files(files))
    manifest = dispositions.file_dispositions(
        tokenized_cards, files, on_valid, on_rejected
    ).drop("landed_at")
    return materialize(manifest, new_scratch_path(spark, "file-dispositions"))


def copy_warehouse_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoke-test the warehouse connector by copying the `cards` table to `cards_copy`."""
    source = warehouse.Warehouse(input_path(data_dir, "{table}"))
    target = warehouse.Warehouse(new_scratch_path(spark, "warehouse") + "/{table}")
    copied_cards = warehouse.copy_warehouse_table(spark, source, "cards", target)
    ordered_cols = [
        name for name in schemas.CARD_DIRECT.names if name in copied_cards.columns
    ]
    return flatten_lists(copied_cards).select(*ordered_cols, "landed_at")
