"""Batch jobs that load the lake from landed card files or directly from stored pages."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from forecourt.operators import site_a
from forecourt.operators.cards import validate_cards, build_derived_tables, with_lineage
from forecourt.operators.markup import materialize_parsed_html
from forecourt.operators.pages import PARSED, select_parsed_cards
from forecourt.session import cached, stored
from forecourt.sources.card_files import CardSource, parse_card_files
from forecourt.sources.dispositions import (
    KEEP,
    archive_files,
    validate_actions,
    file_dispositions,
)
from forecourt.sources.lake import BATCH_RUNS, Lake

# Cards rebuilt from a stored page use this prefix plus the page id as their file name.
PAGE_FILE_PREFIX = "page:"


def load_lake(
    cards: DataFrame, lake: Lake, load_time: datetime, selection: str | None = None
) -> DataFrame:
    """Write the raw table, selected clean tables and rejected cards. Return the stored `validate_cards` output.

    The input is parsed and validated once into the raw table. Each derived table then reads only the rows and
    columns it needs from that copy, so the data does not have to fit in a cache.
    """
    raw = validate_cards(with_lineage(cards, load_time), *lake.keys)
    if lake.file_format == "csv":
        # CSV would convert null strings to '', so derive the clean tables from a lossless copy.
        raw = stored(raw, "raw-cards")
        lake.write({"card_direct": raw})
    else:
        lake.write({"card_direct": raw})
        raw = lake.read_stored("card_direct")
    lake.write(build_derived_tables(raw, selection, *lake.keys))
    return raw


def batch_etl(
    source: CardSource,
    lake: Lake,
    load_time: datetime,
    on_valid: str = KEEP,
    on_rejected: str = KEEP,
    selection: str | None = None,
) -> None:
    """Load cards from a source into the lake. By default, files are kept and the next run overwrites these rows.

    A run that archives or marks files is committed by its manifest, and its rows are permanent. The next run
    finishes any pending file moves and loads only files not yet in the lake, so an interrupted run is safe to retry.
    """
    validate_actions(on_valid, on_rejected)
    batch_id = lake.last_batches().get(BATCH_RUNS, 0)
    batch_id += lake.batch(BATCH_RUNS, batch_id).is_written("file_dispositions")
    if batch_id and source.base:
        archive_files(
            lake.batch(BATCH_RUNS, batch_id - 1).read("file_dispositions"), source.base
        )

    batch = lake.batch(BATCH_RUNS, batch_id)
    applies_dispositions = (on_valid, on_rejected) != (KEEP, KEEP)
    loaded = None
    if batch_id or lake.merged_batches().has_table("card_direct"):
        loaded = lake.read_stored("card_direct", without=[batch]).withColumnRenamed(
            "input_file_name", "file_path"
        )
    files = source.read(lake.spark, loaded)
    with cached(files, applies_dispositions):
        if applies_dispositions and batch_id and files.isEmpty():
            return
        cards = load_lake(parse_card_files(files), batch, load_time, selection)
        if applies_dispositions:
            batch.write(
                {
                    "file_dispositions": file_dispositions(
                        cards, files, on_valid, on_rejected
                    )
                }
            )
    if applies_dispositions and source.base:
        archive_files(batch.read("file_dispositions"), source.base)


def pages_to_lake(pages: DataFrame, lake: Lake, load_time: datetime) -> None:
    """Rebuild the lake from stored site A pages, e.g. after a parser fix. Pages without a card go to `failed_pages`."""
    parsed = materialize_parsed_html(
        site_a.parse_pages(pages).select("page_id", "url", "parse_status", "card"),
        "parsed-pages",
    )
    lake.write(
        {"failed_pages": parsed.filter(col("parse_status") != PARSED).drop("card")}
    )
    lineage_columns = {
        "input_file_name": concat(lit(PAGE_FILE_PREFIX), col("page_id").cast("string")),
        "landed_at": col("scrap_date"),
    }
    load_lake(select_parsed_cards(parsed).withColumns(lineage_columns), lake, load_time)
