"""Lake maintenance jobs: small-file compaction and recovery of quarantined cards.

Each job writes a new lake generation and switches to it as the final step, so an interrupted job has no effect.
Concurrent writers are not allowed. Afterwards, batch jobs run as usual and streams resume from their checkpoints.
"""

import math
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from forecourt import schemas
from forecourt.functions.json_values import python_to_json
from forecourt.operators.cards import validate_cards, build_derived_tables, with_lineage
from forecourt.session import stored
from forecourt.sources import small_files
from forecourt.sources.card_files import (
    DELIVERY_KEY,
    CardFolder,
    CardSource,
    parse_card_files,
)
from forecourt.sources.lake import BATCH_RUNS, Lake

TARGET_FILE_BYTES = 128 << 20

# Tables that jobs use to identify their last committed batch.
AUDIT_TABLES = ("batch_counts", "file_dispositions")


def _rewrite_tables(
    lake: Lake, file_bytes: int, transform: Callable[[str, DataFrame], DataFrame]
) -> None:
    """Apply `transform` to every table and rewrite it in files of approximately `file_bytes`."""
    last_batches = lake.last_batches()
    next_generation = lake.new_generation()
    last_committed, uncommitted = [], []
    for stream_id, batch_id in last_batches.items():
        commit_table = (
            "file_dispositions" if stream_id == BATCH_RUNS else "batch_counts"
        )
        while batch_id >= 0 and not lake.batch(stream_id, batch_id).is_written(
            commit_table
        ):
            # Streams replay uncommitted batches on restart, so exclude their partial output.
            if stream_id != BATCH_RUNS:
                uncommitted.append(lake.batch(stream_id, batch_id))
            batch_id -= 1
        last_committed.append((stream_id, batch_id))

    merged = {}
    for name in filter(lake.has_table, schemas.LAKE_TABLES):
        preserved = [
            batch
            for batch in last_committed
            if name in AUDIT_TABLES and lake.batch(*batch).is_written(name)
        ]
        for batch in preserved:
            next_generation.batch(*batch).write(
                {name: lake.batch(*batch).read_stored(name)}
            )
        df = transform(
            name,
            lake.read_stored(
                name,
                without=[*uncommitted, *(lake.batch(*batch) for batch in preserved)],
            ),
        )
        n_files = max(math.ceil(lake.data_files(name)[1] / file_bytes), 1)
        merged[name] = df.coalesce(n_files)
    next_generation.merged_batches().write(merged)
    if lake.last_batches() != last_batches:
        raise RuntimeError(
            f"A job wrote to {lake.root} while it was being rewritten. Stop it and try again."
        )
    lake.switch_to(next_generation)


def compact_lake(lake: Lake, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact each table's files across batches, targeting `file_bytes` per file."""
    _rewrite_tables(lake, file_bytes, lambda name, df: df)


def _reread_files(source: CardSource, deliveries: DataFrame) -> DataFrame:
    """Reread the records of the given deliveries, including files since moved out of the landing folder."""
    spark = deliveries.sparkSession
    if not isinstance(source, CardFolder):
        return source.table(spark).join(deliveries, DELIVERY_KEY, "left_semi")
    locations = source.whereabouts(spark)
    join_keys = ["landed_as", "landed_at"]
    files = stored(
        locations.join(
            deliveries.toDF(*join_keys), join_keys, "left_semi"
        ).dropDuplicates(join_keys),
        "quarantined-files",
    )
    records = small_files.read_files(files, source.base, source.json_lines)
    return records.drop("file_path").withColumnRenamed("landed_as", "file_path")


def _is_blank(columns: list[str]) -> Column:
    return coalesce(
        *(when(col(name).isNotNull(), False) for name in columns), lit(True)
    )


def _replace_cards(
    name: str, df: DataFrame, old_cards: DataFrame, new_cards: DataFrame
) -> DataFrame:
    """Replace a lake table's rows for the blank (all-null) `old_cards` with rows derived from `new_cards`."""
    old_rows, new_rows = (
        {"card_direct": cards, **build_derived_tables(cards)}.get(name)
        for cards in (old_cards, new_cards)
    )
    if name in ("card_direct", "rejected_cards"):
        # Apply exceptAll only to blank rows to avoid shuffling the whole table.
        is_blank = _is_blank(
            [column for column in df.columns if column in schemas.CARD.names]
        )
        df = df.filter(~is_blank).union(
            df.filter(is_blank).exceptAll(old_rows.select(df.columns))
        )
    return df if new_rows is None else df.unionByName(new_rows)


def recover_cards(source: CardSource, lake: Lake, load_time: datetime) -> DataFrame:
    """Reparse corrupt records as Python literals and replace their lake rows with the recovered cards.

    Returns each reparsed corrupt record as a validated card, still flagged `corrupt` if parsing failed again.
    Source files and all other rows are unchanged. The lake is rewritten only if a card is recovered.
    """
    if lake.file_format == "csv":
        raise ValueError(
            "A CSV lake cannot tell a corrupt row from one of empty texts."
        )
    join_keys = ["input_file_name", "landed_at"]
    blank_rows = lake.read_stored("card_direct").filter(
        ~col("is_valid") & _is_blank(schemas.CARD.names)
    )
    records = _reread_files(
        source, blank_rows.select(join_keys).toDF(*DELIVERY_KEY).distinct()
    )
    parsed = parse_card_files(records.withColumn("original", col("content")))
    # Empty records also produce blank rows. Reparse them too, so that all blank rows can be replaced.
    converted = parsed.filter(_is_blank(schemas.CARD.names)).select(
        col("input_file_name").alias("file_path"),
        "landed_at",
        python_to_json(col("original")).alias("content"),
        col("corrupt").alias("was_corrupt"),
    )
    cards = validate_cards(
        with_lineage(parse_card_files(converted), load_time), "corrupt", "was_corrupt"
    )
    cards = stored(cards, "recovered-cards")

    # Recover a file only if it has more blank rows in the lake than after reparsing, which makes reruns idempotent.
    still_blank = cards.filter(_is_blank(schemas.CARD.names))
    recoverable_files = stored(
        blank_rows.select(join_keys)
        .exceptAll(still_blank.select(join_keys))
        .distinct(),
        "recovered-files",
    )
    if not recoverable_files.isEmpty():
        old_cards = blank_rows.join(recoverable_files, join_keys, "left_semi")
        new_cards = cards.join(recoverable_files, join_keys, "left_semi").select(
            schemas.CHECKED_CARD.names
        )
        _rewrite_tables(
            lake,
            TARGET_FILE_BYTES,
            lambda name, df: _replace_cards(name, df, old_cards, new_cards),
        )
    return cards.filter("was_corrupt").drop("was_corrupt")
