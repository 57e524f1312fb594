"""Live views of the input tables, so that reports and work lists reflect the jobs' latest writes."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt import schemas
from forecourt.operators.frames import union_all
from forecourt.sources import filesystem
from forecourt.sources.lake import Lake
from forecourt.sources.registry import CORE_TABLES, Registry
from forecourt.sources.tables import LiveFolder, input_path, read_input


def _read_all_cards(
    spark: SparkSession, data_dir: str, lakes: Sequence[Lake]
) -> DataFrame:
    """Union the cards in the data folder and the lakes. A file loaded by several lakes is taken from the first only."""
    dedup_keys = ["input_file_name", "landed_at"]
    lake_dfs = []
    for lake in lakes:
        cards = lake.read_stored("card_direct").select(schemas.LANDED_CARD.names)
        if lake_dfs:
            cards = cards.join(
                union_all(lake_dfs).select(dedup_keys).distinct(),
                dedup_keys,
                "left_anti",
            )
        lake_dfs.append(cards)
    has_cards = filesystem.exists(spark, input_path(data_dir, "cards"))
    return union_all(
        [read_input(spark, data_dir, "cards"), *lake_dfs] if has_cards else lake_dfs
    )


def build_live_folder(
    data_dir: str, registry: Registry, lakes: Sequence[Lake]
) -> LiveFolder:
    """Build a read-only view of a data folder that reads from the registry and the lakes where they exist."""
    readers = {}
    if registry.version:
        readers |= {name: partial(registry.read, name) for name in CORE_TABLES} | {
            "process_log": registry.runs
        }
    if populated_lakes := [lake for lake in lakes if lake.has_table("card_direct")]:
        readers["cards"] = partial(
            _read_all_cards, registry.spark, data_dir, populated_lakes
        )
    return LiveFolder(data_dir, readers)
