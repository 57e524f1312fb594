"""Data lake storage, with one folder per card table."""

import re
import uuid
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull
from pyspark.sql.types import DataType, StructType

from forecourt import schemas
from forecourt.operators.cards import (
    CLEAN_TABLES,
    card_direct,
    card_tokenized,
    resolve_table_selection,
    tokenize,
)
from forecourt.operators.frames import union_all
from forecourt.session import run_concurrently
from forecourt.sources import filesystem
from forecourt.sources.tables import decode_table, scan_table, write_table

# Micro-batch replay relies on the _SUCCESS marker, so write it even if the cluster has disabled it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Reserved stream IDs for batch job runs and for rows merged by a lake rewrite.
BATCH_RUNS, MERGED = "runs", "merged"

STORED_TABLES = schemas.LAKE_TABLES | {"card_direct": schemas.CHECKED_CARD}


@dataclass(frozen=True)
class Lake:
    """The tables of `schemas.LAKE_TABLES` under `root`, optionally scoped to one `partition` of each.

    After a rewrite, the tables are in the subfolder named by the latest pointer file in `_generations`.
    """

    spark: SparkSession
    root: str
    file_format: str = "parquet"
    partition: str = ""

    # Partition columns appended to each table's schema.
    keys: ClassVar[Mapping[str, DataType]] = {}

    def batch(self, stream_id: str, batch_id: int) -> "Lake":
        """Return the lake scoped to one batch's partition. Writes overwrite only that partition."""
        return replace(self, partition=f"/stream_id={stream_id}/batch_id={batch_id}")

    def batches(self, stream_id: str, batch_ids: range) -> "Batches":
        """Return the lake scoped to consecutive batches of a stream."""
        return Batches(
            self.spark,
            self.root,
            self.file_format,
            f"/stream_id={stream_id}",
            batch_ids,
        )

    def merged_batches(self) -> "Lake":
        """Return the partition for rows that predate the current generation or the first job run."""
        return self.batch(MERGED, 0)

    def last_batches(self) -> dict[str, int]:
        """Return the highest batch ID for each stream and for `BATCH_RUNS`, including partially written batches."""
        tables_glob = self.path("{card_direct,batch_counts,file_dispositions}")
        paths = filesystem.glob_paths(
            self.spark, f"{tables_glob}/stream_id=*/batch_id=*"
        )
        batches = (
            re.search(r"stream_id=([^/]+)/batch_id=(\d+)$", path).groups()
            for path in paths
        )
        return dict(
            sorted(
                (stream_id, int(batch_id))
                for stream_id, batch_id in batches
                if stream_id != MERGED
            )
        )

    def _generation(self) -> int:
        return filesystem.find_last_file_number(self.spark, f"{self.root}/_generations")

    def new_generation(self) -> "Lake":
        """Return an empty staging lake, invisible to readers until it is committed with `switch_to`."""
        return replace(
            self,
            root=f"{self.root}/generation-{self._generation() + 1}-{uuid.uuid4().hex[:8]}",
        )

    def switch_to(self, next_generation: "Lake") -> None:
        """Commit a `new_generation`, failing if another was committed first. The old generation's files are kept."""
        name = next_generation.root.rpartition("/")[2]
        pointer = filesystem.numbered_file_path(
            f"{self.root}/_generations", int(name.split("-")[1])
        )
        filesystem.publish_text(self.spark, pointer, name)

    def path(self, name: str) -> str:
        """Return the path of a table, or of its partition, in the current generation."""
        if generation := self._generation():
            pointer = filesystem.numbered_file_path(
                f"{self.root}/_generations", generation
            )
            name = f"{filesystem.read_text(self.spark, pointer)}/{name}"
        return f"{self.root}/{name}{self.partition}"

    def has_table(self, name: str) -> bool:
        """Return whether the table exists, even if only partially written."""
        return filesystem.exists(self.spark, self.path(name))

    def is_written(self, name: str) -> bool:
        """Return whether the table or partition has the `_SUCCESS` marker of a completed write."""
        return filesystem.exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def _schema(self, name: str) -> StructType:
        return schemas.table(STORED_TABLES[name], **self.keys)

    def _scan(self, name: str) -> DataFrame:
        return scan_table(
            self.spark, self.path(name), self._schema(name), self.file_format
        )

    def read_stored(self, name: str, without: Iterable["Lake"] = ()) -> DataFrame:
        """Read a table with all its stored columns, skipping the batches in `without` so their files are not opened."""
        df = self._scan(name)
        for batch in without:
            df = df.filter(~col("_metadata.file_path").contains(f"{batch.partition}/"))
        return decode_table(df, self._schema(name), self.file_format)

    def read(self, name: str) -> DataFrame:
        """Read a table with its consumer-facing schema."""
        return self.read_stored(name).select(
            *schemas.LAKE_TABLES[name].names, *self.keys
        )

    def data_files(self, name: str) -> tuple[int, int]:
        """Return a table's data file count and total size in bytes."""
        files = self.spark.read.load(
            self.path(name), "binaryFile", recursiveFileLookup=True
        )
        return tuple(files.agg(count("*"), zeroifnull(F.sum("length"))).first())

    def _write(self, name: str, df: DataFrame) -> None:
        write_table(
            df, self.path(name), self.file_format, options=SUCCESS_MARKER_OPTIONS
        )

    def write(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables concurrently, leaving other tables unchanged."""
        run_concurrently(
            self.spark, [partial(self._write, name, df) for name, df in tables.items()]
        )


@dataclass(frozen=True)
class Batches(Lake):
    """Batches of a stream that are read or written in a single Spark job, with one table partition per batch.

    The `_SUCCESS` marker is written to the `last` batch's partition and covers all the batches.
    """

    batch_ids: range = range(1)

    keys = {"batch_id": schemas.LONG}

    @property
    def last(self) -> Lake:
        """The lake scoped to the last batch's partition."""
        return Lake(
            self.spark,
            self.root,
            self.file_format,
            f"{self.partition}/batch_id={self.batch_ids[-1]}",
        )

    def is_written(self, name: str) -> bool:
        """Return whether these batches were completely written to the table."""
        return self.last.is_written(name)

    def _scan(self, name: str) -> DataFrame:
        path = self.path(name)
        folders = (f"{path}/batch_id={batch_id}" for batch_id in self.batch_ids)
        existing_folders = [
            folder for folder in folders if filesystem.exists(self.spark, folder)
        ]
        return scan_table(
            self.spark,
            existing_folders,
            self._schema(name),
            self.file_format,
            {"basePath": path},
        )

    def _write(self, name: str, df: DataFrame) -> None:
        if len(self.batch_ids) == 1:
            self.last._write(name, df.drop("batch_id"))
            return
        options = {"partitionOverwriteMode": "dynamic"}
        write_table(
            df,
            self.path(name),
            self.file_format,
            partition_by=["batch_id"],
            options=options,
            rebalance=False,
        )
        with suppress(FileExistsError):
            filesystem.publish_text(self.spark, f"{self.last.path(name)}/_SUCCESS", "")


def build_card_tables(
    cards: DataFrame, selection: str | None = None
) -> dict[str, DataFrame]:
    """Build the selected card tables from cards that include lineage columns."""
    tokens = tokenize(cards)
    return {
        name: CLEAN_TABLES[name](tokens) if name in CLEAN_TABLES else card_direct(cards)
        for name in resolve_table_selection(selection)
    }


def write_tables(cards: DataFrame, lake: Lake, selection: str | None = None) -> None:
    """Build and write the selected card tables. Each reads only the columns that it needs."""
    lake.write(build_card_tables(cards, selection))


def preview_tables(
    cards: DataFrame, selection: str | None = None, n_rows: int = 20
) -> dict[str, DataFrame]:
    """Print and return the first rows of each selected table, untruncated, adding `price_range` to `card_tokenized`."""
    tables = build_card_tables(cards, selection)
    if "card_tokenized" in tables:
        tables["card_tokenized"] = card_tokenized(tokenize(cards), "price_range")
    for name, table in tables.items():
        print(f"{name}:")
        table.show(n_rows, truncate=False)
    return {name: table.limit(n_rows) for name, table in tables.items()}


def row_counts(lake: Lake, names: Iterable[str]) -> DataFrame:
    """Return one row per named table, with a `written` flag and `n_rows` (null if the table does not exist)."""

    def count_rows(name: str) -> DataFrame:
        table_exists = lake.has_table(name)
        count_df = (
            lake.read(name).groupBy().count()
            if table_exists
            else lake.spark.range(1, numPartitions=1)
        )
        n_rows = col("count") if table_exists else lit(None).cast("long")
        return count_df.select(
            lit(name).alias("table_name"),
            lit(table_exists).alias("written"),
            n_rows.alias("n_rows"),
        )

    return union_all(map(count_rows, names))
