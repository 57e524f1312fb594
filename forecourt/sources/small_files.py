"""List, read and move large numbers of small files on the executors, using Arrow file systems.

Spark's built-in readers collect every file name on the driver, skip names that start with `_` or `.`, and take
milliseconds to open each file. Here the listing is a DataFrame, with paths relative to a `base` folder.
"""

import io
import posixpath
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, unix_micros
from pyspark.sql.types import BinaryType, StructType

from forecourt.schemas import LONG, TEXT, TIMESTAMP, table
from forecourt.sources import filesystem

FILE_LISTING_SCHEMA = table(file_path=TEXT, n_bytes=LONG, modified_at=TIMESTAMP)

# Artefacts that Spark and Hadoop write alongside job output: markers, checksums and temporary files.
JOB_ARTEFACT_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.+|\..+\.crc"
)

# Target files or bytes per task. Line-delimited files are split into byte ranges, which may go to different tasks.
FILES_PER_TASK = 5_000
BYTES_PER_TASK = 128 << 20
RANGE_BYTES = 16 << 20

# Target sizes of the Arrow batches returned to Spark. A worker needs several times the batch size in memory.
PATHS_PER_BATCH = 10_000
BYTES_PER_BATCH = 1 << 20

BatchProcessor = Callable[[fs.FileSystem, pa.RecordBatch], Iterable[pa.RecordBatch]]


def open_filesystem(uri: str) -> fs.FileSystem:
    """Return a file system rooted at `uri` that can be used inside tasks."""
    storage, path = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))
    return fs.SubTreeFileSystem(path, storage)


def _map_paths(
    paths: DataFrame,
    base: str,
    work: BatchProcessor,
    schema: StructType,
    n_tasks: int = 0,
) -> DataFrame:
    """Apply `work` to the paths in a fixed number of partitions, at least one per core.

    The partition count is explicit because the rows are small but slow to process.
    """
    spark = paths.sparkSession
    base_uri = filesystem.full_uri(spark, base)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        storage = open_filesystem(base_uri)
        for batch in batches:
            yield from work(storage, batch)

    repartitioned = paths.repartition(
        max(n_tasks, spark.sparkContext.defaultParallelism), *paths.columns
    )
    return repartitioned.mapInArrow(process_partition, schema)


def _list_entries(storage: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    entries = storage.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [
        entry
        for entry in entries
        if not JOB_ARTEFACT_PATTERN.fullmatch(entry.base_name)
    ]


def _modified_micros(entry: fs.FileInfo) -> int | None:
    return entry.mtime_ns and entry.mtime_ns // 1_000


def _list_batch(
    storage: fs.FileSystem, batch: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for folder in batch["file_path"].to_pylist()
        for entry in _list_entries(storage, folder)
    )
    while chunk := list(islice(entries, PATHS_PER_BATCH)):
        sizes = pa.array([entry.size for entry in chunk], pa.int64())
        mtimes = pa.array(map(_modified_micros, chunk), pa.timestamp("us", "UTC"))
        yield pa.record_batch(
            {
                "file_path": [entry.path for entry in chunk],
                "n_bytes": sizes,
                "modified_at": mtimes,
            }
        )


def list_files(spark: SparkSession, base: str, folder: str, depth: int) -> DataFrame:
    """List the `file_path`, `n_bytes` and `modified_at` of every file, empty or not, `depth` levels below `folder`.

    Each level is repartitioned, so the task that lists a large folder only has to list its direct children.
    """
    root_entries = _list_entries(
        open_filesystem(filesystem.full_uri(spark, base)), folder
    )
    paths = pa.array(
        [entry.path for entry in root_entries if not entry.is_file], pa.string()
    )
    folders = spark.createDataFrame(pa.table({"file_path": paths}))
    for _ in range(depth):
        entries = _map_paths(folders, base, _list_batch, FILE_LISTING_SCHEMA)
        folders = entries.filter(col("n_bytes").isNull()).select("file_path")
    return entries.filter(col("n_bytes").isNotNull())


def _read_split_lines(file: pa.NativeFile, start: int) -> Iterator[bytes]:
    """Yield the lines that begin in the byte range `(start, start + RANGE_BYTES]`.

    The first split also yields the file's first line, even if it is empty.
    """
    reader = io.BufferedReader(file, 1 << 20)
    reader.seek(start)
    line = reader.readline()
    position = start + len(line)
    if start == 0:
        yield line
    while position <= start + RANGE_BYTES and (line := reader.readline()):
        position += len(line)
        yield line


def read_files(files: DataFrame, base: str, by_line: bool = False) -> DataFrame:
    """Read the files in a materialized `list_files` result, replacing `n_bytes` with their UTF-8 `content`.

    Return one row per file, or one row per line if `by_line` is set.
    """
    n_files, n_bytes = files.agg(count("*"), F.sum("n_bytes")).first()
    n_tasks = n_files // FILES_PER_TASK + (n_bytes or 0) // BYTES_PER_TASK
    offsets = (
        explode(sequence(lit(0), "n_bytes", lit(RANGE_BYTES))) if by_line else lit(0)
    )
    splits = files.withColumn("start", offsets).drop("n_bytes")

    def read_batch(
        storage: fs.FileSystem, batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        row_indices, contents, buffered_bytes = [], [], 0
        for row_index, (path, start) in enumerate(
            zip(batch["file_path"].to_pylist(), batch["start"].to_pylist())
        ):
            with storage.open_input_file(path) as file:
                for content in (
                    _read_split_lines(file, start) if by_line else [file.read()]
                ):
                    if buffered_bytes >= BYTES_PER_BATCH:
                        yield batch.take(row_indices).append_column(
                            "content", pa.array(contents)
                        )
                        row_indices, contents, buffered_bytes = [], [], 0
                    row_indices.append(row_index)
                    contents.append(content)
                    buffered_bytes += len(content) + len(path)
        if row_indices:
            yield batch.take(row_indices).append_column("content", pa.array(contents))

    raw_df = _map_paths(
        splits, base, read_batch, table(splits.schema, content=BinaryType()), n_tasks
    )
    return raw_df.withColumn("content", col("content").cast("string")).drop("start")


def move_files(moves: DataFrame, base: str) -> None:
    """Move each `file_path` to its `target_path`, overwriting the target, if its mtime still matches `modified_at`.

    Files modified since they were read stay in place, and task retries and batch replays are idempotent.
    """

    def move_batch(
        storage: fs.FileSystem, batch: pa.RecordBatch
    ) -> Iterable[pa.RecordBatch]:
        sources, targets, mtimes = (column.to_pylist() for column in batch.columns)
        for source, target, expected_mtime in zip(
            storage.get_file_info(sources), targets, mtimes
        ):
            if source.is_file and _modified_micros(source) == expected_mtime:
                storage.create_dir(posixpath.dirname(target))
                with suppress(FileNotFoundError):
                    storage.move(source.path, target)
        return ()

    paths = moves.select(
        "file_path", "target_path", unix_micros("modified_at").alias("micros")
    )
    _map_paths(
        paths, base, move_batch, table(file_path=TEXT), moves.count() // FILES_PER_TASK
    ).count()
