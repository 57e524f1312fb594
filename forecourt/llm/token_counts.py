"""Count tokens per document in flat, unindexed token files, where a separator id ends each document.

Files are split into blocks that tasks scan independently. A prefix scan over two values per block, the separator
count and the last separator offset, then gives the start offset of each block's first document. No single task
has to read an entire large file or a document that spans many blocks.

Token counts include the separator, so two consecutive separators produce a one-token document. Ids after a file's
last separator form a document with `terminated` set to false, and trailing bytes of a partial id are ignored. Empty
files and rows with a null path or size are skipped. Input files are deduplicated by path.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    col,
    concat,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
)

from forecourt.operators.ordering import Running, with_running
from forecourt.session import stored
from forecourt.sources import filesystem
from forecourt.sources.small_files import open_filesystem

BLOCK_IDS = 1 << 22
BYTES_PER_TASK = 256 << 20

# The prefix scan aggregates groups of this many blocks in one task each, then combines the group totals.
BLOCKS_PER_RUN = 4096


def _find_document_ends(
    files: DataFrame,
    base_dir: str,
    separator_id: int,
    id_dtype: np.dtype,
    ids_per_block: int,
) -> DataFrame:
    """Return one row per block, with `ends` holding its documents' exclusive end offsets in the file."""
    spark = files.sparkSession
    base_uri = filesystem.full_uri(spark, base_dir)

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(base_uri)
        for batch in batches:
            for path, n_ids, start in zip(*batch.to_pydict().values()):
                end = min(start + ids_per_block, n_ids)
                with fs.open_input_file(path) as file:
                    content = file.read_at(
                        (end - start) * id_dtype.itemsize, start * id_dtype.itemsize
                    )
                is_doc_end = np.frombuffer(content, id_dtype) == separator_id
                is_unterminated = end == n_ids and not is_doc_end[-1]
                is_doc_end[-1] |= is_unterminated
                doc_ends = start + 1 + np.flatnonzero(is_doc_end)
                yield pa.record_batch(
                    {
                        "file_path": [path],
                        "first": [start],
                        "ends": [doc_ends],
                        "cut_off": [is_unterminated],
                    }
                )

    sizes_df = files.groupBy("file_path").agg(
        floor(F.max("n_bytes") / id_dtype.itemsize).alias("n_ids")
    )
    sizes_df = stored(
        sizes_df.filter(col("file_path").isNotNull() & (col("n_ids") > 0)),
        "token-files",
    )
    n_bytes = (sizes_df.agg(F.sum("n_ids")).first()[0] or 0) * id_dtype.itemsize
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // BYTES_PER_TASK)
    blocks = sizes_df.withColumn(
        "first", explode(sequence(lit(0), col("n_ids") - 1, lit(ids_per_block)))
    )
    schema = "file_path string, first long, ends array<long>, cut_off boolean"
    doc_ends_df = blocks.repartition(n_tasks, "file_path", "first").mapInArrow(
        scan_blocks, schema
    )
    return stored(
        doc_ends_df.withColumns(
            {"n_ends": size("ends"), "last_end": array_max("ends")}
        ),
        "separators",
    )


def count_document_tokens(
    files: DataFrame,
    base_dir: str,
    separator_id: int,
    id_dtype: str = "<u2",
    ids_per_block: int = BLOCK_IDS,
) -> DataFrame:
    """Return each document's `file_path`, zero-based `position` and `start` in that file, `n_tokens` and `terminated`.

    `files` contains each file's `file_path` (relative to `base_dir`) and `n_bytes`, as returned by `list_files`.
    `id_dtype` is the NumPy dtype of a token id.
    """
    blocks = _find_document_ends(
        files, base_dir, separator_id, np.dtype(id_dtype), ids_per_block
    )
    join_keys = ["file_path", "first"]
    cumulative_df = with_running(
        blocks.select(*join_keys, "n_ends", "last_end"),
        keys=["file_path"],
        order=["first"],
        block=floor(col("first") / (ids_per_block * BLOCKS_PER_RUN)),
        n_before=Running(F.sum, col("n_ends")),
        open_since=Running(F.max, col("last_end")),
    )
    lagged_df = cumulative_df.select(
        "file_path",
        (col("first") + ids_per_block).alias("first"),
        "n_before",
        "open_since",
    )
    joined_df = blocks.join(lagged_df, join_keys, "left").fillna(
        0, ["n_before", "open_since"]
    )

    starts = F.slice(concat(array("open_since"), "ends"), 1, col("n_ends"))
    spans = posexplode(
        arrays_zip(starts.alias("start"), col("ends").alias("end"))
    ).alias("place", "span")
    return joined_df.select("*", spans).select(
        "file_path",
        (col("n_before") + col("place")).alias("position"),
        "span.start",
        (col("span.end") - col("span.start")).alias("n_tokens"),
        (~col("cut_off") | (col("span.end") < col("last_end"))).alias("terminated"),
    )
