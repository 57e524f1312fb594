"""Write and read tokenized documents as Simple-8b shard files, sorted by `doc_id`.

A shard is a sequence of little-endian 64-bit words:

    packed ids | word offset of each block | id offset of each block | id offset of each document | doc ids | trailer

Each offset array ends with the total. The trailer contains the block count, the document count, the number of leading
documents with a null `doc_id`, and `MAGIC`. A Parquet manifest listing the shards is written last, so a directory
without a manifest is incomplete.

Null text is treated as empty and produces only the end-of-document token. Rows with a null `doc_id` sort first. Rows
with duplicate ids are all written, ordered by text hash. Empty input produces an empty manifest and no shards.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, xxhash64

from forecourt.llm import simple8b
from forecourt.llm.texts import bounded_slices, lengths_to_offsets, sanitize_text
from forecourt.llm.tokenizing import TextEncoder
from forecourt.operators.ordering import Running, with_running
from forecourt.session import stored
from forecourt.sources import filesystem
from forecourt.sources.small_files import open_filesystem

MAGIC = b"S8BTOK01"
WORD_BYTES = 8
MANIFEST = "file string, n_docs long, n_tokens long, n_bytes long, start long"

# Roll over to a new shard once either the token count or the document count reaches its threshold.
SHARD_IDS = 1 << 27
SHARD_DOCS = 1 << 21

IDS_PER_READ = 1 << 20
PARTS_PER_SCAN_BLOCK = 1024


@dataclass(frozen=True)
class EncodedDocuments:
    """A batch of tokenized documents: document ids, concatenated tokens and per-document token counts."""

    doc_ids: pa.Array
    tokens: np.ndarray
    lengths: np.ndarray


def _write_shard(
    file: pa.NativeFile, batches: Iterable[EncodedDocuments], shard_ids: int
) -> dict[str, int]:
    """Write document batches until the input is exhausted or the shard is full. Only the index is held in memory."""
    block_word_counts = []
    block_id_counts = []
    lengths = []
    doc_ids = []
    n_tokens = n_docs = n_null_doc_ids = 0
    for batch in batches:
        words, words_per_block, ids_per_block = simple8b.encode(batch.tokens)
        file.write(words.astype("<u8").tobytes())
        block_word_counts.append(words_per_block)
        block_id_counts.append(ids_per_block)
        lengths.append(batch.lengths)
        doc_ids.append(batch.doc_ids.fill_null(0).to_numpy().copy())
        n_tokens += len(batch.tokens)
        n_docs += len(batch.lengths)
        n_null_doc_ids += batch.doc_ids.null_count
        if n_tokens >= shard_ids or n_docs >= SHARD_DOCS:
            break
    offsets = [
        lengths_to_offsets(np.concatenate(sizes))
        for sizes in (block_word_counts, block_id_counts, lengths)
    ]
    index = np.concatenate(
        [*offsets, *doc_ids, [len(offsets[0]) - 1, n_docs, n_null_doc_ids]]
    )
    file.write(index.astype("<i8").tobytes() + MAGIC)
    return {"n_docs": n_docs, "n_tokens": n_tokens, "n_bytes": file.tell()}


class ShardReader:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() // WORD_BYTES - 4
        if (
            trailer_offset < 0
            or file.read_at(len(MAGIC), file.size() - len(MAGIC)) != MAGIC
        ):
            raise ValueError("This is not a whole token shard.")
        n_blocks, n_docs, n_null_doc_ids = self._words(
            trailer_offset, trailer_offset + 3
        ).tolist()
        section_offsets = lengths_to_offsets(
            [n_blocks + 1, n_blocks + 1, n_docs + 1, n_docs]
        )
        index = self._words(trailer_offset - section_offsets[-1], trailer_offset).view(
            "<i8"
        )
        self._word_offsets, self._id_offsets, self.doc_offsets, doc_ids = np.split(
            index, section_offsets[1:-1]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_doc_ids)

    def _words(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at((end - start) * WORD_BYTES, start * WORD_BYTES), "<u8"
        )

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids from `start` to `end` (exclusive), reading only the blocks that contain them."""
        start_block = np.searchsorted(self._id_offsets, start, "right") - 1
        end_block = np.searchsorted(self._id_offsets, end)
        decoded = simple8b.decode(
            self._words(self._word_offsets[start_block], self._word_offsets[end_block])
        )
        return decoded[
            start - self._id_offsets[start_block] : end - self._id_offsets[start_block]
        ]


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each shard's `file` name, sizes and `start` offset (the token count of all preceding shards)."""
    return spark.read.schema(MANIFEST).parquet(f"{input_dir}/manifest")


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    encoder: TextEncoder,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> DataFrame:
    """Tokenize each text, append `end_id`, write the shards to a new directory and return the manifest.

    Shards are renamed into place once complete. Task retries are idempotent: they write the same bytes and paths.
    """
    spark = docs.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(output_dir)
    output_uri = filesystem.full_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(output_uri)
        task = TaskContext.get()
        encoded_batches = (
            EncodedDocuments(batch["doc_id"][row_slice], tokens, lengths)
            for batch in batches
            for row_slice, tokens, lengths in encoder.encode_slices(
                batch["text"], end_id
            )
        )
        for shard_index, first_batch in enumerate(encoded_batches):
            shard_path = f"shards/{task.partitionId():07d}-{shard_index:05d}.s8b"
            temp_path = f"{shard_path}.{task.taskAttemptId()}.draft"
            fs.create_dir("shards")
            with fs.open_output_stream(temp_path) as file:
                sizes = _write_shard(
                    file, chain([first_batch], encoded_batches), shard_ids
                )
            fs.move(temp_path, shard_path)
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "file": shard_path, **sizes}]
            )

    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    sorted_df = texts.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    shard_stats_df = sorted_df.select(
        "doc_id", sanitize_text(col("text")).alias("text")
    ).mapInArrow(
        write_partition,
        "part long, file string, n_docs long, n_tokens long, n_bytes long",
    )
    scan_block = floor(col("part") / PARTS_PER_SCAN_BLOCK)
    shards = with_running(
        stored(shard_stats_df, "shards"),
        [],
        ["file"],
        scan_block,
        end=Running(F.sum, col("n_tokens")),
    )
    manifest = shards.withColumn("start", col("end") - col("n_tokens")).drop(
        "part", "end"
    )
    manifest.write.parquet(f"{output_dir}/manifest")
    return read_manifest(spark, output_dir)


def read_token_shards(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and token `ids`.

    `ids` is an array of longs, or a binary value of little-endian unsigned 32-bit integers if `as_bytes` is true.
    """
    input_uri = filesystem.full_uri(spark, input_dir)

    def read_shard(file: pa.NativeFile, shard_start: int) -> Iterator[pa.RecordBatch]:
        reader = ShardReader(file)
        for row_slice in bounded_slices(reader.doc_offsets, IDS_PER_READ):
            offsets = reader.doc_offsets[row_slice.start : row_slice.stop + 1]
            flat_ids = reader.ids(offsets[0], offsets[-1])
            relative_offsets = (offsets - offsets[0]).astype(np.int32)
            if as_bytes:
                buffers = [
                    None,
                    pa.py_buffer(4 * relative_offsets),
                    pa.py_buffer(flat_ids.astype("<u4")),
                ]
                ids = pa.Array.from_buffers(
                    pa.binary(), len(relative_offsets) - 1, buffers
                )
            else:
                ids = pa.ListArray.from_arrays(
                    relative_offsets, flat_ids.view(np.int64)
                )
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[row_slice],
                    "start": shard_start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs = open_filesystem(input_uri)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(shard["file"]) as file:
                yield from read_shard(file, shard["start"])

    shards = read_manifest(spark, input_dir).select("file", "start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<long>'}"
    return shards.repartitionByRange(max(shards.count(), 1), "file").mapInArrow(
        read_partition, schema
    )
