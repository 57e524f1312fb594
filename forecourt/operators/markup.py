"""Extract raw values from an HTML column.

Spark has no built-in parser for markup that is not well-formed XML, so this step processes Arrow batches on
the executors. It only locates elements; their values are interpreted downstream with native expressions.

A selector is a series of `tag.class`, `.class`, `tag#id` or `tag` steps, separated by spaces. Each step
selects the first match inside the previous one.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType

from forecourt.operators.tags import ROOT, TagIndex
from forecourt.schemas import BOOLEAN, TEXT, table
from forecourt.session import RequiredSettings, stored

# Large enough to amortise the overhead of an array operation, and small enough for good CPU cache locality.
PAGES_PER_CHUNK = 2_000

# A chunk's arrays take about ten times as much memory as its HTML, so a chunk also ends at this many bytes.
BYTES_PER_CHUNK = 2 << 20

_ARROW_BATCH_SETTINGS = RequiredSettings(
    {"spark.sql.execution.arrow.maxBytesPerBatch": str(BYTES_PER_CHUNK)}
)


class Extractor(NamedTuple):
    """A vectorised function that extracts one value per element, and the Spark type of its result."""

    data_type: DataType
    read: Callable[[TagIndex, np.ndarray], pa.Array]


def _concat_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated integer ranges and the offsets of their boundaries."""
    sizes = np.maximum(stops - starts, 0)
    offsets = np.append(0, np.cumsum(sizes))
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1]), offsets


def _filter_lists(
    values: pa.Array, offsets: np.ndarray, mask: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(mask))[offsets], values.filter(mask)
    )


def _extract_or_null(
    value: Extractor, tags: TagIndex, elements: np.ndarray, is_present: np.ndarray
) -> pa.Array:
    return value.read(tags, elements[is_present]).take(
        pa.array(np.cumsum(is_present) - 1, mask=~is_present)
    )


def _find_matches(tags: TagIndex, step: str) -> np.ndarray:
    name, separator, class_or_id = step.partition("#" if "#" in step else ".")
    if separator == ".":
        matches = tags.with_class(class_or_id)
        return matches[tags.names[matches] == tags.number(name)] if name else matches
    matches = np.flatnonzero(tags.names == tags.number(name))
    return (
        matches[np.asarray(tags.attribute(matches, "id")) == class_or_id]
        if separator
        else matches
    )


def _text_nodes(tags: TagIndex, elements: np.ndarray) -> pa.ListArray:
    """Return the text nodes inside each element. Embedded code counts as text only for its own element."""
    positions, offsets = _concat_ranges(elements, tags.ends[elements])
    is_own_text = positions == np.repeat(elements, np.diff(offsets))
    return _filter_lists(
        tags.text_after(positions), offsets, is_own_text | ~tags.is_code(positions)
    )


def _text_fragments(tags: TagIndex, elements: np.ndarray) -> pa.ListArray:
    nodes = _text_nodes(tags, elements)
    trimmed = pc.utf8_trim_whitespace(nodes.values)
    return _filter_lists(
        trimmed, nodes.offsets.to_numpy(), pc.binary_length(trimmed).to_numpy() > 0
    )


EXISTS = Extractor(BOOLEAN, lambda tags, elements: pa.repeat(True, len(elements)))
FULL_TEXT = Extractor(
    TEXT, lambda tags, elements: pc.binary_join(_text_nodes(tags, elements), "")
)
TRIMMED_TEXT = Extractor(
    TEXT, lambda tags, elements: pc.utf8_trim_whitespace(FULL_TEXT.read(tags, elements))
)
LOWER_CASE_TEXT = Extractor(
    TEXT, lambda tags, elements: pc.utf8_lower(TRIMMED_TEXT.read(tags, elements))
)
TEXT_FRAGMENTS = Extractor(ArrayType(TEXT), _text_fragments)


def attribute(name: str) -> Extractor:
    """Extract the named attribute of an element, or null if it is missing."""
    return Extractor(TEXT, lambda tags, elements: tags.attribute(elements, name))


def record(**extractors: Extractor) -> Extractor:
    """Extract several values from one element into a struct."""

    def read(tags: TagIndex, elements: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [extractor.read(tags, elements) for extractor in extractors.values()],
            list(extractors),
        )

    return Extractor(
        table(**{name: extractor.data_type for name, extractor in extractors.items()}),
        read,
    )


def first(selector: str, value: Extractor = FULL_TEXT) -> Extractor:
    """Extract a value from the first matching element, or null if nothing matches."""
    if not selector:
        return value
    container, _, step = selector.rpartition(" ")

    def read(tags: TagIndex, elements: np.ndarray) -> pa.Array:
        matches = np.append(_find_matches(tags, step), len(tags.ends))
        next_matches = matches[np.searchsorted(matches, elements, "right")]
        return _extract_or_null(
            value, tags, next_matches, next_matches < tags.ends[elements]
        )

    return first(container, Extractor(value.data_type, read))


def each(selector: str, value: Extractor = FULL_TEXT) -> Extractor:
    """Extract a value from every match of the last selector step, or null if an earlier step has no match."""
    container, _, step = selector.rpartition(" ")

    def read(tags: TagIndex, elements: np.ndarray) -> pa.Array:
        matches = _find_matches(tags, step)
        match_indices, offsets = _concat_ranges(
            *np.searchsorted(matches, [elements + 1, tags.ends[elements]])
        )
        return pa.ListArray.from_arrays(
            offsets, value.read(tags, matches[match_indices])
        )

    return first(container, Extractor(ArrayType(value.data_type), read))


def definition(value: Extractor) -> Extractor:
    """For a `dt`, extract a value from the first `dd` before the next `dt` in the same list, or null if none."""

    def read(tags: TagIndex, elements: np.ndarray) -> pa.Array:
        dd, dt, dl = map(tags.number, ("dd", "dt", "dl"))
        boundaries = np.flatnonzero(np.isin(tags.names, [dd, dt, dl, -dl, ROOT]))
        next_boundaries = boundaries[np.searchsorted(boundaries, elements, "right")]
        return _extract_or_null(
            value, tags, next_boundaries, tags.names[next_boundaries] == dd
        )

    return Extractor(value.data_type, read)


def select(html: pa.Array, value: Extractor) -> pa.Array:
    """Apply an extractor to each page. Null HTML returns null, and invalid UTF-8 bytes are replaced."""
    try:
        html.validate(full=True)
    except pa.ArrowInvalid:
        html = pa.array(
            [
                page and page.decode(errors="replace")
                for page in html.cast("binary").to_pylist()
            ],
            "string",
        )
    tags = TagIndex(html)
    return _extract_or_null(value, tags, tags.roots, np.asarray(html.is_valid()))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into chunks of whole pages. A chunk's last page may take it over the byte limit."""
    offsets = np.append(
        0,
        np.cumsum(
            pc.binary_length(batch["html"]).fill_null(0).to_numpy(), dtype=np.int64
        ),
    )
    start = 0
    while start < len(batch):
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + BYTES_PER_CHUNK)),
            start + PAGES_PER_CHUNK,
        )
        yield batch.slice(start, stop - start)
        start = stop


def read_html(pages: DataFrame, value: Extractor, name: str) -> DataFrame:
    """Replace the `html` column with a column `name` holding the result of the `value` extractor."""
    passthrough_fields = [field for field in pages.schema if field.name != "html"]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                yield chunk.drop_columns("html").append_column(
                    name, select(chunk["html"], value)
                )

    return pages.mapInArrow(
        parse_batches, table(passthrough_fields, **{name: value.data_type})
    )


def materialize_parsed_html(parsed: DataFrame, label: str) -> DataFrame:
    """Materialise `read_html` output with `stored`, limiting each Arrow batch sent to a worker to one chunk."""
    with _ARROW_BATCH_SETTINGS.applied(parsed.sparkSession):
        return stored(parsed, label)
