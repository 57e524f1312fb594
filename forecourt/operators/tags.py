"""Index a batch of HTML pages as flat tag arrays for vectorized searches across all pages.

Pages are generated from templates, so a batch has few distinct tags. Each distinct tag is parsed only once.
"""

import re
from collections.abc import Callable
from html import unescape
from html.entities import html5

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# From the HTML standard: void elements, inline elements, raw text elements, and elements that a start tag
# implicitly closes, along with any inline elements open inside them.
VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)
INLINE_TAGS = "a abbr b big cite code del em font i ins label mark q s small span strong sub sup time u".split()
RAW_TEXT_TAGS = ("script", "style")
IMPLIED_END_TAGS = {
    "p": {"p"},
    "li": {"li", "p"},
    "dt": {"dt", "dd", "p"},
    "dd": {"dt", "dd", "p"},
    "td": {"td", "th", "p"},
    "th": {"td", "th", "p"},
    "tr": {"tr", "td", "th", "p"},
}

# Name ID of the synthetic root element that wraps each page.
ROOT = 1

# Markup ends at its first `>`, unless it opens raw text or a comment, quotes that `>`, or is truncated.
_AMBIGUOUS_TAG_END = r"""(?i)^<(script|style|!--|[^>]*(=\s*("[^">]*|'[^'>]*)>|$))"""

# Matches the ambiguous cases: a script or style with its content, a complete or truncated tag, a comment, or a declaration.
_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""
_MARKUP = re.compile(
    rf"(?s)<(?:(?i:(script|style))(?=[\s/>]){_TAG_BODY}(?P<code>(?:[^<]++|<(?!/(?i:\1)))*+)"
    rf"|/?[a-zA-Z][^\s/>]*+(?:{_TAG_BODY}|.*+)|!--.*?(?:-->|\Z)|[^>]*+>?)".encode()
)
_OPENS_MARKUP = np.array(
    [bytes([byte]).isalpha() or byte in b"/!?" for byte in range(256)]
)
_ANY_ATTRIBUTE = r"""[^\s/=>]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?"""
_ASSIGNMENT = r"""(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+))|())"""
_ENTITY = re.compile(r"&(#\w+;?|\w+[;=]?)")


def _split_at_offsets(data: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), data
    )


def _tokenize_html(html: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return alternating tag and text tokens, and the tag positions of the page boundary markers."""
    pages = pa.concat_arrays([html.cast(pa.string()).fill_null(""), pa.array([""])])
    _, offsets, data = pc.binary_join_element_wise("<!>", pages, "").buffers()
    bounds = np.frombuffer(offsets, np.int32, len(pages) + 1)
    raw_bytes = np.frombuffer(data, np.uint8, bounds[-1])
    starts = np.flatnonzero(raw_bytes == ord("<"))
    starts = starts[_OPENS_MARKUP[raw_bytes[starts + 1]]]

    fragments = _split_at_offsets(
        data, np.append(starts, len(raw_bytes))
    ).dictionary_encode()
    stops = (
        starts
        + pc.find_substring(fragments.dictionary, ">")
        .take(fragments.indices)
        .to_numpy()
        + 1
    )
    ambiguous = np.flatnonzero(
        pc.match_substring_regex(fragments.dictionary, _AMBIGUOUS_TAG_END).take(
            fragments.indices
        )
    )
    page_ends = bounds[np.searchsorted(bounds, starts[ambiguous], "right")]

    # `match_ends` records where ambiguous markup ends. A `<` inside that markup does not start a tag.
    match_ends, last_end = np.zeros_like(starts), 0
    for index, start, page_end in zip(
        ambiguous.tolist(), starts[ambiguous].tolist(), page_ends.tolist()
    ):
        if start >= last_end:
            markup = _MARKUP.match(data, start, page_end)
            match_ends[index + 1] = last_end = markup.end()
            stops[index] = markup.start("code") if markup.lastgroup else last_end

    is_tag_start = starts >= np.maximum.accumulate(match_ends)
    starts = starts[is_tag_start]
    stops = stops[is_tag_start]
    return _split_at_offsets(
        data, np.append(np.column_stack([starts, stops]), len(raw_bytes))
    ), np.searchsorted(starts, bounds[:-1])


def _decode_entities(
    texts: pa.Array, decode: Callable[[str], str], mask: np.ndarray | bool = True
) -> pa.Array:
    has_entity = pc.and_(pc.match_substring(texts, "&").fill_null(False), mask)
    encoded = texts.filter(has_entity).dictionary_encode()
    # Truncate numeric entities: Python won't parse thousands of digits, and eight already exceed the Unicode range.
    sanitized = pc.replace_substring_regex(
        encoded.dictionary, r"&#0*(\d{1,8})\d*", r"&#\1"
    )
    decoded = pa.array(map(decode, np.asarray(sanitized)), pa.string())
    return pc.replace_with_mask(texts, has_entity, decoded.take(encoded.indices))


def _extract_attribute(tags: pa.DictionaryArray, name: str) -> pa.DictionaryArray:
    """Return the decoded value of the first attribute called `name` in each tag."""

    def decode_entity(match: re.Match) -> str:
        """Decode only numeric and complete named entities, preserving query strings such as `?a=1&copy=2`."""
        return (
            unescape(match[0]) if match[1][0] == "#" else html5.get(match[1], match[0])
        )

    name_pattern = rf"(?i:{name})(?=[\s/=>])"
    match_attribute = re.compile(
        rf"<.[^\s/>]*+(?>[\s/=]++|(?!{name_pattern}){_ANY_ATTRIBUTE})*{name_pattern}{_ASSIGNMENT}"
    ).match
    raw_values = pa.array(
        [
            match and match[match.lastindex]
            for match in map(match_attribute, np.asarray(tags.dictionary))
        ],
        "str",
    )
    values = _decode_entities(
        raw_values, lambda value: _ENTITY.sub(decode_entity, value)
    )
    return values.dictionary_encode().take(tags.indices)


def _match_adjacent_tag_pairs(
    tags: np.ndarray, name_ids: np.ndarray, name_to_id: dict[str, int], ends: np.ndarray
) -> np.ndarray:
    """Match adjacent start and end tags until a pass finds too few pairs. Update `ends` and return the unmatched tags."""
    may_close, is_inline = (
        np.array([name in kind for name in name_to_id])
        for kind in (IMPLIED_END_TAGS, INLINE_TAGS)
    )
    while True:
        ids = name_ids[tags]
        is_pair_start = (ids > 0) & (ids == -np.roll(ids, -1))
        # Leave a start tag unmatched if it might implicitly close the preceding element.
        outer_ids = ids[
            np.maximum.accumulate(
                np.where(
                    is_pair_start | np.roll(is_pair_start, 1), 0, np.arange(len(tags))
                )
            )
        ]
        matched = np.flatnonzero(
            is_pair_start
            & ~(may_close[ids] & ((outer_ids < 0) | (may_close | is_inline)[outer_ids]))
        )
        if 20 * len(matched) < len(tags):
            return tags
        ends[tags[matched]] = tags[matched + 1]
        tags = np.delete(tags, np.append(matched, matched + 1))


def _find_element_ends(name_ids: np.ndarray, name_to_id: dict[str, int]) -> np.ndarray:
    """Return each element's end position. An end tag also closes open descendants; unmatched end tags are ignored."""
    implied_ends = [
        {name_to_id.get(other) for other in IMPLIED_END_TAGS.get(name, ())}
        for name in name_to_id
    ]
    implied_ends[ROOT] = set(range(ROOT, len(name_to_id)))
    ends = np.arange(len(name_ids))
    has_content = np.array([name not in ("", *VOID_TAGS) for name in name_to_id])[
        abs(name_ids)
    ]
    unmatched = _match_adjacent_tag_pairs(
        np.flatnonzero(has_content), name_ids, name_to_id, ends
    )

    # `element` is the innermost open element, `top_id` its name ID, and `block_id` that of the innermost non-inline one.
    stack = []
    n_open = [0] * len(name_to_id)
    top_id = 0
    block_id = 0
    element = 0
    inline_ids = {name_to_id.get(name) for name in INLINE_TAGS}
    for position, name_id in zip(unmatched.tolist(), name_ids[unmatched].tolist()):
        while (block_id in implied_ends[name_id]) if name_id > 0 else n_open[-name_id]:
            ends[element], closed_id = position, top_id
            n_open[top_id] -= 1
            top_id, block_id, element = stack.pop()
            if closed_id == -name_id:
                break
        if name_id > 0:
            stack.append((top_id, block_id, element))
            n_open[name_id] += 1
            top_id = name_id
            block_id = block_id if name_id in inline_ids else name_id
            element = position
    return ends


class TagIndex:
    """An index of the tags in a batch of pages, in document order.

    An element is identified by the position of its start tag, and `ends` holds its end position.
    `names` holds each tag's name ID (see `number`), negated for end tags, and 0 for comments and truncated tags.
    """

    def __init__(self, html: pa.Array) -> None:
        self._parts, page_markers = _tokenize_html(html)
        tags = self._parts.take(np.arange(0, len(self._parts), 2)).dictionary_encode()
        tag_names = pc.extract_regex(
            tags.dictionary, r"^<(?P<name>/?[a-zA-Z][^\s/>]*|)"
        ).field("name")
        tag_names = pc.if_else(
            pc.ends_with(tags.dictionary, ">"), pc.ascii_lower(tag_names), ""
        ).dictionary_encode()
        self._numbers = {"": 0, "whole page": ROOT}
        signed_ids = [
            self._numbers.setdefault(name.lstrip("/"), len(self._numbers))
            * (-1 if name.startswith("/") else 1)
            for name in tag_names.dictionary.to_pylist()
        ]
        self.names = np.array(signed_ids)[tag_names.indices][tags.indices]
        self.names[page_markers] = ROOT
        self.roots, self.ends = page_markers[:-1], _find_element_ends(
            self.names, self._numbers
        )
        classes = _extract_attribute(tags, "class")
        self._with_class = np.flatnonzero(
            np.asarray(classes.is_valid()) & (self.names > 0)
        )
        self._classes = classes.take(self._with_class)

    def number(self, name: str) -> int:
        """Return the ID that represents a tag name in `names`."""
        return self._numbers.get(name, len(self._numbers))

    def is_code(self, positions: np.ndarray) -> np.ndarray:
        """Check whether each tag opens a raw text element (`script` or `style`)."""
        return np.isin(
            self.names[positions], [self.number(name) for name in RAW_TEXT_TAGS]
        )

    def with_class(self, name: str) -> np.ndarray:
        """Return the elements that have the given CSS class."""
        has_class = pc.match_substring_regex(
            self._classes.dictionary, rf"(^|\s)\Q{name}\E(\s|$)"
        )
        return self._with_class[np.asarray(has_class)[self._classes.indices]]

    def attribute(self, elements: np.ndarray, name: str) -> pa.Array:
        """Return the named attribute of each element, or null where it is missing."""
        return _extract_attribute(
            self._parts.take(2 * elements).dictionary_encode(), name
        ).dictionary_decode()

    def text_after(self, positions: np.ndarray) -> pa.Array:
        """Return the text between each given tag and the next, decoding entities except in raw text elements."""
        return _decode_entities(
            self._parts.take(2 * positions + 1), unescape, ~self.is_code(positions)
        )
