r"""Format conversations for training, with their attachments and a loss mask, in native expressions only.

A turn is `<|im_start|>ROLE\nCONTENT<|im_end|>\n`. Its content is its parts, one to a line, with a placeholder for
each attachment. Texts are escaped and roles percent-encoded, so no input can forge a turn or a placeholder, and
`parse_turns` gives back exactly what went in.

A null role, text or list of parts counts as empty. Messages without a `conv_id` form one conversation. Those
without a `turn` come first, and those with the same one are all kept, in order of role and then of content.
Other columns are ignored, and an empty table gives no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from forecourt.llm.chat_parts import (
    ATTACHMENT_TYPES,
    PartVisitor,
    PlaceholderVisitor,
    TokenCostVisitor,
    content_part,
    unescape,
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_SEPARATOR = "\n"

# The two control strings of a turn, its role and its two line breaks.
TOKENS_PER_TURN = 5


def to_text_messages(rows: DataFrame) -> DataFrame:
    """Rows of `conv_id`, `turn`, `role` and plain `text` as messages of one part."""
    return rows.select(
        "conv_id",
        "turn",
        "role",
        array(content_part("text", text=col("text"))).alias("parts"),
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda total, number: total + number)


def _flatten_parts(
    messages: DataFrame, placeholders: PartVisitor, costs: PartVisitor
) -> DataFrame:
    """Each message's `content`, `n_tokens` and `attachments`, whose `start` is relative to the content."""

    def visited(part: Column, place: Column) -> Column:
        fields = {
            "place": place,
            "shown": placeholders.visit(part),
            "n_tokens": costs.visit(part),
        }
        return struct(
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            *(v.alias(k) for k, v in fields.items()),
        )

    def reference(part: Column) -> Column:
        earlier = F.slice(col("parts.shown"), 1, part["place"])
        start = _array_sum(
            transform(earlier, lambda shown: octet_length(shown) + len(PART_SEPARATOR))
        )
        return struct(
            start.alias("start"),
            *(part[name].alias(name) for name in ("type", "uri", "n_tokens")),
        )

    flattened = messages.select(
        "conv_id",
        "turn",
        coalesce("role", lit("")).alias("role"),
        coalesce(transform("parts", visited), array()).alias("parts"),
    )
    attached = F.filter("parts", lambda part: part["type"].isin(*ATTACHMENT_TYPES))
    return flattened.withColumns(
        {
            "content": array_join("parts.shown", PART_SEPARATOR),
            "n_tokens": _array_sum(col("parts.n_tokens")) + TOKENS_PER_TURN,
            "attachments": transform(attached, reference),
        }
    ).drop("parts")


def format_conversations(
    messages: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    placeholders: PartVisitor = PlaceholderVisitor(),
    costs: PartVisitor = TokenCostVisitor(),
    turns_per_sample: int | None = None,
) -> DataFrame:
    """One training sample per conversation, from rows of `conv_id`, `turn`, `role` and a list of `parts`.

    A sample has its `formatted` text, the `loss_spans` (`start`, `length`) over what the `loss_roles` say, its
    `attachments` (`start`, `type`, `uri`, `n_tokens`) in the order of their placeholders, and `expanded_tokens`.
    Positions and lengths count UTF-8 bytes, from 0.

    A sample is one row, so it has to fit in a task's memory. Where a conversation may not, `turns_per_sample`
    cuts it by turn number into numbered samples, which different tasks build.
    """
    sample = (
        floor(coalesce("turn", lit(0)) / turns_per_sample)
        if turns_per_sample
        else lit(0).cast("long")
    )
    turns = _flatten_parts(messages, placeholders, costs).withColumn("sample", sample)

    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    shown = concat(header, "content", lit(TURN_END))
    in_order = Window.partitionBy("conv_id", "sample").orderBy(
        "turn", "role", "content", "attachments"
    )
    offset = zeroifnull(
        F.sum(octet_length(shown)).over(
            in_order.rowsBetween(Window.unboundedPreceding, -1)
        )
    )
    placed = turns.withColumn("start", offset + octet_length(header))

    def in_turn_order(value: Column) -> Column:
        return sort_array(collect_list(struct("start", value.alias("value"))))["value"]

    loss_span = when(
        col("role").isin(*loss_roles),
        struct("start", octet_length("content").alias("length")),
    )
    attachments = transform(
        "attachments",
        lambda part: part.withField("start", col("start") + part["start"]),
    )
    return placed.groupBy("conv_id", "sample").agg(
        array_join(in_turn_order(shown), "").alias("formatted"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
        flatten(in_turn_order(attachments)).alias("attachments"),
        F.sum("n_tokens").alias("expanded_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The `role` and unescaped `text` of each turn of a formatted sample. Placeholders stay in the text."""
    pattern = lit(rf"(?s)\Q{TURN_START}\E([^\n]*)\n(.*?)\Q{TURN_END}\E")
    roles, contents = (
        regexp_extract_all(formatted, pattern, group) for group in (1, 2)
    )
    return zip_with(
        roles,
        contents,
        lambda role, text: struct(
            url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text of a sample that lies under its loss mask, unescaped and joined with nothing between."""

    def masked(content: Column) -> Column:
        texts = transform(
            loss_spans, lambda span: substr(content, span["start"] + 1, span["length"])
        )
        return array_join(transform(texts.cast("array<string>"), unescape), "")

    # The text becomes bytes once, after which a span costs only its own length.
    return transform(array(formatted.cast("binary")), masked)[0]


def digest_samples(samples: DataFrame) -> DataFrame:
    """Sizes and SHA-256 digests of what can be read back from each sample, to compare with the messages."""
    read = samples.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
        size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return read.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "expanded_tokens",
    )
