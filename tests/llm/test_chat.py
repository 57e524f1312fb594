"""Tests for conversation formatting and round-trip parsing. All turns and attachments are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from forecourt.llm.chat import (
    digest_samples,
    format_conversations,
    extract_loss_text,
    parse_turns,
    to_text_messages,
)
from forecourt.llm.chat_parts import PART_FIELDS
from forecourt.llm.corpus import TABLES
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    rows_to_df,
    add_conflicting_columns,
)

PARTS_TYPE = f"array<struct<{', '.join(f'{name}: {data_type}' for name, data_type in PART_FIELDS.items())}>>"
MESSAGES_SCHEMA = f"conv_id long, turn long, role string, parts {PARTS_TYPE}"
INJECTION_FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<|image|>",
    "<",
    "|",
    "\\",
    "<\\|",
    "$1",
    "\n",
    "😀",
    "a +%",
]


def formatted(spark, rows: list[tuple], **options):
    conversations_df = add_conflicting_columns(
        rows_to_df(spark, rows, TABLES["conversations"])
    )
    return format_conversations(
        add_conflicting_columns(to_text_messages(conversations_df)), **options
    )


def test_formats_attachments_as_ordered_placeholders_with_uris_and_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "See 😀"},
        {"type": "image", "uri": "a.png", "width": 57, "height": 28},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
        {"type": "text", "text": "<"},
        {"type": "note", "text": "|image|> <|image|>"},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 2},
        None,
        {"type": "image", "width": -1},
    ]
    messages = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "user", None),
    ]
    [sample] = format_conversations(
        rows_to_df(spark, messages, MESSAGES_SCHEMA)
    ).collect()
    assert sample.formatted == (
        "<|im_start|>user\nSee 😀\n<|image|>\n<|audio|>\n<\n|image|> <\\|image|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>\n\n<|image|><|im_end|>\n"
        "<|im_start|>user\n<|im_end|>\n"
    )
    expected = [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("image", None, 1),
    ]
    encoded = sample.formatted.encode()
    offsets = [
        match.start() for match in re.finditer(rb"<\|(image|audio|document)", encoded)
    ]
    assert [
        (attachment.start, attachment[1:]) for attachment in sample.attachments
    ] == list(zip(offsets, expected, strict=True))
    assert [encoded[start:][:length] for start, length in sample.loss_spans] == [
        b"<|document|>\n\n<|image|>"
    ]
    assert sample.expanded_tokens == 3 * 5 + (2 + 1 + 5) + (3 + 38 + 512 + 1)


def test_special_tokens_in_text_or_role_cannot_inject_turns(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(INJECTION_FRAGMENTS, k=rng.randrange(9)))
            for _ in range(600)
        ),
    ]
    roles = ["user", "assistant", "assistant", None, *INJECTION_FRAGMENTS[:3], "a +%"]
    rows = [
        (turn % 40, turn, rng.choice(roles), text) for turn, text in enumerate(texts)
    ]
    samples_df = formatted(spark, rng.sample(rows, len(rows)))
    formatted_col = col("formatted")
    actual = samples_df.select(
        "conv_id",
        parse_turns(formatted_col),
        extract_loss_text(formatted_col, col("loss_spans")),
    ).collect()
    assert len(actual) == 40
    for conv_id, turns, loss_text in actual:
        expected = [(role or "", text or "") for _, _, role, text in rows[conv_id::40]]
        assert list(map(tuple, turns)) == expected
        assert loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_digests_handle_ties_duplicates_and_null_keys(spark, capsys):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "assistant", "é"),
        (None, 1, "assistant", "é"),
        (None, None, "z", None),
    ]
    digests_df = digest_samples(formatted(spark, rows))
    plan = get_physical_plan(digests_df, capsys)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
    hash_inputs = "z\n\nassistant\né\nassistant\né\nuser\nb\n", "éé"
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs
    )
    assert [row[:5] for row in digests_df.collect()] == [
        (None, 4, turns_sha256, 2, loss_sha256)
    ]


def test_splitting_conversation_into_samples_preserves_all_turns(spark):
    rows = [(1, turn, "assistant", f"turn {turn}") for turn in range(25)]
    samples = sorted(formatted(spark, rows, turns_per_sample=10).collect())
    assert [len(sample.loss_spans) for sample in samples] == [10, 10, 5]
    assert (
        "".join(sample.formatted for sample in samples)
        == formatted(spark, rows).first().formatted
    )


def test_very_long_conversation_round_trips(spark):
    text = "é" * 200
    [digest] = digest_samples(
        formatted(spark, [(1, turn, "assistant", text) for turn in range(50_000)])
    ).collect()
    assert (digest.n_turns, digest.loss_sha256) == (
        50_000,
        hashlib.sha256(50_000 * text.encode()).hexdigest(),
    )


def test_empty_input_returns_no_samples(spark):
    assert digest_samples(formatted(spark, [])).collect() == []
