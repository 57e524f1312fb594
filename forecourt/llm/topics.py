"""A word count and a coarse topic for documents that come with neither, as native expressions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_min,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
)

OTHER_TOPIC = "general"

# Lower-case words that mark a text as being about a topic.
TOPIC_WORDS = {
    "commerce": (
        "buy",
        "cart",
        "dealer",
        "discount",
        "price",
        "sale",
        "shipping",
        "warranty",
    ),
    "legal": (
        "agreement",
        "copyright",
        "court",
        "liability",
        "license",
        "licensed",
        "rights",
        "terms",
    ),
    "science": (
        "equation",
        "experiment",
        "hypothesis",
        "molecule",
        "protein",
        "research",
        "theorem",
        "theory",
    ),
    "software": (
        "api",
        "compiler",
        "database",
        "function",
        "password",
        "server",
        "software",
        "token",
    ),
}


def text_profile(
    text: Column, topic_words: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> Column:
    """A struct of `n_tokens`, the words between white space, and the `topic` that most distinct ones belong to.

    A tie goes to the topic that sorts first. A text with no such word, or a null one, has `OTHER_TOPIC`.
    """
    all_keywords = lit(
        sorted({word for words in topic_words.values() for word in words})
    )

    def topic_of(keywords: Column) -> Column:
        hits = {
            name: size(array_intersect(keywords, lit(list(words))))
            for name, words in topic_words.items()
        }
        ranked = [
            struct((-count).alias("rank"), lit(name).alias("name"))
            for name, count in hits.items()
        ]
        return when(size(keywords) > 0, array_min(array(*ranked))["name"]).otherwise(
            OTHER_TOPIC
        )

    def profile_of(words: Column) -> Column:
        topic = transform(array(array_intersect(words, all_keywords)), topic_of)[0]
        return struct(size(words).cast("long").alias("n_tokens"), topic.alias("topic"))

    # A lambda over a one-element array gives a value a name, so that it is computed only once.
    words = regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"\S+"), 0)
    return transform(array(words), profile_of)[0]
