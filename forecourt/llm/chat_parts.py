"""The typed parts of a chat message, and visitors that give each kind of part its meaning as native expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    coalesce,
    lit,
    octet_length,
    regexp_replace,
    struct,
    when,
)

# Every part has all of these fields, and uses those that its `type` needs.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ATTACHMENT_TYPES = ("image", "audio", "document")


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the given type, with the named `PART_FIELDS` filled and the others null."""
    given = {"type": lit(kind), **fields}
    return struct(
        *(
            given.get(name, lit(None)).cast(held).alias(name)
            for name, held in PART_FIELDS.items()
        )
    )


def escape(text: Column) -> Column:
    r"""Make sure that a text opens no control string: `<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The exact inverse of `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


class PartVisitor(ABC):
    """One value per part, with a method for each type. A null part, or one of any other type, counts as text."""

    def visit(self, part: Column) -> Column:
        """The value that the method for the part's type gives."""
        kind = part["type"]
        return (
            when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """The value for a part with `text`."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """The value for a part with a `uri`, a `width` and a `height`."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """The value for a part with a `uri` and a length in `seconds`."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """The value for a part with a `uri` and a number of `pages`."""


class PlaceholderVisitor(PartVisitor):
    """What stands for a part in the formatted text: the escaped text itself, or a control string."""

    def visit_text(self, part: Column) -> Column:
        return escape(coalesce(part["text"], lit("")))

    def visit_image(self, part: Column) -> Column:
        return lit("<|image|>")

    def visit_audio(self, part: Column) -> Column:
        return lit("<|audio|>")

    def visit_document(self, part: Column) -> Column:
        return lit("<|document|>")


@dataclass(frozen=True)
class TokenCostVisitor(PartVisitor):
    """The tokens that a part expands to in the model's input. For text this is an estimate from its length.

    A size that is missing, not positive or not a number counts as one patch, one token or one page.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    @staticmethod
    def _units(amount: Column) -> Column:
        return when((amount > 0) & (amount < 1 << 31), ceil(amount)).otherwise(1)

    def visit_text(self, part: Column) -> Column:
        return ceil(coalesce(octet_length(part["text"]), lit(0)) / self.bytes_per_token)

    def visit_image(self, part: Column) -> Column:
        return self._units(part["width"] / self.patch_pixels) * self._units(
            part["height"] / self.patch_pixels
        )

    def visit_audio(self, part: Column) -> Column:
        return self._units(part["seconds"] * self.tokens_per_second)

    def visit_document(self, part: Column) -> Column:
        return self._units(part["pages"]) * self.tokens_per_page
