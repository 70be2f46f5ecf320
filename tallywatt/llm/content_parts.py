"""Typed content parts of a chat turn, and a visitor that flattens them using only column expressions."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    greatest,
    lit,
    make_valid_utf8,
    struct,
    transform,
    when,
)

TEXT_KIND = "text"
GENERIC_ATTACHMENT_KIND = "attachment"
ATTACHMENT_KINDS = ("image", "audio", "document", GENERIC_ATTACHMENT_KIND)

# The schema of a content part. Input tables may omit unused fields.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}


def normalize_parts(turns: DataFrame) -> Column:
    """Conform each turn's ``parts`` to the full schema. If ``parts`` is missing or null, wrap ``text`` as one part."""

    def build_part(**fields: Column) -> Column:
        return struct(
            *(
                lit(fields.get(name)).try_cast(data_type).alias(name)
                for name, data_type in PART_FIELDS.items()
            )
        )

    fallback = array(
        build_part(
            type=lit(TEXT_KIND),
            text=col("text") if "text" in turns.columns else lit(None),
        )
    )
    if not dict(turns.dtypes).get("parts", "").startswith("array<struct<"):
        return fallback
    input_fields = turns.schema["parts"].dataType.elementType.names
    return coalesce(
        transform(
            "parts",
            lambda part: build_part(**{name: part[name] for name in input_fields}),
        ),
        fallback,
    )


def is_attachment(part_type: Column) -> Column:
    """Return whether the part type is an attachment. A null type is treated as text."""
    return coalesce(part_type != TEXT_KIND, lit(False))


def piece(
    kind: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build the struct for a flattened part: either ``text``, or an attachment's ``uri`` and count of ``tokens``."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


class PartVisitor(ABC):
    """Defines one expression per part type. ``visit`` combines them into a ``CASE`` that Spark evaluates per part."""

    def visit(self, part: Column) -> Column:
        return (
            when(~is_attachment(part["type"]), self.text(part))
            .when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.other(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...

    @abstractmethod
    def other(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class Flattener(PartVisitor):
    """Converts each part to a :func:`piece`, with the number of tokens a model's encoders would produce for it.

    Images are downscaled so that no side exceeds ``longest_side``, and use one token per square ``patch``, including
    partial patches. A missing or non-positive size defaults to the maximum image size, a clip of ``usual_seconds``, or
    one page. Parts of unknown type use one token. Override a method to model a different encoder.
    """

    patch: int = 28
    longest_side: int = 1568
    tokens_per_second: float = 25
    usual_seconds: float = 30
    tokens_per_page: int = 1500

    def text(self, part: Column) -> Column:
        return piece(TEXT_KIND, make_valid_utf8(coalesce(part["text"], lit(""))))

    def image(self, part: Column) -> Column:
        width = part["width"].cast("long")
        height = part["height"].cast("long")
        sides = [
            when((width > 0) & (height > 0), side).otherwise(self.longest_side)
            for side in (width, height)
        ]
        max_side = greatest(*sides, lit(self.longest_side))
        patch_cols, patch_rows = (
            ceil(side * self.longest_side / (max_side * self.patch)) for side in sides
        )
        return piece("image", uri=part["uri"], tokens=patch_cols * patch_rows)

    def audio(self, part: Column) -> Column:
        has_valid_duration = (part["seconds"] > 0) & part["seconds"].try_cast(
            "int"
        ).isNotNull()
        seconds = when(has_valid_duration, part["seconds"]).otherwise(
            self.usual_seconds
        )
        return piece(
            "audio", uri=part["uri"], tokens=ceil(seconds * self.tokens_per_second)
        )

    def document(self, part: Column) -> Column:
        pages = greatest(part["pages"], lit(1)).cast("long")
        return piece("document", uri=part["uri"], tokens=pages * self.tokens_per_page)

    def other(self, part: Column) -> Column:
        return piece(GENERIC_ATTACHMENT_KIND, uri=part["uri"], tokens=lit(1))
