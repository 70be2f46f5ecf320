"""Chat templates: the control strings that delimit turns, and how they are escaped in message text."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from tallywatt.llm.content_parts import ATTACHMENT_KINDS

# Brackets are allowed only at a marker's ends, so no control string can form across a text/marker boundary.
_MARKER_PATTERN = re.compile(r"[<\[][^<>\[\]\\]+[>\]]")
_PLACEHOLDER_SUFFIX_PATTERN = rf"\|(?:{'|'.join(ATTACHMENT_KINDS)})_[0-9]+\|>"


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format: ``begin`` starts a conversation, and ``roles`` maps each role to its opening and closing markers.

    At most one role may have an empty opener. Unlisted roles are written by name between the first two ``other_role``
    markers. Control strings in text are escaped by inserting a backslash after their first character, even if they
    are already escaped. Escaping is lossless and leaves all other text unchanged.
    """

    begin: str
    roles: Mapping[str, tuple[str, str]]
    other_role: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")

    def __post_init__(self) -> None:
        if malformed := [
            marker
            for marker in self._markers()
            if not _MARKER_PATTERN.fullmatch(marker)
        ]:
            raise ValueError(
                f"A marker must be in brackets and hold no bracket or backslash: {malformed}"
            )
        openers = [
            *(opener for opener, _ in self.roles.values()),
            *self.other_role[:2],
            self.begin or None,
        ]
        if (
            len(set(openers)) < len(openers)
            or self._closers() & {"", *openers}
            or not all(self.other_role)
        ):
            raise ValueError(
                "Each role needs an opener of its own, and a closer that opens nothing"
            )

    def escape(self, text: Column) -> Column:
        return regexp_replace(text, self._control_start(), r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"{self._control_start()}\\", "$1")

    def opener(self, role: Column) -> Column:
        fallback = concat(
            lit(self.other_role[0]), self.escape(role), lit(self.other_role[1])
        )
        return coalesce(
            *(when(role == name, opener) for name, (opener, _) in self.roles.items()),
            fallback,
        )

    def closer(self, role: Column) -> Column:
        role_closers = (
            when(role == name, closer) for name, (_, closer) in self.roles.items()
        )
        return coalesce(*role_closers, lit(self.other_role[2]))

    def placeholder(self, kind: Column, number: Column) -> Column:
        return format_string("<|%s_%d|>", kind, number)

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into turns, each with ``role``, ``placeholders`` and the unescaped ``texts`` around them."""
        raw_turns = split(
            replace(formatted, lit(self.begin)),
            "|".join(map(re.escape, sorted(self._closers()))),
        )
        return transform(F.slice(raw_turns, 1, size(raw_turns) - 1), self._parse_turn)

    def _parse_turn(self, turn: Column) -> Column:
        def strip_prefix(marker: str) -> Column:
            return substr(turn, lit(len(marker) + 1))

        def build_turn(role: Column, body: Column) -> Column:
            texts = transform(
                split(body, f"<{_PLACEHOLDER_SUFFIX_PATTERN}"), self.unescape
            )
            placeholders = regexp_extract_all(
                body, lit(f"<{_PLACEHOLDER_SUFFIX_PATTERN}"), 0
            )
            return struct(
                role.alias("role"),
                texts.alias("texts"),
                placeholders.alias("placeholders"),
            )

        role_prefix, role_suffix, _ = self.other_role
        role_name = self.unescape(
            substring_index(strip_prefix(role_prefix), role_suffix, 1)
        )
        parsed = when(
            turn.startswith(role_prefix),
            build_turn(role_name, substring_index(turn, role_suffix, -1)),
        )
        for role, (opener, _) in sorted(
            self.roles.items(), key=lambda item: not item[1][0]
        ):
            parsed = parsed.when(
                turn.startswith(opener), build_turn(lit(role), strip_prefix(opener))
            )
        return parsed

    def _closers(self) -> set[str]:
        return {closer for _, closer in self.roles.values()} | {self.other_role[2]}

    def _markers(self) -> list[str]:
        return sorted({self.begin, *self.other_role}.union(*self.roles.values()) - {""})

    def _control_start(self) -> str:
        """Build a regex that matches the first character of a control string, whether escaped or not."""
        suffixes_by_char = {"<": [_PLACEHOLDER_SUFFIX_PATTERN]}
        for marker in self._markers():
            suffixes_by_char.setdefault(marker[0], []).append(re.escape(marker[1:]))
        patterns = (
            rf"{re.escape(char)}(?=\\*+(?:{'|'.join(suffixes)}))"
            for char, suffixes in suffixes_by_char.items()
        )
        return f"({'|'.join(patterns)})"


INSTRUCT_TEMPLATE = ChatTemplate(
    "<s>",
    {
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
)
