"""A chat template and its grammar, as column expressions that render, escape and parse.

    conversation := begin turn*
    turn         := opener(role) content closer(role)
                  | other_role content other_text content other_end
    content      := any text without a control string

Content is escaped by inserting a backslash after the first character of a control string, as in
``[\\INST]``. The parser removes one such backslash and leaves all other text unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F


class Escaping(IntEnum):
    """Escaping levels for a turn's content, from least to most aggressive."""

    NOTHING = 0
    CONTROL_STRINGS = 1
    ALSO_ESCAPED_LOOKALIKES = 2


def _default_roles() -> dict[str, tuple[str, str]]:
    return {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    }


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation and its turns.

    Attributes:
        begin: Prefix emitted before the first turn.
        roles: Opening and closing delimiters for each known role. Openers must be unique.
        other: Delimiters for any other role: before its name, before its text and after its text.
    """

    begin: str = "<s>"
    roles: Mapping[str, tuple[str, str]] = field(default_factory=_default_roles)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")

    def __post_init__(self) -> None:
        openers = [self.other[0], *(opener for opener, _ in self.roles.values())]
        if len(set(openers)) < len(openers):
            raise ValueError("each role needs an opener of its own")
        for token in self.control_strings:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} needs two or more characters, and no backslash"
                )
            if sum(token in other for other in self.control_strings) > 1:
                raise ValueError(f"{token!r} is part of another control string")

    @property
    def control_strings(self) -> list[str]:
        """All distinct control strings in the grammar, sorted."""
        tokens = (token for pair in self.roles.values() for token in pair)
        return sorted({self.begin, *self.other, *tokens})

    def escape(self, content: Column, level: Escaping) -> Column:
        """Escape ``content`` at the given ``level``."""
        if level == Escaping.NOTHING:
            return content
        backslashes = r"\\*+" if level == Escaping.ALSO_ESCAPED_LOOKALIKES else ""
        patterns = (
            f"{first}(?={backslashes}{rest})"
            for first, rest in self._by_first_character()
        )
        return F.regexp_replace(content, "|".join(patterns), r"$0\\")

    def unescape(self, content: Column) -> Column:
        """Restore the original text from escaped ``content``."""
        patterns = (
            rf"(?<={first}\\)(?=\\*+{rest})"
            for first, rest in self._by_first_character()
        )
        return F.regexp_replace(content, rf"\\(?:{'|'.join(patterns)})", "")

    def frame(self, role: Column, level: Escaping) -> tuple[Column, Column]:
        """Return the opening and closing delimiters for a turn with the given ``role``."""
        role_prefix, text_prefix, closer = map(F.lit, self.other)
        opener = F.concat(role_prefix, self.escape(role, level), text_prefix)
        for name, tokens in self.roles.items():
            opener = F.when(role == name, tokens[0]).otherwise(opener)
            closer = F.when(role == name, tokens[1]).otherwise(closer)
        return opener, closer

    def parse(self, text: Column) -> Column:
        """Parse a conversation into turns, each with its unescaped ``role`` and ``text``.

        Parsing never backtracks into content. Any text after the last well-formed turn, or the
        whole text if it lacks ``begin``, is returned as one null turn.
        """
        content = self._content_pattern()
        productions = [*self.roles.values(), self.other]
        turn = "|".join(content.join(map(re.escape, tokens)) for tokens in productions)
        grammar = rf"(?s)\G(?:(?:\A{re.escape(self.begin)}|(?!\A))({turn})|.++)"
        return F.transform(
            F.regexp_extract_all(text, F.lit(grammar), 1), self._read_turn
        )

    def _read_turn(self, turn: Column) -> Column:
        def extract_body(opener: str, closer: str) -> Column:
            return turn.substr(
                F.lit(len(opener) + 1), F.length(turn) - len(opener + closer)
            )

        def try_parse(opener: str, role: Column, text: Column) -> Column:
            parsed = F.struct(role.alias("role"), self.unescape(text).alias("text"))
            return F.when(turn.startswith(opener), parsed)

        opener, separator, closer = self.other
        role, text = (
            F.substring_index(extract_body(opener, closer), separator, n)
            for n in (1, -1)
        )
        return F.coalesce(
            *(
                try_parse(tokens[0], F.lit(name), extract_body(*tokens))
                for name, tokens in self.roles.items()
            ),
            try_parse(opener, self.unescape(role), text),
        )

    def _content_pattern(self) -> str:
        # Possessive quantifiers stop Java's regex engine from recursing, regardless of text length.
        first_chars = "".join(first for first, _ in self._by_first_character())
        return (
            f"(?:[^{first_chars}]++|(?!{_regex_alternation(self.control_strings)}).)*+"
        )

    def _by_first_character(self) -> list[tuple[str, str]]:
        """Group control strings by first character, returning (character, suffixes) regex pairs."""
        tokens = self.control_strings
        return [
            (
                re.escape(first),
                _regex_alternation(token[1:] for token in tokens if token[0] == first),
            )
            for first in sorted({token[0] for token in tokens})
        ]


def _regex_alternation(strings: Iterable[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, strings))})"
