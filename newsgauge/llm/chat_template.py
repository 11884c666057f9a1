"""Special tokens that delimit chat turns, and escaping that prevents special-token injection."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, regexp_replace, split, struct, transform

# Control tokens from other common chat formats. Escaped too, since a model may recognize them.
FOREIGN_CONTROL_TOKENS = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``start``, role, ``separator``, text, ``end``. Loss applies to ``learned_role`` text."""

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    learned_role: str = "assistant"
    other_controls: Sequence[str] = FOREIGN_CONTROL_TOKENS

    def __post_init__(self) -> None:
        if any(
            len(token) < 2 or "\\" in token
            for token in (*self.marks, *self.other_controls)
        ):
            raise ValueError(
                "Control strings need two characters or more, and no backslash."
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.start, self.separator, self.end

    def escape(self, text: Column) -> Column:
        """Double each backslash, and insert one after the first character of each control token."""
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in ("\\", *self.marks, *self.other_controls)
        ]
        return regexp_replace(text, "|".join(patterns), r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``. Also works on concatenated escaped texts."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of unescaped ``(role, text)`` turns."""

        def parse_turn(turn: Column) -> Column:
            parts = split(turn, f"{re.escape(self.separator)}|{re.escape(self.end)}")
            return struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return transform(
            array_remove(split(formatted, re.escape(self.start)), ""), parse_turn
        )
