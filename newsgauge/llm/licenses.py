"""Detect license text using templates compiled into word-level finite automata.

A template is text with two kinds of markup:

- ``<<beginOptional>> ... <<endOptional>>`` may be omitted as a whole. Regions may be nested.
- ``<<var;name="...">>`` is a wildcard that matches zero to ``words=N`` words (default 12).

All other text is mandatory and must match word for word.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    arrow_udf,
    coalesce,
    lit,
    sort_array,
    transform,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from newsgauge.functions.lookup import bind
from newsgauge.llm.columns import add_fields
from newsgauge.llm.license_templates import TEMPLATES

VARIABLE_WORDS = 12

_SCAN_RESULT_SCHEMA = """n_words long, matches array<struct<
    template: int, label: string, first_word: long, n_words: long, completeness: double>>"""
_MARKUP = re.compile(r'<<((?:"[^"]*"|[^">])*)>>')
# Lowercases A-Z and replaces every non-alphanumeric ASCII character with a space.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


@dataclass(frozen=True)
class Automaton:
    """NFA in which state ``i`` consumes ``wording[i]`` (None is a wildcard) and the last state accepts.

    ``reach[i]`` is the epsilon closure of state ``i``: itself and all states reached by skipping regions.
    """

    wording: tuple[bytes | None, ...]
    reach: tuple[frozenset[int], ...]
    mandatory: frozenset[bytes]

    @classmethod
    def compile(cls, template: str) -> "Automaton":
        tokens, mandatory, epsilon_edges, open_regions = [], set(), [], []
        for i, part in enumerate(_MARKUP.split(template)):
            tag = part.partition(";")[0]
            if i % 2 == 0:
                words = split_words(part.encode())
                tokens += words
                mandatory.update(() if open_regions else words)
            elif tag == "beginOptional":
                open_regions.append(len(tokens))
            elif tag == "endOptional" and open_regions:
                epsilon_edges.append((open_regions.pop(), len(tokens)))
            elif tag == "var":
                limit_match = re.search(r";words=(\d+)", part)
                end = len(tokens) + (
                    int(limit_match[1]) if limit_match else VARIABLE_WORDS
                )
                epsilon_edges += [(state, end) for state in range(len(tokens), end)]
                tokens += [None] * (end - len(tokens))
            else:
                raise ValueError(f"Unexpected markup <<{part}>>.")
        if open_regions or not mandatory:
            raise ValueError(
                "A template needs mandatory words, and must close its optional regions."
            )

        closures = [frozenset([state]) for state in range(len(tokens) + 1)]
        for start, end in sorted(epsilon_edges, reverse=True):
            closures[start] |= closures[end]
        return cls(tuple(tokens), tuple(closures), frozenset(mandatory))

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int, float]]:
        """Return (start, length, fraction of literals matched) for each match not contained in another."""
        n_literals = sum(word is not None for word in self.wording)
        matches = []
        for start, end, n_matched in self._accepted(words):
            while matches and matches[-1][0] >= start:
                matches.pop()
            matches.append((start, end - start, n_matched / n_literals))
        return matches

    def _accepted(self, words: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
        """Simulate the NFA from all offsets at once, keeping the run with the most literals per state."""
        accept_state = len(self.wording)
        start_words = {self.wording[state] for state in self.reach[0]}
        runs: dict[int, tuple[int, int]] = {}
        for position, word in enumerate(words):
            if word in start_words or None in start_words:
                runs = dict.fromkeys(self.reach[0], (0, position)) | runs
            elif not runs:
                continue
            previous_runs, runs = runs, {}
            for state, (n_matched, start) in previous_runs.items():
                if state < accept_state and self.wording[state] in (word, None):
                    run = n_matched + (self.wording[state] is not None), start
                    for next_state in self.reach[state + 1]:
                        runs[next_state] = max(runs.get(next_state, run), run)
            if accept_state in runs:
                n_matched, start = runs[accept_state]
                yield start, position + 1, n_matched


def scan_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Match ``(label, template)`` pairs against each full ``text`` without a shuffle, adding:

    - ``n_words``: the word count. Words are runs of ASCII alphanumeric and non-ASCII characters.
    - ``matches``: every match, with its template index, label and zero-based word span.
    - ``labels``: the sorted distinct labels of the matches.
    - ``score``: the fraction of its template's optional and mandatory words in the longest match.

    Returns one row per input row. Null or empty text has no words or matches, and the score is 0 if
    nothing matches. Matches of different templates may overlap. Columns with these names are replaced.
    """
    automata = [(label, Automaton.compile(template)) for label, template in templates]
    result_type = DataType.fromDDL(_SCAN_RESULT_SCHEMA)

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = split_words(text)
        distinct_words = set(words)
        return len(words), [
            (template_index, label, *match)
            for template_index, (label, automaton) in enumerate(automata)
            if automaton.mandatory <= distinct_words
            for match in automaton.find(words)
        ]

    @arrow_udf(result_type)
    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [scan_text(bytes(text.as_buffer() or b"")) for text in texts]
        return pa.array(results, to_arrow_type(result_type))

    def add_labels_and_score(result: Column) -> Column:
        sort_keys = transform(
            result.matches, lambda match: array(match.n_words, match.completeness)
        )
        labelled = result.withField("labels", distinct_labels(result.matches))
        return labelled.withField("score", coalesce(array_max(sort_keys)[1], lit(0.0)))

    return add_fields(docs, bind(scan_batch("text"), add_labels_and_score))


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches.label))
