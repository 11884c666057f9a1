"""Tokenization and story key expressions for a post's ``title`` and ``text``."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# The classifier's sequence length is 512, including the start and end tokens.
INPUT_LENGTH = 512
INPUT_TOKENS = INPUT_LENGTH - 2


def words(text: Column) -> Column:
    """Split ``text`` into alphanumeric tokens, preserving order and case."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)


@cache
def full_text() -> Column:
    """Build the classifier input by joining title and body with a space, treating nulls as empty."""
    return concat_ws(" ", coalesce("title", lit("")), coalesce("text", lit("")))


@cache
def input_tokens() -> Column:
    """Return a post's tokens, truncated to the classifier's input limit."""
    return F.slice(words(full_text()), 1, INPUT_TOKENS)


@cache
def headline_words() -> Column:
    return words(lower("title"))


@cache
def story() -> Column:
    """Normalize the title's case, punctuation and whitespace to identify a story across posts.

    Return null if the title has no letters or digits.
    """
    normalized = trim(regexp_replace(lower("title"), r"[^\p{L}\p{N}]+", " "))
    return nullif(normalized, lit(""))
