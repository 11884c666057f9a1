"""Author and link expressions derived from the ``author``, ``url`` and ``is_self`` columns."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

# Placeholder for a deleted author in messages and stored posts.
NO_AUTHOR = "None"


def author_or_placeholder() -> Column:
    return coalesce("author", lit(NO_AUTHOR))


@cache
def known_author() -> Column:
    """Return the author, or null if deleted, so deleted accounts are not treated as one author."""
    return when(col("author") != NO_AUTHOR, col("author"))


@cache
def is_link_post() -> Column:
    """Return true unless the row is known to be a text post."""
    return ~col("is_self").eqNullSafe(True)


def has_web_url() -> Column:
    return col("url").rlike("(?i)^https?://")


@cache
def domain() -> Column:
    """Extract the lowercase host, stripping one ``www.`` or ``m.`` prefix; null without a web link."""
    host = regexp_extract(lower("url"), r"^https?://(?:www\.|m\.)?([^/:?#]*)", 1)
    return nullif(when(is_link_post(), host), lit(""))


def normalized_url() -> Column:
    """Normalize the link to its domain and path, so variants of an article's URL compare equal."""
    path = "regexp_extract(url, '(?i)^https?://[^/?#]*([^?#]*)', 1)"
    return concat(domain(), expr(f"trim(TRAILING '/' FROM {path})"))
