"""Byte-pair encoding and decoding of whole texts, with long texts distributed across tasks.

A long text is split recursively at its midpoint, regardless of token boundaries. The leaves of that
tree are encoded in parallel, then siblings are merged bottom-up. A split can change the adjacent
tokens, so a window around each boundary is re-encoded, doubling in size until its tokens align
with those on both sides.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    log2,
    octet_length,
    posexplode,
    sha2,
    shiftright,
    sort_array,
    struct,
    substr,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type

from newsgauge.llm.batches import chunks
from newsgauge.llm.columns import index_range, null_to_empty
from newsgauge.llm.vocabulary import Vocabulary

LEAF_CHARS = 32_768
FIRST_WINDOW_CHARS = 64
# A token sequence is the canonical encoding of its text if every adjacent pair is canonical, so two
# encodings can be spliced where they overlap. The margin also covers word-boundary context.
MIN_MATCHING_TOKENS = 8

_IDS_PER_DECODING = 1 << 19
_DIGESTS = pa.struct(
    {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
)


class Span(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame, vocabulary: Vocabulary, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Tokenize each whole ``text`` without adding special tokens, and return ``(doc_id, ids)``.

    Texts of up to ``leaf_chars`` characters are encoded map-side; only longer ones are shuffled.
    Each input row produces one output row, even with a null or duplicate id. A null or empty text
    produces no token ids. Other columns are ignored.
    """
    texts_df = docs.select("doc_id", null_to_empty("text").alias("text"))
    is_long = (octet_length("text") > leaf_chars) & (F.length("text") > leaf_chars)
    short_df = texts_df.where(~is_long).select(
        "doc_id", encode_in_single_task("text", vocabulary).alias("ids")
    )

    # The aggregation deduplicates rows, and its shuffle distributes a text's leaves across tasks.
    leaves_df = (
        texts_df.where(is_long)
        .withColumn("digest", sha2("text", 256))
        .select(
            "doc_id",
            "digest",
            posexplode(_split_into_leaves(col("text"), leaf_chars)).alias("no", "text"),
        )
        .groupBy("doc_id", "digest", "no", "text")
        .agg(count("*").alias("n_rows"))
        .withColumn("ids", encode_in_single_task("text", vocabulary))
    )
    long_df = (
        leaves_df.groupBy("doc_id", "digest", "n_rows")
        .agg(sort_array(collect_list(struct("no", "text", "ids"))).alias("leaves"))
        .select("doc_id", "leaves", explode(index_range(col("n_rows").cast("int"))))
        .select("doc_id", _concatenate_leaves("leaves", vocabulary).alias("ids"))
    )
    return short_df.unionByName(long_df)


def encode_in_single_task(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode a text to token ids within one task. A null text produces no ids."""

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return vocabulary.codec().encode(texts)

    return encode_batch(text)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode ``ids`` to text, including special tokens. Nulls are preserved."""

    @arrow_udf("string")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return vocabulary.codec().decode(id_lists)

    return decode_batch(ids)


def round_trip_digests(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for the output of ``encode``.

    The ids are hashed as little-endian 32-bit integers and the decoded text as UTF-8. The digests
    let two runs or tools be compared without moving the ids or text out of the task.
    """

    @arrow_udf(from_arrow_type(_DIGESTS))
    def compute_digests(id_lists: pa.Array) -> pa.Array:
        rows = []
        for chunk in chunks(id_lists.value_lengths(), _IDS_PER_DECODING):
            for ids, text in zip(
                id_lists[chunk], vocabulary.codec().decode(id_lists[chunk])
            ):
                buffers = ids.values.to_numpy().astype("<u4"), text.as_buffer()
                rows.append(
                    (
                        len(ids),
                        *[hashlib.sha256(buffer).hexdigest() for buffer in buffers],
                    )
                )
        return pa.array(rows, _DIGESTS)

    return encoded_df.select("doc_id", compute_digests("ids").alias("digests")).select(
        "doc_id", "digests.*"
    )


def concatenate(spans: Sequence[Span], encode_one: Callable[[str], list[int]]) -> Span:
    """Merge consecutive spans pairwise up a balanced tree into the encoding of their combined text."""
    if len(spans) == 1:
        return spans[0]
    middle = len(spans) // 2
    left = concatenate(spans[:middle], encode_one)
    right = concatenate(spans[middle:], encode_one)
    return Span(left.text + right.text, _merge_span_ids(left, right, encode_one))


def _merge_span_ids(
    left: Span, right: Span, encode_one: Callable[[str], list[int]]
) -> np.ndarray:
    window_chars = FIRST_WINDOW_CHARS
    while True:
        tail_text, head_text = left.text[-window_chars:], right.text[:window_chars]
        tail_ids, head_ids, window_ids = (
            np.array(encode_one(text), np.int32)
            for text in (tail_text, head_text, tail_text + head_text)
        )
        # The window's encoding shares a prefix with its left half's and a suffix with its right half's.
        prefix_len = _common_prefix_length(tail_ids, window_ids)
        suffix_len = _common_prefix_length(
            head_ids[::-1], window_ids[prefix_len:][::-1]
        )
        n_left = len(tail_ids) - prefix_len
        n_right = len(head_ids) - suffix_len
        # Each half must also match its full span for a safety margin beyond the replaced tokens.
        left_matches = (
            _common_prefix_length(tail_ids[::-1], left.ids[::-1])
            >= n_left + MIN_MATCHING_TOKENS
        )
        right_matches = (
            _common_prefix_length(head_ids, right.ids) >= n_right + MIN_MATCHING_TOKENS
        )
        if (left_matches or tail_text == left.text) and (
            right_matches or head_text == right.text
        ):
            boundary_ids = window_ids[prefix_len : len(window_ids) - suffix_len]
            return np.concatenate(
                [left.ids[: len(left.ids) - n_left], boundary_ids, right.ids[n_right:]]
            )
        window_chars *= 2


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


def _split_into_leaves(text: Column, leaf_chars: int) -> Column:
    """Split the text in half repeatedly until no part exceeds ``leaf_chars`` characters."""

    def split_in_half(part: Column) -> Column:
        middle = shiftright(F.length(part), 1)
        return array(F.left(part, middle), substr(part, middle + 1))

    depth = ceil(log2(F.length(text) / leaf_chars)).cast("int")
    return aggregate(
        index_range(depth),
        array(text),
        lambda parts, _: flatten(transform(parts, split_in_half)),
    )


def _concatenate_leaves(leaves_col: str, vocabulary: Vocabulary) -> Column:
    @arrow_udf("array<int>")
    def merge_leaves(leaf_lists: pa.Array) -> pa.Array:
        merged_ids = []
        for leaves in leaf_lists:
            spans = [
                Span(leaf["text"].as_py(), leaf["ids"].values.to_numpy())
                for leaf in leaves.values
            ]
            merged_ids.append(concatenate(spans, vocabulary.codec().encode_one).ids)
        return pa.array(merged_ids, pa.list_(pa.int32()))

    return merge_leaves(leaves_col)
