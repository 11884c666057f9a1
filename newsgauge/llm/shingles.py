"""Hash each text's distinct word shingles to 64 bits, giving its row of the document-shingle matrix.

Texts are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words than the shingle
width produces one shingle, and a null or blank text produces none.

Spark interprets the lambdas of array functions once per element. To avoid that cost, texts are split
in batches with Arrow, each distinct word is hashed once, and shingle hashing is vectorized.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from newsgauge.llm.batches import chunks

_HASHES = pa.list_(pa.int64())
# 2**64 divided by the golden ratio: an odd multiplier that mixes each bit into the higher bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def full_shingle_set(text: Column | str, width: int) -> Column:
    """Return ``n_shingles``, the sorted ``shingles``, and a ``digest`` that identifies the set."""

    @arrow_udf("n_shingles long, shingles array<long>, digest binary")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = list(shingle_sets(texts, width))
        return _as_struct(
            n_shingles=pa.array(map(len, hash_sets), pa.int64()),
            shingles=pa.array(hash_sets, _HASHES),
            digest=pa.array(
                [hashlib.sha224(hashes).digest() for hashes in hash_sets], pa.binary()
            ),
        )

    return compute_shingles(text)


def sampled_shingle_set(text: Column | str, width: int, percent: int) -> Column:
    """Return the full set's ``n_shingles``, and its ``shingles`` in a fixed ``percent`` of the hash space."""

    @arrow_udf("n_shingles long, shingles array<long>")
    def sample_shingles(texts: pa.Array) -> pa.Array:
        hash_sets = list(shingle_sets(texts, width))
        return _as_struct(
            n_shingles=pa.array(map(len, hash_sets), pa.int64()),
            shingles=pa.array(
                [hashes[hashes % 100 < percent] for hashes in hash_sets], _HASHES
            ),
        )

    return sample_shingles(text)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, deduplicated hashes of each text's ``width``-word shingles."""
    for chunk in chunks(pc.binary_length(texts).fill_null(0)):
        word_hashes, n_words = _hash_words(texts[chunk])
        n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
        word_hashes = np.insert(
            word_hashes, np.repeat(np.cumsum(n_words), n_padding), 0
        )
        hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
        for offset in range(width):
            hashes = (hashes ^ (hashes >> 32)) * np.uint64(
                _HASH_MULTIPLIER
            ) + word_hashes[offset : offset + len(hashes)]
        # Exclude shingles that cross the boundary between two texts.
        for start, end in pairwise([0, *np.cumsum(n_words + n_padding).tolist()]):
            doc_hashes = np.sort(
                hashes[start : max(end - width + 1, start)].view(np.int64)
            )
            yield np.concatenate(
                [doc_hashes[:1], doc_hashes[1:][doc_hashes[1:] != doc_hashes[:-1]]]
            )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all word hashes, and the word count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return (
        hashes[words.indices.to_numpy()],
        word_lists.value_lengths().fill_null(0).to_numpy(),
    )


def _as_struct(**fields: pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
