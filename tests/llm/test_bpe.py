from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrow_udf, lit, lpad
from tokenizers import Tokenizer, decoders, models

from newsgauge.llm import bpe
from newsgauge.llm import vocabulary as vocabulary_module
from newsgauge.llm.batches import CHUNK_SIZE
from newsgauge.llm.recipes import BYTE_TOKENIZER, WORD_TOKENIZER
from newsgauge.llm.vocabulary import Codec, Vocabulary, tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
FRAGMENTS = [
    *["a", "ab", "the", "ing", " ", "\n", "\t", "'", "'s", "'ll", "1", "!", "="],
    *["<|", "|>", "<|endoftext|>"],
    *[
        "é",
        "e\u0301",
        "\u0323",
        "İ",
        "Σ",
        "漢",
        "😀",
        "\u00a0",
        "\u3000",
        "\u1100",
        "\u1161",
        "\x1c",
        "à",
    ],
]
# Long runs of one fragment cause a split to change tokens far from the boundary.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.builds(
        str.__mul__,
        st.sampled_from(FRAGMENTS),
        st.sampled_from([1, 1, 1, 2, 3, 45, 150]),
    ),
    max_size=25,
).map("".join)


@cache
def library(name):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def codec(name):
    return Codec(Path(tokenizer_path(name)).read_text())


def get_expected_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


@parametrize_tokenizers
@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=EDGE_CASE_TEXT_STRATEGY, leaf_chars=st.integers(1, 400))
def test_concatenated_chunks_match_full_text_encoding(name, text, leaf_chars):
    chunks = [
        text[start : start + leaf_chars]
        for start in range(0, len(text) + 1, leaf_chars)
    ]
    spans = [
        bpe.Span(chunk, np.array(get_expected_token_ids(name, chunk), np.int32))
        for chunk in chunks
    ]
    assert bpe.concatenate(
        spans, codec(name).encode_one
    ).ids.tolist() == get_expected_token_ids(name, text)


@parametrize_tokenizers
@settings(max_examples=200, deadline=None, derandomize=True)
@given(texts=st.lists(st.none() | EDGE_CASE_TEXT_STRATEGY, max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    encoded = codec(name).encode(pa.array(["skipped", *texts], pa.string())[1:])
    assert encoded.to_pylist() == [get_expected_token_ids(name, text) for text in texts]


@parametrize_tokenizers
@settings(max_examples=100, deadline=None, derandomize=True)
@given(ids=st.lists(st.integers(0, 300) | st.integers(49_400, 50_260), max_size=12))
def test_decoding_matches_reference_tokenizer(name, ids):
    decoded = codec(name).decode(pa.array([[1], ids, None], pa.list_(pa.int32()))[1:])
    assert decoded.to_pylist() == [
        library(name).decode(ids, skip_special_tokens=False),
        None,
    ]


def test_concatenate_reencodes_only_boundary_window():
    text, reencoded_texts = prose(1, 5000), []
    halves = [text[:10_001], text[10_001:]]
    spans = [
        bpe.Span(half, np.array(get_expected_token_ids(BYTE_TOKENIZER, half)))
        for half in halves
    ]
    bpe.concatenate(
        spans,
        lambda window: reencoded_texts.append(window)
        or get_expected_token_ids(BYTE_TOKENIZER, window),
    )
    assert sum(map(len, reencoded_texts)) <= 4 * bpe.FIRST_WINDOW_CHARS


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(vocabulary_module, "REMEMBERED_BYTES", 200)
    new_codec = Codec(library(BYTE_TOKENIZER).to_str())
    for text in (prose(seed, 500) for seed in range(3)):
        assert new_codec.encode(pa.array([text])).to_pylist() == [
            get_expected_token_ids(BYTE_TOKENIZER, text)
        ]
        assert len(new_codec._words) < 100


def test_encodes_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    tokenizer.decoder = decoders.Fuse()
    new_codec = Codec(tokenizer.to_str())
    encoded = new_codec.encode(pa.array(["e e"]))
    assert (encoded.to_pylist(), new_codec.decode(encoded).to_pylist()) == (
        [[2, 0]],
        ["e e"],
    )


@parametrize_tokenizers
def test_encodes_and_decodes_edge_case_long_and_duplicate_rows(spark, name):
    long_texts = [
        prose(1, 20_000),
        "a" * 5001,
        "漢字" * 900,
        " " * 3000,
        "<|endoftext|>" * 200,
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        (50, long_texts[1]),
        (50, long_texts[1]),
        (50, long_texts[2]),
        (None, long_texts[2]),
    ]
    vocabulary = Vocabulary(spark, tokenizer_path(name))
    docs_df = make_documents_df(spark, rows).withColumns(
        {"ids": lit(1), "digest": lit(2)}
    )
    encoded_df = bpe.encode(docs_df, vocabulary, leaf_chars=300)
    actual_df = encoded_df.withColumn("text", bpe.decode("ids", vocabulary))
    expected = [
        (
            doc_id,
            ids := get_expected_token_ids(name, text),
            library(name).decode(ids, skip_special_tokens=False),
        )
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert bpe.encode(make_documents_df(spark, []), vocabulary).collect() == []


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        tokenizer_path(BYTE_TOKENIZER)


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    @arrow_udf("long")
    def batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    session = spark.newSession()
    Vocabulary(session, tokenizer_path(BYTE_TOKENIZER))
    batch_sizes_df = session.range(1000, numPartitions=1).select(
        batch_bytes(lpad("id", 20_000, "x"))
    )
    assert max(batch_sizes_df.collect())[0] <= CHUNK_SIZE
