import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from newsgauge.llm.batches import CHUNK_SIZE
from newsgauge.llm.shingles import sampled_shingle_set, shingle_sets, full_shingle_set
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose


def assert_overlaps_match_word_ngrams(texts, shingle_size):
    ngram_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        ngram_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    shingle_hashes = [
        hashes.tolist()
        for hashes in shingle_sets(pa.array(texts, pa.string()), shingle_size)
    ]
    assert [len(hashes) for hashes in shingle_hashes] == [
        len(ngrams) for ngrams in ngram_sets
    ]
    overlaps = [len(set(a) & set(b)) for a in shingle_hashes for b in shingle_hashes]
    assert overlaps == [len(a & b) for a in ngram_sets for b in ngram_sets]


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(st.none() | st.text("aAbéÉ  \t\n\x0b\x1c\x00 "), max_size=8),
    st.integers(1, 5),
)
def test_shingle_overlaps_match_word_ngram_overlaps(texts, shingle_size):
    assert_overlaps_match_word_ngrams(texts, shingle_size)


def test_shingle_set_is_independent_of_chunking_and_adjacent_rows():
    oversized_text = f"{'x' * 1000} " * (CHUNK_SIZE // 1000) + prose(1, 40)
    assert_overlaps_match_word_ngrams(
        [*EDGE_CASE_TEXTS, oversized_text, prose(1, 50), *EDGE_CASE_TEXTS[::-1]], 3
    )


def test_equal_sets_have_same_digest_and_sample_reports_full_count(spark):
    docs_df = make_documents_df(
        spark, ["a b a b", "B  A\nb a B", "a b", None, prose(1, 2000)]
    )
    rows = sorted(
        docs_df.select(
            "doc_id", full_shingle_set("text", 2), sampled_shingle_set("text", 2, 30)
        ).collect()
    )
    digests = [full_set.digest for _, full_set, _ in rows]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 4]
    for _, full_set, sampled_set in rows:
        assert sampled_set.n_shingles == full_set.n_shingles == len(full_set.shingles)
        assert sampled_set.shingles == [
            shingle for shingle in full_set.shingles if shingle % 100 < 30
        ]


def test_invalid_utf8_bytes_are_treated_as_word_characters(spark):
    # Intentionally malformed UTF-8: two different invalid bytes around the letter "a".
    text = unhex(lit("FF206120FE")).cast("string")
    assert spark.range(1).select(full_shingle_set(text, 1).n_shingles).first()[0] == 3
