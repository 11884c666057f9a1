import hashlib
import os
import struct
import zlib

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from newsgauge.llm import queries, queries_sql, recipes
from newsgauge.llm.__main__ import main
from newsgauge.llm.bin_completion import best_fit_decreasing
from newsgauge.llm.tables import read_table
from newsgauge.llm.vocabulary import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_match_sql,
    junk,
    get_executed_plan,
    prose,
    write_corpus,
)

CASES = [
    (queries.similar_documents, queries_sql.SIMILARITY_GROUPS),
    (queries.balanced_shards, queries_sql.SHARD_PLACES),
    (queries.license_findings, queries_sql.NAMED_LICENSES),
    (queries.quality_verdicts, queries_sql.TEXT_MEASURES),
]


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "MIT License, mit_license; General Public License",
        prose(1, 7000),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), texts, {0: 1, 1: None, 3: 0, 7: 1, 99: 1}
    )


def read_column_by_doc_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def encode_corpus(data_dir, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    return tokenizer, {
        doc_id: tokenizer.encode(text or "").ids for doc_id, text in texts.items()
    }


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


@pytest.mark.parametrize(
    "query, sql", CASES, ids=[query.__name__ for query, _ in CASES]
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    assert_columns_match_sql(query(spark, data_dir), sql, data_dir)


def test_round_trip_checksums_match_tokenizers_library(spark, data_dir):
    tokenizer, token_ids_by_doc = encode_corpus(data_dir, recipes.WORD_TOKENIZER)
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(pack_token_ids(token_ids)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(token_ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, token_ids in token_ids_by_doc.items()
    ]
    result_df = queries.token_round_trip(spark, data_dir)
    assert get_executed_plan(result_df).count("digests(encoded(") == 1
    assert sorted(result_df.collect()) == sorted(expected)


def test_packed_pieces_cover_every_document_in_no_more_sequences_than_best_fit(
    spark, data_dir
):
    _, token_ids_by_doc = encode_corpus(data_dir, recipes.BYTE_TOKENIZER)
    rows = queries.packed_pieces(spark, data_dir).orderBy("piece").collect()
    next_offsets = dict.fromkeys(token_ids_by_doc, 0)
    for row in rows:
        token_ids = [*token_ids_by_doc[row.doc_id], 2][
            row.start : row.start + row.length
        ]
        assert (row.start, row.ids_crc32) == (
            next_offsets[row.doc_id],
            zlib.crc32(pack_token_ids(token_ids)),
        )
        next_offsets[row.doc_id] += row.length
    assert next_offsets == {
        doc_id: len(token_ids) + 1 for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert len({row.sequence_id for row in rows}) <= len(
        best_fit_decreasing([row.length for row in rows], 1024)
    )


def test_shards_include_text_checksums(spark, data_dir):
    texts = read_column_by_doc_id(data_dir, "documents", "text")
    actual = {
        row.doc_id: row.text_crc32
        for row in queries.balanced_shards(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: zlib.crc32((text or "").encode()) for doc_id, text in texts.items()
    }


def test_quality_scores_have_high_held_out_recall_for_both_classes(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    for label in (0, 1):
        predicted = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predicted.count(label) >= 0.9 * len(predicted) > 0


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    texts = [(prose if i % 3 else junk)(i, 60) for i in range(80)] + EDGE_CASE_TEXTS
    labels = {doc_id: int(doc_id % 3 > 0) for doc_id in range(80)}
    flipped = {
        doc_id: label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, label in labels.items()
    }
    corpus_dirs = [
        write_corpus(tmp_path_factory.mktemp("corpus"), texts, label_map)
        for label_map in (labels, flipped)
    ]
    original_scores, flipped_scores = (
        queries.quality_scores(spark, path).collect() for path in corpus_dirs
    )
    assert original_scores == flipped_scores


def test_likelihood_ratio_keeps_good_documents_and_rejects_bad_ones(spark, sample_dir):
    labels = read_column_by_doc_id(sample_dir, "labels", "quality")
    rows = (
        queries.quality_verdicts(spark, sample_dir).filter("NOT base_failed").collect()
    )
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        predicted = [row.kept for row in rows if labels.get(row.doc_id) == label]
        assert predicted.count(bool(label)) >= min_recall * len(predicted) > 0


def test_likelihood_ratio_keeps_unlabelled_good_documents_in_small_corpus(spark):
    small_corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    good_ids_df = (
        queries.quality_scores(spark, small_corpus_dir)
        .filter("predicted = 1")
        .select("doc_id")
    )
    rows = (
        queries.quality_verdicts(spark, small_corpus_dir)
        .filter("NOT base_failed")
        .join(good_ids_df, "doc_id")
        .collect()
    )
    assert sum(row.kept for row in rows) >= 0.98 * len(rows) > 100


def test_packing_tokenizes_and_splits_each_document_in_one_python_call(
    spark, sample_dir
):
    plan = get_executed_plan(
        recipes.build_training_pieces(read_table(spark, sample_dir, "documents"))
    )
    assert (plan.count("ArrowEvalPython"), plan.count("cut(encoded(")) == (3, 1)


def test_cli_runs_query(spark, tmp_path):
    main(
        [
            "license_findings",
            write_corpus(tmp_path, ["MIT License"], {}),
            str(tmp_path / "out"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "out")).first().labels == "mit"
