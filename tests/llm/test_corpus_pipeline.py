from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from newsgauge.llm import packing, recipes
from newsgauge.llm.tables import read_table
from newsgauge.llm.vocabulary import tokenizer_path
from newsgauge.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    make_near_duplicate,
    write_corpus,
)


def collect_doc_ids(df):
    return sorted(row.doc_id for row in df.select("doc_id").collect())


def test_each_stage_drops_targeted_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_texts = [prose(i, 60 + 7 * i) for i in range(120)]
    low_quality_texts = [junk(i, 100) for i in range(120, 150)]
    repetitive_texts = [f"{prose(200, 300)} {prose(200, 63)}"]
    duplicate_texts = [
        clean_texts[5],
        make_near_duplicate(clean_texts[100], 1, 3).replace(". ", ".\n", 25),
    ]
    quality_labels = {doc_id: int(doc_id < 120) for doc_id in range(0, 150, 2)}
    data_dir = write_corpus(
        tmp_path,
        clean_texts + low_quality_texts + repetitive_texts + duplicate_texts,
        quality_labels,
    )

    docs_df = read_table(spark, data_dir, "documents")
    for (_, stage), extra_ids in zip(
        corpus_pipeline.STAGES, ([150, 151, 152], [151, 152], [])
    ):
        filtered_df = materialize(stage(spark, docs_df, data_dir))
        assert filtered_df.schema == docs_df.schema and collect_doc_ids(
            filtered_df
        ) == [*range(120), *extra_ids]
        docs_df = filtered_df

    tokenizer = Tokenizer.from_file(tokenizer_path(recipes.BYTE_TOKENIZER))
    sequences = packing.assemble_sequences(
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    ).collect()
    expected = [
        token for text in clean_texts for token in [*tokenizer.encode(text).ids, 2]
    ]
    assert sorted(token for row in sequences for token in row.ids) == sorted(expected)


def test_each_stage_handles_edge_cases_and_preserves_colliding_columns(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], {})
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(1, 20_000)),
        (20, prose(1, 20_000)),
        (None, prose(2, 50)),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {name: lit("own") for name in ("score", "kept", "ids")}
    )
    for (_, stage), expected_count in zip(
        corpus_pipeline.STAGES, (len(rows), 4, len(rows) - 2)
    ):
        output_rows = stage(spark, docs_df, data_dir).collect()
        assert [(row.score, row.kept, row.ids) for row in output_rows] == [
            ("own",) * 3
        ] * expected_count
    assert corpus_pipeline.pack_sequences(spark, docs_df, data_dir).filter(
        "piece = 0"
    ).count() == len(rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
