"""Builders for small test corpora. All text is synthetic."""

import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from newsgauge.llm.tables import SCHEMAS

SYLLABLES = "ka lo mi ren to sha vi den por lu ste an é ñu ß".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two Words",
    "ÉCOLE École İstanbul ΣΟΦΟΣ e\u0301 \u0301e 漢字 😀😀 no\u00a0break\u2003em \u3000 wide\u0085 next",
    "same line\nsame line\n\n \nsame line\r\nother line",
    "a b c d e a b c d e a b c d e f g h i j k l m n o p",
    "null\x00byte #*$%&|<> back\\slash  it's <|endoftext|>  <|startoftext|>x 1234567",
]


def prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 1, 2, 3])))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text using one of three noise patterns."""
    words = prose(seed, n_words).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def make_near_duplicate(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = rng.choice(["", f"new{rng.randrange(50)}", f"{words[i]} extra"])
    return " ".join(words)


def make_documents_df(spark: SparkSession, texts, n_partitions: int = 2) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, or from texts using their indices as IDs."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(texts)]
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def write_corpus(
    data_dir: Path, texts: list[str | None], quality_labels: dict[int, int | None]
) -> str:
    """Write the documents and labels to ``data_dir`` as Parquet and return its path."""
    docs = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(["web"] * len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or 0 for text in texts], pa.int64()),
    }
    labels = {
        "doc_id": pa.array(quality_labels, pa.int64()),
        "quality": pa.array(quality_labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(docs), data_dir / "documents.parquet")
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def assert_columns_match_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the query on the columns it returns, ignoring row order."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        if os.path.exists(path := f"{data_dir}/{name}.parquet"):
            connection.read_parquet(path).create_view(name)
    expected = connection.sql(sql)
    rows = [tuple(row) for row in actual_df.select(expected.columns).collect()]
    assert sorted(rows, key=repr) == sorted(expected.fetchall(), key=repr)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
