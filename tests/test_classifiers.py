"""Tests for model loading and inference with each supported classifier type."""

import importlib.util
import sys
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, count, lit, spark_partition_id, when
from tokenizers import Tokenizer, models, pre_tokenizers, processors, trainers

from newsgauge.functions.scores import is_pending
from newsgauge.models import word
from newsgauge.models.network import NetworkModel
from newsgauge.models.scorer import ModelNotFoundError, classify
from newsgauge.models.transformer import TransformerModel, load_folder
from newsgauge.plans import scoring, scoring_sql
from newsgauge.schemas import MODEL_TOKEN, MODEL_UNIT, POST, POST_KEY
from newsgauge.sources.inputs import input_path, read_input
from tests.builders import make_df, append_parquet_file, make_post, values
from tests.expected import assert_matches_sql
from tests.tiny_onnx import build_masked_sum_classifier

TOKEN_LOGITS = np.random.default_rng(0).normal(0, 0.1, (300, 2))
TEXTS = [
    "rates held",
    "",
    "café 🔥 ジフ",
    "storm hits coast " * 400,
    "storm hits coast " * 400 + "cure",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    bpe_tokenizer = Tokenizer(models.BPE())
    bpe_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    trainer = trainers.BpeTrainer(
        vocab_size=len(TOKEN_LOGITS),
        special_tokens=["<s>", "<pad>", "</s>"],
        initial_alphabet=pre_tokenizers.ByteLevel.alphabet(),
    )
    bpe_tokenizer.train_from_iterator(TEXTS, trainer)
    special_tokens = [("<s>", 0), ("</s>", 2)]
    bpe_tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A </s>", special_tokens=special_tokens
    )
    return bpe_tokenizer


@pytest.fixture(params=["tokenizer.json", "vocab.json and merges.txt"])
def model_dir(request, tokenizer, tmp_path) -> str:
    if request.param == "tokenizer.json":
        tokenizer.save(str(tmp_path / "tokenizer.json"))
    else:
        tokenizer.model.save(str(tmp_path))
    (tmp_path / "model.onnx").write_bytes(build_masked_sum_classifier(TOKEN_LOGITS))
    return str(tmp_path)


def compute_expected_score(tokenizer, title, text) -> float:
    token_ids = tokenizer.encode(
        f"{title or ''} {text or ''}", add_special_tokens=False
    ).ids
    true_logit, fake_logit = TOKEN_LOGITS[[0, *token_ids[:510], 2]].sum(axis=0)
    return 1 / (1 + np.exp(true_logit - fake_logit))


def test_transformer_scores_texts_independently_and_truncates_to_512_tokens(
    spark, tokenizer, model_dir
):
    posts_df = make_df(
        spark,
        [make_post(f"p{n:02}", text=text) for n, text in enumerate(TEXTS * 8)],
        POST,
    )
    scored_df = classify(posts_df, TransformerModel.load(spark, model_dir))
    expected = [
        compute_expected_score(tokenizer, "rates held", text) for text in TEXTS * 8
    ]
    assert [p for _, p in values(scored_df, "post_id", "prob_fake")] == pytest.approx(
        expected, rel=1e-3
    )
    assert (
        scored_df._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("model_dir", ["tokenizer.json"], indirect=True)
def test_transformer_job_scores_only_pending_posts(
    spark, crowded_dir, tokenizer, model_dir
):
    result_df = scoring.score_with_transformer(spark, crowded_dir, model_dir)
    posts_df = read_input(spark, crowded_dir, "posts").withColumn(
        "was_pending", is_pending()
    )
    expected = [
        (
            compute_expected_score(tokenizer, row.title, row.text)
            if row.was_pending
            else row.prob_fake
        )
        for row in posts_df.orderBy(*POST_KEY).collect()
    ]
    actual = [row.prob_fake for row in result_df.orderBy(*POST_KEY).collect()]
    assert actual == pytest.approx(expected, rel=1e-3, nan_ok=True)


def test_model_loaded_from_table_matches_unbatched_onnx_runtime_scores(
    spark, sample_dir
):
    model_files = pq.read_table(input_path(sample_dir, "model_files")).to_pydict()
    contents = dict(zip(model_files["file_name"], model_files["content"]))
    model_tokenizer = Tokenizer.from_buffer(contents["tokenizer.json"])
    model_tokenizer.enable_truncation(512)
    session = onnxruntime.InferenceSession(contents["model.onnx"])

    def score_row(row) -> float:
        token_ids = np.array(
            [model_tokenizer.encode(f"{row.title or ''} {row.text or ''}").ids]
        )
        inputs = {"input_ids": token_ids, "attention_mask": np.ones_like(token_ids)}
        true_logit, fake_logit = session.run(None, inputs)[0][0]
        return 1 / (1 + np.exp(true_logit - fake_logit))

    pending_df = (
        read_input(spark, sample_dir, "posts").filter(is_pending()).drop("prob_fake")
    )
    rows = pending_df.join(
        scoring.score_with_transformer(spark, sample_dir), POST_KEY, "left"
    ).collect()
    assert [row.prob_fake for row in rows] == pytest.approx(
        list(map(score_row, rows)), abs=1e-4
    )


def test_checkpoint_inference_uses_torch_and_transformers(
    tokenizer, tmp_path, monkeypatch
):
    class Tensor(np.ndarray):
        """Stub of the tensor methods the loader calls, since torch may not be installed."""

        to = float = cpu = numpy = lambda self, *device: self

    def forward(input_ids, attention_mask):
        logits = (TOKEN_LOGITS[input_ids] * attention_mask[..., None]).sum(axis=1)
        return SimpleNamespace(logits=logits)

    checkpoints = {str(tmp_path): SimpleNamespace(to={"cpu": forward}.__getitem__)}
    auto_model_stub = SimpleNamespace(from_pretrained=checkpoints.__getitem__)
    torch_stub = SimpleNamespace(
        set_num_threads=int,
        cuda=SimpleNamespace(is_available=lambda: False),
        inference_mode=lambda: lambda func: func,
        from_numpy=lambda array: array.view(Tensor),
    )
    monkeypatch.setitem(sys.modules, "torch", torch_stub)
    transformers_stub = SimpleNamespace(
        AutoModelForSequenceClassification=auto_model_stub
    )
    monkeypatch.setitem(sys.modules, "transformers", transformers_stub)
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    logits = load_folder(str(tmp_path), 512, 1)(
        np.array([f" {text}" for text in TEXTS])
    )
    expected = [compute_expected_score(tokenizer, None, text) for text in TEXTS]
    assert list(1 / (1 + np.exp(logits[:, 0] - logits[:, 1]))) == pytest.approx(
        expected, rel=1e-3
    )


@pytest.mark.skipif(
    importlib.util.find_spec("torch") is not None, reason="torch is installed"
)
def test_checkpoint_without_torch_reports_missing_dependencies(
    spark, tokenizer, tmp_path
):
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    (tmp_path / "config.json").write_text("{}")
    with pytest.raises(PythonException, match="need torch and transformers"):
        classify(
            make_df(spark, [make_post("a")], POST),
            TransformerModel.load(spark, str(tmp_path)),
        ).collect()


def test_loading_missing_or_empty_model_raises(spark, crowded_dir, tmp_path):
    append_parquet_file(tmp_path / "empty", [], MODEL_TOKEN)
    tokens_path = input_path(crowded_dir, "model_tokens")
    for path in (str(tmp_path / "missing"), str(tmp_path / "empty")):
        with pytest.raises(ModelNotFoundError):
            word.WordModel.load(spark, path)
        with pytest.raises(ModelNotFoundError):
            NetworkModel.load(spark, tokens_path, path)
        with pytest.raises(ModelNotFoundError):
            TransformerModel.load(spark, path)
        with pytest.raises(ModelNotFoundError):
            TransformerModel.from_table(spark, path)


def test_network_with_300_hidden_units_matches_numpy(spark, tmp_path):
    rng = np.random.default_rng(1)
    embeddings, input_weights = (
        rng.normal(size=(n, 16)).astype(np.float32) for n in (2, 300)
    )
    biases, output_weights = rng.normal(0, 0.1, (2, 300))
    tokens = [
        dict(token=token, embedding=embedding)
        for token, embedding in zip(["rates", "held"], embeddings)
    ]
    units = [
        dict(
            unit_id=n,
            bias=biases[n],
            in_weights=input_weights[n],
            out_true=0.0,
            out_fake=output_weights[n],
        )
        for n in range(300)
    ]
    append_parquet_file(tmp_path / "tokens", tokens, MODEL_TOKEN)
    append_parquet_file(tmp_path / "units", units, MODEL_UNIT)
    model = NetworkModel.load(spark, str(tmp_path / "tokens"), str(tmp_path / "units"))
    scored_df = classify(
        make_df(
            spark, [make_post("a", text="unknown"), make_post("b", title=None)], POST
        ),
        model,
    )
    mean_embeddings = np.array([embeddings.mean(axis=0), np.zeros(16)])
    expected = 1 / (
        1
        + np.exp(-np.tanh(mean_embeddings @ input_weights.T + biases) @ output_weights)
    )
    assert [p for _, p in values(scored_df, "post_id", "prob_fake")] == pytest.approx(
        expected, abs=1e-6
    )


def test_join_spreads_hot_token_across_partitions_when_vocabulary_is_too_large_to_broadcast(
    spark, crowded_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    model = word.WordModel.load(session, input_path(crowded_dir, "model_tokens"))
    hot_token, rare_token = values(model.vocabulary.entries, "token")[:2]
    posts_df = session.range(12_000).withColumns(
        {
            "title": lit(hot_token),
            "text": when(col("id") % 100 == 0, f"{rare_token} unknown"),
        }
    )
    broadcast_scores = values(model.probabilities(posts_df, ["id"]), "id", "prob_fake")
    model.vocabulary.n_bytes = 1 << 40
    assert (
        values(model.probabilities(posts_df, ["id"]), "id", "prob_fake")
        == broadcast_scores
    )
    joined_df = model.occurrences(posts_df, ["id"]).withColumn(
        "task", spark_partition_id()
    )
    assert (
        max(values(joined_df.groupBy("task").agg(count("weight").alias("n")), "n"))
        < 6000
    )


def test_tokenize_matches_sql_when_vocabulary_is_too_large_to_inline(
    spark, crowded_dir, word_model
):
    tokenized_df = word.tokenize(
        read_input(spark, crowded_dir, "posts"), word_model, max_inline_bytes=0
    )
    assert_matches_sql(tokenized_df, scoring_sql.TOKENIZED_POSTS, crowded_dir)
