"""A pretrained transformer sequence classifier, run on the executors in Arrow batches.

The model folder contains the tokenizer (``tokenizer.json``, or byte-level ``vocab.json`` and
``merges.txt``) and the weights: ``model.onnx`` for ONNX Runtime, falling back to a Hugging Face
checkpoint for ``transformers`` and ``torch``. ``tokenizer.json`` and ``model.onnx`` can also be
stored as rows in a table. Each Python worker loads the model once.
"""

import os
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
from pyspark import SparkFiles, cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length
from pyspark.sql.types import ArrayType, FloatType

from newsgauge.functions.scores import FAKE_CLASS, softmax_share
from newsgauge.functions.text import INPUT_LENGTH, full_text
from newsgauge.models.scorer import ModelNotFoundError, read_parameters
from newsgauge.operators.rows import with_columns_once
from newsgauge.schemas import MODEL_FILE
from newsgauge.sources.files import list_names

MAX_TABLE_MODEL_BYTES = 512 << 20

_TEXTS_PER_CALL = 2048
_TOKENS_PER_PASS = 4096

# Maps token ids and an attention mask, both of shape (batch_size, seq_len), to logits.
_Network = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class TransformerModel:
    """A ``Scorer`` that wraps a column function mapping text to logits."""

    logits: Callable
    fake_class: int = FAKE_CLASS

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        folder: str,
        fake_class: int = FAKE_CLASS,
        max_length: int = INPUT_LENGTH,
    ) -> "TransformerModel":
        """Validate the model folder and make it available to the executors.

        A local path must be mounted on every executor; a URL such as ``hdfs://`` is copied to each.
        """
        file_names = set(list_names(spark, folder))
        if (
            "tokenizer.json" not in file_names
            and not {"vocab.json", "merges.txt"} <= file_names
        ):
            raise ModelNotFoundError(f"There is no tokenizer in {folder}")
        if not file_names & {"model.onnx", "config.json"}:
            raise ModelNotFoundError(
                f"There is neither model.onnx nor a checkpoint in {folder}"
            )

        parsed_url = urlparse(folder.rstrip("/"))
        is_mounted = parsed_url.scheme in ("", "file")
        if not is_mounted:
            spark.sparkContext.addFile(folder, recursive=True)
        path = os.path.abspath(parsed_url.path)
        n_threads = int(spark.conf.get("spark.task.cpus", "1"))

        def make_predict_fn():
            local_path = path if is_mounted else SparkFiles.get(os.path.basename(path))
            return load_folder(local_path, max_length, n_threads)

        return cls._around(make_predict_fn, fake_class)

    @classmethod
    def from_table(
        cls,
        spark: SparkSession,
        path: str,
        fake_class: int = FAKE_CLASS,
        max_length: int = INPUT_LENGTH,
    ) -> "TransformerModel":
        """Take ``tokenizer.json`` and ``model.onnx`` from a ``MODEL_FILE`` table, by broadcast.

        A model of over ``MAX_TABLE_MODEL_BYTES`` belongs in a folder, for ``load``.
        """
        files = read_parameters(spark, path, MODEL_FILE)
        files = files.filter(col("file_name").isin("tokenizer.json", "model.onnx"))
        n_files, n_bytes = files.agg(
            count("content"), F.sum(octet_length("content"))
        ).first()
        if n_files != 2:
            raise ModelNotFoundError(
                f"{path} must hold one tokenizer.json and one model.onnx"
            )
        if n_bytes > MAX_TABLE_MODEL_BYTES:
            raise ValueError(
                f"The model in {path} is too large to broadcast; put it into a folder"
            )
        broadcast_files = spark.sparkContext.broadcast(
            {name: bytes(data) for name, data in files.collect()}
        )
        n_threads = int(spark.conf.get("spark.task.cpus", "1"))

        def make_predict_fn():
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_buffer(broadcast_files.value["tokenizer.json"])
            network = _load_onnx(broadcast_files.value["model.onnx"], n_threads)
            return _build_classifier(tokenizer, network, max_length)

        return cls._around(make_predict_fn, fake_class)

    @classmethod
    def _around(cls, make_predict_fn: Callable, fake_class: int) -> "TransformerModel":
        logits_udf = predict_batch_udf(
            make_predict_fn,
            return_type=ArrayType(FloatType()),
            batch_size=_TEXTS_PER_CALL,
        )
        return cls(logits_udf, fake_class)

    def probabilities(self, posts: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        # Repartition: pending posts are often in only a few files, and inference costs far more than a shuffle.
        spark = posts.sparkSession
        n_cores = spark.sparkContext.defaultParallelism
        n_partitions = max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
        texts = posts.select(*key_cols, full_text().alias("input")).repartition(
            n_partitions, *key_cols
        )
        prob_fake = softmax_share(col("logits"), self.fake_class)
        scored = with_columns_once(texts, logits=self.logits("input"))
        return scored.select(*key_cols, prob_fake.cast("float").alias("prob_fake"))


def load_folder(
    folder: str, max_length: int, n_threads: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Load a model from a local folder and return a function mapping an array of texts to logits."""
    onnx_path = os.path.join(folder, "model.onnx")
    network = (
        _load_onnx(onnx_path, n_threads)
        if os.path.exists(onnx_path)
        else _load_checkpoint(folder, n_threads)
    )
    return _build_classifier(_load_tokenizer(folder), network, max_length)


def _build_classifier(
    tokenizer, network: _Network, max_length: int
) -> Callable[[np.ndarray], np.ndarray]:
    padding = tokenizer.padding or {}
    pad_id = padding.get("pad_id", tokenizer.token_to_id("<pad>") or 0)
    tokenizer.no_padding()
    tokenizer.enable_truncation(max_length)

    def predict_logits(texts: np.ndarray) -> np.ndarray:
        inputs = [tokenizer.encode(text).ids for text in texts]
        lengths = np.array([len(ids) for ids in inputs])
        batches = list(_batch_by_length(lengths))
        results = []
        for batch_indices in batches:
            mask = (
                np.arange(max(lengths[batch_indices].max(), 1))
                < lengths[batch_indices, None]
            )
            ids = np.full(mask.shape, pad_id, dtype=np.int64)
            ids[mask] = np.concatenate([inputs[i] for i in batch_indices])
            results.append(network(ids, mask.astype(np.int64)))
        return np.concatenate(results)[np.argsort(np.concatenate(batches))].astype(
            np.float32
        )

    return predict_logits


def _batch_by_length(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of indices for texts of similar length to minimize padding."""
    remaining = np.argsort(-lengths, kind="stable")
    while len(remaining):
        batch_size = max(1, _TOKENS_PER_PASS // max(lengths[remaining[0]], 1))
        yield remaining[:batch_size]
        remaining = remaining[batch_size:]


def _load_tokenizer(folder: str):
    from tokenizers import Tokenizer, models, pre_tokenizers, processors

    tokenizer_path = os.path.join(folder, "tokenizer.json")
    if os.path.exists(tokenizer_path):
        return Tokenizer.from_file(tokenizer_path)
    vocab_path = os.path.join(folder, "vocab.json")
    merges_path = os.path.join(folder, "merges.txt")
    tokenizer = Tokenizer(models.BPE.from_file(vocab_path, merges_path))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    special_tokens = [
        (token, tokenizer.token_to_id(token)) for token in ("<s>", "</s>")
    ]
    tokenizer.post_processor = processors.TemplateProcessing(
        "<s> $A </s>", special_tokens=special_tokens
    )
    return tokenizer


def _load_onnx(path_or_bytes: str | bytes, n_threads: int) -> _Network:
    import onnxruntime

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = n_threads
    available = onnxruntime.get_available_providers()
    providers = [
        p for p in ("CUDAExecutionProvider", "CPUExecutionProvider") if p in available
    ]
    session = onnxruntime.InferenceSession(path_or_bytes, options, providers)
    input_names = [model_input.name for model_input in session.get_inputs()]

    def forward(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return session.run(None, {name: inputs[name] for name in input_names})[0]

    return forward


def _load_checkpoint(folder: str, n_threads: int) -> _Network:
    try:
        import torch
        import transformers
    except ImportError as error:
        raise ImportError(
            f"{folder} has no model.onnx, so the executors need torch and transformers"
        ) from error

    torch.set_num_threads(n_threads)
    device = "cuda" if torch.cuda.is_available() else "cpu"
    model = transformers.AutoModelForSequenceClassification.from_pretrained(folder).to(
        device
    )

    @torch.inference_mode()
    def forward(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
        ids, mask = (torch.from_numpy(array).to(device) for array in (ids, mask))
        return model(input_ids=ids, attention_mask=mask).logits.float().cpu().numpy()

    return forward
