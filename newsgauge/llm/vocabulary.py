"""Broadcast a tokenizer to the executors and apply it to whole Arrow batches.

Most words in a corpus recur, so each worker tokenizes each distinct word once and caches its token
ids. Texts are then encoded by array lookups.
"""

import json
import os
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from newsgauge.llm.batches import CHUNK_SIZE, chunks, limit_batch_bytes
from newsgauge.operators.joins import MAX_BROADCAST_BYTES

REMEMBERED_BYTES = 48 << 20

_WORDS_PER_CALL = 4096
_WORDS_PER_CHUNK = 65_536
# UTF-8 encodings of all non-ASCII whitespace characters, as integers.
_MULTIBYTE_SPACES = [
    int.from_bytes(chr(code).encode())
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]
# Detects tokenizers whose tokens span word boundaries, which rules out word-by-word encoding.
_PROBE_TEXT = "It's one of the  1000 'odd' words,\n\n e.g. in a  line.\nOr two .  \tÉ e\u0301 \u0301 漢 字 "


class Vocabulary:
    """A handle to a broadcast tokenizer. Only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, path: str, marks: Sequence[str] = ()):
        """Load a ``tokenizers`` JSON file, with truncation and padding disabled.

        ``marks`` are additional special tokens. Any missing from the file get ids after the existing ones.
        Encoding uses many times a text's size in memory, so this also sets a byte limit on the
        session's Arrow batches unless one is already configured.
        """
        limit_batch_bytes(spark)
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.add_special_tokens(list(marks))
        added_tokens = tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in added_tokens.items()
        }
        definition = tokenizer.to_str()
        if len(definition) > MAX_BROADCAST_BYTES:
            raise ValueError(
                f"The tokenizer {path} is too large to send to the executors."
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def codec(self) -> "Codec":
        """Return this worker's codec, cached on the broadcast value so it is reused across tasks."""
        broadcast_value = self._shared.value
        if "codec" not in broadcast_value:
            broadcast_value["codec"] = Codec(broadcast_value["definition"])
        return broadcast_value["codec"]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(directory, name))


class Codec:
    """Encodes and decodes like the ``tokenizers`` library, without adding or skipping special tokens."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._decoder = (json.loads(definition)["decoder"] or {}).get("type")
        self._words = pa.chunked_array([], pa.large_string())
        self._ids = pa.chunked_array([], pa.list_(pa.int32()))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = " ".join([_PROBE_TEXT, *added_tokens, "end"])
        self._by_word = self._encode_words(pa.array([probe]))[
            0
        ].as_py() == self.encode_one(probe)

    def encode_one(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. A null text produces an empty list."""
        texts = texts.fill_null("")
        encode = self._encode_words if self._by_word else self._encode_each
        encoded_chunks = [
            encode(texts[chunk]) for chunk in chunks(pc.binary_length(texts))
        ]
        return pa.chunked_array(encoded_chunks, self._ids.type).combine_chunks()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text. Unknown ids are skipped, and a null list gives null."""
        texts = []
        for chunk in chunks(pc.list_value_length(ids).fill_null(0), CHUNK_SIZE // 8):
            texts.append(pa.array(self._decode_chunk(ids[chunk]), pa.string()))
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encoded_chunks = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = (
                texts[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            encoded_chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.chunked_array(encoded_chunks, self._ids.type).combine_chunks()

    def _encode_words(self, texts: pa.Array) -> pa.ListArray:
        words, first_word_indices = _split_at_word_ends(texts.cast(pa.large_string()))
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(first_word_indices), ids_per_word.values
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each distinct word, caching new words if they fit in the cache."""
        # Build the hash table from the few requested words, and probe it with the much larger cache.
        match_indices = pc.index_in(self._words, distinct_words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        new_words = distinct_words.take(miss_indices)
        new_ids = self._encode_each(new_words)
        ids = pa.concat_arrays(
            [*self._ids.filter(match_indices.is_valid()).chunks, new_ids]
        )
        free_bytes = REMEMBERED_BYTES - self._words.nbytes - self._ids.nbytes
        if len(miss_indices) and new_words.nbytes + new_ids.nbytes <= free_bytes:
            self._words, self._ids = _append_values(
                self._words, new_words
            ), _append_values(self._ids, new_ids)
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _decode_chunk(self, ids: pa.ListArray) -> list[str | None]:
        flat_ids = ids.flatten()
        if self._spellings is None or (pc.max(flat_ids).as_py() or 0) >= len(
            self._spellings
        ):
            decode = self._tokenizer.decode
            return [
                None if row is None else decode(row, False) for row in ids.to_pylist()
            ]
        end_offsets = np.cumsum(pc.list_value_length(ids).fill_null(0))
        tokens = pa.ListArray.from_arrays(
            [0, *end_offsets], self._spellings.take(flat_ids), mask=ids.is_null()
        )
        joined = pc.binary_join(tokens, b"" if self._decoder else b" ").to_pylist()
        return [
            None if data is None else data.decode(errors="replace") for data in joined
        ]

    @cached_property
    def _spellings(self) -> pa.Array | None:
        """Lookup table from token id to bytes, or None if decoding is more than a lookup and join."""
        tokens = [
            self._tokenizer.id_to_token(token_id)
            for token_id in range(self._tokenizer.get_vocab_size())
        ]
        if None in tokens or self._decoder not in (None, "ByteLevel"):
            return None
        alphabet = _byte_alphabet() if self._decoder else {}
        return pa.array(
            (
                bytes(map(alphabet.get, token))
                if alphabet.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        )


def _append_values(values: pa.ChunkedArray, new_values: pa.Array) -> pa.ChunkedArray:
    """Append values, merging them into the last chunk if it is small.

    This keeps the chunk count low without copying large chunks.
    """
    existing_chunks = values.chunks
    if existing_chunks and len(existing_chunks[-1]) < _WORDS_PER_CHUNK:
        new_values = pa.concat_arrays([existing_chunks.pop(), new_values])
    return pa.chunked_array([*existing_chunks, new_values])


def _split_at_word_ends(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends, returning the segments and the index of each text's first segment.

    A word ends where a space or newline follows a non-whitespace character, or where a comma or
    period follows an ASCII letter.
    """
    _, offsets, data = texts.buffers()
    data = data or pa.py_buffer(b"")
    text_offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    content = np.frombuffer(data, np.uint8)[text_offsets[0] : text_offsets[-1]]

    is_boundary = np.zeros(len(content) + 1, bool)
    prev_byte, byte = content[:-1], content[1:]
    is_separator = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(",")) | (byte == ord("."))
    after_letter = (prev_byte | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] = (
        is_separator & (prev_byte > ord(" ")) | is_punctuation & after_letter
    )

    after_non_ascii = np.flatnonzero(is_separator & (prev_byte > 0x7F)) + 1
    suffix = sum(
        content.take(after_non_ascii - 1 - i, mode="clip").astype(int) << 8 * i
        for i in range(3)
    )
    is_boundary[
        after_non_ascii[
            np.isin(suffix, _MULTIBYTE_SPACES)
            | np.isin(suffix & 0xFFFF, _MULTIBYTE_SPACES)
        ]
    ] = False
    is_boundary[text_offsets - text_offsets[0]] = True

    split_offsets = np.flatnonzero(is_boundary) + text_offsets[0]
    segments = pa.LargeStringArray.from_buffers(
        len(split_offsets) - 1, pa.py_buffer(split_offsets), data
    )
    return segments, np.searchsorted(split_offsets, text_offsets)


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by byte-level vocabularies.

    Printable bytes represent themselves, and the rest use code points starting at U+0100.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }
