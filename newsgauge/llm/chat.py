"""Format conversations as prefix trees, so that shared leading turns are trained on once.

Conversations are sorted by their turns. That puts them in the depth-first order of their tree, so
each adds only the turns after its common prefix with the previous one. The sort also avoids skew:
a system prompt shared by a third of all conversations is spread over as many tasks as needed.

Each tree is one row with:

- ``input_ids``, ``loss_mask``: its tokens, and whether each contributes to the training loss.
- ``position_ids``: each token's position in any conversation that contains it.
- ``nodes``: each turn's token range [``start``, ``end``), its ``parent`` node, and the token
  intervals of its ``ancestors``. A token attends to those and to the earlier tokens of its turn.
- ``conversations``: each ``conv_id`` with the ``node`` of its last turn.
"""

from collections.abc import Iterable, Iterator
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    flatten,
    inline,
    isnull,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

from newsgauge.functions.lookup import bind
from newsgauge.llm.bpe import decode
from newsgauge.llm.chat_template import ChatTemplate
from newsgauge.llm.columns import add_fields, null_to_empty
from newsgauge.llm.vocabulary import Codec, Vocabulary

TREE_SCHEMA = """input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    nodes array<struct<
        start: int, end: int, parent: int, ancestors: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, node: int>>"""

_TREES_PER_BATCH = 256


class ChatFormat:
    """A chat template and a tokenizer. Round trips are exact if the tokenizer is lossless."""

    def __init__(
        self,
        spark: SparkSession,
        tokenizer_path: str,
        template: ChatTemplate = ChatTemplate(),
    ):
        self.vocabulary = Vocabulary(spark, tokenizer_path, template.marks)
        control_tokens = sorted(
            {*template.other_controls, *self.vocabulary.special_ids} - {*template.marks}
        )
        self.template = replace(template, other_controls=control_tokens)

    def prefix_trees(
        self, turns: DataFrame, max_tokens: int = 8192, max_conversations: int = 256
    ) -> DataFrame:
        """Build trees from rows of ``conv_id``, ``turn``, ``role`` and ``text``, ignoring other columns.

        Every conversation is in exactly one tree. A tree ends at either limit or at a partition boundary,
        and the next repeats the shared turns. An oversized conversation gets its own tree, untruncated.

        Each row is a turn, including duplicates. Null turn numbers sort last, and ties are broken by role
        and text. A null role or text is treated as empty. Rows with a null ``conv_id`` are dropped.
        """
        turn = struct(
            isnull("turn"),
            "turn",
            null_to_empty("role").alias("role"),
            null_to_empty("text").alias("text"),
        )

        def escape_turn(row: Column) -> Column:
            return struct(
                self.template.escape(row.role).alias("role"),
                self.template.escape(row.text).alias("text"),
                (row.role == self.template.learned_role).alias("is_learned"),
            )

        path = transform("turns", lambda row: xxhash64(row.role, row.text))
        sorted_df = (
            turns.where(col("conv_id").isNotNull())
            .groupBy(col("conv_id").cast("long").alias("conv_id"))
            .agg(sort_array(collect_list(turn)).alias("turns"))
            .withColumn("path", path)
            .orderBy("path", "conv_id")
            .select("conv_id", transform("turns", escape_turn).alias("turns"))
        )
        schema = DataType.fromDDL(TREE_SCHEMA)
        build_partition_trees = partial(
            _build_trees,
            vocabulary=self.vocabulary,
            marks=[
                self.vocabulary.special_ids[delimiter]
                for delimiter in self.template.marks
            ],
            max_tokens=max_tokens,
            max_conversations=max_conversations,
            schema=to_arrow_schema(schema),
        )
        return sorted_df.mapInArrow(build_partition_trees, schema)

    def read_back(self, trees: DataFrame) -> DataFrame:
        """Decode each conversation from the trees alone, using the tokens visible to its last token.

        Returns ``conv_id``, the ``formatted`` text, its ``turns`` of role and text, and ``loss_text``,
        the text selected by the loss mask. The last two are unescaped.
        """
        node = col("nodes")[col("node")]
        intervals = array_append(
            node.ancestors, struct(node.start.alias("start"), node.end.alias("end"))
        )

        def gather_visible(array_col: str) -> Column:
            slices = transform(
                intervals,
                lambda span: F.slice(array_col, span.start + 1, span.end - span.start),
            )
            return flatten(slices)

        ids = gather_visible("input_ids")
        loss_ids = bind(
            gather_visible("loss_mask"),
            lambda mask: F.filter(ids, lambda _, idx: mask[idx]),
        )
        paths_df = add_fields(
            trees.select("input_ids", "loss_mask", "nodes", inline("conversations")),
            struct(ids.alias("ids"), loss_ids.alias("learned")),
        )
        return paths_df.select(
            "conv_id",
            decode("ids", self.vocabulary).alias("formatted"),
            self.template.unescape(decode("learned", self.vocabulary)).alias(
                "loss_text"
            ),
        ).withColumn("turns", self.template.parse(col("formatted")))


class _Turn(NamedTuple):
    ids: np.ndarray
    loss_mask: np.ndarray


class _Tree:
    """A prefix tree builder. ``path`` holds the nodes of the most recently added conversation."""

    def __init__(self) -> None:
        self.turns: list[_Turn] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[int] = []
        self.n_tokens = 0

    def n_shared(self, turns: list[_Turn]) -> int:
        """Return the length of the common prefix of ``turns`` and the current path."""
        count = 0
        for node, turn in zip(self.path, turns):
            if not np.array_equal(self.turns[node].ids, turn.ids):
                break
            count += 1
        return count

    def add(self, conv_id: int, turns: list[_Turn]) -> None:
        del self.path[self.n_shared(turns) :]
        for turn in turns[len(self.path) :]:
            parent = self.path[-1] if self.path else None
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(turn.ids)
            ancestors = (
                [] if parent is None else self._intervals_through(self.nodes[parent])
            )
            self.path.append(len(self.nodes))
            self.nodes.append(
                dict(start=start, end=self.n_tokens, parent=parent, ancestors=ancestors)
            )
            self.turns.append(turn)
        self.conversations.append(dict(conv_id=conv_id, node=self.path[-1]))

    def as_row(self) -> dict:
        offsets = [
            sum(end - start for start, end in node["ancestors"]) for node in self.nodes
        ]
        positions = [
            np.arange(len(turn.ids), dtype=np.int32) + offset
            for turn, offset in zip(self.turns, offsets)
        ]
        return dict(
            input_ids=np.concatenate([turn.ids for turn in self.turns]),
            position_ids=np.concatenate(positions),
            loss_mask=np.concatenate([turn.loss_mask for turn in self.turns]),
            nodes=self.nodes,
            conversations=self.conversations,
        )

    @staticmethod
    def _intervals_through(node: dict) -> list[tuple[int, int]]:
        """Return the token intervals of a node and its ancestors, merging adjacent intervals."""
        ancestors = node["ancestors"]
        if ancestors and ancestors[-1][1] == node["start"]:
            return [*ancestors[:-1], (ancestors[-1][0], node["end"])]
        return [*ancestors, (node["start"], node["end"])]


def _build_trees(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    marks: list[int],
    max_tokens: int,
    max_conversations: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    tree, output_rows = _Tree(), []
    for batch in batches:
        for conv_id, turns in _tokenize_conversations(batch, vocabulary.codec(), marks):
            n_shared = tree.n_shared(turns)
            n_new_tokens = sum(len(turn.ids) for turn in turns[n_shared:])
            fits = not n_new_tokens or tree.n_tokens + n_new_tokens <= max_tokens
            if tree.nodes and not (
                n_shared and fits and len(tree.conversations) < max_conversations
            ):
                output_rows.append(tree.as_row())
                tree = _Tree()
            tree.add(conv_id, turns)
            if len(output_rows) == _TREES_PER_BATCH:
                yield pa.RecordBatch.from_pylist(output_rows, schema)
                output_rows = []
    if tree.nodes:
        yield pa.RecordBatch.from_pylist([*output_rows, tree.as_row()], schema)


def _tokenize_conversations(
    batch: pa.RecordBatch, codec: Codec, marks: list[int]
) -> Iterator[tuple[int, list[_Turn]]]:
    start, separator, end = np.array(marks, np.int32)[:, None]
    rows = batch["turns"].flatten()
    roles = codec.encode(rows.field("role"))
    texts = codec.encode(rows.field("text"))

    def build_turn(
        role: pa.ListScalar, text: pa.ListScalar, include_in_loss: bool
    ) -> _Turn:
        ids = np.concatenate(
            [start, role.values.to_numpy(), separator, text.values.to_numpy(), end]
        )
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[len(role) + 2 : -1] = include_in_loss
        return _Turn(ids, loss_mask)

    turns = map(build_turn, roles, texts, rows.field("is_learned").to_pylist())
    turn_counts = batch["turns"].value_lengths().to_pylist()
    for conv_id, n_turns in zip(batch["conv_id"].to_pylist(), turn_counts):
        yield conv_id, [next(turns) for _ in range(n_turns)]
