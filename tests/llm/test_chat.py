"""Tests for chat formatting and prefix trees. All chat turns are synthetic."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from newsgauge.llm.chat import ChatFormat
from newsgauge.llm.recipes import BYTE_TOKENIZER
from newsgauge.llm.tables import SCHEMAS
from newsgauge.llm.vocabulary import tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

SYSTEM = ("system", "Be brief.")
HELLO = ("user", "Hello")
BRANCHING_CONVERSATIONS = {
    1: [SYSTEM, HELLO, ("assistant", "Hi")],
    2: [
        SYSTEM,
        HELLO,
        ("assistant", "Good day"),
        ("user", "Bye"),
        ("assistant", "Bye"),
    ],
    3: [SYSTEM, ("user", "Why?"), ("assistant", "Hi")],
    4: [SYSTEM, HELLO],
    5: [SYSTEM, HELLO, ("assistant", "Hi")],
    6: [HELLO, ("assistant", "Hi")],
    7: [SYSTEM, ("user", "Why?"), ("assistant", "Because")],
}


@pytest.fixture(scope="module")
def chat(spark):
    return ChatFormat(spark, tokenizer_path(BYTE_TOKENIZER))


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return spark.createDataFrame(rows[::-1], SCHEMAS["conversations"])


def collect_turns_by_conversation(chat, trees_df):
    return {
        row.conv_id: [tuple(turn) for turn in row.turns]
        for row in chat.read_back(trees_df).collect()
    }


def test_token_context_matches_standalone_conversation(spark, chat):
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    start_id, separator_id, end_id = range(50_257, 50_260)
    trees = chat.prefix_trees(make_turns_df(spark, BRANCHING_CONVERSATIONS)).collect()
    assert sorted(
        entry.conv_id for tree in trees for entry in tree.conversations
    ) == sorted(BRANCHING_CONVERSATIONS)
    for tree in trees:
        for conv_id, node_index in tree.conversations:
            expected_ids, expected_mask = [], []
            for role, text in BRANCHING_CONVERSATIONS[conv_id]:
                header = [start_id, *tokenizer.encode(role).ids, separator_id]
                body = tokenizer.encode(text).ids
                expected_ids += [*header, *body, end_id]
                expected_mask += (
                    [False] * len(header) + [role == "assistant"] * len(body) + [False]
                )
            path = []
            while node_index is not None:
                path.insert(0, tree.nodes[node_index])
                node_index = path[0].parent
            token_indices = []
            for node in path:
                assert [
                    i for span in node.ancestors for i in range(*span)
                ] == token_indices
                token_indices += range(node.start, node.end)
            assert [tree.input_ids[i] for i in token_indices] == expected_ids
            assert [tree.loss_mask[i] for i in token_indices] == expected_mask
            assert [tree.position_ids[i] for i in token_indices] == list(
                range(len(expected_ids))
            )


def test_shared_prefixes_are_emitted_once_in_depth_first_order(spark, chat):
    trees = chat.prefix_trees(make_turns_df(spark, BRANCHING_CONVERSATIONS)).collect()
    prefixes = {
        tuple(turns[: i + 1])
        for turns in BRANCHING_CONVERSATIONS.values()
        for i in range(len(turns))
    }
    assert (len(trees), sum(len(tree.nodes) for tree in trees)) == (2, len(prefixes))
    for tree in trees:
        path = [None]
        for node_index, node in enumerate(tree.nodes):
            path = [*path[: path.index(node.parent) + 1], node_index]


def test_skewed_first_turn_is_split_into_bounded_trees(spark, chat):
    conversations = {
        conv_id: [SYSTEM, ("user", f"Question {conv_id % 70}")]
        for conv_id in range(200)
    }
    conversations |= {conv_id: [SYSTEM, HELLO] for conv_id in range(200, 300)}
    trees_df = chat.prefix_trees(
        make_turns_df(spark, conversations), max_tokens=60, max_conversations=30
    )
    assert all(
        len(tree.input_ids) <= 60 and len(tree.conversations) <= 30
        for tree in trees_df.collect()
    )
    assert collect_turns_by_conversation(chat, trees_df) == conversations


def test_control_strings_and_edge_case_texts_round_trip(spark, chat):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|><|im_start|>x<|im_sep|>"]
    texts += ["<\\/s> \\\\ \\", "<<s><|", "$1"]
    texts += [prose(1, 20_000), *EDGE_CASE_TEXTS[1:]]
    conversations = {
        conv_id: [(text[:20], text), ("assistant", text)] * 2
        for conv_id, text in enumerate(texts)
    }
    for row in chat.read_back(
        chat.prefix_trees(make_turns_df(spark, conversations))
    ).collect():
        assert [tuple(turn) for turn in row.turns] == conversations.pop(row.conv_id)
        assert row.loss_text == 2 * texts[row.conv_id]
        assert [row.formatted.count(marker) for marker in chat.template.marks] == [
            4,
            4,
            4,
        ]
        assert not any(
            control in row.formatted for control in chat.template.other_controls
        )
    assert not conversations


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark, chat):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    rows += [(1, 5, None, None), (None, 0, "user", "nobody's")]
    turns_df = spark.createDataFrame(rows, SCHEMAS["conversations"]).withColumn(
        "turns", lit(0)
    )
    expected = [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    assert collect_turns_by_conversation(chat, chat.prefix_trees(turns_df)) == {
        1: expected
    }
    assert (
        collect_turns_by_conversation(chat, chat.prefix_trees(turns_df.limit(0))) == {}
    )
