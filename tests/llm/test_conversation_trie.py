"""The prefix tree against one built in plain Python."""

import hashlib
import random
from collections import defaultdict

import pytest
from invented import words_of

from skylog.llm.conversation_trie import RESULT, conversation_trie

TURNS = "conv_id long, turn long, role string, text string"


def tree_of(conversations):
    """All rows of the tree, from each conversation's list of ``(role, text)``."""
    members, children, below = defaultdict(list), defaultdict(list), {}
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        saved = (len(members[node]) - 1) * len(words_of(node[-1][1])) if node else 0
        leaves = sum(below[c][0] for c in children[node]) or 1
        below[node] = leaves, saved + sum(below[c][1] for c in children[node])
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in own if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        rows.append((own[0], len(node), parent, len(own), len(children[node]), *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def by_key(rows):
    return sorted(rows, key=lambda r: (r[1], r[0], r[3], r[7]))


def turns_of(conversations):
    return [(conv, turn, role, text) for conv, said in conversations.items() for turn, (role, text) in enumerate(said)]


@pytest.fixture(scope="module")
def invented_conversations():
    """Made up: random openings from few turns, a third of all alike, and a very long one."""
    drawn = random.Random(1)
    some = [("user", "hi there"), ("user", ""), ("assistant", "hi there"), ("", "a  b\tc"), ("user", "é" * 50)]
    conversations = {conv: drawn.choices(some, weights=(9, 3, 3, 1, 1), k=drawn.randrange(7)) for conv in range(400)}
    conversations |= {conv: [some[0], some[2], some[0]] for conv in range(400, 600)}
    return conversations | {600: [some[0]] * 300, 601: [some[0]] * 299, -7: [some[3]]}


@pytest.mark.parametrize("partitions", ["1", "8", "50"])
def test_every_node(spark, invented_conversations, partitions):
    turns = spark.createDataFrame(turns_of(invented_conversations), TURNS).repartition(5)
    every = spark.createDataFrame([(conv,) for conv in invented_conversations], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        result = conversation_trie(turns, every)
        assert result.columns == RESULT
        got = result.collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert by_key(map(tuple, got)) == by_key(tree_of(invented_conversations))


def test_nulls_repeated_rows_and_clashing_names(spark):
    rows = [(1, None, "user", "first"), (1, 0, None, None), (1, 0, None, None), (None, 0, "user", "x"), (2, 5, "user", "first")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "'own' AS name", "'own' AS words", "'own' AS path", "'own' AS depth")
    want = tree_of({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")]})
    assert by_key(map(tuple, conversation_trie(turns).collect())) == by_key(want)
    assert conversation_trie(turns.limit(0)).collect() == []
