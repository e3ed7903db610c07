"""The trie against one built turn by turn in memory."""

import collections
import hashlib
import random
import re

from pollwise.llm import prefix_trie as trie
from pollwise.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, depth int"


def built(conversations):
    """The rows of the trie of {conv_id: [(role, text), ...]}."""
    members, ends = collections.defaultdict(set), collections.defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        ends[tuple(turns)].append(conv_id)
    children, totals = collections.Counter(node[:-1] for node in members if node), collections.defaultdict(lambda: [0, 0])
    for node, ids in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            totals[node[:depth]][0] += not children[node]
            totals[node[:depth]][1] += (len(ids) - 1) * words
    return sorted((min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], *totals[node],
                   hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()) for node, ids in members.items())


def rows_of(found):
    return sorted((row[0], row[1], -1 if row[2] is None else row[2], *row[3:]) for row in found.collect())


def test_trie_equals_one_built_in_memory(spark, monkeypatch):
    monkeypatch.setattr(trie, "PART_TURNS", 16)
    monkeypatch.setattr(trie, "PART_IDS", 3)
    # Made-up chat turns: a long chain, many equal conversations, and random ones that often begin alike.
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["yes please", "no", "", " two\nwords "]))
    chats = {1: [("user", f"line {i}") for i in range(90)], 2: [("user", f"line {i}") for i in range(40)]}
    chats |= {i: [("user", "hello there")] for i in range(10, 40)}
    chats |= {i: [turn() for _ in range(rng.randint(1, 6))] for i in range(100, 220)}
    rows = [(i, at, role or None, text or None, "clash", 0) for i, turns in chats.items() for at, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    rows += [(None, 0, "user", "of no conversation", "clash", 0)]
    empty = spark.createDataFrame([(500,), (501,), (1,), (None,)], "conv_id long")
    assert rows_of(prefix_trie(spark.createDataFrame(rows, TURNS), empty)) == built(chats | {500: [], 501: []})


def test_turns_without_number_come_first_and_ties_by_text(spark):
    rows = [(1, None, "b", "x"), (1, None, "a", "y"), (1, 0, "c", "z"), (1, 0, "c", "z"), (1, 0, None, None)]
    found = prefix_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert rows_of(found) == built({1: [("a", "y"), ("b", "x"), ("", ""), ("c", "z"), ("c", "z")]})


def test_no_conversations_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
