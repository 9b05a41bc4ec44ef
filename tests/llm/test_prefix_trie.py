"""The prefix trie against a walk over the rebuilt turns. All conversations are made up."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from rowtide.llm import prefix_trie


def walked(rows, base, head):
    """The trie's rows, from whole rebuilt conversations."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {conv: [t[2:] for t in sorted(own)] for conv, own in turns.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        h = head(conv)
        rebuilt = tuple(turns.get(base(conv), [])[:h] + turns[conv][h:])
        ends[rebuilt].append(conv)
        for d in range(len(rebuilt) + 1):
            members[rebuilt[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), children.get(node, 0), leaves[node],
                   saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
                  for node, convs in members.items())


def result(frame):
    return sorted(tuple(-1 if value is None else value for value in row) for row in frame.collect())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    made = [(conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "no", "é😀", ""]))
            for conv in (*range(60), *range(200, 240)) for turn in range(rng.randrange(1, 9))]
    made += [(500 + i, turn, "user", "again") for i in range(40) for turn in range(i)]
    made += [(7, 0, None, None), (7, 0, None, None), (7, None, "user", "first"), (None, 1, "user", "of no conversation")]
    return made + [(100, turn, "user", str(turn)) for turn in range(60)]


def test_the_trie_of_plain_conversations(spark, rows, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SPAN", 7)  # sums go over several spans
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert result(prefix_trie.prefix_trie(table)) == walked(rows, lambda c: c, lambda c: 0)
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_the_trie_of_rebuilt_conversations(spark, rows, tmp_path):
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, chain string")
    table.write.parquet(f"{tmp_path}/conversations.parquet")
    got = result(prefix_trie.conversation_prefixes(spark, str(tmp_path)))
    assert got == walked(rows, lambda c: c - c % 100, lambda c: zlib.crc32(str(c).encode()) % 6)


def test_fingerprints_that_clash_are_made_again(spark, monkeypatch):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "b"), (2, 0, "user", "b"), (2, 1, "user", "a"), (3, 0, "user", "c")]
    real, used = prefix_trie._fingerprinted, []

    def weak_at_first(turns, bases):
        used.append(bases)
        return real(turns, [1] * 4 if len(used) == 1 else bases)

    monkeypatch.setattr(prefix_trie, "_fingerprinted", weak_at_first)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert result(prefix_trie.prefix_trie(table)) == walked(rows, lambda c: c, lambda c: 0)
    assert len(used) == 2
