"""The trie against one built from plain dictionaries, with invented chat turns."""

import hashlib
import random
import zlib

import pytest

from tally.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_trie(conversations):
    """Node figures from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        ends = sorted(c for c in ids if len(conversations[c]) == len(node))
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(other) == len(node) + 1 for other in below), sum(other not in parents for other in below),
                     sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other),
                     hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def rebuilt(rows):
    own = {}
    for conv_id, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own.setdefault(conv_id, []).append((role or "", text or ""))
    out = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        out[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    return out


def invented(seed):
    rng, rows = random.Random(seed), []
    for c in range(130, 520):
        if c == 300:
            continue  # a block without its first conversation
        length = rng.choice([1, 2, 3, 4, 8, 12])
        rows += [(c, t if t or rng.random() < 0.9 else None, rng.choice(["user", "assistant", None]),
                  rng.choice(["hi", "how are you?", "", None, "ünï\U0001F600", "x" * rng.randrange(30)]), 5) for t in range(length)]
    rows += [(c, t, "user", "always the same", 5) for c in range(1000, 1100) for t in range(4)]
    return rows


@pytest.mark.parametrize("shard_turns", [10**6, 150, 7])
def test_nodes_equal_plain_trie(spark, shard_turns):
    rows = invented(shard_turns)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = prefix_trie.build(prefix_trie.with_shared_opening(table), shard_turns)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[:2]) == plain_trie(rebuilt(rows))


def test_turnless_and_missing_conversations(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.build(prefix_trie.with_shared_opening(empty)).count() == 0
    # Conversation 103 replaces its only turn by those of conversation 100, which is absent.
    h = {c: zlib.crc32(str(c).encode()) % 6 for c in range(101, 200)}
    short = next(c for c in h if h[c] > 1)
    table = spark.createDataFrame([(short, 0, "user", "gone", 0), (None, 0, "user", "no conversation", 0)], SCHEMA)
    (root,) = prefix_trie.build(prefix_trie.with_shared_opening(table)).collect()
    assert tuple(root) == (short, 0, None, 1, 0, 1, 0, hashlib.sha256(str(short).encode()).hexdigest())


def test_repeated_rows_are_turns_of_their_own(spark):
    table = spark.createDataFrame([(7, 1, "user", "again", 0)] * 3 + [(7, None, None, "first", 0)], SCHEMA)
    (row,) = prefix_trie.turns_of(table).collect()
    assert [t.length for t in row.turns] == [5, 5, 5, 5] and row.turns[1] == row.turns[3] != row.turns[0]
