"""Conversation tries against a plain trie in Python. All turns here are made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from transitlake.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth long, k1 string, chars string"


def place(row):
    _, turn, role, text, *_ = row
    return turn is not None, turn or 0, hashlib.md5(f"{len(role or '')}:{role or ''}:{text or ''}".encode()).hexdigest()


def plain(rows, silent=()):
    turns = {c: [] for c in silent}
    for row in sorted((r for r in rows if r[0] is not None), key=place):
        turns.setdefault(row[0], []).append((row[2] or "", row[3] or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        for d in range(len(turns[conv]) + 1):
            members[tuple(turns[conv][:d])].append(conv)
        ends[tuple(turns[conv])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, who in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(who) - 1) * len(node[-1][1]) if node else 0
    return sorted((m[0], len(n), members[n[:-1]][0] if n else -1, len(m), children[n], leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, m in members.items())


def found(trie):
    return sorted(tuple(-1 if v is None else v for v in r) for r in trie.collect())


def conversations(seed):
    rng = random.Random(seed)
    rows = []
    for conv in range(120):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((conv, turn, rng.choice(["user", "user", None]), rng.choice(["hello", "Hello", "", None, "é漢"]), 9, "x", "y"))
    long = [(t, "user", f"turn {t % 5}") for t in range(90)]
    for conv, cut in ((200, 90), (201, 90), (202, 64), (203, 17)):
        rows += [(conv, t, role, text, 9, "x", "y") for t, role, text in long[:cut]]
    rows += [(300, None, "user", "first", 9, "x", "y"), (300, None, "user", "first", 9, "x", "y"), (300, 0, "user", "first", 9, "x", "y"),
             (None, 1, "user", "nobody's", 9, "x", "y")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("band", [2, 3, 16])
def test_trie_equals_a_plain_one_at_any_band_height(spark, band):
    rows = conversations(band)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    everyone = turns.select("conv_id").union(spark.createDataFrame([(900,), (901,)], "conv_id long"))
    assert found(prefix_trie(turns, everyone, band)) == plain(rows, (900, 901))


def test_one_conversation_may_span_all_tasks(spark):
    rows = [(1, t, "user", str(t * t % 11), 9, "x", "y") for t in range(600)] + [(2, t, "user", str(t * t % 11), 9, "x", "y") for t in range(400)]
    assert found(prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), band=4)) == plain(rows)


def test_without_turns_only_the_root_is_left(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert found(prefix_trie(nothing)) == []
    assert found(prefix_trie(nothing, spark.createDataFrame([(5,), (3,)], "conv_id long"))) == plain([], (5, 3))
