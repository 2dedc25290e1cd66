"""Near-duplicate groups and benchmark leaks against comparisons of all pairs."""

import random

import pytest
import xxhash

from transitlake.llm import decontaminate, simhash_groups


def _print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [1024, 4])
def test_groups_hold_everything_reachable_by_few_bits(spark, odd_docs, block):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(12):
        words = rng.choices(vocabulary, k=250)
        for _ in range(6):
            words = list(words)
            words[rng.randrange(250)] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string").union(
        odd_docs.select("doc_id", "text").filter("doc_id is not null and length(coalesce(text, '')) < 1000"))
    rows = docs.collect()
    prints = [_print(r.text) for r in rows]
    group = [r.doc_id for r in rows]
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for k, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4 and group[k] < group[i]:
                    group[i], changed = group[k], True
    found = simhash_groups.near_duplicate_groups(docs, block=block).collect()
    assert len(set(group)) > 10
    assert sorted((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in found) == sorted(zip([r.doc_id for r in rows], prints, group))


def test_no_documents_and_no_ids_give_no_groups(spark, odd_docs):
    assert simhash_groups.near_duplicate_groups(odd_docs.limit(0)).count() == 0
    nameless = simhash_groups.near_duplicate_groups(odd_docs.filter("doc_id is null")).collect()
    assert [(r.doc_id, r.component_id) for r in nameless] == [(None, None)]


def _passage(rng, size):
    return [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(400)}" for _ in range(size)]


def test_leaks_are_found_in_any_surroundings(spark, odd_docs):
    rng = random.Random(3)
    items = [_passage(rng, size) for size in (20, 60, 200)]
    edited = list(items[2])
    edited[100] = "changed"
    around = lambda words, n: " ".join(_passage(rng, n) + words + _passage(rng, n))
    rows = [(1, around(items[0], 30)), (2, around(items[1], 2000).upper()), (3, around(edited, 50)), (4, ",\n".join(items[0])),
            (5, around(items[1][:30], 50)), (6, around([], 500)), (7, around(items[0] + items[1], 9)), (1, around(items[0], 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select("doc_id", "text"))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(8, None), (9, ""), (None, "a b c d e f")],
                                      "item_id long, text string")
    for block_chars in (10 ** 6, 300):
        found = decontaminate.find_leaks(docs, benchmark, block_chars=block_chars).collect()
        assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (1, 0), (2, 1), (3, 2), (4, 0), (7, 0), (7, 1)]
        assert {r.first_word for r in found if r.doc_id == 2} == {2000}
    clean = decontaminate.without_leaks(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect() if r.doc_id in (5, 6)) == [5, 5, 5, 6, 6, 6]
    assert clean.count() == docs.count() - 6
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0
