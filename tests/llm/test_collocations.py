"""Collocations against a plain count of all phrases in Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from transitlake.llm.collocations import collocations

SCHEMA = "doc_id long, text string, lang string, n long, phrase string, size int"


def plain(rows, min_count, top):
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang or "und", tuple(words[i:i + k])] += 1
    often = {k: n for k, n in counts.items() if n >= min_count}
    covered = {(lang, p[i:i + k]) for (lang, p), n in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
               if n >= often[lang, p[i:i + k]]}
    ranked = defaultdict(list)
    for (lang, p), a in often.items():
        if len(p) > 1 and (lang, p) not in covered:
            cuts = [(1000 * a * total[lang] // (often[lang, p[:k]] * often[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            ranked[lang].append((-score, -a, " ".join(p).encode(), often[lang, p[:k]], often[lang, p[k:]]))
    return {(lang, i, p.decode(), -a, left, right, total[lang], -score) for lang, found in ranked.items()
            for i, (score, a, p, left, right) in enumerate(sorted(found)[:top], 1)}


def texts(seed):
    rng = random.Random(seed)
    words = ["of", "THE", "é", "Él", "tram", "tram\x00", "line", "a", " ", "漢字"]
    gaps = [" "] * 12 + ["  ", "\t", " \t ", ". ", ",", "\n", "\r\n", "; "]
    make = lambda n: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(n))
    rows = [(i, make(rng.randrange(40)), rng.choice(["en", "fr", None, "und"]), 1, "x", 2) for i in range(300)]
    same = make(30)
    return rows + [(7, same, "en", 1, "x", 2)] * 40 + [(None, None, "en", 1, "x", 2), (8, "", None, 1, "x", 2), (9, make(60_000), "fr", 1, "x", 2)]


@pytest.mark.parametrize("bits", [64, 6])
def test_phrases_equal_a_plain_count_at_any_fingerprint_size(spark, bits):
    rows = texts(3)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = collocations(docs, min_count=20, per_language=50, fingerprint_bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == plain([(r[2], r[1]) for r in rows], 20, 50)


def test_no_texts_give_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(1, None, None, 1, "x", 2)], SCHEMA)).count() == 0
