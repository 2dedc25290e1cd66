"""Sequence packing and token counts against the vocabulary's own encoder."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from transitlake.llm import packing, token_counts, tokens


def test_pieces_put_together_are_the_documents_ids(spark, odd_docs):
    reference = Tokenizer.from_file(tokens.tokenizer_path())
    docs = odd_docs.filter("doc_id is not null").select("doc_id", "text").distinct()
    pieces = packing.pack(packing.token_pieces(docs, tokens.read_definition(tokens.tokenizer_path()))).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for doc_id, text in texts.items():
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.piece)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own])
        assert ids.tolist() == [*reference.encode(text, add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert all(p.length == packing.SEQUENCE_TOKENS for p in own[1:])
    sequences = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(sequences) == -(-sum(p.length for p in pieces) // packing.SEQUENCE_TOKENS)


def test_each_combination_is_the_fullest_with_the_longest_piece():
    rng = random.Random(1)
    for _ in range(200):
        pieces = [rng.randint(1, 30) for _ in range(rng.randint(1, 10))]
        sums = {max(pieces)}
        rest = list(pieces)
        rest.remove(max(pieces))
        for p in rest:
            sums |= {s + p for s in sums}
        chosen = packing.fullest(Counter(pieces), 30)
        assert not chosen - Counter(pieces)
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= 30)
        used = Counter()
        for combination, times in packing.fill(Counter(pieces), 30):
            used.update({k: n * times for k, n in combination.items()})
        assert used == Counter(pieces)


def test_no_pieces(spark, odd_docs):
    assert packing.pack(packing.token_pieces(odd_docs.limit(0), tokens.read_definition(tokens.tokenizer_path()))).count() == 0


def test_counts_after_edits_equal_counts_of_the_new_text():
    encode = tokens.encoder(tokens.read_definition(tokens.tokenizer_path())).plain
    encoded = []

    def count(text):
        encoded.append(len(text))
        return len(encode(text))

    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\n\n", "'", "'re", "re", "word", " Word", "12", "...", "é", "漢", "\t ", "<|endoftext|>", "'s "]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 120)))
        tree = token_counts.build(text, count, 16)
        for _ in range(6):
            a = rng.randint(0, len(text))
            b = rng.randint(a, min(len(text), a + rng.choice((0, 3, 60))))
            text, tree = token_counts.edit(text, tree, a, b, "".join(rng.choices(parts, k=rng.choice((0, 1, 2, 40)))), count, 16)
            assert tree.chars[1] == len(text) and tree.tokens[1] == len(encode(text)), text
    text = "some words " * 20_000
    tree = token_counts.build(text, count)
    encoded.clear()
    text, tree = token_counts.edit(text, tree, 100_000, 100_004, "other", count)
    assert tree.tokens[1] == len(encode(text)) and sum(encoded) < 2_000


def test_edits_of_a_table(spark, odd_docs):
    from pyspark.sql import functions as F

    definition = tokens.read_definition(tokens.tokenizer_path())
    encode = tokens.encoder(definition).plain
    counted = token_counts.count_trees(odd_docs, definition)
    edits = F.when(F.length("text") > 4, F.expr("array(named_struct('start', 3, 'stop', 4, 'inserted', ' new '), named_struct('start', 0, 'stop', 1, 'inserted', ''))"))
    changed = token_counts.apply_edits(counted, edits.cast(token_counts.EDITS), definition).withColumn("n", token_counts.total())
    rows = changed.select("text", "n").collect()
    assert len(rows) == odd_docs.count() and all(r.n == len(encode(r.text or "")) for r in rows)
    expected = [t[1:3] + " new " + t[4:] if t and len(t) > 4 else t for t in (r.text for r in odd_docs.collect())]
    assert Counter(r.text for r in rows) == Counter(expected)


def test_ids_of_any_run_of_white_space_equal_those_of_the_tokenizers_library():
    definition = tokens.read_definition(tokens.tokenizer_path())
    encoder, library = tokens.encoder(definition), Tokenizer.from_str(definition)
    for text in ("a" + " " * 1_500_000 + "b", "\n" * 1_100_000, "x " * 10 + "\t" * 600_000 + "<|endoftext|> y", "", "<|endoftext|>"):
        assert encoder.encode(text) == library.encode(text, add_special_tokens=False).ids
