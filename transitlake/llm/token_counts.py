"""Token counts that stay current while documents are edited.

Each text keeps a tree of token counts. Its leaves are runs of whole
pre-tokens, every inner node holds the sums below it. An edit re-encodes only
the leaves that it touches, with a character of context on either side, and
corrects the sums above them; the rest of a long text is never encoded again.

A leaf ends where a space follows any other character. Pre-tokens never reach
over such a place, whatever stands further away, so counts of leaves add up to
the count of the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from transitlake.llm import tokens
from transitlake.llm.tables import read_table

LEAF_CHARS = 256
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, stop: int, inserted: string>>"
_LEAF_END = re.compile(r"(?<=\S) ")


def cut(text: str, leaf_chars: int = LEAF_CHARS) -> list[str]:
    """Leaves of at least ``leaf_chars`` characters, but for the last one."""
    leaves, start = [], 0
    while found := _LEAF_END.search(text, start + leaf_chars):
        leaves.append(text[start:found.start()])
        start = found.start()
    return [*leaves, text[start:]]


class CountTree:
    """Characters and tokens below every node; node 1 is the root, node i has the children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens_: np.ndarray):
        self.chars, self.tokens = chars, tokens_

    @classmethod
    def over(cls, chars: Sequence[int], tokens_: Sequence[int]) -> CountTree:
        """A new tree over leaves whose characters and tokens are known."""
        width = 1 << max(0, len(chars) - 1).bit_length()
        tree = cls(np.zeros(2 * width, np.int32), np.zeros(2 * width, np.int32))
        for sums, leaves in ((tree.chars, chars), (tree.tokens, tokens_)):
            sums[width:width + len(leaves)] = leaves
            while width > 1:
                sums[width // 2:width] = sums[width:2 * width].reshape(-1, 2).sum(axis=1)
                width //= 2
            width = len(sums) // 2
        return tree

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    def leaf_at(self, position: int) -> tuple[int, int]:
        """Number and first character of the leaf that holds character ``position``."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += int(self.chars[node])
                node += 1
        return node - self.width, start

    def replace(self, first: int, last: int, chars: Sequence[int], tokens_: Sequence[int]) -> CountTree:
        """The tree with new leaves in place of ``first`` to ``last``.

        Leaves that become superfluous stay empty. If there are more than
        before, all sums are made anew from the leaves, without encoding.
        """
        spare = last - first + 1 - len(chars)
        if spare < 0:
            old = [x[self.width:] for x in (self.chars, self.tokens)]
            keep = old[0] > 0
            keep[first:last + 1] = False
            return CountTree.over(*(np.concatenate([x[:first][keep[:first]], new, x[last + 1:][keep[last + 1:]]])
                                    for x, new in zip(old, (chars, tokens_))))
        tree = CountTree(self.chars.copy(), self.tokens.copy())
        for sums, leaves in ((tree.chars, chars), (tree.tokens, tokens_)):
            low, high = first + self.width, last + self.width
            sums[low:high + 1] = [*leaves, *[0] * spare]
            while low > 1:
                low, high = low // 2, high // 2
                sums[low:high + 1] = sums[2 * low:2 * high + 2].reshape(-1, 2).sum(axis=1)
        return tree


def build(text: str, count: Callable[[str], int], leaf_chars: int = LEAF_CHARS) -> CountTree:
    """Tree of a whole text; ``count`` gives the number of tokens of a text."""
    leaves = cut(text, leaf_chars)
    return CountTree.over([len(x) for x in leaves], [count(x) for x in leaves])


def edit(text: str, tree: CountTree, start: int, stop: int, inserted: str, count: Callable[[str], int],
         leaf_chars: int = LEAF_CHARS) -> tuple[str, CountTree]:
    """Text and tree after the characters from ``start`` up to ``stop`` gave way to ``inserted``."""
    changed = text[:start] + inserted + text[stop:]
    if not text:
        return changed, build(changed, count, leaf_chars)
    # A leaf's end holds if the characters on both of its sides stay.
    first, low = tree.leaf_at(max(0, start - 1))
    last, high = tree.leaf_at(min(stop, len(text) - 1))
    if start == low and first:
        first, low = tree.leaf_at(low - 1)
    high += int(tree.chars[tree.width + last])
    if stop == high and high < len(text):
        last, high = tree.leaf_at(high)
        high += int(tree.chars[tree.width + last])
    leaves = cut(changed[low:high + len(changed) - len(text)], leaf_chars)
    return changed, tree.replace(first, last, [len(x) for x in leaves], [count(x) for x in leaves])


def repeated_lines(text: str) -> list[tuple[int, int, str]]:
    """Edits that take out every line equal to an earlier one; blank lines stay."""
    seen, edits, start = set(), [], 0
    for line in text.split("\n"):
        if line.strip() and line in seen:
            # The break before the line goes with it.
            edits.append((start - 1, start + len(line), ""))
        seen.add(line)
        start += len(line) + 1
    return edits


def _counter(definition: str) -> Callable[[str], int]:
    encode = tokens.encoder(definition).plain
    return lambda text: len(encode(text))


def count_trees(docs: DataFrame, definition: str, text: str = "text", tree: str = "token_tree") -> DataFrame:
    """All columns of ``docs`` plus ``tree``, the token counts of its text; null counts as empty.

    ``definition`` is the text of the vocabulary file. Names of special tokens
    in a text count as ordinary text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    @arrow_udf(TREE)
    def of_texts(texts: pa.Array) -> pa.Array:
        count = _counter(sent.value)
        trees = [build(t.as_py() or "", count) for t in texts]
        return _packed(trees)

    return docs.withColumn(tree, of_texts(F.col(text)))


def _packed(trees: list[CountTree]) -> pa.StructArray:
    columns = [[t.chars for t in trees], [t.tokens for t in trees]]
    return pa.StructArray.from_arrays([pa.array(c, pa.list_(pa.int32())) for c in columns], ["chars", "tokens"])


def apply_edits(docs: DataFrame, edits: Column, definition: str, text: str = "text", tree: str = "token_tree") -> DataFrame:
    """``docs`` with ``edits`` applied to its text, and the count tree brought up to date.

    ``edits`` is an array of ``start``, ``stop`` and ``inserted``, in code
    points of the text as it is before any of them, without overlaps. A null
    or empty array changes nothing; a null text counts as empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(definition)

    @arrow_udf(f"struct<text: string, tree: {TREE}>")
    def edited(texts: pa.Array, trees: pa.Array, lists: pa.Array) -> pa.Array:
        count = _counter(sent.value)
        new_texts, new_trees = [], []
        for value, known, changes in zip(texts, trees, lists):
            now, at = value.as_py(), CountTree(known["chars"].values.to_numpy(), known["tokens"].values.to_numpy())
            # From the last edit to the first, so that the places of the others hold.
            for e in sorted(changes.as_py() or [], key=lambda e: e["start"], reverse=True):
                now, at = edit(now or "", at, e["start"], e["stop"], e["inserted"] or "", count)
            new_texts.append(now)
            new_trees.append(at)
        return pa.StructArray.from_arrays([pa.array(new_texts, pa.string()), _packed(new_trees)], ["text", "tree"])

    found = docs.withColumn("_edited", edited(F.col(text), F.col(tree), edits))
    return found.withColumns({text: F.col("_edited.text"), tree: F.col("_edited.tree")}).drop("_edited")


def total(tree: str = "token_tree") -> Column:
    """Number of tokens of the whole text."""
    return F.element_at(F.col(tree)["tokens"], 2).cast("long")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, before and after its repeated lines are taken out.

    Shows how much of a token budget goes into repetition. Columns: ``doc_id``,
    ``n_tokens``, ``n_edits`` and ``n_tokens_edited``.
    """
    definition = tokens.read_definition(tokenizer or tokens.tokenizer_path())

    @arrow_udf(EDITS)
    def repetition(texts: pa.Array) -> pa.Array:
        names = ("start", "stop", "inserted")
        found = [[dict(zip(names, e)) for e in repeated_lines(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("inserted", pa.string())])))

    counted = count_trees(read_table(spark, root, "documents").select("doc_id", "text"), definition)
    counted = counted.withColumns({"n_tokens": total(), "edits": repetition(F.col("text"))})
    edited = apply_edits(counted, F.col("edits"), definition)
    return edited.select("doc_id", "n_tokens", F.size("edits").cast("long").alias("n_edits"), total().alias("n_tokens_edited"))
