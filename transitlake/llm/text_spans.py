"""Positions of regular-expression matches as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spans sort by start, then by the rank of their rule.
SPAN = "struct<start: bigint, rank: int, stop: bigint, kind: string>"
NO_SPANS = f"array<{SPAN}>"


def no_spans() -> Column:
    return F.array().cast(NO_SPANS)


def match_spans(text: Column, pattern: Column | str, kind: Column | str, rank: Column | int,
                group: int = 0, min_length: int = 1) -> Column:
    """Spans of all leftmost, non-overlapping matches, in code points from 0, end exclusive.

    Matches whose ``group`` is shorter than ``min_length`` are dropped after
    the search, so the text they cover is not searched again. Positions follow
    from the lengths of the matches and of the text between them.
    """
    pattern, kind, rank = (x if isinstance(x, Column) else F.lit(x) for x in (pattern, kind, rank))
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = matches if group == 0 else F.regexp_extract_all(text, pattern, F.lit(group))
    steps = F.zip_with(
        F.zip_with(matches, F.split(text, pattern, -1), lambda m, gap: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
        judged, lambda s, own: F.struct(s["gap"].alias("gap"), s["size"].alias("size"), F.length(own).alias("own")))
    state = f"struct<at: bigint, spans: {NO_SPANS}>"

    def advance(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        span = F.array(F.struct(start, rank, start + s["size"], kind).cast(SPAN))
        spans = F.when(s["own"] >= min_length, F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct(start + s["size"], spans).cast(state)

    # The text after the last match has no match of its own and ends the list.
    steps = F.filter(steps, lambda s: s["size"].isNotNull())
    return F.aggregate(steps, F.struct(F.lit(0), no_spans()).cast(state), advance, lambda done: done["spans"])
