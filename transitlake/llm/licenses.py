"""License scans: ordered signature rules over the words of every text.

A text is searched only if it holds the cue of some signature, and by each
signature only if it holds the signature's keyword. Of overlapping
detections, one that lies within the place of another of higher priority is
dropped, so that "GNU Lesser General Public License" is not also reported as
a GPL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.license_rules import PHRASES, Signature, signatures
from transitlake.llm.tables import read_table
from transitlake.llm.text_spans import match_spans, no_spans

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def spaced_words(text: Column) -> Column:
    """Words (ASCII letters and digits, and all other characters from U+0080 on) with a space around each."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), _BETWEEN_WORDS, " ")), F.lit(" "))


def gate(rules: Sequence[Signature]) -> str:
    """Pattern found in every text, as spaced words of any case, that one of ``rules`` or a fixed phrase can match."""
    cues = dict.fromkeys([r.cue or r.keyword for r in rules] + [phrase for _, phrase in PHRASES])
    return f"(?i) (?:{'|'.join(cues)})"


def _word_number(line: Column, start: Column) -> Column:
    """Number of the word that starts at a character of ``line``."""
    before = F.substring(line, F.lit(1), start.cast("int"))
    return F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1


def _detections(line: Column, rules: Sequence[Signature]) -> Column:
    """Spans of all signatures; ``kind`` holds the label, ``rank`` the signature's number."""
    table = F.array(*[F.struct(F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.lit(r.keyword).alias("keyword"),
                               F.lit(f"(?<= ){r.pattern}(?= )").alias("pattern")) for i, r in enumerate(rules)])
    gated = F.filter(table, lambda r: F.contains(line, r["keyword"]))
    return F.flatten(F.transform(gated, lambda r: match_spans(line, r["pattern"], r["label"], r["rank"])))


def _uncontained(spans: Column) -> Column:
    """Drop every span that lies within one of higher priority."""
    return F.filter(spans, lambda s: ~F.exists(spans, lambda t: (t["rank"] < s["rank"]) & (t["start"] <= s["start"]) & (t["stop"] >= s["stop"])))


def scan(docs: DataFrame, text: str = "text", rules: Sequence[Signature] | None = None) -> DataFrame:
    """All columns of ``docs`` plus ``n_words``, ``phrases``, ``detections`` and ``confidence``.

    ``phrases`` lists the places of the fixed phrases, ``detections`` those of
    signatures, as spans whose ``start`` and ``stop`` count words from 0.
    ``confidence`` is that of the surest finding, 0 if there is none. Null and
    wordless texts have no words and no findings. Columns of these names are
    replaced.
    """
    rules = signatures() if rules is None else rules
    line = F.col("_line")
    lower = F.translate(line, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = docs.withColumn("_line", spaced_words(F.col(text)))
    words = words.withColumn("n_words", F.when(line == "  ", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) - 1).cast("long"))
    # From here on only texts that can hold a notice keep their line.
    words = words.withColumn("_line", F.when(line.rlike(gate(rules)), lower))
    fixed = [match_spans(line, f"(?<= ){phrase}(?= )", label, i) for i, (label, phrase) in enumerate(PHRASES)]
    counted = lambda spans: F.transform(spans, lambda s: F.struct(
        _word_number(line, s["start"]).cast("long").alias("start"), s["rank"].alias("rank"),
        (_word_number(line, s["stop"]) + 1).cast("long").alias("stop"), s["kind"].alias("kind")))
    found = words.withColumns({
        "phrases": F.when(line.isNotNull(), F.flatten(F.array(*fixed))).otherwise(no_spans()),
        "detections": F.when(line.isNotNull(), _detections(line, rules)).otherwise(no_spans())})
    sure = F.array(*[F.lit(r.confidence) for r in rules])
    best = F.array_max(F.transform("detections", lambda s: F.element_at(sure, s["rank"] + 1)))
    found = found.withColumn("detections", _uncontained(F.col("detections")))
    found = found.withColumn("confidence", F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))))
    return found.withColumns({"phrases": counted(F.col("phrases")), "detections": counted(F.col("detections"))}).drop("_line")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document."""
    found = scan(read_table(spark, root, "documents").select("doc_id", "text"))
    kinds = lambda spans: F.transform(spans, lambda s: s["kind"])
    starts = F.transform("phrases", lambda s: s["start"])
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), listed(kinds("phrases")).alias("base_labels"),
                        listed(F.concat(kinds("phrases"), kinds("detections"))).alias("labels"), F.col("confidence").alias("score"))
