"""Secret scans over every version of every text, each content scanned once.

Texts are addressed by their SHA-256 value. A ledger records which rules, in
which version, have seen which content and what they found. A run scans only
pairs of content and rule version that the ledger lacks, on one copy of each
content, and joins the findings back to all places where it occurs. Changing a
rule's version rescans for that rule alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.tables import read_table, stored
from transitlake.llm.text_spans import match_spans, no_spans
from transitlake.operators.joins import join_lookup


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``group`` of a match must have ``min_length`` characters.

    ``keyword`` is a plain text that every match contains, a cheap test before the pattern.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    keyword: str = ""
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# A private key ends with its END line. Where that is missing, it ends with the
# last of the header lines and long base64 runs that follow, a shorter last line
# and a checksum included. Repeats are possessive, so keys may have any length.
_KEY_GAP = r"""(?:\\[nrt]|[\s"'+,>#*|\\])*+"""
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Hash|Charset|MessageID): [^\r\n\\]*+)*+"
    rf"(?:(?:{_KEY_GAP}[A-Za-z0-9+/=]{{16,}}+)++(?:{_KEY_GAP}[A-Za-z0-9+/]++=*+(?![^\r\n\\\"']))?+(?:{_KEY_GAP}=[A-Za-z0-9+/]{{4}}+)?+)?+)")

RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, "AKIA"),
    # Shorter runs of these characters are never secrets, so the length stands in the pattern.
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private-key", _PRIVATE_KEY, keyword="PRIVATE KEY", version=2),
    Rule("web-token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", keyword="eyJ"),
    Rule("code-host-token", r"gh[oprsu]_[A-Za-z0-9]{36,}", keyword="gh"),
    Rule("chat-token", r"xox[abprs]-[A-Za-z0-9-]{10,}", keyword="xox"),
    # A login of any length holds no quotes or angle brackets, or it would run on through markup; a short one may.
    Rule("url-login", r"""[a-z][a-z0-9+]{1,15}://(?:[^\s/:@"<>]*+:[^\s/@"<>]{3,}+@|[^\s/:@]{1,64}:[^\s/@]{3,64}@)""", keyword="://", version=2),
)
BASE_KINDS = ("assign", "access", "hex")
REDACTED = "[secret removed]"


def _scan(text: Column, missing: Column, rules: Sequence[Rule]) -> Column:
    """Spans of all rules named in ``missing``, sorted."""
    found = []
    for rank, rule in enumerate(rules):
        wanted = F.array_contains(missing, rule.key) & F.contains(text, F.lit(rule.keyword)) & text.rlike(rule.pattern)
        found.append(F.when(wanted, match_spans(text, rule.pattern, rule.kind, rank, rule.group, rule.min_length)).otherwise(no_spans()))
    return F.array_sort(F.flatten(F.array(*found)))


def content_of(text: Column) -> Column:
    """Address of a text; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_unseen(versions: DataFrame, path: str, text: str, ledger: DataFrame | None = None,
                rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows for content that some of ``rules`` have not seen in their version.

    ``versions`` has one row for each stored version of a text. The result has
    the columns ``content``, ``rules`` (keys of those that ran) and ``spans``;
    append it to the ledger. Content without findings is recorded, too.
    """
    texts = versions.select(content_of(F.col(text)).alias("content"), F.xxhash64(path).alias("place"), F.coalesce(text, F.lit("")).alias("text"))
    # One place stands for each content, so that only this small table is grouped; texts move only if it is too large to broadcast.
    chosen = texts.groupBy("content").agg(F.min("place").alias("place"))
    every = F.array(*[F.lit(r.key) for r in rules])
    if ledger is not None:
        seen = ledger.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        chosen = (chosen.join(seen, "content", "left").withColumn("missing", F.array_except(every, F.coalesce("seen", F.array().cast("array<string>"))))
                  .filter(F.size("missing") > 0).drop("seen"))
    unseen = join_lookup(texts, chosen, ["content", "place"], "inner")
    if ledger is None:
        unseen = unseen.withColumn("missing", every)
    scanned = unseen.select("content", F.col("missing").alias("rules"), _scan(F.col("text"), F.col("missing"), rules).alias("spans"))
    # A row that is repeated with its path was scanned twice.
    return scanned.groupBy("content").agg(F.first("rules").alias("rules"), F.first("spans").alias("spans"))


def findings(versions: DataFrame, path: str, text: str, ledger: DataFrame) -> DataFrame:
    """``path`` and its ``spans`` for every row of ``versions``, from the ledger; no finding gives an empty list."""
    places = versions.select(F.col(path).alias("place"), content_of(F.col(text)).alias("content"))
    known = (ledger.filter(F.size("spans") > 0).groupBy("content")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans")))
    return places.join(known, "content", "left").select(F.col("place").alias(path), F.coalesce("spans", no_spans()).alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by a fixed mark; overlapping spans are removed as a whole."""
    state = "struct<at: bigint, done: string>"

    def advance(s: Column, span: Column) -> Column:
        kept = F.substring(text, (s["at"] + 1).cast("int"), (span["start"] - s["at"]).cast("int"))
        return F.when(span["start"] >= s["at"], F.struct(span["stop"], F.concat(s["done"], kept, F.lit(REDACTED))).cast(state)).otherwise(
            F.struct(F.greatest(s["at"], span["stop"]), s["done"]).cast(state))

    whole = lambda s: F.concat(s["done"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, F.struct(F.lit(0), F.lit("")).cast(state), advance, whole)).otherwise(text)


def _is_prose(text: Column, span: Column) -> Column:
    """Whether an assignment is a sentence such as "the secret: everyone can learn": a plain word after a colon, then more words."""
    match = F.substring(text, (span["start"] + 1).cast("int"), (span["stop"] - span["start"]).cast("int"))
    after = F.substring(text, (span["stop"] + 1).cast("int"), F.lit(3))
    return (span["kind"] == "assign") & match.rlike(r"^[A-Za-z]+:\x20+[A-Za-z][a-z]+\z") & after.rlike(r"^(\x20|[,;]\x20)[A-Za-z]")


def without_secrets(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """All rows and columns of ``docs``, with a fixed mark in place of every secret in its text.

    Sentences that only look like an assignment are reported by the scan, but stay in the text.
    """
    ledger = stored(scan_unseen(docs, text, text, rules=rules), "secret-ledger")
    found = ledger.filter(F.size("spans") > 0).select("content", "spans")
    marked = join_lookup(docs.select(F.struct("*").alias("row"), content_of(F.col(text)).alias("content")), found, "content")
    own = F.col("row")[text]
    spans = F.filter("spans", lambda span: ~_is_prose(own, span))
    cleaned = F.when(F.col("spans").isNull(), own).otherwise(redact(own, spans))
    return marked.select(*[(cleaned if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets found in every document, as counts and as ``kind:start:end`` lists."""
    docs = read_table(spark, root, "documents")
    found = findings(docs, "doc_id", "text", stored(scan_unseen(docs, "doc_id", "text"), "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
                        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
