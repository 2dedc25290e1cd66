"""URL filters whose decisions reach all addresses of a page.

A rule names a host, all of its subdomains included, and the beginning of a
path; the longest fitting rule decides. Pages without a rule take over the
decision of their aliases: addresses joined by redirects and canonical links,
over any number of steps. An alias that is explicitly allowed outweighs any
number of blocked ones, and without a decided alias a page is allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.tables import read_table, stored
from transitlake.operators.joins import join_lookup

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Verdict, host and beginning of the path.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Parameters that only record where a visitor came from.
_TRACKING = r"(?i)(?<![^&])(?:utm_[^=&]*|gclid|dclid|fbclid|msclkid|yclid|mc_[ce]id)(?:=[^&]*)?(?:&|$)"


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text between the host and ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: scheme, fragment, closing slashes of the path and tracking parameters don't tell pages apart."""
    query = F.rtrim(F.regexp_replace(F.coalesce(F.regexp_extract(url, _PARTS, 3), F.lit("")), _TRACKING, ""), F.lit("&"))
    return F.concat(F.rtrim(F.concat(host_of(url), path_of(url)), F.lit("/")), F.when(query == "", "").otherwise(F.concat(F.lit("?"), query)))


def resolved(link: Column, page: Column) -> Column:
    """Absolute URL of a link on a page, whose URL up to the last slash of its path is where relative links start."""
    site, path = F.concat(F.lit("http://"), host_of(page)), path_of(page)
    folder = F.when(path.contains("/"), F.regexp_extract(path, "(?s)^.*/", 0)).otherwise("/")
    url = (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link))
           .when(link.startswith("/"), F.concat(site, link)).when(link.startswith("#"), page)
           .when(link.startswith("?"), F.concat(site, path, link)).otherwise(F.concat(site, folder, link)))
    # Steps like "." and ".." are taken; the first part is the empty text before the path's first slash.
    parts = F.split(F.regexp_replace(path_of(url), r"/\.\.?$", "$0/"), "/")
    walked = F.aggregate(parts, F.array().cast("array<string>"), lambda done, part: F.when(part == ".", done).when(
        part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(part))))
    around = lambda k: F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)[^?#]*(.*)$", k)
    return F.when(path_of(url).rlike(r"/\.\.?(?:/|$)"), F.concat(around(1), F.array_join(walked, "/"), around(2))).otherwise(url)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Redirect and canonical links that pages declare: URLs ``source`` and ``target``.

    Read from ``<link rel="canonical">`` and ``<meta http-equiv="refresh">``.
    Relative targets are resolved against the page's own URL.
    """
    tags = F.regexp_extract_all(html, F.lit(r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>|<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"), F.lit(0))
    # The cheap test spares nearly all pages the search for tags.
    declared = pages.filter(F.col(html).rlike("(?i)canonical|http-equiv")).select(F.col(url).alias("url"), F.explode(tags).alias("tag"))
    target = F.regexp_extract("tag", r"(?is)\b(?:href\s*=\s*[\"']?|url\s*=\s*[\"']?)([^\"'\s>]+)", 1)
    target = F.regexp_replace(target, "(?i)&(?:amp|#38|#x26);", "&")
    named = declared.select("url", target.alias("target")).filter("target <> ''")
    return named.select(F.col("url").alias("source"), resolved(F.col("target"), F.col("url")).alias("target"))


def _longest_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``ruling``: verdict and text of the longest rule that fits ``host`` and ``path``."""
    hosts = pages.select("host").distinct()
    ends = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    # Rules are looked up once for each host, however many pages it has.
    fitting = (hosts.select("host", F.explode(ends).alias("rule_host")).join(rules, "rule_host").groupBy("host")
               .agg(F.collect_list(F.struct("size", "allowed", "rule", "begins")).alias("fitting")))
    found = F.array_max(F.filter("fitting", lambda r: F.col("path").startswith(r["begins"])))
    return join_lookup(pages, fitting, "host").withColumn("ruling", found).drop("fitting")


def judge(pages: DataFrame, rules: Sequence[tuple[str, str, str]] | DataFrame = RULES, redirects: DataFrame | None = None,
          page_id: str = "page_id", url: str = "url", html: str | None = "html") -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``rules`` holds verdict, host and path beginning; of equal ones that
    disagree, allow wins. ``redirects`` may add further links between URLs, in
    columns ``source`` and ``target``. A null url, or one without ``://``, has
    an empty host and path and no aliases. Rules also decide on aliases that are
    not among ``pages``. Repeated rows stay repeated.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(list(rules), "verdict string, rule_host string, begins string")
    rule = F.concat("rule_host", "begins")
    rules = rules.select("rule_host", "begins", rule.alias("rule"), F.length(rule).alias("size"), (F.col("verdict") == "allow").alias("allowed"))
    links = spark.createDataFrame([], "source string, target string") if html is None else page_links(pages, url, html)
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = stored(links, "page-links")
    places = lambda link: (host_of(link).alias("host"), path_of(link).alias("path"), address_of(link).alias("address"))
    slim = pages.select(F.col(page_id).alias("page_id"), *places(F.col(url)), F.lit(True).alias("is_page"))
    ends = links.select(F.explode(F.array("source", "target")).alias("link")).distinct()
    ends = ends.select(F.lit(None).cast(slim.schema["page_id"].dataType).alias("page_id"), *places(F.col("link")), F.lit(False).alias("is_page"))
    ruled = stored(_longest_rules(slim.union(ends), rules), "ruled-pages")
    edges = links.select(address_of(F.col("source")).alias("source"), address_of(F.col("target")).alias("target"))
    aliases = (connected_components(edges.filter("source <> '' and target <> ''"), "source", "target")
               .withColumnsRenamed({"node": "address", "component": "aliases"}))
    grouped = ruled.join(aliases, "address", "left").withColumn("aliases", F.coalesce("aliases", "address"))
    decided = (grouped.filter("ruling is not null and address <> ''").groupBy("aliases")
               .agg(F.max("ruling.allowed").alias("alias_allowed")))
    allowed = F.coalesce("ruling.allowed", "alias_allowed", F.lit(True))
    return grouped.filter("is_page").join(decided, "aliases", "left").select(
        "page_id", "host", "path", "ruling.rule", F.when(allowed, "allow").otherwise("block").alias("verdict"))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the url of every stored page."""
    return judge(read_table(spark, root, "pages"))
