"""Block and allow web pages by address, also where a page is known by several addresses.

Redirects and canonical links make addresses equivalent.  The connected
components of these links are the pages; a rule that hits one address of a
component decides for all its addresses that no rule names.  An explicit allow
outweighs blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.sources.files import read_table

#: (verdict, host and path) of the standard crawl policy: which editions of a site may be used.
CRAWL_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
_PARTS = "(?s)^.*?://([^/?#]*)([^?#]*)(.*)$"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The part between ``://`` and the path, A-Z lower-cased; empty for NULL or without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The part from the host's end up to the query or fragment; empty for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def usual_target(url: Column) -> Column:
    """Where sites usually redirect an address: https, without www or mobile host,
    page suffix, fragment and tracking parameters."""
    query = F.regexp_replace(F.regexp_extract(url, _PARTS, 3), "#.*$", "")
    query = F.regexp_replace(F.regexp_replace(query, "(?<=[?&])(utm_[a-z]+|ref)=[^&]*(&|$)", ""), "[?&]$", "")
    host = F.regexp_replace(host_of(url), "^(www|m)\\.", "")
    return F.when(url.contains("://"), F.concat(F.lit("https://"), host, F.regexp_replace(path_of(url), "(/|\\.html?)$", ""), query))


def declared_target(url: Column, html: Column) -> Column:
    """The absolute address in a page's canonical link or, without one, its refresh header; else NULL."""
    link = F.regexp_extract(html, "(?i)<link\\b(?=[^>]*\\brel=[\"']?canonical\\b)[^>]*\\bhref=[\"']?([^\"'\\s>]+)", 1)
    refresh = F.regexp_extract(html, "(?i)<meta\\b(?=[^>]*\\bhttp-equiv=[\"']?refresh\\b)[^>]*\\burl=[\"']?([^\"'\\s>]+)", 1)
    found = F.when(link != "", link).otherwise(refresh)
    return F.when(found.contains("://"), found).when(found.startswith("/"), F.concat(F.regexp_extract(url, "^([^:]*://[^/?#]*)", 1), found))


def page_links(pages: DataFrame) -> DataFrame:
    """``a, b``: the equivalences that the pages' addresses and markup show."""
    url = F.col("url")
    usual = pages.select(url.alias("a"), usual_target(url).alias("b"))
    declared = pages.filter(F.col("html").rlike("(?i)canonical|http-equiv")).select(url.alias("a"), declared_target(url, F.col("html")).alias("b"))
    return usual.union(declared).union(declared.select("b", usual_target(F.col("b")))).dropna().distinct()


def match_rules(urls: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """``url, rule, ruled`` for the distinct addresses in ``urls`` that a rule fits; the longest rule wins.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    listed = F.array(*[F.struct(F.lit(v).alias("ruled"), F.lit(r).alias("rule")) for v, r in rules])
    rule = urls.sparkSession.range(1).select(F.inline(listed)).select(
        "ruled", "rule", F.substring_index("rule", "/", 1).alias("name"), F.expr("substr(rule, instr(rule, '/'))").alias("under"))
    labels = F.split(host_of(F.col("url")), "\\.")
    names = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    tried = urls.select("url", path_of(F.col("url")).alias("path"), F.explode(names).alias("name"))
    fits = tried.join(rule, "name").filter(F.startswith("path", "under"))
    return fits.groupBy("url").agg(F.max(F.struct(F.length("rule"), "rule", "ruled")).alias("best")).select("url", "best.rule", "best.ruled")


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]] = CRAWL_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``links`` has pairs ``a, b`` of equivalent addresses.  A page that no rule
    fits takes the decision of its other addresses: allow if a rule allows any
    of them, else block if one blocks any, else allow.  A page without an address is allowed.
    """
    rows = pages.select("page_id", "url")
    member = components(links)
    urls = rows.select("url").union(member.select("node")).dropna().distinct()
    ruled = match_rules(urls, rules)
    shared = member.join(ruled, member.node == ruled.url).groupBy("component").agg(F.min("ruled").alias("shared"))  # allow sorts before block
    inherited = member.join(shared, "component").select(F.col("node").alias("url"), "shared")
    return rows.join(ruled, "url", "left").join(inherited, "url", "left").select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "rule",
        F.coalesce("ruled", "shared", F.lit("allow")).alias("verdict"))


def judge_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with the rule for its address and the verdict of the crawl policy."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_pages(pages, page_links(pages))
