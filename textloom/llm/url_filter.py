"""Block lists that also reach the aliases of a URL.

Rules name a host with its subdomains and the start of a path; the longest
matching rule decides a URL.  URLs without a rule take the decision of the
pages they stand for: redirects (``<meta http-equiv=refresh>``) and canonical
links join URLs into groups, the connected components of those links.  A group
with an explicitly allowed URL is allowed, else one with a blocked URL is
blocked, and all others are allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textloom.llm.tables import read_corpus, stored
from textloom.operators.components import connected_components

# (verdict, host, start of the path)
RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))

_AFTER_SCHEME = r"://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Lower-case host, empty for null or a URL without a scheme."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _AFTER_SCHEME, 2), F.lit(""))


def match_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """(verdict, rule) of the longest rule that fits, else null."""
    found = [
        F.when(((host == h) | host.endswith(f".{h}")) & path.startswith(p),
               F.struct(F.lit(v).alias("verdict"), F.lit(h + p).alias("rule")))
        for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<verdict:string,rule:string>"))


def url_node(url: Column) -> Column:
    """One name for the spellings of a URL that lead to one page: scheme,
    ``www.``, fragment and ``utm_`` parameters don't count."""
    query = F.regexp_replace(F.regexp_extract(url, r"://[^?#]*(\?[^#]*)", 1), r"(?<=[?&])utm_[^&]*(?:&|$)", "")
    path = F.when(url_path(url) == "", "/").otherwise(url_path(url))
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), path, F.regexp_replace(query, r"[?&]$", ""))


def page_links(url: Column, html: Column) -> Column:
    """URLs that a page names as its canonical form or redirects to."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)<(?:link|meta)\s[^>]*>"), F.lit(0))
    canonical = F.transform(F.filter(tags, lambda t: t.rlike(r"(?i)\srel\s*=\s*[\"']?canonical\b")),
                            lambda t: F.regexp_extract(t, r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]+)", 1))
    refresh = F.transform(F.filter(tags, lambda t: t.rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh\b")),
                          lambda t: F.regexp_extract(t, r"(?i)url\s*=\s*[\"']?([^\"'\s>]+)", 1))
    scheme, site = F.regexp_extract(url, r"^([^/?#]*)://", 1), F.regexp_extract(url, r"^([^/?#]*://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"^([^/?#]*://[^/?#]*(?:/[^?#]*/|/)?)", 1)

    def absolute(t: Column) -> Column:
        return (F.when(t.contains("://"), t).when(t.startswith("//"), F.concat(scheme, F.lit(":"), t))
                .when(t.startswith("/"), F.concat(site, t))
                .otherwise(F.concat(F.when(folder.endswith("/") & (folder != F.concat(scheme, F.lit("://"))), folder).otherwise(F.concat(site, F.lit("/"))), t)))

    targets = F.transform(F.filter(F.concat(canonical, refresh), lambda t: t != ""), lambda t: F.replace(t, F.lit("&amp;"), F.lit("&")))
    return F.coalesce(F.transform(targets, absolute), F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``
    (page_id, url, html).

    ``rule`` is null where no rule fits; such a page follows its group, and is
    allowed if that has no decision.  A null url has an empty host and path; a
    null html has no links.  Repeated rows are judged alike.
    """
    links = stored(pages.where(F.col("url").contains("://")).select("url", F.explode(page_links(F.col("url"), F.col("html"))).alias("to")).distinct())
    ends = links.select("url").union(links.select("to")).select(
        url_node(F.col("url")).alias("node"), match_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"].alias("said"))
    groups = connected_components(links.select(url_node(F.col("url")).alias("src"), url_node(F.col("to")).alias("dst")))
    # "allow" sorts before "block", so the smallest verdict of a group wins.
    said = ends.join(groups, "node").groupBy("component").agg(F.min("said").alias("group_verdict")).where("group_verdict is not null")
    decided = groups.join(said, "component").select("node", "group_verdict")
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), match_rule(host, path, rules).alias("own"), url_node(F.col("url")).alias("node"))
    return judged.join(decided, "node", "left").select(
        "page_id", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "group_verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block or allow for every crawled page."""
    return judge_urls(read_corpus(spark, data_dir, "pages"))
