"""Block and allow pages by rules for hosts and paths, aliases included.

A page that redirects elsewhere, or names another address as canonical, is an alias of it.
Aliases share decisions: where no rule fits an address itself, its group is blocked if a rule
blocks one of them, unless a rule allows one, which takes precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage_table
from .components import connected_components

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block")]

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _address(url: Column) -> Column:
    """Host, path and query: the same for any scheme and fragment; null without a host."""
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]*)", 1)
    return F.when(url_host(url) != "", F.concat(url_host(url), F.when(url_path(url) == "", "/").otherwise(url_path(url)), query))


def _resolved(base: Column, target: Column) -> Column:
    """``target`` as a whole url, seen from the page at ``base``."""
    site = F.concat(F.lit("http://"), url_host(base))
    return (F.when(target == "", None).when(target.contains("://"), target)
            .when(target.startswith("//"), F.concat(F.lit("http:"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .otherwise(F.concat(site, F.regexp_replace(F.concat(url_path(base), F.lit("")), r"[^/]*$", ""), target)))


def alias_links(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """``address, target`` for every redirect and canonical link in the pages' HTML."""
    url, html = F.col(url_column), F.col(html_column)
    targets = F.concat(*(F.regexp_extract_all(html, F.lit(pattern), F.lit(1)) for pattern in (CANONICAL, REFRESH)))
    marked = F.lower(html).rlike("canonical|refresh")
    found = pages.where(marked).select(url.alias("url"), F.explode(targets).alias("found")).where("found != ''")
    return (found.select(_address(F.col("url")).alias("address"),
                         _address(_resolved(F.col("url"), F.replace("found", F.lit("&amp;"), F.lit("&")))).alias("target"))
            .where("address is not null and target is not null and address != target").distinct())


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest rule that fits each ``host, path``: ``host, path, rule, decision``.

    ``rules`` has ``host, path, decision``. A rule fits its host and all subdomains if the path
    starts with the rule's. Of equally long rules, which can only be copies of one another, one
    that allows wins. Hosts meet their rules by an equal join on each suffix.
    """
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rules = rules.select(F.col("host").alias("suffix"), F.col("path").alias("start"), "decision")
    best = F.max_by(F.struct(F.concat("suffix", "start").alias("rule"), "decision"),
                    F.struct(F.length("suffix") + F.length("start"), F.col("decision") == "allow"))
    return (addresses.select("host", "path").distinct().withColumn("suffix", F.explode(suffixes)).join(rules, "suffix")
            .where(F.col("path").startswith(F.col("start"))).groupBy("host", "path").agg(best.alias("best"))
            .select("host", "path", "best.rule", "best.decision"))


def judge_pages(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
                html_column: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row.

    ``rule`` is the page's own. Pages without one get their aliases' verdict, or else
    ``allow``. A url that is null or has no ``://`` has an empty host and path, and is allowed.
    Repeated rows and rows without id stay. An empty table gives no rows.
    """
    url = F.col(url_column)
    links = stage_table(alias_links(pages, url_column, html_column))
    rows = pages.select(F.col(id_column).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        _address(url).alias("address"))
    ends = links.select(F.explode(F.array("address", "target")).alias("address")).distinct()
    full = F.concat(F.lit("http://"), F.col("address"))
    places = ends.select("address", url_host(full).alias("host"), url_path(full).alias("path"))
    matched = stage_table(match_rules(rows.select("host", "path").union(places.select("host", "path")), rules))
    groups = connected_components(links)
    named = places.join(groups, places.address == groups.node, "left").select(
        "address", "host", "path", F.coalesce("component", "address").alias("group"))
    decided = named.join(matched, ["host", "path"]).groupBy("group").agg(
        F.min("decision").alias("shared"))  # allow comes before block
    shared = stage_table(named.join(decided, "group").select("address", "shared"))
    return (rows.join(matched, ["host", "path"], "left").join(shared, "address", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("decision", "shared", F.lit("allow")).alias("verdict")))


def judge_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all ``pages`` by ``RULES``."""
    rules = spark.createDataFrame(RULES, "host string, path string, decision string")
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"), rules)
