"""Block and allow rules for URLs that follow redirects and canonical links.

A URL that a rule fits gets the rule's verdict. Redirects and canonical links join
URLs into groups of aliases; an alias without a rule of its own is allowed if any
URL of its group is explicitly allowed, else blocked if any is blocked. Only
built-in functions run; groups are found by distributed connected components.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.components import connected_components
from runtally.llm.shared import let, lower_ascii, read_table, stored

RULES = """VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
                  ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/') AS rules(action, host, path)"""
"""The rules in force: what to do with a host, its subdomains and paths that start so."""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    return F.when(F.contains(path, F.lit("/.")), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def resolved(link: Column, base: Column) -> Column:
    """The absolute URL that ``link`` names on a page at ``base``; null for a relative one if ``base`` has no host."""
    site = F.nullif(F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*", 0), F.lit(""))
    at = F.regexp_extract(base, r"^[^:/?#]+://[^/?#]*([^?#]*)", 1)
    folder = F.coalesce(F.nullif(F.regexp_extract(at, r"^.*/", 0), F.lit("")), F.lit("/"))
    path, rest = F.regexp_extract(link, r"^[^?#]*", 0), F.regexp_extract(link, r"^[^?#]*(.*)", 1)
    return (F.when(F.rlike(link, F.lit(r"^[A-Za-z][A-Za-z0-9+.-]*:")), link)
            .when(F.startswith(link, F.lit("//")), F.concat(F.regexp_extract(site, r"^[^:]*:", 0), link))
            .when(F.startswith(link, F.lit("/")), F.concat(site, _without_dots(path), rest))
            .when(F.startswith(link, F.lit("?")), F.concat(site, at, rest))
            .when(F.startswith(link, F.lit("#")), F.concat(site, F.regexp_extract(
                base, r"^[^:/?#]+://[^/?#]*([^#]*)", 1), rest))
            .otherwise(F.concat(site, _without_dots(F.concat(folder, path)), rest)))


def canonical_links(pages: DataFrame) -> DataFrame:
    """``src``, ``dst``: a page's URL and the absolute one that its HTML names as canonical.

    Relative links start from the page's URL, or from the base that its HTML sets.
    """
    tag = F.regexp_extract("html", r"(?i)<link\b[^>]*\brel=[\"']?canonical\b[^>]*>", 0)
    to = F.regexp_extract(tag, r"(?i)\bhref=[\"']?([^\"'\s>]+)", 1)
    base = F.regexp_extract("html", r"(?i)<base\b[^>]*\bhref=[\"']?([^\"'\s>]+)", 1)
    named = pages.select("url", "html", to.alias("link")).where(F.col("link") != "").select("url", "link", base.alias("base"))
    start = F.when(F.col("base") == "", F.col("url")).otherwise(resolved(F.col("base"), F.col("url")))
    # Unfolded rather than filtered: a filter would move down and repeat every search of the HTML.
    known = F.array_compact(F.array(resolved(F.col("link"), F.col("start"))))
    return (named.select("url", "link", start.alias("start"))
            .select(F.col("url").alias("src"), F.explode(known).alias("dst")))


def ruled(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``url``, ``host``, ``path``, ``rule``, ``action`` for distinct ``urls``; nulls where no rule fits.

    ``rules`` has ``action`` (block or allow), ``host`` and ``path``. A rule fits its host
    and all subdomains where the URL's path starts with its own; the longest wins,
    and of equal rules with both actions the one that allows.
    """
    most = rules.agg(F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1))).first()[0]
    host, path = host_and_path(F.col("url"))
    named = urls.select("url", host.alias("host"), path.alias("path"))
    ends = let(F.split("host", r"\."), lambda labels: F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))),
        lambda n: F.array_join(F.slice(labels, -n, n), ".")))
    fits = F.struct((F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("own"),
                    (F.col("action") == "allow").alias("allow"), F.concat("rule_host", "rule_path").alias("rule"),
                    "action")
    known = rules.select("action", F.col("host").alias("rule_host"), F.col("path").alias("rule_path"))
    return (named.withColumn("end", F.explode(ends))
            .join(known, (F.col("end") == F.col("rule_host")) & F.startswith("path", "rule_path"), "left")
            .groupBy("url").agg(F.any_value("host").alias("host"), F.any_value("path").alias("path"),
                                F.max(F.when(F.col("rule_host").isNotNull(), fits)).alias("best"))
            .select("url", "host", "path", "best.rule", "best.action"))


def judge_pages(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` for every row of ``pages``.

    ``links`` has ``src`` and ``dst`` URLs, in any direction; their other ends need not
    be pages. A page without a URL is allowed, as is one that nothing blocks; without
    rules that is every page. Repeated rows are judged each, and return each.
    """
    links = stored(links.select("src", "dst"), "links")
    urls = (pages.select("url").unionAll(links.select("src")).unionAll(links.select("dst")).distinct())
    own = stored(ruled(urls, rules), "ruled")
    groups = stored(connected_components(links), "aliases")
    explicit = (groups.join(own.where("action is not null"), F.col("node") == F.col("url"))
                .groupBy("component").agg(F.max(F.col("action") == "allow").alias("allowed")))
    aliases = groups.join(explicit, "component").select(F.col("node").alias("url"), "allowed")
    decided = (own.join(aliases, "url", "left")
               .withColumn("verdict", F.coalesce("action", F.when(F.col("allowed"), "allow")
                                                 .when(~F.col("allowed"), "block"), F.lit("allow"))))
    host, path = host_and_path(F.lit(None).cast("string"))
    return (pages.select("page_id", F.col("url").alias("page_url"))
            .join(decided, F.col("page_url") == F.col("url"), "left")
            .select("page_id", F.coalesce("host", host).alias("host"), F.coalesce("path", path).alias("path"),
                    "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Every page judged by the rules in force, with the canonical links in the pages themselves as aliases."""
    pages = read_table(spark, source, "pages")
    return judge_pages(pages, spark.sql(f"SELECT * FROM {RULES}"), canonical_links(pages))
