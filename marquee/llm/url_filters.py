"""Decide which addresses a crawl may use: rules by host and path, extended to all aliases of an address.

Pages that redirect to each other or name the same canonical address are one document under many names.  Their
addresses are joined into connected components, and a block that hits one name holds for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected_components
from marquee.operators.lookup import join_lookup

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG = r"(?is)<{}\b[^>]*>"


def _after_scheme(url: str) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(F.col(url), at + 3, F.char_length(url))).otherwise("")


def with_host_and_path(rows: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path`` of each address; both are empty where it has no ``://``."""
    rest = _after_scheme(url)
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.char_length(host) + 1, F.char_length(rest)), "^[^?#]*", 0)
    return rows.withColumns({"host": F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit("")), "path": F.coalesce(path, F.lit(""))})


def longest_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest of ``rules`` (``host``, ``path``, ``verdict``) that fits each of ``addresses`` (``host``, ``path``).

    A rule fits its host and all subdomains where the path starts with the rule's.  Returns one row per distinct
    ``host`` and ``path`` that has such a rule, with ``rule`` (its host and path) and ``verdict``.  Of rules of
    equal length that with the longer host wins; of a rule stated both ways, allow.

    Addresses meet rules by equality only: on the ends of their hosts, then on host and path start for those
    lengths that the rules of that host have.
    """
    rules = (rules.groupBy(F.col("host").alias("rule_host"), F.col("path").alias("start"))
             .agg(F.min("verdict").alias("verdict")))
    hosts = (rules.groupBy("rule_host").agg(F.collect_set(F.char_length("start")).alias("lengths")))
    deepest = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(deepest))),
                       lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n)) if deepest else F.array().cast("array<string>")
    tried = addresses.select("host", "path").where("host != ''").distinct().select("host", "path", F.explode(ends).alias("rule_host"))
    tried = (join_lookup(tried, hosts, "rule_host", "inner")
             .select("host", "path", "rule_host", F.explode("lengths").alias("length"))
             .where(F.col("length") <= F.char_length("path"))
             .withColumn("start", F.substring(F.col("path"), F.lit(1), F.col("length"))))
    fitting = join_lookup(tried, rules, ["rule_host", "start"], "inner")
    rank = F.struct(F.char_length("rule_host") + F.col("length"), F.char_length("rule_host"))
    best = fitting.groupBy("host", "path").agg(F.max_by(F.struct(F.concat("rule_host", "start").alias("rule"), "verdict"), rank).alias("best"))
    return best.select("host", "path", "best.*")


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Addresses that ``pages`` (``url``, ``html``) name as their own: canonical links and refresh redirects.

    Returns ``url`` and ``alias``, resolved against the page's address; pages without either give no row.
    """
    links = F.filter(F.regexp_extract_all("html", F.lit(_TAG.format("link")), F.lit(0)),
                     lambda tag: tag.rlike(r"(?i)\brel\s*=\s*[\"']?canonical\b"))
    refreshes = F.filter(F.regexp_extract_all("html", F.lit(_TAG.format("meta")), F.lit(0)),
                         lambda tag: tag.rlike(r"(?i)http-equiv\s*=\s*[\"']?refresh\b"))
    targets = F.concat(F.transform(links, lambda tag: F.regexp_extract(tag, r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1)),
                       F.transform(refreshes, lambda tag: F.regexp_extract(tag, r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1)))
    found = (pages.where(F.col("html").rlike(r"(?i)\b(canonical|refresh)\b")).where(F.instr("url", "://") > 0)
             .select("url", F.explode(targets).alias("target")).where("target != ''"))
    scheme, site = F.regexp_extract("url", "^[^:]*:", 0), F.regexp_extract("url", "^[^:]*://[^/?#]*", 0)
    folder = F.regexp_extract("url", "^[^:]*://[^/?#]*(/[^?#]*/|/)?", 0)
    alias = (F.when(F.col("target").rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.col("target"))
             .when(F.startswith("target", F.lit("//")), F.concat(scheme, "target"))
             .when(F.startswith("target", F.lit("/")), F.concat(site, "target"))
             .otherwise(F.concat(F.rtrim(folder, F.lit("/")), F.lit("/"), "target")))
    return found.select("url", alias.alias("alias"))


def _alias_verdicts(aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """``url_id`` of every address with an alias, and ``blocked``: some name is blocked by rule and none allowed."""
    url, alias = aliases.columns
    links = aliases.select(F.col(url).alias("a"), F.col(alias).alias("b")).dropna()
    nodes = connected_components(links.select(F.md5("a").alias("a"), F.md5("b").alias("b")))
    names = with_host_and_path(links.select(F.explode(F.array("a", "b")).alias("url")).distinct())
    ruled = names.join(longest_rules(names, rules), ["host", "path"]).select(F.md5("url").alias("node"), "verdict")
    groups = (nodes.join(ruled, "node").groupBy("root")
              .agg((F.max(F.col("verdict") == "block") & ~F.max(F.col("verdict") == "allow")).alias("blocked")))
    return nodes.join(groups.where("blocked"), "root").select(F.col("node").alias("url_id"), "blocked")


def judge_urls(pages: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Allow or block every page: by the longest rule for its address, else by its aliases, else allow.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block; see ``longest_rules``), ``aliases`` pairs of
    addresses of one document, such as redirects and canonical links.  A page without a rule of its own is blocked
    where an address that such pairs lead to, in any number of steps, is blocked by a rule and none of them is
    allowed by one.  Returns all columns of ``pages`` but earlier ones of the same names, then ``host``, ``path``,
    ``rule`` (null without one) and ``verdict``; one row per page.  Pages without an address are allowed.
    """
    rows = with_host_and_path(pages.drop("host", "path", "rule", "verdict", "url_id", "blocked"))
    own = longest_rules(rows, rules)
    rows = join_lookup(rows, own, ["host", "path"]).withColumn("url_id", F.md5("url"))
    rows = join_lookup(rows, _alias_verdicts(aliases, rules), "url_id")
    verdict = F.coalesce("verdict", F.when(F.col("blocked"), "block"), F.lit("allow"))
    kept = [c for c in rows.columns if c not in ("url_id", "blocked", "host", "path", "rule", "verdict")]
    return rows.select(*kept, "host", "path", "rule", verdict.alias("verdict"))
