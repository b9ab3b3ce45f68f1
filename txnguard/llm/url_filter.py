"""URL filtering with pattern rules that are indexed by their rarest token.

Each rule names the literal tokens that every URL it fits must hold. The rule is
filed under the one that the fewest URLs have. A URL's tokens fetch the rules
filed under them, and only those run their regular expression. All of it is
joins and built-in functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnguard.sources.tables import load_table


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host + path. ``tokens`` are lower-cased runs of
    ASCII letters and digits that every fitting URL holds between other characters;
    a rule without any is tried on all URLs. ``name`` is the host and path
    prefix of a site rule, else null; among those that fit the longest decides."""

    pattern: str
    tokens: tuple[str, ...]
    verdict: str
    name: str | None = None


def _tokens(text: str) -> tuple[str, ...]:
    return tuple(token.lower() for token in re.findall("[a-zA-Z0-9]+", text))


def site_rule(name: str, verdict: str) -> UrlRule:
    """A rule like ``example.org/en/`` for the host, its subdomains and the paths
    that begin so. The last path part may go on in a URL, so it is no token."""
    whole = re.sub("[a-zA-Z0-9]+$", "", name)
    return UrlRule(rf"^([^/]*\.)?{re.escape(name)}", _tokens(whole), verdict, name)


def word_rule(word: str) -> UrlRule:
    """Block URLs that hold ``word`` between separators."""
    return UrlRule(rf"(?i)(^|[^a-z0-9]){re.escape(word)}($|[^a-z0-9])", _tokens(word), "block")


SITE_RULES = [site_rule("org/", "allow"), site_rule("example.org/es/", "block"),
              site_rule("example.org/en/1", "block"), site_rule("com/fr/", "allow"), site_rule("com/de/", "block")]
# Words whose pages are seldom prose worth keeping.
WORD_RULES = [word_rule(w) for w in (
    "adult", "betting", "casino", "cart", "checkout", "escort", "gambling", "login", "lottery", "payday", "poker",
    "porn", "signup", "torrent", "warez", "xxx")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), shape, 1)
    return (F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
            F.regexp_extract(F.coalesce(url, F.lit("")), shape, 2))


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str = "allow") -> DataFrame:
    """Judge every page's URL: page_id, host, path, rule, verdict.

    A site rule that fits decides, the longest first; else a fitting word rule;
    else ``default``. Null URLs and those without ``://`` have an empty host and
    path and get the default. Rows of equal page_id and URL share one verdict
    each and stay separate rows; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("site", F.concat("host", "path"))
    listed = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("rule_id"), F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("rule_verdict"),
                 F.lit(r.name).cast("string").alias("name"), F.array(*map(F.lit, r.tokens or ("",))).alias("tokens"))
        for i, r in enumerate(rules)])))
    # Distinct sites are judged once; copies of a page differ in their query only.
    sites = urls.select("site").distinct()
    # All sites have the empty token, under which the rules without tokens are filed.
    tokens = F.transform(F.split("site", "[^a-zA-Z0-9]+"), F.lower)
    words = sites.select("site", F.explode(F.array_union(F.array(F.lit("")), tokens)).alias("token"))
    rule_tokens = listed.select("rule_id", F.explode("tokens").alias("token"))
    frequency = words.join(rule_tokens.select("token").distinct(), "token").groupBy("token").count()
    index = rule_tokens.join(frequency, "token").groupBy("rule_id") \
        .agg(F.min_by("token", F.struct("count", "token")).alias("token")) \
        .join(listed.drop("tokens"), "rule_id")
    fits = words.join(index, "token").where(F.expr("site rlike pattern")).groupBy("site").agg(
        F.max(F.struct(F.coalesce(F.length("name"), F.lit(0)).alias("size"), "name", "rule_verdict")).alias("best"))
    return urls.join(fits, "site", "left").select(
        "page_id", "host", "path", F.col("best.name").alias("rule"),
        F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all pages' URLs by the default site and word rules."""
    return judge_urls(load_table(spark, data_dir, "pages"), SITE_RULES + WORD_RULES)
