"""URL filter: pattern rules looked up by their rarest literal word.

Running every rule's regular expression on every URL costs rules x URLs.
Here each rule is filed under the one literal word it needs that occurs in the
fewest URLs.  A URL is cut into words, the words fetch the rules filed under
them by an equi-join, and only those regular expressions run.  Everything is
DataFrame work on distinct addresses, so a very common URL is judged once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlight.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` runs on host + path; ``words`` are lower-case words every match contains whole.

    ``site`` is the text reported for rules on hosts, None for topic rules.
    Site rules beat topic rules, then the longest rule wins.
    """

    pattern: str
    words: tuple[str, ...]
    verdict: str
    site: str | None = None


def site_rule(verdict: str, site: str) -> UrlRule:
    """Rule for a host with all its subdomains and a path prefix, written ``host/path``."""
    host, slash, rest = site.partition("/")
    literal = re.findall(r"[a-z0-9]+", host.lower() + slash + rest.lower())
    if rest and re.search(r"[A-Za-z0-9]\Z", rest):
        literal = literal[:-1]  # the URL's word may go on
    return UrlRule(rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + rest)}", tuple(literal), verdict, site)


def topic_rule(word: str) -> UrlRule:
    """Block addresses whose host holds this word between dots or hyphens."""
    return UrlRule(rf"^([^/]*[.-])?{re.escape(word)}[.-]", (word,), "block")


SITE_RULES = (
    site_rule("block", "net/"),
    site_rule("allow", "example.net/en/"),
    site_rule("block", "example.com/de/"),
    site_rule("allow", "org/fr/"),
)

# Words in host names of advertising, gambling, drug, adult and link-farm sites.
TOPIC_RULES = tuple(topic_rule(w) for w in (
    "ads", "adult", "bets", "betting", "casino", "pills", "poker", "porn", "spam", "track", "xxx"))


def _rules_frame(spark: SparkSession, rules: Sequence[UrlRule]) -> DataFrame:
    rows = [(i, r.pattern, list(r.words) or [""], r.verdict, r.site, r.site is not None,
             len(r.site if r.site is not None else r.pattern)) for i, r in enumerate(rules)]
    return spark.createDataFrame(rows, "rule_id int, pattern string, words array<string>, verdict string,"
                                       "site string, is_site boolean, size int")


def _address(url: Column) -> tuple[Column, Column]:
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule] = SITE_RULES + TOPIC_RULES, *,
               id_column: str = "page_id", url_column: str = "url", default: str = "allow") -> DataFrame:
    """Verdict per page: id, host, path, rule (the site rule that decided, or null) and verdict.

    Every input row gives one output row, repeated rows included.  A URL that
    is null or has no ``://`` has an empty host and path and gets the default.
    Equally long rules that disagree block.  Other input columns are ignored.
    """
    host, path = _address(F.col(url_column))
    judged = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    address = F.concat("host", "path")
    # The empty word fetches rules without any literal word.
    url_words = (judged.select("host", "path").distinct()
                 .select("host", "path", F.explode(F.array_union(
                     F.array_distinct(F.split(F.translate(address, UPPER, LOWER), "[^a-z0-9]+")),
                     F.array(F.lit("")))).alias("word")))

    rule_frame = _rules_frame(pages.sparkSession, rules)
    rule_words = rule_frame.select("rule_id", F.explode("words").alias("word"))
    frequency = (url_words.join(rule_words.select("word").distinct(), "word")
                 .groupBy("word").agg(F.count("*").alias("urls")))
    filed = (rule_words.join(frequency, "word", "left")
             .groupBy("rule_id").agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "word")).alias("rarest"))
             .select("rule_id", F.col("rarest.word").alias("word"))
             .join(rule_frame.drop("words"), "rule_id"))

    decided = (url_words.join(filed, "word")
               .where(F.regexp_like(address, F.col("pattern")))
               .groupBy("host", "path")
               .agg(F.max(F.struct("is_site", "size", "verdict", "site")).alias("won")))
    return judged.join(decided, ["host", "path"], "left").select(
        id_column, "host", "path", F.col("won.site").alias("rule"),
        F.coalesce("won.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page of the ``pages`` table."""
    return judge_urls(read_table(spark, folder, "pages"))
