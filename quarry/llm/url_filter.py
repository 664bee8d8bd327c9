"""Judge page addresses by host and path rules, then by a weighted vocabulary.

A rule such as ``example.org/es/`` fits that host and all hosts below it, if the address's
path begins with the rule's; the longest rule that fits decides. Other addresses are
searched for all terms at once with an Aho-Corasick automaton. One strict term, or several
different soft terms, block an address. A term counts only as a whole word: no letter may
touch it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, ship_package

#: Terms that no page worth keeping has in its address.
STRICT_TERMS = ("adult", "casino", "escort", "hentai", "phishing", "porn", "porno", "sex", "spam",
                "torrent", "viagra", "warez", "xxx")
#: Terms that are harmless alone and tell advertising or trickery when they meet.
SOFT_TERMS = ("ad", "ads", "bet", "bets", "betting", "bonus", "buy", "cheap", "click", "coupon",
              "crack", "dating", "deal", "deals", "discount", "download", "farm", "free", "hot",
              "keygen", "loan", "loans", "lottery", "offer", "offers", "pharmacy", "pill", "pills",
              "poker", "popup", "promo", "replica", "serial", "slots", "track", "tracker", "win",
              "winner")


class Rule(NamedTuple):
    verdict: str
    prefix: str


SITE_RULES = (Rule("allow", "org/"), Rule("block", "example.org/es/"),
              Rule("block", "example.org/en/1"), Rule("allow", "com/fr/"), Rule("block", "com/de/"))


def fits(rule: Rule, host, path):
    """Column: whether the rule covers an address with this host and path."""
    site, slash, start = rule.prefix.partition("/")
    return ((host == site) | host.endswith("." + site)) & path.startswith(slash + start)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES,
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """page_id, host, path, rule, verdict, strict_hits and soft_hits of each row's ``url``.

    ``rule`` is the prefix that decided, else null. The hits count different terms in the
    whole address, whether or not a rule decided. ``verdict`` is allow or block. A null url,
    or one without ``://``, has an empty host and path and no rule; null has no hits either,
    and is allowed. Repeated rows are judged alike, and other columns play no part.
    """
    ship_package(pages.sparkSession)
    terms = {t: 0 for t in soft} | {t: 1 for t in strict}

    @F.pandas_udf("soft int, strict int")
    def hits(urls: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, weight in terms.items():
            automaton.add_word(term, (term, weight))
        automaton.make_automaton()
        for part in urls:
            rows = []
            for url in part.str.lower():
                found: tuple[set[str], set[str]] = (set(), set())
                for last, (term, weight) in automaton.iter(url):
                    first = last - len(term)
                    if not (url[last + 1:last + 2].isalpha() or first >= 0 and url[first].isalpha()):
                        found[weight].add(term)
                rows.append((len(found[0]), len(found[1])))
            yield pd.DataFrame(rows, columns=["soft", "strict"])

    site = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    path = F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", 2)
    lower = F.translate(site, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    judged = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url")).select(
        "page_id", lower.alias("host"), path.alias("path"), hits("url").alias("hits"))
    by_length = sorted(rules, key=lambda r: -len(r.prefix))
    pick = lambda value: F.coalesce(*[
        F.when(fits(r, F.col("host"), F.col("path")), F.lit(value(r))) for r in by_length],
        F.lit(None).cast("string"))
    spam = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit)
    return judged.select(
        "page_id", "host", "path", pick(lambda r: r.prefix).alias("rule"),
        F.coalesce(pick(lambda r: r.verdict), F.when(spam, "block").otherwise("allow"))
        .alias("verdict"),
        F.col("hits.strict").alias("strict_hits"), F.col("hits.soft").alias("soft_hits"))


def run_url_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the address of every page."""
    return judge_urls(read_table(spark, tables_dir, "pages"))
