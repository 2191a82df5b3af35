"""URL filtering that allows or blocks web pages by rule, falling back to host reputation.

Only built-in DataFrame functions are used.
"""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregauge.llm.link_graph import DAMPING, TOLERANCE, host_reputation
from faregauge.primitives.joins import salted_join
from faregauge.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# A blocked seed retains 0.15 of its distrust. A sole referrer gets 0.13; ten get 0.013 each.
MIN_DISTRUST = 0.01

# Hostname keywords that indicate gambling, adult content, pill sales, advertising or spam.
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "warez",
    "xxx",
)

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Comments and scripts also match, without capturing a host, so links inside them are skipped.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|a(?![^<>]*\srel\s*=[^<>=]*\bnofollow)(?=\s)[^<>]*?\shref\s*=\s*[\"']?\s*"
    r"(?:https?:)?//([^/?#\"'\s<>]+))"
)


class UrlRule(NamedTuple):
    """An allow or block rule matching a host, including its subdomains, and a ``path`` prefix."""

    verdict: str
    host: str
    path: str


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Allow or block each ``(page_id, url, html)`` row, given ``(host, trusted)`` seeds.

    Returns ``page_id``, ``host``, ``path``, the matching ``rule``, the ``verdict``, and the host's
    ``trust`` and ``distrust``. The longest matching rule applies, and block rules win ties. If no
    rule matches, a seed host follows its label and is blocked if its labels conflict. Any other
    host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust. Scores are
    underestimated by at most ``tolerance`` times ``min_distrust`` (or its default, if that is 0).

    A URL that is null or lacks ``://`` yields an empty host and path, and no links. Null HTML also
    yields no links. IDs may be null or duplicated, and empty input returns an empty result.
    """
    seed_labels = seeds.select("host", "trusted").dropna().groupBy("host")
    seed_labels = materialize(
        seed_labels.agg(F.bool_and("trusted").alias("trusted")), "seeds"
    )
    max_error = tolerance * (min_distrust if min_distrust > 0 else MIN_DISTRUST)
    reputation = host_reputation(
        extract_host_links(pages), seed_labels, damping, max_error
    )
    hosts = reputation.join(seed_labels, "host", "left")

    distrust = F.col("distrust")
    is_suspect = (distrust >= min_distrust) & (distrust > F.col("trust"))
    reputation_verdict = F.when(
        F.coalesce(~F.col("trusted"), is_suspect), BLOCK
    ).otherwise(ALLOW)
    return (
        salted_join(pages.select("page_id", *_parse_host_and_path()), hosts, ["host"])
        .withColumn("fitting", _match_rule(F.col("host"), F.col("path"), rules))
        .select(
            "page_id",
            "host",
            "path",
            "fitting.rule",
            F.coalesce("fitting.verdict", reputation_verdict).alias("verdict"),
            F.zeroifnull("trust").alias("trust"),
            F.zeroifnull("distrust").alias("distrust"),
        )
    )


def derive_seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
) -> DataFrame:
    """Derive ``(host, trusted)`` seeds for a crawl with no curated allowlist or blocklist.

    Each host is labelled by the rule matching its root path. If none matches, it is blocked when
    its name contains one of ``blocked_words`` as a whole word, and omitted otherwise.
    """
    host = F.col("host")
    rule_label = _match_rule(host, F.lit("/"), rules)["verdict"] == ALLOW
    keyword_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    keyword_label = F.when(
        host.rlike(f"(?<![a-z])(?:{keyword_pattern})(?![a-z])"), False
    )
    hosts = pages.select(*_parse_host_and_path()).select("host").distinct()
    return hosts.withColumn("trusted", F.coalesce(rule_label, keyword_label)).dropna()


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract ``(host, target)`` edges from each page's links, excluding nofollow links."""
    targets = F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK_PATTERN), 1))
    return (
        pages.select(*_parse_host_and_path(), F.explode(targets).alias("target"))
        .filter((F.col("host") != "") & (F.col("target") != ""))
        .select("host", _lower_ascii(F.col("target")).alias("target"))
    )


def _parse_host_and_path() -> tuple[Column, Column]:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return _lower_ascii(host).alias("host"), path.alias("path")


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW!r} or {BLOCK!r}")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict == ALLOW)
    )
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
