"""Classify URLs by host and path rules, falling back to a weighted vocabulary if none matches.

An Aho-Corasick automaton finds all vocabulary terms in a single pass over a URL. A match counts
only if it is not adjacent to a letter, which avoids false positives like "essex" and "alphabet".
A single strict term blocks a URL. Soft terms have legitimate uses, so they block a URL only if
several distinct terms together reach the weight threshold.
"""

from __future__ import annotations

import re
import string
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinwatch.llm.corpus import map_column

ALLOW = "allow"
BLOCK = "block"

# Terms that are sufficient on their own to flag adult, piracy or fraud sites.
STRICT_TERMS = (
    "camgirl",
    "camgirls",
    "carding",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "sexcam",
    "warez",
    "xxx",
)

# Terms common on those sites, in gambling and drug spam, and on trackers. Strong signals have a
# weight of at least 1, so any two block a URL. Everyday words have a weight of 0.5, so one of them
# reaches the threshold only when paired with the strongest signals.
SOFT_TERMS = {
    "ads": 1.0,
    "adserver": 1.5,
    "adult": 1.0,
    "adults": 0.5,
    "adware": 1.5,
    "affiliate": 0.5,
    "backlink": 1.5,
    "backlinks": 1.5,
    "bet": 1.0,
    "bets": 1.5,
    "betting": 1.5,
    "blackjack": 1.0,
    "bonus": 0.5,
    "bonuses": 0.5,
    "casino": 1.5,
    "casinos": 1.5,
    "cheap": 0.5,
    "cialis": 1.5,
    "crack": 1.0,
    "cracked": 0.5,
    "cracks": 0.5,
    "dating": 0.5,
    "erotic": 1.5,
    "escort": 1.5,
    "escorts": 1.5,
    "free": 0.5,
    "gambling": 1.0,
    "jackpot": 1.5,
    "jackpots": 1.5,
    "loan": 0.5,
    "loans": 0.5,
    "lottery": 1.0,
    "nude": 1.5,
    "nudes": 1.5,
    "payday": 1.5,
    "pharmacy": 0.5,
    "pill": 1.0,
    "pills": 1.5,
    "poker": 1.0,
    "popunder": 1.5,
    "prize": 0.5,
    "prizes": 0.5,
    "replica": 1.0,
    "replicas": 0.5,
    "roulette": 1.0,
    "sex": 1.5,
    "slot": 0.5,
    "slots": 1.0,
    "spam": 1.5,
    "torrent": 1.0,
    "torrents": 1.0,
    "viagra": 1.5,
    "webcam": 0.5,
    "webcams": 0.5,
    "win": 0.5,
    "wins": 0.5,
}

# Soft terms that are a useful signal in the hostname but not in the path or query string.
HOST_TERMS = {
    "adult-x": 1.0,
    "clicks": 1.0,
    "farm": 0.5,
    "track": 1.0,
    "tracker": 1.0,
    "tracking": 1.0,
    "x-rated": 1.5,
}

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """Assigns ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlVocabulary:
    """Lowercase ``strict`` terms, weighted ``soft`` terms, and the soft-term blocking thresholds.

    Terms listed in ``host_only`` match only within the host.
    """

    strict: Collection[str]
    soft: Mapping[str, float]
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0
    host_only: Collection[str] = ()

    def count_terms(self, urls: pa.Array) -> tuple[list[int], list[int], list[float]]:
        """Return the distinct strict and soft term counts and the total soft weight per URL."""
        matched_terms = [
            self._terms_in(unquote(url or "").lower()) for url in urls.to_pylist()
        ]
        return (
            [sum(term in self.strict for term in terms) for terms in matched_terms],
            [sum(term in self.soft for term in terms) for terms in matched_terms],
            [
                sum(self.soft.get(term, 0.0) for term in sorted(terms))
                for terms in matched_terms
            ],
        )

    def _terms_in(self, url: str) -> set[str]:
        padded = f" {url} "
        return {
            term
            for end_index, term in (
                self._automaton.iter(padded) if len(self._automaton) else ()
            )
            if not (
                padded[end_index - len(term)].isalpha()
                or padded[end_index + 1].isalpha()
            )
            and (term not in self.host_only or _is_in_host(url, end_index))
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term in (*self.strict, *self.soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        return automaton


VOCABULARY = UrlVocabulary(
    frozenset(STRICT_TERMS), SOFT_TERMS | HOST_TERMS, host_only=frozenset(HOST_TERMS)
)


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = VOCABULARY,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each input row.

    The longest matching rule takes precedence, with ties broken by list order. If no rule matches,
    ``rule`` is null and the vocabulary determines the verdict. Its match statistics are appended as
    ``n_strict``, ``n_soft`` and ``soft_weight``. ASCII letters in the host are lowercased. A URL
    that is null or lacks "://" has an empty host and path. Rows are processed independently, so IDs
    may be null or duplicated. URLs are never truncated, other columns are ignored, and empty input
    returns no rows.
    """
    url = F.coalesce("url", F.lit(""))
    raw_host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    host = F.translate(raw_host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = pages_df.select(
        "page_id", host.alias("host"), path.alias("path"), "url"
    )
    scored_df = map_column(
        parsed_df,
        "url",
        vocabulary.count_terms,
        "n_strict int, n_soft int, soft_weight double",
    )
    is_blocked = (F.col("n_strict") > 0) | (
        (F.col("n_soft") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )
    rule_verdicts = [
        F.when(_matches_rule(rule), _verdict_struct(rule.name, F.lit(rule.verdict)))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    fallback_verdict = _verdict_struct(None, F.when(is_blocked, BLOCK).otherwise(ALLOW))
    return scored_df.withColumn(
        "decision", F.coalesce(*rule_verdicts, fallback_verdict)
    ).select(
        "page_id", "host", "path", "decision.*", "n_strict", "n_soft", "soft_weight"
    )


def _is_in_host(url: str, position: int) -> bool:
    url_match = re.search(_HOST_AND_PATH_PATTERN, url)
    return url_match is not None and url_match.start(1) <= position < url_match.end(1)


def _matches_rule(rule: UrlRule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    return host_matches & F.col("path").startswith(rule.path)


def _verdict_struct(rule_name: str | None, verdict: Column) -> Column:
    return F.struct(
        F.lit(rule_name).cast("string").alias("rule"), verdict.alias("verdict")
    )
