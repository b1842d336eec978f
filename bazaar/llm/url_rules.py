"""Allow or block web addresses, by given rules first and by mined ones where none applies.

The addresses that a given rule decides are labelled examples. FP-growth finds the combinations of
address tokens that go with either verdict. Rules of too little support or confidence go, and so do
those that only add tokens to a rule at least as sure. What is left judges the other addresses
through an inverted index from tokens to rules.
"""

from __future__ import annotations

import functools
import string
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
VERDICT = "verdict="


@dataclass(frozen=True)
class MinedRule:
    tokens: frozenset[str]
    verdict: str
    confidence: float
    support: float

    def sureness(self) -> tuple:
        """For the choice among rules that apply: by confidence, then support, then fewer tokens."""
        return self.confidence, self.support, -len(self.tokens), sorted(self.tokens), self.verdict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without query; both empty for a null or relative address."""
    parts = r"^(?s)(.*?)://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 2), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 3), F.lit(""))


def given_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, or nulls.

    A rule such as ``example.org/en/`` fits that host and its subdomains where the path starts alike.
    """
    found = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        own_host, slash, own_path = rule.partition("/")
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(slash + own_path)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, rules[rule]).otherwise(verdict)
    return found, verdict


def tokens(url: Column, host: Column, path: Column) -> Column:
    """At most eight distinct tokens: the last four host labels with their depth, scheme, first folder,
    file ending and first query field. The bound on their number also bounds the mined rules.
    """
    labels = F.slice(F.reverse(F.split(host, r"\.")), 1, 4)
    named = F.transform(labels, lambda label, i: F.concat(F.lit("host"), i.cast("string"), F.lit("="), label))
    others = F.array(
        F.concat(F.lit("scheme="), F.regexp_extract(url, r"^([A-Za-z]+)://", 1)),
        F.concat(F.lit("folder="), F.regexp_extract(path, r"^/([^/]+)/", 1)),
        F.concat(F.lit("ending="), F.regexp_extract(path, r"\.([A-Za-z0-9]{1,8})$", 1)),
        F.concat(F.lit("field="), F.regexp_extract(url, r"\?([^=&#]+)", 1)),
    )
    present = F.filter(F.concat(named, others), lambda t: t.isNotNull() & ~t.endswith("="))
    return F.coalesce(F.array_distinct(present), F.array().cast("array<string>"))


def mine(examples: DataFrame, min_support: float = 0.002, min_confidence: float = 0.6) -> list[MinedRule]:
    """Rules from examples (tokens, verdict), the surest first.

    At most 2**9 / ``min_support`` sets of tokens are frequent, however many examples there are.
    """
    items = examples.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    about = F.col("consequent")[0].startswith(VERDICT)
    rows = model.associationRules.where(about).select("antecedent", "consequent", "confidence", "support").collect()
    found = [
        MinedRule(frozenset(r["antecedent"]), r["consequent"][0].removeprefix(VERDICT), r["confidence"], r["support"])
        for r in rows
    ]
    kept: dict[frozenset[str], MinedRule] = {}
    for rule in sorted(found, key=lambda r: (len(r.tokens), *r.sureness())):
        shorter = (rule.tokens - {t} for t in rule.tokens)
        if not any(s in kept and kept[s].verdict == rule.verdict and kept[s].confidence >= rule.confidence for s in shorter):
            kept[rule.tokens] = max(rule, kept.get(rule.tokens, rule), key=MinedRule.sureness)
    return sorted(kept.values(), key=MinedRule.sureness, reverse=True)


class RuleIndex:
    """Mined rules under each of their tokens. A rule applies once all its tokens have been met."""

    def __init__(self, rules: list[MinedRule], default: str):
        self.rules, self.default = rules, default
        self.by_token: dict[str, list[int]] = defaultdict(list)
        for i, rule in enumerate(rules):
            for token in rule.tokens:
                self.by_token[token].append(i)
        self.judge = functools.lru_cache(1 << 16)(self._judge)

    def _judge(self, tokens: tuple[str, ...]) -> tuple[str, str | None, float]:
        """(verdict, tokens of the surest rule that applies, its confidence)."""
        met: dict[int, int] = defaultdict(int)
        for token in tokens:
            for i in self.by_token.get(token, ()):
                met[i] += 1
        best = min((i for i, n in met.items() if n == len(self.rules[i].tokens)), default=None)
        if best is None:
            return self.default, None, 0.0
        rule = self.rules[best]
        return rule.verdict, " ".join(sorted(rule.tokens)), rule.confidence


def judge(pages: DataFrame, rules: dict[str, str], default: str = ALLOW) -> DataFrame:
    """``pages`` with a struct ``judged``: host, path, rule, verdict, mined_rule, confidence.

    ``rules`` maps rules such as ``example.org/en/`` to verdicts. ``verdict`` comes from the longest
    of them that fits ``url``; else from the surest mined rule, given as ``mined_rule`` with its
    confidence; else it is ``default``, as for a null address. A column of ``pages`` named ``judged`` is replaced.
    """
    pages = pages.drop("judged")
    url = F.col("url")
    host, path = host_and_path(url)
    rule, verdict = given_rule(host, path, rules)
    examples = pages.select(tokens(url, host, path).alias("tokens"), verdict.alias("verdict")).where("verdict is not null")
    mined = [] if examples.isEmpty() else mine(examples)
    shared = pages.sparkSession.sparkContext.broadcast((mined, default))

    @F.arrow_udf("struct<verdict: string, mined_rule: string, confidence: double>")
    def by_mined_rules(tokens: pa.Array) -> pa.Array:
        index = RuleIndex(*shared.value)
        found = [index.judge(tuple(t)) for t in tokens.to_pylist()]
        columns = [pa.array([f[k] for f in found], t) for k, t in enumerate((pa.string(), pa.string(), pa.float64()))]
        return pa.StructArray.from_arrays(columns, ["verdict", "mined_rule", "confidence"])

    guess = by_mined_rules(tokens(url, host, path))
    row = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("row")
    told = pages.select(row, F.struct(host.alias("host"), path.alias("path"), rule.alias("rule"), verdict.alias("given")).alias("own"), guess.alias("guess"))
    open_ = F.col("own.rule").isNull()
    judged = F.struct(
        "own.host",
        "own.path",
        "own.rule",
        F.coalesce("own.given", "guess.verdict").alias("verdict"),
        F.when(open_, F.col("guess.mined_rule")).alias("mined_rule"),
        F.when(open_, F.col("guess.confidence")).alias("confidence"),
    )
    return told.select("row.*", judged.alias("judged"))
