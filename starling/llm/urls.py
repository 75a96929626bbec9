"""URL filtering by association rules over URL tokens.

FP-growth mines, from URLs with a known verdict, the token combinations that
go together with "block". Rules below a support or confidence are pruned, and
so are rules that a shorter one implies. A URL is blocked if all tokens of
some rule occur in it; rules are looked up in an inverted index, under one
token each.

How many combinations can reach a share of all URLs depends on that share
and on the tokens per URL, not on the number of URLs, so the rules are a
small constant of the plan and URLs are judged in one pass without a join.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.lines import lower_ascii, url_host

BLOCK = "verdict=block"


def url_path(url: Column) -> Column:
    """Path of a URL: after its host up to ``?`` or ``#``; empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3))
    return F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a URL: its host's labels and its path's segments, marked by place."""
    host = F.transform(F.split(url_host(url), r"\."), lambda x: F.concat(F.lit("host:"), x))
    path = F.transform(F.split(lower_ascii(url_path(url)), "/"), lambda x: F.concat(F.lit("path:"), x))
    return F.array_except(F.array_distinct(F.concat(host, path)), F.array(F.lit("host:"), F.lit("path:")))


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits, or NULL.

    A rule fits its host and all subdomains where the path starts with the rule's path.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def mine_block_rules(labelled: DataFrame, support: float = 0.01, confidence: float = 0.7) -> list[tuple[str, ...]]:
    """Token combinations that predict "block", shortest first.

    ``labelled`` has ``tokens`` and ``blocked``. A rule's tokens and "block"
    stand together in at least ``support`` of all rows, and at least
    ``confidence`` of the rows with its tokens are blocked. No rows, no rules.
    """
    items = F.when(F.col("blocked"), F.concat("tokens", F.array(F.lit(BLOCK)))).otherwise(F.col("tokens"))
    baskets = labelled.where(F.col("blocked").isNotNull() & (F.size("tokens") > 0)).select(items.alias("items"))
    if baskets.isEmpty():
        return []
    model = FPGrowth(minSupport=support, minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent")[0] == BLOCK).select("antecedent").collect()
    kept: list[frozenset] = []
    for rule in sorted((frozenset(r[0]) for r in rules), key=lambda r: (len(r), sorted(r))):
        if not any(shorter <= rule for shorter in kept):
            kept.append(rule)
    return [tuple(sorted(r)) for r in kept]


def matches_rule(tokens: Column, rules: list[tuple[str, ...]]) -> Column:
    """Whether all tokens of some rule are among ``tokens``."""
    index: dict[str, list[tuple[str, ...]]] = {}
    for rule in rules:
        index.setdefault(max(rule, key=len), []).append(rule)
    if not index:
        return F.lit(False)
    rest = lambda rs: F.array(*[F.array(*map(F.lit, r)) for r in rs])
    table = F.create_map(*[x for token, rs in index.items() for x in (F.lit(token), rest(rs))])
    whole = lambda rule: F.size(F.array_except(rule, tokens)) == 0
    return F.exists(tokens, lambda t: F.coalesce(F.exists(F.try_element_at(table, t), whole), F.lit(False)))


def judge_urls(pages: DataFrame, keep: list[str], rules: dict[str, str], url: str = "url") -> DataFrame:
    """The ``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict`` of each row.

    ``rules`` maps listed rules to "block" or "allow". URLs that a rule fits
    get its verdict, and what is common to the blocked ones among all URLs
    becomes the mined rules, which judge the others. NULL
    URLs and URLs without ``://`` have an empty host and path and are allowed.
    Repeated rows are judged alike.
    """
    address = F.col(f"`{url}`")
    parts = pages.select(*[F.col(f"`{c}`") for c in keep], url_host(address).alias("host"), url_path(address).alias("path"), url_tokens(address).alias("tokens"))
    judged = parts.withColumn("rule", listed_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, what in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(what)).otherwise(verdict)
    listed = judged.withColumn("verdict", verdict)
    mined = mine_block_rules(listed.select("tokens", F.coalesce(F.col("verdict") == "block", F.lit(False)).alias("blocked")))
    own = F.when(matches_rule(F.coalesce("tokens", F.array().cast("array<string>")), mined), "block").otherwise("allow")
    return listed.select(*[F.col(f"`{c}`") for c in keep], "host", "path", "rule", F.coalesce("verdict", own).alias("verdict"))
