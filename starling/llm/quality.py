"""Document quality by weak supervision.

Each rule looks at one trait of a text and votes "good" (1) or "bad" (-1), or
abstains (0). No rule decides alone: expectation-maximisation estimates, from
the votes of all documents and without any labels, how each rule votes on
good and on bad texts, and every document gets its posterior probability of
being good.

All work is done by Spark's own functions. The votes of a document are one of
at most ``3 ** len(RULES)`` patterns, so the estimation runs over a table of
pattern counts whose size does not depend on the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.sources.tables import stored

WHITESPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5

#: Rule name -> (bad when, good when), over the fields of :func:`text_traits`.
RULES: dict[str, tuple[Callable, Callable | None]] = {
    "repeats": (lambda t: t.n_repeat_words * 5 > t.n_words, None),
    "symbols": (lambda t: t.n_symbols * 5 > t.n_words, None),
    "lines": (lambda t: t.n_dup_lines * 2 > t.n_lines, None),
    "capitals": (lambda t: t.n_capitals * 2 > t.word_chars, None),
    "shouting": (lambda t: t.n_marks * 4 > t.n_words, None),
    "word_length": (lambda t: (t.word_chars < t.n_words * 2) | (t.word_chars > t.n_words * 15), None),
    "prose": (lambda t: t.n_words < 5, lambda t: (t.n_words >= 50) & ((t.n_symbols + t.n_marks) * 50 <= t.n_words)),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _count_matches_removed(text: Column, others: str) -> Column:
    """Characters left after removing the runs that match ``others``."""
    return F.length(F.regexp_replace(text, others, "")).cast("long")


def _repeat_words(words: Column) -> Column:
    """Words inside WINDOW-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(o: Column) -> Column:
            same = lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False))
            twice = F.filter(o, lambda x, j: same(x, F.get(o, j - 1)) | same(x, F.get(o, j + 1)))
            return F.sort_array(F.transform(twice, lambda x: x["i"]))

        zero = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(
            _let(ordered, starts),
            zero,
            lambda a, i: F.struct(
                (i + WINDOW).alias("end"), (a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n")
            ),
            lambda a: a["n"],
        )

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)])
        )
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    return F.when(F.size(words) > WINDOW, _let(words, count)).otherwise(0).cast("long")


def text_traits(text: Column) -> Column:
    """A struct of counts over one whole text (NULL counts as empty).

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an
    earlier one), ``n_repeat_words`` (words in five-word windows that occur
    twice or more), ``n_capitals`` and ``n_marks`` (exclamation and question
    marks). Words are runs of anything but ASCII white space.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WHITESPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own")))
    word_counts = _let(words, lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeats")))

    def traits(w: Column, x: Column) -> Column:
        return F.struct(
            w["n"].cast("long").alias("n_words"),
            _count_matches_removed(text, WHITESPACE).alias("word_chars"),
            _count_matches_removed(text, SYMBOLS).alias("n_symbols"),
            x["all"].cast("long").alias("n_lines"),
            (x["all"] - x["own"]).cast("long").alias("n_dup_lines"),
            w["repeats"].alias("n_repeat_words"),
            _count_matches_removed(text, r"\P{Lu}+").alias("n_capitals"),
            _count_matches_removed(text, r"[^!?]+").alias("n_marks"),
        )

    return _let(word_counts, lambda w: _let(line_counts, lambda x: traits(w, x)))


def rule_votes(traits: Column) -> Column:
    """A struct with each rule's vote: 1 good, -1 bad, 0 abstains."""

    class Fields:
        def __getattr__(self, name: str) -> Column:
            return traits[name]

    t = Fields()
    return F.struct(*[(F.when(bad(t), -1).when(good(t), 1) if good else F.when(bad(t), -1)).otherwise(0).alias(r) for r, (bad, good) in RULES.items()])


def fit_rules(votes: DataFrame, rounds: int = 15) -> dict:
    """How each rule votes on good and on bad texts, by expectation-maximisation.

    ``votes`` has one column per rule. Starts from "a text with any bad vote
    is bad" and re-estimates, each round with one aggregate over the pattern
    counts. Returns ``{rule: {vote: (p_if_good, p_if_bad)}}``; add-one smoothing
    keeps every probability above zero, also for an empty table.
    """
    names = list(RULES)
    patterns = stored(votes.groupBy(*names).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "quality_patterns")
    good = F.when(F.least(*names) < 0, 0.05).otherwise(0.95)
    model: dict = {}
    for _ in range(rounds):
        weighed = patterns.select(*names, (F.col("n") * good).alias("g"), (F.col("n") * (1 - good)).alias("b"))
        sums = [F.sum("g").alias("g"), F.sum("b").alias("b")]
        for r in names:
            for v in (-1, 0, 1):
                sums += [F.sum(F.when(F.col(r) == v, F.col(y))).alias(f"{r}{v}{y}") for y in ("g", "b")]
        row = weighed.agg(*sums).first()
        g, b = row["g"] or 0.0, row["b"] or 0.0
        share = lambda x, all_: ((x or 0.0) + 1) / (all_ + 3)
        model = {r: {v: (share(row[f"{r}{v}g"], g), share(row[f"{r}{v}b"], b)) for v in (-1, 0, 1)} for r in names}
        good = quality_probability(model, {r: F.col(r) for r in names})
    return model


def quality_probability(model: dict, votes: dict[str, Column]) -> Column:
    """Posterior probability that a text with these votes is good.

    Abstentions say nothing, and a text on which all rules abstain has even odds.
    """
    odds = F.lit(0.0)
    for r, v in votes.items():
        weight = {k: math.log(a / b) for k, (a, b) in model[r].items()}
        odds = odds + F.when(v > 0, weight[1]).when(v < 0, weight[-1]).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def judge_quality(docs: DataFrame, keep: list[str], text: str = "text", threshold: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: the ``keep`` columns and its judgement.

    Adds ``traits`` (see :func:`text_traits`), ``base_failed`` (under ten
    words, or over a fifth of the words in repeated windows), ``quality`` (the
    posterior) and ``kept``: not ``base_failed`` and ``quality`` at or above
    ``threshold``. NULL and empty texts fail the base test. Repeated rows are
    judged alike, each on its own; an empty table gives an empty result. The
    names in ``keep`` must not be those of the added columns.
    """
    traits = stored(docs.select(*[F.col(f"`{c}`") for c in keep], text_traits(F.col(text)).alias("traits")), "quality_traits")
    voted = traits.withColumn("votes", rule_votes(F.col("traits")))
    model = fit_rules(voted.select("votes.*"))
    t = F.col("traits")
    failed = (t["n_words"] < 10) | (100 * t["n_repeat_words"] > 20 * t["n_words"])
    quality = quality_probability(model, {r: F.col("votes")[r] for r in RULES})
    return (
        voted.withColumn("base_failed", failed)
        .withColumn("quality", quality)
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
        .drop("votes")
    )
