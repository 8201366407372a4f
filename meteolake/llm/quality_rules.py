"""Quality rules learned from labelled text: an ordered list of conditions, in Spark expressions only.

Each text is described by a few shares (``add_statistics``).  Sequential covering then learns when to reject one.  A
rule starts with all labelled texts and takes on the condition that sets rejected texts apart best, until no good text is
left; on texts it has not seen it loses conditions again that don't help.  Texts that it covers are set aside, and the
next rule starts with the rest.  Spark counts the labelled texts by value; only these counts reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.term_blocks import written

SPACE, SYMBOLS, MARKS = " \\t-\\r", "#*$%&|<>", "!?.,;:|"
#: Words of the windows that are looked for twice in a text.
WINDOW = 8
#: Shares that the rules may use.
FEATURES = ["word_length", "symbol_share", "capital_share", "mark_share", "repeated_lines", "repeated_words", "different_words"]
#: Conditions of a rule, rules of a list, and the share of rejected texts among those that a rule covers.
CONDITIONS, RULES, PRECISION = 4, 12, 0.98
#: Labelled texts that a rule covers at least.
SUPPORT = 5
#: Quantiles of good and of rejected texts that conditions may compare with.
CUTS = (0.0, 0.002, 0.01, 0.05, 0.2, 0.5, 0.8, 0.95, 0.99, 0.998, 1.0)


def _once(df: DataFrame, keep: Sequence[str], **values: Column) -> DataFrame:
    """``df`` with ``keep`` and ``values``, each computed once a row: Spark doesn't copy expressions out of a generator."""
    made = F.explode(F.array(F.struct(*(v.alias(name) for name, v in values.items()))))
    return df.select(*keep, made.alias("_made")).select(*keep, *(F.col(f"_made.{name}").alias(name) for name in values))


def add_statistics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` and what describes each text: counts, and the shares in ``FEATURES``.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an
    earlier one), ``n_repeat_words`` (words in windows of ``WINDOW`` words that occur again).  Null texts have no words.
    """
    docs = docs.select(*keep, F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    size = lambda some: F.length(F.regexp_replace("_text", f"[^{some}]+", ""))
    words = F.regexp_extract_all("_text", F.lit(f"[^{SPACE}]+"), F.lit(0))
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    found = _once(docs, keep, words=words, lines=lines, n_symbols=size(SYMBOLS), marks=size(MARKS), capitals=size("A-Z"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines"]
    found = _once(
        found, [*keep, "marks", "capitals"], n_words=F.size("words"), word_chars=F.length(F.array_join("words", "")), n_symbols=F.col("n_symbols"),
        n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines")), n_lines=F.size("lines"), codes=F.transform("words", lambda w: F.xxhash64(w)))
    kept = [*keep, *counts, "marks", "capitals", "n_lines"]
    starts = F.when(F.col("n_words") >= WINDOW, F.sequence(F.lit(1), F.col("n_words") - (WINDOW - 1)))
    found = _once(found, kept, different=F.size(F.array_distinct("codes")), windows=F.transform(starts, lambda i: F.xxhash64(F.slice("codes", i, WINDOW))))
    some_twice = F.size(F.array_distinct("windows")) < F.size("windows")
    in_order = F.when(some_twice, F.sort_array(F.transform("windows", lambda code, i: F.struct(code.alias("code"), i.alias("at")))))
    found = _once(found, [*kept, "different"], windows=in_order)
    same = lambda window, i: F.coalesce(F.get("windows", i)["code"] == window["code"], F.lit(False))
    twice = F.filter("windows", lambda window, i: same(window, i - 1) | same(window, i + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda window: window["at"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda so_far, at: F.struct((at + WINDOW).alias("end"), (so_far["n"] + at + WINDOW - F.greatest(so_far["end"], at)).alias("n")), lambda so_far: so_far["n"])
    found = _once(found, [*kept, "different"], n_repeat_words=F.coalesce(covered, F.lit(0)))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    shares = dict(zip(FEATURES, [
        share("word_chars", "n_words"), share("n_symbols", "word_chars"), share("capitals", "word_chars"), share("marks", "word_chars"),
        share("n_dup_lines", "n_lines"), share("n_repeat_words", "n_words"), share("different", "n_words")], strict=True))
    return found.select(*keep, *(F.col(c).cast("long").alias(c) for c in (*counts, "n_repeat_words")), *(v.alias(name) for name, v in shares.items()))


@dataclass(frozen=True)
class Condition:
    """``feature`` is above ``value``, or not above it."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value:.4g}"

    def holds(self) -> Column:
        return F.col(self.feature) > self.value if self.above else F.col(self.feature) <= self.value


@dataclass(frozen=True)
class Rule:
    """Reject a text for which all ``conditions`` hold, which was right for ``right`` of ``covered`` labelled texts."""

    conditions: tuple[Condition, ...]
    right: int
    covered: int

    def __str__(self) -> str:
        return f"reject if {' and '.join(map(str, self.conditions))} ({self.right} of {self.covered})"


def _all_hold(conditions: Sequence[Condition]) -> Column:
    found = F.lit(True)
    for condition in conditions:
        found = found & condition.holds()
    return found


def _thresholds(labelled: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Values between which texts are told apart: a few quantiles of each feature among good and among rejected texts."""
    quantiles = labelled.groupBy("bad").agg(*(F.percentile_approx(f, list(CUTS), 10_000).alias(f) for f in features)).collect()
    return {f: sorted({x for row in quantiles for x in row[f]}) for f in features}


def _grow(texts: DataFrame, thresholds: dict[str, list[float]]) -> list[Condition]:
    """The conditions that, one after the other, set most rejected texts apart from good ones."""
    conditions: list[Condition] = []
    while True:
        left = texts.where(_all_hold(conditions))
        # How many thresholds a value is above: texts are counted by that for all features at once.
        place = lambda f: F.size(F.filter(F.array(*map(F.lit, thresholds[f])), lambda x: x < F.col(f)))
        by_place = left.select("bad", F.inline(F.array(*(F.struct(F.lit(f).alias("feature"), place(f).alias("place")) for f in thresholds))))
        counts = {(r.feature, r.place): (r.bad, r.good) for r in by_place.groupBy("feature", "place").agg(
            F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()}
        best, most = None, 0.0
        for feature, values in thresholds.items():
            of = [counts.get((feature, i), (0, 0)) for i in range(len(values) + 1)]
            bad, good = (sum(x[i] for x in of) for i in (0, 1))
            if not bad or not good or len(conditions) == CONDITIONS:
                return conditions
            for i, value in enumerate(values):
                below = tuple(sum(x[j] for x in of[:i + 1]) for j in (0, 1))
                for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    gain = p * (math.log2(p / (p + n)) - math.log2(bad / (bad + good))) if p else 0.0
                    if gain > most + 1e-9:
                        best, most = Condition(feature, above, value), gain
        if best is None:
            return conditions
        conditions.append(best)


def learn(texts: DataFrame, bad: Column, features: Sequence[str] = FEATURES) -> list[Rule]:
    """Rules that reject texts like those for which ``bad`` is true, in their order.

    ``texts`` has the labelled texts' ``features``.  Rows with a null label are left out; without both kinds of texts there are no rules.
    A third of the texts, chosen by their values, serves to prune.
    """
    unseen = F.pmod(F.xxhash64(*features), F.lit(3)) == 0
    labelled = written(texts.select(*features, bad.alias("bad"), unseen.alias("unseen")).where("bad is not null"))
    thresholds = _thresholds(labelled, features)
    rules: list[Rule] = []
    while len(rules) < RULES:
        conditions = _grow(labelled.where(~F.col("unseen")), thresholds)
        if not conditions:
            break
        # Each shorter form of the rule on the texts it hasn't seen, and on all.
        forms = [conditions[:i] for i in range(1, len(conditions) + 1)]
        seen = labelled.agg(*(F.count_if(_all_hold(form) & F.col("bad").eqNullSafe(kind) & some) for form in forms
                              for some in (F.col("unseen"), F.lit(True)) for kind in (True, False))).first()
        tested = [(seen[4 * i:4 * i + 4], form) for i, form in enumerate(forms)]
        good_enough = [((p - n) / (p + n + 1), right, right + wrong, form) for (p, n, right, wrong), form in tested
                       if right >= SUPPORT and right >= PRECISION * (right + wrong)]
        if not good_enough:
            break
        _, right, covered, form = max(good_enough, key=lambda x: x[0])
        rules.append(Rule(tuple(form), right, covered))
        labelled = labelled.where(~_all_hold(form))
    return rules


def accepted(rules: Sequence[Rule]) -> Column:
    """Whether a text passes: the first rule that covers it rejects it."""
    verdict = None
    for rule in rules:
        holds = _all_hold(rule.conditions)
        verdict = F.when(holds, False) if verdict is None else verdict.when(holds, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)
