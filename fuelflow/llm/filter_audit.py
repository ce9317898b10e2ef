"""What each of several document filters removes, in any order, and its fair share of all removals.

Spark counts the documents by the set of filters that they fail. From these counts follows, for every coalition of
filters, how many documents it removes. A filter's step in an order is the difference of two coalitions. Its fair
share (Shapley value) is the solution of a weighted least-squares problem: one value per filter, adding up to all
removals, that come closest to the removals of every coalition. It is solved in fractions, so no order is tried out
and nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Fair shares of the players of a game; ``removed`` holds the worth of each coalition, a bit per player."""
    n = (len(removed) - 1).bit_length()
    if n == 1:
        return [Fraction(removed[1])]
    # Normal equations of the weighted fit, bordered by the condition that the shares add up to the total.
    rows = [[Fraction(0)] * n + [Fraction(1), Fraction(0)] for _ in range(n)]
    for coalition in range(1, 2**n - 1):
        inside = [i for i in range(n) if coalition >> i & 1]
        weight = Fraction(n - 1, comb(n, len(inside)) * len(inside) * (n - len(inside)))
        for i in inside:
            rows[i][-1] += weight * removed[coalition]
            for j in inside:
                rows[i][j] += weight
    rows.append([Fraction(1)] * n + [Fraction(0), Fraction(removed[-1])])
    for i in range(n + 1):
        pivot = next(r for r in range(i, n + 1) if rows[r][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for r in range(n + 1):
            if r != i and rows[r][i]:
                rows[r] = [x - rows[r][i] * y for x, y in zip(rows[r], rows[i], strict=True)]
    return [row[-1] for row in rows[:n]]


def coalition_removals(counts: dict[int, int], filters: int) -> list[int]:
    """Documents removed by every coalition, from the documents that fail exactly a given set of filters."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(2**filters)]


def _steps(names: str, tallies: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def steps(part: pd.DataFrame) -> pd.DataFrame:
        def removals(column: str) -> list[int]:
            return coalition_removals(dict(zip(part["failed"].tolist(), part[column].tolist(), strict=True)), len(names))

        total, removed, lost = int(part["n"].sum()), removals("n"), {t: removals(t) for t in tallies}
        shares = [int(x * factorial(len(names))) for x in shapley_values(removed)]
        out = []
        for order in permutations(range(len(names))):
            before = 0
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                here = removed[after] - removed[before]
                out.append((part["part"].iat[0], "".join(names[k] for k in order), step, total - removed[after], here,
                            removed[1 << i] - here, removed[-1] - removed[-1 - (1 << i)],
                            *(lost[t][after] - lost[t][before] for t in tallies), shares[i]))
                before = after
        return pd.DataFrame(out)

    return steps


def audit_filters(docs: DataFrame, filters: dict[str, Column], part: Column, tallies: dict[str, Column],
                  weight: Column | None = None) -> DataFrame:
    """Apply document filters in every order and count what each step removes, per part of the corpus.

    ``filters`` maps one-letter names to conditions under which a document fails; ``tallies`` names conditions whose
    losses are counted too. A condition that is NULL does not hold; a NULL part is the empty string. A row stands for
    ``weight`` equal documents, by default one.

    Returns, for every part and order, one row per step: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` (after
    the step), ``removed`` (by it), ``redundant`` (failing its filter, but removed before), ``unique_fails`` (failing
    only its filter), ``<tally>_lost`` and ``shapley`` (the filter's removals, summed over all orders).

    A part of any size comes down to one count per set of failed filters. Without documents there are no rows.
    """
    weight = F.lit(1) if weight is None else weight
    failed = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(filters.values())), F.lit(0))
    counts = docs.select(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"), weight.cast("long").alias("n"),
                         *(F.when(c, weight).otherwise(0).cast("long").alias(t) for t, c in tallies.items()))
    counts = counts.groupBy("part", "failed").agg(*(F.sum(c).alias(c) for c in ["n", *tallies]))
    lost = "".join(f", {t}_lost long" for t in tallies)
    return counts.groupBy("part").applyInPandas(
        _steps("".join(filters), list(tallies)),
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long"
        f"{lost}, shapley long")


# Conditions under which a document fails, over its ``text`` and ``words``.
TEXT_RULES = {
    "A": "size(words) < 200",                                                               # too short
    "B": "100 * size(array_distinct(words)) < 50 * size(words)",                            # repetitive
    "C": "100 * (length(text) - length(regexp_replace(text, '[A-Z]+', ''))) > 3 * length(text)",    # many capitals
    "D": "text rlike '[#$%&*|]'",                                                           # symbols of code and markup
}
COPY_RULE = "E"


def audit_corpus(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_filters` for the rules ``TEXT_RULES`` and, as ``E``, exact copies of a document with a smaller id.

    ``docs`` has ``doc_id``, ``text`` and ``lang``, the part. ``labels`` has ``doc_id``, ``quality`` and ``toxic``;
    ``good_lost`` and ``toxic_lost`` count documents with a label of quality 1 and toxic 1. A NULL text is empty. A
    row without an id is a copy if any row with an id has its text; rows that repeat an id are no copies of each other.
    """
    texts = docs.select(F.col("doc_id").alias("id"), F.coalesce("lang", F.lit("")).alias("part"),
                        F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", F.filter(F.split("text", "[ \\x09-\\x0D]+"), lambda w: w != ""))
    rows = texts.select("id", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                        *(F.expr(rule).alias(name) for name, rule in TEXT_RULES.items()))
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"),
                                                            F.max(F.col("toxic") == 1).alias("toxic"))
    # Copies are counted before they meet: rows of one id, then rows of one kind, then the few kinds of one text.
    kind = ["digest", "part", *TEXT_RULES, "good", "toxic"]
    known = rows.join(marks, "id", "left").groupBy("id", *kind).agg(F.count("*").alias("n"))
    kinds = known.groupBy(*kind).agg(F.sum("n").alias("n"), F.min("id").alias("first"),
                                     F.coalesce(F.min_by("n", "id"), F.sum("n")).alias("n_first"))
    holds_first = F.col("first").eqNullSafe(F.min("first").over(Window.partitionBy("digest")))
    kinds = kinds.withColumn("originals", F.when(holds_first, F.col("n_first")).otherwise(0))
    counted = kinds.select("*", F.expr(f"""inline(array(struct(false as {COPY_RULE}, originals as size),
                                                        struct(true as {COPY_RULE}, n - originals as size)))"""))
    return audit_filters(counted, {name: F.col(name) for name in [*TEXT_RULES, COPY_RULE]}, F.col("part"),
                         {"good": F.col("good"), "toxic": F.col("toxic")}, F.col("size"))
