"""Quality filtering by weak supervision.

Simple rules vote good or bad on each text, or abstain. No rule is trusted in itself:
expectation-maximisation estimates from the votes alone how often each rule says what
when a text is good and when it is bad, and the posterior probability of "good"
replaces the usual demand that a text pass every rule.

The model sees only how often each pattern of votes occurs. There are at most 3 ** rules
patterns, however many texts there are, so it is fitted on counts over all of them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaphist.llm.signals import NAMES, signals
from snaphist.llm.tables import per_batch

GOOD, BAD, ABSTAIN = 0, 1, 2
#: Expected rate of objections to good and to bad texts, and the weight of that belief.
PRIOR, TRUST = np.array([0.005, 0.3]), 0.3


def ratio(a: str, b: str) -> Column:
    return F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))


def vote(bad: Column, good: Column) -> Column:
    return F.when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def rules() -> dict[str, Column]:
    """The rules' votes over the columns of ``signals``, by name."""
    symbols, repeats, capitals = ratio("n_symbols", "n_words"), ratio("n_repeat_words", "n_words"), F.coalesce(F.try_divide(F.col("n_upper"), F.col("n_upper") + F.col("n_lower")), F.lit(0.0))
    letters = 1 - ratio("n_marks", "word_chars")
    length, lines, shouts, variety = ratio("word_chars", "n_words"), ratio("n_dup_lines", "n_lines"), ratio("n_shouts", "n_words"), ratio("n_distinct", "n_words")
    return {
        "symbols": vote(symbols > 0.2, symbols < 0.05),
        "letters": vote(letters < 0.9, letters > 0.94),
        "repeats": vote(repeats > 0.2, repeats < 0.05),
        "capitals": vote(capitals > 0.4, capitals < 0.15),
        "word_length": vote((length < 2) | (length > 15), (length > 3) & (length < 11)),
        "same_lines": vote(lines > 0.5, lines < 0.2),
        "shouting": vote(shouts > 0.2, shouts < 0.05),
        "variety": vote(variety < 0.15, variety > 0.3),
    }


def fit(votes: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Posterior probability of "good" for each pattern (row of ``votes``).

    Each rule has two unknown rates: how often it objects to a good text and how often
    to a bad one. PRIOR says what rules are for (objections to good texts are rare), as if
    it had been seen on TRUST times the texts; without it, the largest group of texts that
    look alike could take the place of "bad". An abstention is no evidence.
    """
    if not len(votes):
        return np.zeros(0)
    objects, spoke = (votes == BAD).astype(float), (votes != ABSTAIN).astype(float)
    good = np.where(objects.any(1), 0.2, 0.95)
    trust = TRUST * counts.sum()
    for _ in range(rounds):
        weight = np.stack([good, 1 - good]) * counts
        rate = (weight @ objects + trust * PRIOR[:, None]) / (weight @ spoke + trust)
        like = np.log(rate) @ objects.T + np.log(1 - rate) @ (spoke - objects).T + np.log((weight.sum(1) + 1) / (counts.sum() + 2))[:, None]
        new = 1 / (1 + np.exp(np.clip(like[1] - like[0], -500, 500)))
        done, good = np.abs(new - good).max() < 1e-9, new
        if done:
            break
    return good


def with_signals(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the counts of ``signals`` for every row."""
    kind = docs.schema[key].dataType.simpleString()
    schema = f"`{key}` {kind}, " + ", ".join(f"{n} long" for n in NAMES)
    return per_batch(docs.select(key, text), schema, lambda b: {key: b.column(0), **signals(b.column(1))})


def judge(counted: DataFrame) -> DataFrame:
    """Add each rule's vote (``vote_...``) and ``p_good`` to the output of ``with_signals``.

    A text without words gets the posterior of its votes like any other. An empty table
    gives an empty result.
    """
    names = {f"vote_{k}": v for k, v in rules().items()}
    voted = counted.withColumns(names)
    pattern = reduce(lambda a, b: a * 3 + b, (F.col(n) for n in names))
    voted = voted.withColumn("pattern", pattern)
    seen = voted.groupBy("pattern").agg(F.count("*").alias("n"), *(F.first(n).alias(n) for n in names)).toPandas()
    posterior = fit(seen[list(names)].to_numpy(int), seen["n"].to_numpy(float))
    table = counted.sparkSession.createDataFrame(list(zip(map(int, seen["pattern"]), map(float, posterior), strict=True)), "pattern int, p_good double")
    return voted.join(F.broadcast(table), "pattern").drop("pattern")
