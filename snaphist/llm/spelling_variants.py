"""Group the spelling variants of a corpus vocabulary: words one edit apart.

Every prefix of a word is a node of the trie of all words, every suffix a node of the trie
of the reversed words. A word files each of its splits under the pair (prefix node,
suffix node), and again with the letter after the split skipped. Words that meet under a
pair differ there by exactly one inserted, deleted or replaced letter, so the join on
pairs finds all neighbours and nothing else.

A node is numbered by a 64-bit hash of the path to it, which spares a pass that would
number the tries; a false neighbour needs two such hashes to collide at once. One pair
holds at most one full word and one skipping word for each letter of the alphabet,
however large the vocabulary is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaphist.operators.common import materialize

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``word`` for every run of letters in the texts, A-Z as a-z.

    A null or empty text gives no row.
    """
    lower = F.translate(F.col(text), CAPITALS, SMALL)
    return docs.select(key, F.explode(F.regexp_extract_all(lower, F.lit(RUN), F.lit(0))).alias("word"))


def splits(words: DataFrame) -> DataFrame:
    """A row for each pair under which a word is filed.

    ``kind`` is "whole", or "skip" where the letter after the split is left out. ``shorter``
    marks one "skip" row for each distinct result of deleting a letter: in a run of equal
    letters only the first one counts.
    """
    cut = F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at")
    cuts = words.select("word", "n", cut)
    part = lambda start, length: F.substring(F.col("word"), start, length)
    at, end = F.col("at"), F.length("word")
    before = F.xxhash64(part(F.lit(1), at), F.lit(0)).alias("prefix_node")
    after = lambda skip: F.xxhash64(part(at + 1 + skip, end), F.lit(1)).alias("suffix_node")
    whole = F.struct(before, after(0), F.lit("whole").alias("kind"), F.lit(False).alias("shorter"))
    first = (at == 0) | (part(at, F.lit(1)) != part(at + 1, F.lit(1)))
    skip = F.when(at < end, F.struct(before, after(1), F.lit("skip").alias("kind"), first.alias("shorter")))
    return cuts.select("word", "n", F.explode(F.array(whole, skip)).alias("s")).where("s is not null").select("word", "n", "s.*")


def neighbours(words: DataFrame) -> DataFrame:
    """Per word with a neighbour: how many it has (``n_near``) and the most frequent of them
    (``best``: n and word; of equal ones the first in code-point order)."""
    here = Window.partitionBy("prefix_node", "suffix_node")
    rank = F.struct((-F.col("n")).alias("less"), "word")

    def others(which: Column) -> tuple[Column, Column]:
        """Number of these rows under the pair, and the two best ones."""
        ranked = F.when(which, rank)
        best = F.min(ranked).over(here)
        return F.count_if(which).over(here), best

    whole, skip = F.col("kind") == "whole", F.col("kind") == "skip"
    n_whole, best_whole = others(whole)
    n_shorter, best_shorter = others(skip & F.col("shorter"))
    n_skip, best_skip = others(skip)
    filed = splits(words).select("*", n_whole.alias("n_whole"), best_whole.alias("best_whole"), n_shorter.alias("n_shorter"), best_shorter.alias("best_shorter"), n_skip.alias("n_skip"), best_skip.alias("best_skip"))
    # The best word of a pair needs the second best as its own neighbour.
    second = F.min(F.when(skip & (F.col("word") != F.col("best_skip.word")), rank)).over(here)
    filed = filed.where(F.col("n_whole") + F.col("n_skip") > 1).withColumn("second_skip", second)
    deleted = skip & F.col("shorter") & (F.col("n_whole") > 0)
    replaced = F.when(F.col("word") == F.col("best_skip.word"), F.col("second_skip")).otherwise(F.col("best_skip"))
    near = F.when(whole, F.col("n_shorter")).otherwise(F.col("n_skip") - 1 + F.when(deleted, 1).otherwise(0))
    best = F.when(whole, F.col("best_shorter")).otherwise(F.least(replaced, F.when(deleted, F.col("best_whole"))))
    found = filed.select("word", near.alias("near"), best.alias("best")).where("near > 0")
    found = found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n_near", F.struct((-F.col("best.less")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the rows of ``forms`` (word, form), following forms to the last one.

    Every round doubles the steps that are followed. Each form is several times as frequent
    as the word before it, so chains are short.
    """
    forms = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = materialize(forms.join(onward, "root", "left"))
        if moved.where("onward is not null").isEmpty():
            return forms
        forms = moved.select("word", F.coalesce("onward", "root").alias("root"))


def group(words: DataFrame, shortest: int = 6, least: int = 5, times: int = 5) -> DataFrame:
    """Neighbours, usual form and root of every frequent word.

    ``words`` has a row for each occurrence, in ``word``; other columns are ignored, and so are
    nulls. Words of fewer than ``shortest`` letters or ``least`` occurrences are left out. A
    word's form is its most frequent neighbour, if that occurs at least ``times`` as often; of
    equally frequent ones the first in code-point order. An empty table gives no rows.

    Columns: word, form (or null), root (the word itself without a form), n, n_near, form_n.
    """
    counted = words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    counted = materialize(counted)
    near = counted.join(neighbours(counted), "word", "left")
    usual = F.col("best.n") >= times * F.col("n")
    near = materialize(near.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.word")).alias("form"), F.when(usual, F.col("best.n")).alias("form_n")))
    full = near.join(roots(near.where("form is not null")), "word", "left")
    return full.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
