"""Clean a corpus and encode it for language-model training.

STAGES names the steps in their order. Each takes the session, the documents that the
step before it kept, and the folder of tables, which also holds ``labels`` and
``benchmark``. Its result is written and read again before the next one starts, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.llm import byte_bpe, decontamination, jaccard_join, quality_ranking, repeated_passages
from snaphist.llm.tables import free_name, read
from snaphist.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranking puts below its threshold."""
    ranking = quality_ranking.learn(docs, read(spark, sf_dir, "labels"))
    return docs.where(quality_ranking.scorer(ranking)("text") >= quality_ranking.THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of repeated rows."""
    joined = jaccard_join.join(docs, size=5, similar=80)
    return docs.join(joined.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that occurred before; drop documents of which no word is left.

    A character that a cut has halved goes as a whole.
    """
    columns, found = docs.columns, free_name(docs, "passages_cut")
    cut = repeated_passages.remove(docs, column=found, whole_characters=True)
    changed, left = F.col(f"{found}.n_removed") > 0, F.col(f"{found}.kept").cast("string")
    cut = cut.withColumn("text", F.when(changed, left).otherwise(F.col("text"))).withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return cut.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontamination.find(docs, read(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (packed little-endian, unsigned, 32 bits) of every document."""
    coded = byte_bpe.encode(docs, byte_bpe.read_ranks())
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; returns the last one's rows."""
    docs, folder = read(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
