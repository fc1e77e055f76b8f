"""The operators of this subpackage, applied to a folder of tables.

Every function takes the session and the folder, reads whole tables and returns one row
per document (or page) unless it says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaphist.llm import byte_bpe, decontamination, hidden_markov, jaccard_join, language_id, personal_data, quality_ranking, repeated_passages, token_attribution, url_trust, weak_supervision
from snaphist.llm.tables import read, remainder


def quality_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep: a fixed base rule first, then the weak-supervision model."""
    judged = weak_supervision.judge(weak_supervision.with_signals(read(spark, folder, "documents")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(*base, failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled ones."""
    docs = read(spark, folder, "documents")
    model = language_id.learn(docs.where(remainder("doc_id", 4) != 2))
    found = language_id.predict(docs, model)
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks()
    coded = byte_bpe.decode(byte_bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def paragraph_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every paragraph of every document, one row per paragraph."""
    return token_attribution.count_tokens(read(spark, folder, "documents"), byte_bpe.read_ranks())


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, ranked from three quarters of the labels."""
    docs = read(spark, folder, "documents")
    model = quality_ranking.learn(docs, read(spark, folder, "labels").where(remainder("doc_id", 4) != 2))
    scored = docs.select("doc_id", quality_ranking.scorer(model)("text").alias("score"))
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= quality_ranking.THRESHOLD).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates: each document's component under the Jaccard join."""
    return jaccard_join.join(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, one row for each such pair."""
    return decontamination.find(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page's URL, by URL_RULES and the pages' links."""
    return url_trust.judge(read(spark, folder, "pages"), URL_RULES)


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occurred before."""
    cut = repeated_passages.remove(read(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "passages_cut.*")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability under the hidden Markov model and a unigram model."""
    held_out = remainder("doc_id", 7) == 2
    docs = read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out"))
    scored = hidden_markov.score(docs, "not held_out")
    return scored.withColumn("held_out", held_out).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts and a digest of the certain spans, and all spans."""
    found = personal_data.find(read(spark, folder, "documents"))
    certain = F.filter("found", lambda s: s["certain"])
    kind_of = F.transform(certain, lambda s: s["kind"])
    counts = [(F.size(certain) - F.size(F.array_remove(kind_of, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(personal_data.KINDS)]
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")
    return found.select("doc_id", *counts, F.sha2(written(certain), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
