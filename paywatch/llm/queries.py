"""The corpus operators applied to the stored tables: each function takes (spark, folder)."""

import os

from pyspark.sql import functions as F

from paywatch.llm import (
    bpe,
    credentials,
    decontamination,
    exact_dedup,
    hidden_markov,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sharding,
    simhash_dedup,
)
from paywatch.llm.frames import keyed, remainder, stored

VOCABULARY_FILE = "word_bpe_49k.json"
#: Documents from this probability on count as good text.
GOOD_SCORE = 0.7


def quality_rule_verdicts(spark, folder):
    """Each document's measures and whether fixed limits and learned rules keep it."""
    return quality_rules.judge(stored(spark, folder, "documents"), stored(spark, folder, "labels"))


def personal_data_spans(spark, folder):
    """Where each document holds personal data."""
    return personal_data.report(personal_data.find_personal_data(stored(spark, folder, "documents")))


def document_shards(spark, folder):
    """Each document's shard and slot in a reproducible shuffle; shard sizes differ by at most one row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_documents(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark, folder):
    """Where each document holds secrets."""
    return credentials.report(credentials.find_secrets(stored(spark, folder, "documents")))


def near_duplicate_documents(spark, folder):
    """Each document's fingerprint and the smallest document that near-copies connect it with."""
    found = simhash_dedup.near_duplicates(stored(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def tokenized_documents(spark, folder, tokenizers: str | None = None):
    """Digests of each document's token ids and of the text that they decode to.

    `tokenizers` is the folder with the vocabulary file, by default that of TOKENIZER_DIR.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)) as file:
        spec = file.read()
    docs = stored(spark, folder, "documents").select("doc_id", bpe.encoded(F.col("text"), spec).alias("ids"))
    return docs.select("doc_id", "ids", bpe.decoded(F.col("ids"), spec).alias("decoded")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark, folder):
    """How many words of each document lie in passages of benchmark items, and of which items."""
    docs = stored(spark, folder, "documents")
    found = decontamination.find_leaks(docs, stored(spark, folder, "benchmark"))
    return keyed(docs).select("row_key", "doc_id").join(found, "row_key").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark, folder):
    """Each document's probability of being good text, learned from three quarters of the labels."""
    docs = stored(spark, folder, "documents")
    held_out = remainder("doc_id", 4) == 2
    model = quality_classifier.learn(docs.where(~held_out), stored(spark, folder, "labels"))
    return docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_SCORE).cast("int"))


def documents_without_repeats(spark, folder):
    """What is left of each document without passages of 200 bytes or more that occur elsewhere too."""
    left = repeated_passages.without_repeats(stored(spark, folder, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def language_scores(spark, folder):
    """Each document's log10 probability under two language models trained on nine tenths of the documents."""
    docs = stored(spark, folder, "documents")
    held_out = remainder("doc_id", 10) == 0
    return hidden_markov.score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def equal_documents(spark, folder):
    """Each document's group of texts equal apart from white space, and the one that stays."""
    return exact_dedup.exact_duplicates(stored(spark, folder, "documents"))
