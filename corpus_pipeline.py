"""Turn raw documents into token ids for training a language model.

Each stage is a function of (spark, docs, sf_dir): `docs` is what the stage before kept, and
`sf_dir` holds the other tables. All stages but the last return the columns of `docs`. Null
texts count as empty, rows that repeat are near-duplicates of each other, extra columns pass
through, and an empty table stays empty.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paywatch.llm import bpe, decontamination, personal_data, quality_classifier, simhash_dedup
from paywatch.llm.frames import kept_table, packed, stored
from paywatch.llm.queries import GOOD_SCORE, VOCABULARY_FILE


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it rejects none if the labels teach it nothing."""
    model = quality_classifier.learn(docs, stored(spark, sf_dir, "labels"))
    return docs.where(model.accepts(model.score(F.col("text")), GOOD_SCORE))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of smallest id in each group of near-duplicates."""
    groups = simhash_dedup.near_duplicates(docs)
    first = groups.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first"))
    # Rows that repeat share the key; one of them is enough.
    return packed(docs).join(first.select("first.row_key"), "row_key").dropDuplicates(["row_key"]).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = decontamination.find_leaks(docs, stored(spark, sf_dir, "benchmark")).where("n_hit > 0")
    return packed(docs).join(leaks.select("row_key"), "row_key", "left_anti").select("document.*")


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, such as <email>, and count the characters again."""
    found = personal_data.find_personal_data(docs).where(F.size("marked") > 0).groupBy("row_key").agg(F.first("marked").alias("marked"))
    text = F.col("document.text")
    document = F.col("document").withField("text", personal_data.masked(text, F.col("marked")))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.char_length(personal_data.masked(text, F.col("marked"))).cast(docs.schema["n_chars"].dataType))
    return packed(docs).join(found, "row_key", "left").select(
        F.when(F.col("marked").isNull(), F.col("document")).otherwise(document).alias("document")).select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids, their number, and the text that they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)) as file:
        spec = file.read()
    ids = docs.select("doc_id", bpe.encoded(F.col("text"), spec).alias("ids"))
    return ids.select("doc_id", "ids", F.size("ids").alias("n_tokens"), bpe.decoded(F.col("ids"), spec).alias("decoded"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written before the next stage reads it."""
    docs = stored(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = kept_table(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
