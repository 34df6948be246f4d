"""From raw documents to token ids: rate, identify the language, drop near copies and benchmark passages, encode.

Every stage takes the documents that the stage before it kept, all columns included, and drops the rows it rejects.
Rows whose texts are null or empty leave at the language stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, decontaminate, language_id, near_duplicates, quality_rules
from footfall.llm.queries import table, tokenizer_file
from footfall.session import scratch_path


def _free_name(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't use."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose probability of good quality is at least 0.3, learned from the labels."""
    model = quality_rules.fit(docs, table(spark, sf_dir, "labels"))
    stats = _free_name(docs, "statistics")
    return docs.withColumn(stats, quality_rules.statistics_column(F.col("text"))).where(model.score(F.col(stats)) >= 0.3).drop(stats)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like one of the corpus's languages. Without any named language all texts with letters stay."""
    model = language_id.fit(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_id.predict_column(F.col("text"), model)["accepted"])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near copies. Documents without an id stay."""
    classes = near_duplicates.near_duplicates(docs)
    return docs.join(classes.where("class_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item."""
    key, text = _free_name(docs, "key"), F.col("text")
    keyed = docs.select(F.struct("doc_id", F.xxhash64(text).alias("hash")).alias(key), text)
    found = decontaminate.find_items(keyed, table(spark, sf_dir, "benchmark"), id_col=key)
    leaked = found.where(F.exists("matches", lambda m: m["exact"])).select(F.col(f"{key}.doc_id").alias("leaked_id"), F.col(f"{key}.hash").alias("leaked_hash"))
    same = docs["doc_id"].eqNullSafe(leaked["leaked_id"]) & (F.xxhash64(docs["text"]) == leaked["leaked_hash"])
    return docs.join(leaked, same, "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE ids of every document, and whether decoding them gives its text back."""
    path = tokenizer_file("byte_bpe_50k.json")
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.round_trip_column(F.col("text"), path).alias("b"))
    whole = F.col("b.decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("b.ids").alias("n_tokens"), "b.ids", whole.alias("decodes"))


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("n-gram Jaccard join", one_of_each),
    ("benchmark decontamination", free_of_benchmarks),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; what each stage keeps is written and read again."""
    docs = table(spark, sf_dir, "documents")
    root = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{i}")
        docs = spark.read.parquet(f"{root}/{i}")
    return docs
