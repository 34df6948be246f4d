"""The preparation jobs over a folder of Parquet tables: each takes a session and the folder and returns one row per
document, vector or turn with identifiers and digests of what the operator made."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import bpe, chat_repair, decontaminate, domain_score, language_id, lexical_search, license_scan, near_duplicates, nearest, personal_data, quality_rules, token_store
from footfall.session import scratch_path


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _fold(ids: Column, folds: int, held_out: int) -> Column:
    """Whether a row belongs to the fold kept out of learning, by a checksum of its id."""
    return F.crc32(ids.cast("string").cast("binary")) % folds == held_out


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = table(spark, root, "documents")
    held_out = _fold(F.col("doc_id"), 4, 2)
    model = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.predict_column(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again."""
    path = tokenizer_file("byte_bpe_50k.json")
    both = table(spark, root, "documents").select("doc_id", bpe.round_trip_column(F.col("text"), path).alias("b"))
    return both.select("doc_id", "b.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is of good quality, learned from four fifths of the labels."""
    docs = table(spark, root, "documents")
    held_out = _fold(F.col("doc_id"), 5, 0)
    model = quality_rules.fit(docs, table(spark, root, "labels").where(~held_out))
    rated = docs.select("doc_id", held_out.alias("held_out"), quality_rules.statistics_column(F.col("text")).alias("statistics"))
    rated = rated.select("doc_id", "held_out", model.score(F.col("statistics")).alias("score"), "statistics")
    return rated.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "statistics")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items whose passages stand in each document, and how many of its words they cover."""
    found = decontaminate.find_items(table(spark, root, "documents"), table(spark, root, "benchmark"))
    exact = F.filter("matches", lambda m: m.exact)
    places = F.flatten(F.transform("exact", lambda m: F.sequence(m["first"], m["last"])))
    items = F.array_sort(F.array_distinct(F.transform("exact", lambda m: m["item"])))
    return (
        found.select("doc_id", "n_words", exact.alias("exact"), F.size(F.filter("matches", lambda m: ~m.exact)).alias("n_near"))
        .select("doc_id", "n_words", F.size(F.array_distinct(places)).cast("long").alias("n_hit"), items.alias("items"), "n_near")
        .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "n_near")
    )


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents as bit planes and read them back."""
    path = scratch_path(spark, "token-ids")
    token_store.write_ids(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_store.read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and statements in each document."""
    found = license_scan.scan(table(spark, root, "documents"))
    named = F.map_keys(F.map_filter("phrases", lambda _, places: F.size(places) > 0))
    places = F.flatten(F.map_values("phrases"))
    join = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select("doc_id", "n_words", places.alias("places"), named.alias("named"), "statements").select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        join(F.col("named")).alias("base_labels"),
        join(F.concat("named", "statements.label")).alias("labels"),
        F.coalesce(F.array_max("statements.agreement"), F.when(F.size("places") > 0, 0.5), F.lit(0.0)).alias("score"),
    )


def domain_gain(spark: SparkSession, root: str) -> DataFrame:
    """How much better a model of well-rated documents predicts each document than one of the whole corpus."""
    docs = table(spark, root, "documents")
    rated = table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    # Ratings grow with the corpus. Hashing their narrow side spares a sort of the texts, and the plan is the same at any size.
    models = domain_score.fit(docs, docs.join(rated.hint("shuffle_hash"), "doc_id", "left_semi"))
    return domain_score.score(docs, models)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest.nearest(table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicate texts that each document belongs to."""
    return near_duplicates.near_duplicates(table(spark, root, "documents"))


def repaired_chats(spark: SparkSession, root: str) -> DataFrame:
    """Every turn of every conversation after role repair, with its piece of the rendered conversation."""
    return chat_repair.repair_chats(table(spark, root, "conversations"))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match the words of each benchmark item."""
    return lexical_search.search(table(spark, root, "documents"), table(spark, root, "benchmark"), k=10)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: how much of each known form, and the places of all of it."""
    found = personal_data.find(table(spark, root, "documents"))
    names = F.array(*map(F.lit, personal_data.KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    counts = [F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{name}") for kind, name in enumerate(personal_data.KINDS)]
    every = F.array_sort(F.concat("known", "learned"))
    return found.select("doc_id", *counts, F.sha2(text(F.col("known")).cast("binary"), 256).alias("base_sha256"), text(every).alias("spans"), F.size("learned").alias("n_learned"))
