"""The operators applied to the whole tables of a data folder.

Each function takes ``(spark, data_dir)``, where the folder holds one Parquet table
for each of ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import chat, clustering, decontamination, exact_dedup, language_model, licences, near_duplicates, packing, quality, repeated_passages, sharding, toxicity


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its group of equal texts."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of up to 1024 tokens."""
    pieces = packing.pack(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def curve_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards along a curve through language, source and size."""
    return (sharding.hilbert_shards(table(spark, data_dir, "documents"), 40)
            .withColumns({"law": F.lit("rows"), "grown_shard": F.lit(None).cast("int")}))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the number of its words in benchmark passages, and a digest of the items."""
    found = decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    hits = F.aggregate(F.transform("spans", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda a, b: a + b)
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt without the third of documents that is held out."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.train(docs, table(spark, data_dir, "labels"), folds=3, held_out=1)
    return toxicity.score(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"), "sentences")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt without the fifth of documents that is held out."""
    docs = table(spark, data_dir, "documents")
    model = quality.train(docs, table(spark, data_dir, "labels"), folds=5, held_out=0)
    return quality.score(docs, model).select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share four fifths of their shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents")).drop("text_key")


def text_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by models learnt without the tenth that is held out."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    return language_model.score(docs, docs.where(~held_out)).withColumn("held_out", held_out)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licences.licence_notices(table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents have."""
    left = repeated_passages.without_repeats(table(spark, data_dir, "documents"))
    lengths = F.aggregate(F.transform("removed", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda a, b: a + b)
    return left.select("doc_id", "n_bytes", lengths.alias("n_removed"), (F.size("removed") / 2).cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in eight clusters after ten rounds, with the spread of each cluster."""
    vectors, centroids = clustering.cluster(table(spark, data_dir, "embeddings"), clusters=8, rounds=10, seed=3)
    found = clustering.with_distances(vectors, centroids)
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    each = [(i, spread[i], sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for i, c in enumerate(centroids.tolist()) if i in spread]
    named = spark.createDataFrame(each, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as read back from its formatted text and token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    read = chat.read_back(chat.format_conversations(turns, vocabulary), vocabulary)
    said = F.array_join("learned", "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length(said).cast("long").alias("loss_chars"), F.sha2(said, 256).alias("loss_sha256"), F.length("text").cast("long").alias("formatted_chars"))
