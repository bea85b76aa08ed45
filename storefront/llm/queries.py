"""The corpus operators applied to whole tables: functions of (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefront.llm import bpe, fingerprints, line_dedup, neighbours, ngram_join, packing, quality, secrets, token_counts, toxicity, whitening
from storefront.llm.common import crc_group


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), bpe.tokenizer_file("word_bpe_49k.json"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    decoded = bpe.decode(bpe.encode(table(spark, folder, "documents"), path), path)
    return decoded.select("doc_id", F.floor(F.length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def _scored(scores: DataFrame, held_out) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being good text, learned from three quarters of the labels."""
    held_out = crc_group("doc_id", 4) == 2
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("y"))
    return _scored(quality.score(table(spark, folder, "documents"), labels), held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's probability of being toxic, learned from two thirds of the labels."""
    held_out = crc_group("doc_id", 3) == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("y"))
    return _scored(toxicity.score(table(spark, folder, "documents"), labels), held_out)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, an edited copy's, and how alike they and the next document's are."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of five-word shingles and its class of near copies."""
    return ngram_join.link_documents(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours found for every vector whose id is divisible by 20."""
    return neighbours.search(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each fixed kind every document holds, and where all secrets lie."""
    docs = table(spark, folder, "documents")
    found = secrets.find(docs, secrets.train(secrets.samples(docs)))
    fixed = F.filter("secret_spans", lambda s: s["kind"] < 3)
    counts = [F.expr(f"cast(size(filter(secret_spans, s -> s.kind = {k})) as long)").alias(f"n_{secrets.KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(secrets.listed(fixed).cast("binary"), 256).alias("base_sha256"), secrets.listed(F.col("secret_spans")).alias("spans"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that another copy stands for."""
    return line_dedup.dedup_lines(table(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's values on the eight main components, scaled to unit variance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counts = token_counts.count_tokens(table(spark, folder, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
