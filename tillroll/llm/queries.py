"""Ready-made jobs of this package over a folder of document, page, chat and vector tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillroll.llm import (
    benchmark_leaks, curve_search, merge_dropout, mixing, neighbour_graph, secret_tagger, simhash, suffix_tree,
    toxicity, warc_store, whitening,
)
from tillroll.session import job_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold_of(column: str = "doc_id", folds: int = 5) -> Column:
    """Fold number of a row, from the CRC-32 of its id written as text (null id: null)."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 0."""
    docs = _table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, _table(spark, data_dir, "labels"), fold_of() != 0)
    return toxicity.score_documents(docs, lexicon).select(
        "doc_id", F.coalesce(fold_of() == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document; the texts of fold 1 are held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", (fold_of() == 1).alias("held_out"))
    return suffix_tree.score_documents(docs)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document with merge dropout, and whether they decode to its text.

    The vocabulary is ``piece_bpe_32k.model`` in the folder that the environment
    variable ``TOKENIZER_DIR`` names.
    """
    pieces = merge_dropout.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return merge_dropout.encode_documents(_table(spark, data_dir, "documents"), pieces)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that a mix of the sources by weight takes."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row")).drop("row")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, rebuild the records from the archive and list what they hold."""
    folder = job_folder(spark, "page_archive", data_dir, fresh=True)
    warc_store.write_archive(_table(spark, data_dir, "pages"), folder)
    return warc_store.read_archive(spark.read.parquet(f"{folder}/headers"), spark.read.parquet(f"{folder}/payloads")) \
        .select("page_id", F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                F.sha1("payload").alias("payload_digest"), "record_type", "refers_to",
                F.octet_length("record").alias("record_bytes"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every vector whose id is divisible by 50."""
    found = curve_search.nearest(_table(spark, data_dir, "embeddings"), "id % 50 = 0")
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and group of every vector, and whether it stands for its group."""
    found = neighbour_graph.near_duplicates(_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        F.col("id").eqNullSafe(F.col("component")).alias("kept"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    docs = _table(spark, data_dir, "documents")
    return secret_tagger.find_secrets(docs, secret_tagger.learn_tagger(docs))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that stand in the questions and answers of the benchmark."""
    found = benchmark_leaks.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "items", "passages")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every finite vector, one a row, in steps of 1/64."""
    entry = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    rows = _table(spark, data_dir, "embeddings").where(
        "forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))")
    found = whitening.whiten(rows.select(F.col("vec_id").alias("id"), entry.alias("vector")))
    return found.select(F.col("id").alias("vec_id"), "n", F.expr("try_cast(deviation as bigint)").alias("deviation"),
                        "explained", "identity_error", F.posexplode("whitened").alias("at", "whitened")) \
        .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
                F.get("explained", F.col("at")).alias("explained"), "identity_error")
