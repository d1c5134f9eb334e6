"""Prepares a document table for training: from raw documents to piece ids, stage by stage.

Every stage takes null and empty texts, null ids and sources, very long texts, repeated
rows and empty tables, and keeps other columns as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillroll.llm import merge_dropout, mixing, secret_tagger, simhash, toxicity
from tillroll.session import job_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from ``labels``, doesn't call toxic.

    Null and empty texts and repeated rows stay; without labels of both kinds all documents do.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.learn_lexicon(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose fingerprints of 3 words differ in 3 bits or fewer.

    The smallest id stays, a null id only if no other is there; null and empty texts are one group.
    """
    return simhash.keep_one_of_each(docs, shingle=3, distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, keys and tokens in their text masked, and their new length
    in ``n_chars`` if they have it.  Null texts stay null; equal texts are masked equally."""
    masked = secret_tagger.without_secrets(docs, secret_tagger.learn_tagger(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the proportions that the sources' weights ask for, some of them repeated.

    A null source is a source of its own; equal rows are taken or left together.
    """
    return mixing.take_mix(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document; repeated ones are split in different ways.

    Null texts have null pieces, empty ones none.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return merge_dropout.encode_documents(merge_dropout.number_copies(docs), merge_dropout.Pieces(model))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``data_dir``.

    Each stage's result is saved in the shared job folder and read again by the
    next, so a lost executor costs no more than the stage at work.
    """
    folder = job_folder(spark, "corpus", data_dir, fresh=True)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
