"""From raw documents to piece ids for training, in five stages.

Each stage is a function of (spark, docs, folder of the tables). Its result is
written as Parquet, and the next stage reads that.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from churnlab.llm.near_duplicates import drop_near_duplicates
from churnlab.llm.pieces import encode_texts, read_model
from churnlab.llm.quality_rules import clean_documents
from churnlab.llm.secret_scan import redact_secrets
from churnlab.llm.source_mixing import mixed_documents
from churnlab.session import storage_root


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules, without boilerplate lines."""
    return clean_documents(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose word shingles are alike by 0.8 or more."""
    return drop_near_duplicates(docs, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixed_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of each document, checked by decoding them."""
    return encode_texts(docs, read_model(), remembered=100_000).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("source_mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    out = f"{storage_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
