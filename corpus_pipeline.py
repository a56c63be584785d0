"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept, and is written as
Parquet before the next one reads it.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.compression_quality import keep_good_documents, learn_limits, read_labels
from quayside.llm.decontamination import remove_items
from quayside.llm.packing import pack_documents
from quayside.llm.paragraph_dedup import remove_repeated_passages
from quayside.llm.simhash_dedup import drop_near_duplicates
from quayside.llm.texts import read_documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike text."""
    return keep_good_documents(docs, limits=learn_limits(docs, read_labels(spark, sf_dir)))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document already has."""
    return remove_repeated_passages(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of the benchmark."""
    return remove_items(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near-duplicates", near_dedup),
    ("repeated passages", substring_dedup),
    ("benchmark passages", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the last one's rows."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "_").replace("-", "_"))
    return docs
