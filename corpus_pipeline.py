"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns
documents again, the last one pieces of sequences.  ``run`` writes every
stage's result to the shared folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refenrich.llm.mixing import mixed_documents
from refenrich.llm.near_duplicates import near_duplicates
from refenrich.llm.packing import pack_documents
from refenrich.llm.quality_rules import judge_quality, text_counts, verdict
from refenrich.llm.repeated_passages import remove_repeated_passages
from refenrich.llm.scratch import Scratch

SOURCE_WEIGHTS = [3, 1, 2]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the rules learned from the labels table reject.

    Null, empty and very short texts are rejected; repeated rows are judged one by one.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    _, rules = judge_quality(docs, labels)
    return docs.where(verdict(rules, text_counts(F.col("text"))))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest doc_id.

    Texts without words resemble nothing and stay, and so do rows without doc_id.
    Rows that share a doc_id count as one document: they stay or go together.
    """
    others = near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and documents left empty.

    Earlier means a smaller doc_id.  Null texts stay.
    """
    return (remove_repeated_passages(docs).where("size(removed) = 0 or trim(text) != ''")
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, until sources have their target share.

    Rows without a source form one of their own; texts without words are left out.
    """
    return (mixed_documents(docs, SOURCE_WEIGHTS)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, as pieces of documents.

    Null and empty texts are an end of document alone.
    """
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", drop_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
