"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept, and its result is stored before
the next one reads it:

1. quality rules drop documents that are too short, repetitive or full of symbols;
2. line dedup removes passages of 50 words or more that stood in an earlier document;
3. near duplicates leave one document of each group of copies;
4. packing turns the texts into sequences of 1024 tokens.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recsmith.llm.batches import tokenizer_file
from recsmith.llm.byte_bpe import VOCABULARY
from recsmith.llm.line_dedup import remove_repeated_lines
from recsmith.llm.near_duplicates import keep_one_of_each
from recsmith.llm.packing import pack_texts
from recsmith.llm.quality import keep_good_texts
from recsmith.session import ensure_checkpoint_dir


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects. Null and empty texts go."""
    return keep_good_texts(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with long repeated passages only where they stand first. ``n_chars`` follows the text."""
    done = remove_repeated_lines(docs)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates. Texts without a word are one such group."""
    return keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all packed sequences, with their token ids."""
    return pack_texts(docs, tokenizer_file(VOCABULARY))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the last one's result.

    Results of the stages go to a new folder below the session's checkpoint folder.
    """
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
