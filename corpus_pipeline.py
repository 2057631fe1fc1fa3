"""Prepare a training corpus from raw documents: filter, de-duplicate, mix and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns the rows for the next one,
with the columns of ``docs``; the last returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cellflow.llm.jobs import tokenizer_file, toxicity_model
from cellflow.llm.line_chunks import drop_repeated_chunks
from cellflow.llm.mixing import mixed_documents
from cellflow.llm.ngram_join import one_per_group
from cellflow.llm.packing import pack_documents
from cellflow.llm.toxicity import toxicity_column
from cellflow.session import stored
from cellflow.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier harmless than toxic."""
    return docs.where(toxicity_column("text", spark, toxicity_model(spark, data_dir, docs)) < 0.5)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without repeated passages; whole copies are left to the next stage."""
    return drop_repeated_chunks(docs, keep_copies=0.8).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word runs."""
    return one_per_group(docs, width=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document as often as the source weights ask for."""
    return mixed_documents(docs, weights=(1, 2, 3), most=3.0)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next one starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
