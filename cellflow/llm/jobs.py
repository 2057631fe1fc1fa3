"""Jobs over a folder of Parquet tables: each reads whole tables and returns one operator's result.

Texts in the results are given as counts and digests, so that two runs or two
systems can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellflow.llm.embedding_dedup import near_duplicate_vectors
from cellflow.llm.impact_search import build_index, integer_vectors, search
from cellflow.llm.line_chunks import drop_repeated_chunks
from cellflow.llm.mixing import mix_sources
from cellflow.llm.ngram_join import near_duplicates
from cellflow.llm.packing import pack_documents
from cellflow.llm.phrases import best_per_language, collocations
from cellflow.llm.quality import judge_quality
from cellflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cellflow.llm.warc import read_archive, record_number, write_archive
from cellflow.session import stored, work_dir
from cellflow.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: where each piece lies, and a checksum of its ids."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file(), capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: not too short or repetitive, and good by the weighed votes of all rules."""
    judged = judge_quality(read_table(spark, data_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("p_good") >= 0.5)).alias("kept"), "p_good")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document or place already has."""
    kept = drop_repeated_chunks(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed_lines", F.lit(0), lambda n, r: n + r["end"] - r["start"])
    return kept.select("doc_id", removed.alias("n_removed_lines"), "removed_lines", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mix = mix_sources(read_table(spark, data_dir, "documents"), weights=(1, 2, 3), most=3.0)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word runs, directly or through others."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=90)


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: one in five, by a checksum of its id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame | None = None) -> ToxicityModel:
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    return fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(spark, data_dir, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives, repeated pages once, and list what the archives hold."""
    path = work_dir(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), path)
    held = read_archive(spark, path, ["record_type", "record_id", "refers_to", "payload_digest", "payload_length", "payload"])
    # A response speaks for itself; a revisit has no payload but what its header says of it.
    response = F.col("record_type") == "response"
    return held.select(
        record_number(F.col("record_id")).alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length").cast("long")).cast("long")
        .alias("payload_bytes"),
        F.when(response, F.sha1("payload")).otherwise(F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"),
        "record_type", record_number(F.col("refers_to")).alias("refers_to"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other vectors with the largest inner product, for every fiftieth vector."""
    vectors = integer_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    index = stored(build_index(vectors), "impact-index")
    return search(index, vectors.where("id % 50 = 0"), k=5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def strongest_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most strongly."""
    best = best_per_language(collocations(read_table(spark, data_dir, "documents"), longest=5, min_count=100), 2000)
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95, directly or through others; the smallest id of each is kept."""
    groups = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.95)
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
