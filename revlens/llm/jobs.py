"""Corpus jobs over a folder of tables: ``documents``, ``labels``, ``pages`` and ``embeddings``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (codebooks, exact, lines, mixing, packing, passages, quality, sharding, simhash, spelling, toxicity,
                         vectors, warc)
from revlens.session import new_run_dir
from revlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 40
# One word in about this many loses a letter before spellings are grouped.
TYPING_ERRORS = 97


def tokenizer_file() -> str:
    """The tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link at four or fewer differing bits."""
    found = simhash.simhash_components(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, with the sentences that cause it."""
    docs = read_table(spark, folder, "documents")
    return toxicity.score_documents(docs, toxicity.train(docs, read_table(spark, folder, "labels")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its token ids."""
    pieces = packing.tokenized_pieces(read_table(spark, folder, "documents"), tokenizer_file())
    return packing.place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order of training in blocks that hold every source at its tempered weight."""
    return mixing.mix_schedule(read_table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines to remove because a near-equal line stays elsewhere."""
    return lines.repeated_lines(read_table(spark, folder, "documents"))


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one of equal text that stays."""
    return exact.exact_groups(read_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Documents in shards of near equal bytes, each with its place in the shard."""
    found = sharding.shard_documents(read_table(spark, folder, "documents"), SHARDS, new_run_dir(spark, "slot_map"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages to remove because an equal run of words or a near-equal paragraph stays elsewhere."""
    return passages.repeated_spans(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of web archives written from all pages, equal payloads being stored once."""
    pages = read_table(spark, folder, "pages")
    path = new_run_dir(spark, "archives")
    warc.write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"), "url")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols, lines and repetitions per document, and whether it passes the quality rules."""
    return quality.judge(read_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings whose cosine reaches 0.95, with each one's number of links."""
    return vectors.near_vectors(read_table(spark, folder, "embeddings"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight codebook entries for every embedding, and what it loses."""
    return codebooks.compress(read_table(spark, folder, "embeddings"))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of the documents, misspelt ones included, with the commoner spelling that each stands for."""
    return spelling.spelling_variants(read_table(spark, folder, "documents"), TYPING_ERRORS)
