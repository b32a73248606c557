"""The operators applied to a folder of tables: each function takes (spark, folder)."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.llm import piece_encoding
from patchwise.llm.embedding_neardup import near_duplicate_vectors
from patchwise.llm.exact_dedup import exact_duplicates
from patchwise.llm.language_id import fit_profiles, identify_languages
from patchwise.llm.license_scan import scan_licenses
from patchwise.llm.minhash_neardup import near_duplicates
from patchwise.llm.repeated_passages import remove_repeated_passages
from patchwise.llm.secret_scan import scan_secrets, word_ranks
from patchwise.llm.sequence_packing import pack_documents


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file from `folder`, or from the one that TOKENIZER_DIR names; tasks get its content."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_bytes()


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of one label that point the same way, with their group."""
    return near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left without passages that occur more than once."""
    return remove_repeated_passages(documents(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document."""
    docs = documents(spark, folder)
    return scan_secrets(docs, word_ranks(docs))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, fit_profiles(docs.filter(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in fixed-length training sequences."""
    return pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json").decode())


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with equal texts and the one of each group that stays."""
    return exact_duplicates(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with nearly equal texts, by groups."""
    return near_duplicates(documents(spark, folder))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan_licenses(documents(spark, folder))


def encoded_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's pieces and of the text decoded from them."""
    model = tokenizer_file("piece_bpe_32k.model")
    return piece_encoding.encode_documents(documents(spark, folder), model, piece_encoding.digests, piece_encoding.DIGESTS)
