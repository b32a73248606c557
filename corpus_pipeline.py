"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, folder) and works on what the stage
before it kept. All but the last return documents with their columns. `run`
writes every stage's result to the shared storage folder and reads it again, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchwise.llm.exact_dedup import drop_exact_duplicates
from patchwise.llm.language_id import UNKNOWN, fit_profiles, predicted_language
from patchwise.llm.minhash_neardup import drop_near_duplicates
from patchwise.llm.queries import documents, tokenizer_file
from patchwise.llm.secret_scan import redacted, word_ranks
from patchwise.llm.sequence_packing import pack_documents
from patchwise.session import write_table

#: Texts less like every learned language than this are in none of them; known ones score 0.35 and more.
LEAST_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no learned language."""
    return docs.filter(predicted_language("text", fit_profiles(docs), LEAST_SCORE) != UNKNOWN)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    clean = docs.withColumn("text", redacted("text", word_ranks(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_distinct_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("secret removal", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
