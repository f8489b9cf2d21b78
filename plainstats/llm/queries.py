"""The operators applied to the tables of one folder, with production settings.

Every function takes ``(spark, tables_dir)`` and reads the whole tables.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plainstats.llm import (
    alignment,
    boilerplate,
    bpe,
    credentials,
    decontamination,
    jaccard,
    licences,
    neighbours,
    passages,
    phrases,
    quality,
    repeated_bytes,
    repetition,
)
from plainstats.sources.tables import read_table


def vocabulary_path(name: str) -> str:
    """Path of a vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents carry which licence notice."""
    return licences.find_notices(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lose a passage found earlier, with the spans removed and the rest of the text."""
    return passages.without_repeats(read_table(spark, tables_dir, "documents"))


def cross_site_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the repeats of lines that many sites share."""
    return boilerplate.drop_shared_lines(read_table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials."""
    return credentials.find_secrets(
        read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken")
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document."""
    return bpe.token_digests(read_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.json"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, also with other numbers, names and units."""
    return decontamination.contaminated(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without strings of 200 bytes that occur elsewhere."""
    return repeated_bytes.without_repeated_bytes(read_table(spark, tables_dir, "documents"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85%."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"), words=4, percent=85)


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether to keep it."""
    return repetition.repetition_verdicts(read_table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score per document."""
    return quality.scored(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def tokenizer_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary match in each document."""
    return alignment.token_links(
        read_table(spark, tables_dir, "documents"),
        vocabulary_path("byte_bpe_50k.json"),
        vocabulary_path("piece_bpe_32k.model"),
    )


def set_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phrases per language whose words stand together far more often than by chance."""
    return phrases.collocations(read_table(spark, tables_dir, "documents"))
