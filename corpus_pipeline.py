"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read again as the next one's documents. All but the last
return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plainstats.llm import boilerplate, bpe, decontamination, jaccard, quality
from plainstats.llm.landing import landed
from plainstats.llm.queries import vocabulary_path
from plainstats.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, tables_dir, "labels"), read_table(spark, tables_dir, "documents"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take the repeats of lines that many sites share out of the texts, and drop the texts that this empties."""
    return boilerplate.drop_shared_lines(docs, keep_emptied=False)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return jaccard.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Turn the remaining texts into token ids."""
    return bpe.encoded(docs, vocabulary_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
