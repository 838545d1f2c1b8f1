"""From raw documents to a training mixture, in five stages.

Each stage reads what the one before kept, as a written table, and returns the columns of ``documents``; the last one
adds the order in which to read them. Run it with ``run(spark, folder)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import decontaminate, line_dedup, mixing, quality, simhash
from shelfcast.llm.text import save


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove cluttered, navigation and boilerplate lines, and documents that fail or lose too much."""
    return quality.clean_documents(docs)


def drop_frequent_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    return line_dedup.drop_frequent_lines(docs, min_docs=10)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, max_bits=2, shingle=3)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold text of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", drop_frequent_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixture", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
