"""The corpus pipeline: from raw documents to a training mix.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it
keeps, which are written and read again as the next stage's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnscope.llm.decontamination import drop_contaminated
from churnscope.llm.language import keep_identified
from churnscope.llm.mixing import mix_sources
from churnscope.llm.near_duplicates import drop_near_copies
from churnscope.llm.secrets import redact_secrets
from churnscope.llm.texts import read_texts
from churnscope.session import stored_copy


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are in none of the corpus's languages."""
    return keep_identified(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of copies."""
    return drop_near_copies(docs)


def benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_texts(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Blanks out secrets; the documents stay."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and orders the documents by the weights of their sources."""
    return mix_sources(docs)


STAGES = [
    ("language", language),
    ("near_copies", near_copies),
    ("benchmark", benchmark),
    ("secrets", secrets),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of a data folder."""
    docs = read_texts(spark, data_dir)
    for name, stage in STAGES:
        docs = stored_copy(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
