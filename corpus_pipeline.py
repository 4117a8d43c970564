"""A corpus for training language models, step by step from a table of documents.

Each stage takes the documents that the one before it kept, stored as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.frames import read_table
from tripflow.llm.language import accepted_documents
from tripflow.llm.mixing import mixed
from tripflow.llm.near_copies import without_near_copies
from tripflow.llm.personal_data import redact
from tripflow.llm.pieces import encode
from tripflow.sources.sinks import fresh_dir


def language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told; a null or empty text has none."""
    return accepted_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-copies, repeated rows among them."""
    return without_near_copies(docs)


def personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal identifiers replaced by their kind; null texts stay null."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as a mix by source weights takes them; those without a source are one source."""
    return mixed(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their token ids and the text that these stand for; a null text counts as empty."""
    return encode(docs, decoded=True)


STAGES = [
    ("language", language),
    ("near_copies", near_copies),
    ("personal_data", personal_data),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``root``, writing each result to the shared folder."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        out = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
