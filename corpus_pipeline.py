"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)`` and works on everything that the stage before
it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.language import identify, learn
from gaugeflow.llm.lines import drop_shared_lines
from gaugeflow.llm.mixing import mixed_documents
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.queries import table
from gaugeflow.llm.simhash import drop_near_duplicates
from gaugeflow.llm.storage import package_on_workers, stored


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text has no language that can be told."""
    package_on_workers(spark)
    return identify(docs, learn(docs)).filter(~F.col("rejected")).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the lines that five or more documents share from all but one of them."""
    return drop_shared_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group whose 4-word SimHashes lie within 4 bits."""
    package_on_workers(spark)
    return drop_near_duplicates(docs, words=4, radius=4)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source by its target weight, in the order of training."""
    return mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents' tokens into sequences of at most 4096."""
    package_on_workers(spark)
    return pack_documents(docs)


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", without_shared_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("source mixing", mixed),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``root``, storing what each one keeps."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
