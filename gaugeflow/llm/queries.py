"""The operators applied to the tables of a data folder, ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.digests import compare_with_next
from gaugeflow.llm.language import identify, learn
from gaugeflow.llm.lines import drop_shared_lines
from gaugeflow.llm.mixing import mix
from gaugeflow.llm.neighbours import most_similar, whole_vectors
from gaugeflow.llm.packing import pack_documents
from gaugeflow.llm.pages import extract
from gaugeflow.llm.personal import KINDS, find
from gaugeflow.llm.repeats import drop_repeats
from gaugeflow.llm.simhash import near_duplicates
from gaugeflow.llm.storage import package_on_workers
from gaugeflow.llm.vectors import near_duplicate_vectors


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table, with this package importable by the Python workers."""
    package_on_workers(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces with their places in sequences of at most 4096 tokens."""
    return pack_documents(table(spark, root, "documents"))


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many lines it lost as shared ones, and a digest of what is left."""
    kept = drop_shared_lines(table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, its 4-word SimHash and the group of documents within 4 bits of each other."""
    groups = near_duplicates(table(spark, root, "documents"), words=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify(docs.select("doc_id", "text"), learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 3, 1 and 2 in turn."""
    return mix(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", F.col("takes.position").alias("positions")
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract(table(spark, root, "pages"))


def document_digests(spark: SparkSession, root: str) -> DataFrame:
    """Similarity digests of every document, compared with an edited form and with the next document."""
    return compare_with_next(table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers of every document; the counts are those of the patterns."""
    found = find(table(spark, root, "documents"))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("base").cast("binary"), 256).alias("base_sha256"), "spans")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding, how many others have a cosine of 0.9 or more, and the group they form."""
    return near_duplicate_vectors(table(spark, root, "embeddings"), threshold=0.9)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what repeated strings of 400 bytes cover, and a digest of the rest."""
    kept = drop_repeats(table(spark, root, "documents"), length=400)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five embeddings with the greatest inner product for every fiftieth one, by whole numbers."""
    vectors = whole_vectors(table(spark, root, "embeddings"), scale=256)
    return most_similar(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
