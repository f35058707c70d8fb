"""Removal of lines that many documents share, kept as levelled sorted runs of line keys.

Documents arrive in batches from the highest ``doc_id`` down.  Each batch is
anti-joined with the runs' settled keys and adds the rest as a run of its own; full
levels are compacted into the next.  Everything is a DataFrame expression.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeflow.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
KEY = ["key_a", "key_b"]


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased and every other character as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """Document, line number and 128-bit key of every line whose key has ``min_chars`` code points."""
    lines = (
        docs.filter(F.col("doc_id").isNotNull() & (F.char_length("text") >= min_chars))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .withColumn("line", F.trim("line", F.lit(WHITE_SPACE)))
        .filter(F.char_length("line") >= min_chars)
        .withColumn("line", ascii_lower(F.col("line")))
    )
    return lines.select(
        "doc_id", "text_hash", "line_no", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit(1), "line").alias("key_b")
    )


class LineRuns:
    """Levelled sorted runs of line keys with the number of documents and the highest one.

    A key is settled once one run has it in ``min_docs`` documents.  Batches come in
    descending order of documents, so a settled key's highest document is known and
    later batches need not store it again.
    """

    def __init__(self, spark: SparkSession, min_docs: int, fanout: int = 2):
        self.spark, self.min_docs, self.fanout = spark, min_docs, fanout
        self.levels: list[list[DataFrame]] = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        return (
            reduce(DataFrame.unionByName, runs)
            .groupBy(*KEY)
            .agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))
        )

    def _push(self, run: DataFrame, level: int) -> None:
        """Add a run to a level; a full level is compacted into one run of the next."""
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY), "line-run"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._push(self._merged(full), level + 1)

    def add(self, lines: DataFrame) -> None:
        """Add the lines of the next lower batch of documents."""
        batch = (
            lines.groupBy(*KEY, "doc_id")
            .agg(F.lit(1).alias("one"))
            .groupBy(*KEY)
            .agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("last_doc"))
        )
        for level in self.levels:
            for run in level:
                batch = batch.join(run.filter(F.col("n_docs") >= self.min_docs), KEY, "left_anti")
        self._push(batch, 0)

    def frequent(self) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the highest one."""
        runs = [run for level in self.levels for run in level]
        return self._merged(runs).filter(F.col("n_docs") >= self.min_docs).select(*KEY, "last_doc")


def drop_shared_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40, batches: int = 4) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents share.

    Lines are compared without white space at their ends and with A-Z lower-cased, if
    they then have ``min_chars`` code points.  The document with the highest ``doc_id``
    keeps its copies.  ``text`` becomes the other lines joined by newlines (a null text
    becomes empty), and ``n_lines`` and ``n_dropped`` are added, or replaced if present.
    Rows with a null ``doc_id`` stay as they are and do not count; rows that repeat a
    ``doc_id`` count as one document.
    """
    ids = docs.filter(F.col("doc_id").isNotNull())
    cuts = ids.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01)
    batch = sum((F.col("doc_id") <= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    lines = stored(line_keys(docs, min_chars).withColumn("batch", batch), "line-keys", "batch")
    runs = LineRuns(docs.sparkSession, min_docs)
    for i in range(batches):
        runs.add(lines.filter(F.col("batch") == i))
    dropped = (
        lines.join(stored(runs.frequent(), "frequent-lines"), KEY)
        .filter(F.col("doc_id") < F.col("last_doc"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash"))
        .agg(F.collect_set("line_no").alias("_dropped"))
    )
    text = F.coalesce("text", F.lit(""))
    count = F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    kept = F.array_except(F.sequence(F.lit(0), F.col("n_lines") - 1), "_dropped")
    return (
        docs.withColumns({"n_lines": count.cast("long"), "_text_hash": F.xxhash64("text")})
        .join(dropped, (F.col("doc_id") == F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")), "left")
        .withColumn("n_dropped", F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long"))
        .withColumn("_lines", F.when(F.col("n_dropped") > 0, F.split("text", "\n")))
        .withColumn(
            "text",
            F.when(
                F.col("n_dropped") > 0,
                F.array_join(F.transform(kept.cast("array<int>"), lambda i: F.get("_lines", i)), "\n"),
            ).otherwise(text),
        )
        .drop("_text_hash", "_doc", "_hash", "_dropped", "_lines")
    )
