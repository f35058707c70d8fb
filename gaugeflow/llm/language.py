"""Language identification by compression with a dictionary for each language.

A text is encoded with Zstandard once for each language, with typical text of that
language as raw dictionary content.  The language whose dictionary saves most wins;
where two save nearly the same, the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

UNKNOWN = "und"
LEVEL = 5
#: Texts are encoded in parts of this many bytes, so that a long text cannot outgrow what the
#: dictionary tells; a close call is judged again in the smaller parts.
PARTS = (2048, 256)
#: Letter noise stays below this margin nearly always, texts of a learned language hardly ever.
MARGIN = 0.015
NOT_LETTERS = re.compile(r"[\W\d_]+")


def plain_letters(text: str | None) -> str:
    """Lower-cased letters with one space for everything between them."""
    return NOT_LETTERS.sub(" ", text or "").lower()


def learn(docs: DataFrame, sample: int = 200, chars: int = 2000, size: int = 48_000) -> dict[str, bytes]:
    """A dictionary of at most ``size`` bytes for each ``lang`` of ``docs``, the most common first.

    Dictionaries are fitted on the first ``chars`` characters of up to ``sample``
    documents a language, picked by a hash of ``doc_id``.  Rows without a language or a
    text teach nothing.  Languages, not rows, bound what reaches the driver.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = [r["lang"] for r in known.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect()]
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    picked = known.select("doc_id", "lang").withColumn("nth", nth).filter(F.col("nth") <= sample)
    ids = sorted({r["doc_id"] for r in picked.select("doc_id").collect() if r["doc_id"] is not None})
    rows = known.filter(F.col("doc_id").isin(ids)).select("lang", "doc_id", F.substring("text", 1, chars).alias("text"))
    texts: dict[str, list[str]] = {lang: [] for lang in order}
    for row in sorted(rows.collect()):
        texts[row["lang"]].append(plain_letters(row["text"]))
    return {lang: " ".join(parts).encode()[:size] for lang, parts in texts.items() if "".join(parts).strip()}


def _encoders(dictionaries: dict[str, bytes]) -> dict[str, zstandard.ZstdCompressor]:
    encoders = {}
    for lang, content in dictionaries.items():
        data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=LEVEL)
        encoders[lang] = zstandard.ZstdCompressor(
            level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False
        )
    return encoders


def classify(
    text: str | None, encoders: dict[str, zstandard.ZstdCompressor], min_margin: float
) -> tuple[str, float, int]:
    """Best language, the share by which it beats the next, and the bytes judged."""
    letters = plain_letters(text)
    if not encoders or not any(map(str.isalpha, letters)):
        return UNKNOWN, 0.0, 0
    data = letters.encode()
    for step in PARTS:
        parts = [data[at:at + step] for at in range(0, len(data), step)]
        sizes = {lang: sum(len(encoder.compress(part)) for part in parts) for lang, encoder in encoders.items()}
        best = min(sizes, key=sizes.get)  # the most common language where sizes are equal
        margin = 1 - sizes[best] / min((size for lang, size in sizes.items() if lang != best), default=float("inf"))
        if margin >= min_margin:
            break
    return best, margin, len(data)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MARGIN, min_bytes: int = 256) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to ``docs``, from ``text`` alone.

    A null text or one without letters is ``und`` and rejected.  So is a text of at
    least ``min_bytes`` letters on which the two best languages differ by less than
    ``min_margin``; a shorter one proves nothing by a narrow margin and is kept.
    Columns of these names are replaced; all others pass through.
    """
    kept = docs.drop("lang_pred", "score", "rejected")
    place = kept.columns.index("text")
    schema = StructType(list(kept.schema.fields)).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(dictionaries)
        for batch in batches:
            found = [classify(t.as_py(), encoders, min_margin) for t in batch.column(place)]
            langs, scores = [f[0] for f in found], [f[1] for f in found]
            rejected = [f[0] == UNKNOWN or f[1] < min_margin and f[2] >= min_bytes for f in found]
            added = [pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())]
            names = [*batch.schema.names, "lang_pred", "score", "rejected"]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names)

    return kept.mapInArrow(judge, schema)
