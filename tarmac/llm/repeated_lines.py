"""Finds lines that many documents share, and marks which lines each document keeps.

Only hashes travel: they are dealt by ranges of (hash, document, line), so that a
very common line is spread over several tasks, and each task streams the first
documents of every hash from its sorted rows. What comes back for a document is
a bitmap of its lines, of which only the words with a lost line are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

_BLANKS = " \t\n\v\f\r"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Lines in a word of the bitmap.
WORD = 64
#: A document is known by its id and its text's hash, as ids may repeat.
_DOCUMENT = ["doc_id", "version"]


def text_lines(text: Column | str) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), "\n", -1)


def _version(text: str = "text") -> Column:
    return F.xxhash64(text).alias("version")


def line_bitmaps(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """(doc_id, version, keep) for every document that loses lines.

    Lines are compared without blanks at both ends and with A-Z in lower case.
    A line of ``min_chars`` characters or more that ``min_documents`` documents
    have stays only in the one with the largest doc_id, there as often as it
    occurs. ``keep`` maps the number of a word to its bits, the lowest for the
    first line; a word that is missing keeps all its lines. ``version`` is the
    text's ``xxhash64``.

    Rows that share a doc_id count as one document, rows without one as the
    smallest. Documents that keep everything, like those without text, are absent.
    """
    key = F.translate(F.trim("line", F.lit(_BLANKS)), _UPPER, _LOWER)
    lines = stored(
        docs.select("doc_id", _version(), F.posexplode(text_lines("text")).alias("at", "line"))
        .select(*_DOCUMENT, "at", key.alias("key")).where(F.length("key") >= min_chars)
        .select(F.unhex(F.md5("key")).alias("hash"), *_DOCUMENT, "at"), "lines")

    last_first = F.col("doc_id").desc_nulls_last()
    streamed = Window.partitionBy("hash").orderBy(last_first).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Only the first few documents of a hash leave the task that sorted them.
    common = (lines.select("hash", "doc_id", "at").repartitionByRange("hash", last_first, "at")
              .select("hash", "doc_id", F.dense_rank().over(Window.partitionBy("hash").orderBy(last_first)).alias("place"),
                      F.first("doc_id").over(streamed).alias("keeper"))
              .where(F.col("place") == min_documents).select("hash", "keeper").distinct())

    lost = lines.join(common, "hash").where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
    bit = F.expr(f"shiftleft(1L, at % {WORD})")
    words = (lost.repartition(*_DOCUMENT).groupBy(*_DOCUMENT, F.expr(f"at div {WORD}").cast("int").alias("word"))
             .agg(F.bitwise_not(F.bit_or(bit)).alias("bits")))
    return words.groupBy(*_DOCUMENT).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("keep"))


def kept_lines(lines: Column, keep: Column) -> Column:
    """The elements of ``lines`` whose bit is set in ``keep``; all of them if it is null."""
    def stays(_: Column, at: Column) -> Column:
        bits = F.element_at(keep, F.floor(at / WORD).cast("int"))
        return F.coalesce(F.getbit(bits, at % WORD) == 1, F.lit(True))

    return F.when(keep.isNull(), lines).otherwise(F.filter(lines, stays))


def without_repeated_lines(docs: DataFrame, min_documents: int = 3, min_chars: int = 20) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) for every row of ``docs``, its text without the lines it loses."""
    # Texts stream past the bitmaps, which are small, instead of being sorted.
    bitmaps = line_bitmaps(docs, min_documents, min_chars).select(
        F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "keep").hint("shuffle_hash")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    rows = docs.select("doc_id", "text", _version()).join(bitmaps, same, "left")
    rows = rows.select("doc_id", text_lines("text").alias("lines"), "keep")
    rows = rows.select("doc_id", "lines", kept_lines(F.col("lines"), F.col("keep")).alias("kept"))
    return rows.select("doc_id", F.array_join("kept", "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size("kept")).cast("long").alias("n_dropped"))


def kept_text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, n_lines, n_dropped, kept_sha256) for every row of ``docs``."""
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
