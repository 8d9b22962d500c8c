"""Raw tab-separated movement export files, read by column position.

Export files carry a header whose text is free; meaning is positional. A file
is accepted when its header has at least 64 fields (the highest used position
is 63). Data lines are split on tabs, short lines are padded with NULL, extra
fields are ignored, double quotes around a field are removed and the usual
missing-value tokens become NULL.

The parser works on a DataFrame of ``(file_name, line_no, line)``: either the
``log_lines`` table, or text files read with :func:`read_text_files`. Header
information is one row per file, so attaching it to the data lines is a join
on ``file_name`` that adaptive execution can broadcast when the file list is
small and otherwise runs as a shuffle join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions.text import missing_to_null
from tarmac.plans.workspace import fresh_dir

# 0-based field positions of the 21 used columns, in output order.
FIELD_POSITIONS = (
    ("id", 26), ("direction", 10), ("transport", 14), ("flight_type", 12),
    ("registration", 27), ("model", 16), ("mtow", 62), ("seats", 7), ("stand", 8),
    ("carrier", 2), ("flight_no", 3), ("origin", 1), ("destination", 28),
    ("sched_date", 41), ("sched_time", 30), ("delay_code_1", 19), ("delay_min_1", 23),
    ("delay_code_2", 20), ("delay_min_2", 24), ("atd", 63), ("atot", 42),
)

MIN_HEADER_FIELDS = max(p for _, p in FIELD_POSITIONS) + 1

RAW_MOVEMENT_COLUMNS = tuple(name for name, _ in FIELD_POSITIONS)


def validate_positions(header_fields: int, positions=FIELD_POSITIONS) -> None:
    """Raise ``IndexError`` when a used position lies outside a header."""
    bad = [p for _, p in positions if p < 0 or p >= header_fields]
    if bad:
        raise IndexError(f"positions {bad} do not exist in a header of {header_fields} fields")


def validate_names(names, positions) -> None:
    """Raise ``ValueError`` when names and positions differ in count."""
    if len(names) != len(positions):
        raise ValueError(f"{len(names)} names given for {len(positions)} positions")


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``(file_name, line_no, line)`` rows; ``file_name`` is the file's whole path.

    Large files are read in blocks by many tasks. Each line's place in its
    block is noted while reading, and the line counts of the blocks before
    give its number in the file. Another read could cut the files elsewhere,
    so the lines are first written as Parquet under the shared checkpoint
    folder, where later steps find them too.
    """
    read = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    copy = fresh_dir(spark, "lines")
    read.write.parquet(copy)
    lines = spark.read.schema(read.schema).parquet(copy)
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("file_name", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return lines.join(blocks, ["file_name", "block"]).select(
        "file_name", (F.col("before") + F.col("place") - F.col("first") + 1).alias("line_no"), "line")


def _body(line: Column) -> Column:
    """The line without a carriage return that belongs to the line break."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    """A field wrapped in double quotes loses them."""
    wrapped = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(wrapped, field.substr(F.lit(2), F.length(field) - 2)).otherwise(field)


def _split_lines(lines: DataFrame) -> DataFrame:
    body = _body(F.col("line"))
    return lines.select(
        "file_name", "line_no",
        body.alias("body"),
        F.size(F.split(body, "\t", -1)).cast("int").alias("nfields"),
    )


def header_widths(lines: DataFrame) -> DataFrame:
    """One row per file: the number of tab-separated fields of its line 1."""
    return (_split_lines(lines.where(F.col("line_no") == 1))
            .groupBy("file_name").agg(F.max("nfields").alias("header_fields")))


def header_fields_needed(positions=FIELD_POSITIONS) -> int:
    """Fields that a header must have for all ``positions`` to exist."""
    return max((p for _, p in positions), default=-1) + 1


def check_files(lines: DataFrame) -> DataFrame:
    """Per-file validation: header width, acceptance, data/short/long line counts."""
    split = _split_lines(lines)
    data = split.where((F.col("line_no") > 1) & (F.col("body") != ""))
    # Count data lines per (file, width) first: a partial aggregate that
    # shrinks each file to a handful of rows before the shuffle.
    widths = data.groupBy("file_name", "nfields").agg(F.count(F.lit(1)).alias("n"))
    headers = header_widths(lines)
    files = lines.select("file_name").distinct()
    per_file = (widths.join(headers, "file_name", "left")
                .groupBy("file_name")
                .agg(F.sum("n").alias("data_lines"),
                     F.sum(F.when(F.col("nfields") < F.col("header_fields"), F.col("n"))
                           .otherwise(0)).alias("short_lines"),
                     F.sum(F.when(F.col("nfields") > F.col("header_fields"), F.col("n"))
                           .otherwise(0)).alias("long_lines")))
    return (files.join(headers, "file_name", "left")
            .join(per_file, "file_name", "left")
            .select(
                "file_name",
                F.col("header_fields").cast("int").alias("header_fields"),
                F.coalesce(F.col("header_fields") >= MIN_HEADER_FIELDS, F.lit(False)).alias("accepted"),
                F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
                F.coalesce("short_lines", F.lit(0)).cast("long").alias("short_lines"),
                F.coalesce("long_lines", F.lit(0)).cast("long").alias("long_lines"),
            ))


def rejected_files(lines: DataFrame) -> DataFrame:
    """Files whose header is narrower than the used positions, with their width."""
    return (check_files(lines).where(~F.col("accepted"))
            .select("file_name", "header_fields"))


def files_lacking(lines: DataFrame, positions=FIELD_POSITIONS) -> DataFrame:
    """(file_name, header_fields, lacking): files without a header field at some of ``positions``, and at which."""
    wanted = F.array(*[F.lit(p) for _, p in positions])
    headers = lines.select("file_name").distinct().join(header_widths(lines), "file_name", "left")
    return (headers.select("file_name", F.coalesce("header_fields", F.lit(0)).alias("header_fields"))
            .withColumn("lacking", F.filter(wanted, lambda p: p >= F.col("header_fields"))).where(F.size("lacking") > 0))


def parse_movement_lines(lines: DataFrame, positions=FIELD_POSITIONS) -> DataFrame:
    """Data lines of accepted files as named text columns, by default the 21 standard ones.

    Lines of rejected files are left out; use :func:`rejected_files` to report
    them. Output: ``file_name``, ``line_no`` and a column for each of ``positions``.
    """
    accepted = header_widths(lines).where(F.col("header_fields") >= header_fields_needed(positions))
    body = _body(F.col("line"))
    data = (lines.where((F.col("line_no") > 1) & (body != ""))
            .join(accepted.select("file_name"), "file_name", "left_semi")
            .select("file_name", "line_no", F.split(body, "\t", -1).alias("fields")))
    cols = [F.col("file_name"), F.col("line_no").cast("long").alias("line_no")]
    for name, pos in positions:
        raw = F.try_element_at(F.col("fields"), F.lit(pos + 1))
        cols.append(missing_to_null(_unquote(raw)).alias(name))
    return data.select(*cols)


def read_movement_files(spark: SparkSession, path: str, positions=FIELD_POSITIONS,
                        names=None, strict: bool = True) -> DataFrame:
    """Read tab-separated export files at ``path`` into named text columns by position.

    ``names`` renames the columns (one name per position, else ``ValueError``).
    With ``strict`` a file whose header lacks a used position raises
    ``IndexError``; otherwise such files are left out (see :func:`rejected_files`).
    """
    names = list(names) if names is not None else [n for n, _ in positions]
    validate_names(names, positions)
    positions = [(name, pos) for name, (_, pos) in zip(names, positions)]
    if any(pos < 0 for _, pos in positions):
        raise IndexError("positions count from 0")
    lines = read_text_files(spark, path)
    if strict:
        narrowest = header_widths(lines).agg(F.min("header_fields")).first()[0]
        if narrowest is not None:
            validate_positions(narrowest, positions)
    return parse_movement_lines(lines, positions)
