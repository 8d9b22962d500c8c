"""Structured Streaming jobs over log lines as they land.

Sources are folders that receive Parquet files of movement-log rows (or of
export-file lines) in arrival order. Every job keeps its progress in a
checkpoint folder, so a restarted job resumes where it stopped: the file
source remembers which files it has read, and each sink is either Spark's
exactly-once file sink or a ``foreachBatch`` writer that writes the folder
of its batch id once, so a batch replayed after a restart is not written
twice.

Each ``run_*`` function processes everything available and stops
(``availableNow``); the same query started with another trigger runs
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.tariffs import DAYTIME_SURCHARGE, daytime_surcharge
from tarmac.operators.legs import latest_per_key, pair_frame, turnaround_legs
from tarmac.operators.normalize import normalize_movements
from tarmac.plans.sink import FileSystem, is_complete, set_aside
from tarmac.sources.export_files import parse_movement_lines, rejected_files
from tarmac.streaming.parts import merge_parts, read_parts
from tarmac.streaming.upsert import MOVEMENT_SCHEMA, upsert_rows

LOG_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])


def _source(spark: SparkSession, source_dir: str, schema: T.StructType,
            files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/_batch={batch_id:010d}"


def write_batch_once(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> None:
    """Write one micro-batch's rows to its own folder, once.

    A batch replayed after a restart finds its folder complete and writes
    nothing; an incomplete folder from a stopped attempt is set aside first.
    """
    spark = df.sparkSession
    fs = FileSystem(spark, root)
    target = _batch_dir(root, batch_id)
    if is_complete(fs, target):
        return
    set_aside(fs, root, target)
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)


# --------------------------------------------------------------------------- alerts

ALERT_COLUMNS = ("id", "carrier", "station", "std", "atd", "real_delay", "received_at")


def delay_alerts(rows: DataFrame, minutes: int = 60) -> DataFrame:
    """Departures whose real delay reaches ``minutes`` (stateless, every row counts)."""
    norm = normalize_movements(rows)
    return (norm.where((F.col("direction") == "D") & (F.col("real_delay") >= minutes))
            .select(*ALERT_COLUMNS))


def run_delay_alerts(spark: SparkSession, source_dir: str, schema: T.StructType, sink_dir: str,
                     checkpoint_dir: str, minutes: int = 60,
                     files_per_batch: int | None = None) -> DataFrame:
    """Stream alerts into a Parquet sink (exactly once) and return the sink's rows."""
    alerts = delay_alerts(_source(spark, source_dir, schema, files_per_batch), minutes)
    q = (alerts.writeStream.format("parquet").option("path", sink_dir)
         .option("checkpointLocation", checkpoint_dir).outputMode("append")
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.schema(alerts.schema).parquet(sink_dir)


# --------------------------------------------------------------------------- counters

COUNTER_KEYS = ("station", "carrier", "year", "month")
_COUNTED = "station string, carrier string, year int, month int"


def counted_departures(rows: DataFrame) -> DataFrame:
    """Departures with a scheduled time, once for identical rows: what they count for, and a hash of the row.

    Identical rows share ``received_at``, so they also share ``day``.
    """
    norm = normalize_movements(rows).where((F.col("direction") == "D") & F.col("std").isNotNull())
    # Hashes skip nulls, so where they are counts too. Two hashes make 128 bits.
    parts = [*map(F.col, norm.columns), *[F.col(c).isNull() for c in norm.columns]]
    return norm.select(
        F.col("received_at").cast("date").alias("day"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"),
        "station", "carrier", F.year("std").alias("year"), F.month("std").alias("month"),
        F.coalesce(F.col("real_delay") >= 60, F.lit(False)).alias("late")).dropDuplicates(["day", "h1", "h2"])


def run_monthly_counters(spark: SparkSession, source_dir: str, schema: T.StructType,
                         sink_dir: str, checkpoint_dir: str,
                         files_per_batch: int | None = None) -> DataFrame:
    """Keep departures and long delays per station, carrier and month; return the latest counts.

    Rows identical after normalisation count once, however late they come: the
    rows counted so far are stored by day of receipt, and a batch is compared
    with those of its own days. Each batch adds its counts to a second table.
    """
    seen, counts = f"{sink_dir}/seen", f"{sink_dir}/counts"
    row_schema = f"h1 long, h2 long, {_COUNTED}, late boolean, _batch long, day date"
    fs = FileSystem(spark, sink_dir)
    fs.mkdirs(seen)
    fs.mkdirs(counts)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch is read twice: for its days, which are few and need no parsing, and for its rows.
        rows = counted_departures(batch)
        days = [r[0] for r in batch.select(F.col("received_at").cast("timestamp_ntz").cast("date")).distinct().collect()]
        before = batch.sparkSession.read.schema(row_schema).parquet(seen).where(
            F.col("day").isin(days) & (F.col("_batch") < batch_id))
        new = rows.join(before.select("day", "h1", "h2"), ["day", "h1", "h2"], "left_anti")
        write_batch_once(new, seen, batch_id, "day")
        added = batch.sparkSession.read.schema(row_schema).parquet(seen).where(F.col("_batch") == batch_id)
        write_batch_once(added.groupBy(*COUNTER_KEYS).agg(F.count("*").alias("departures"), F.count_if("late").alias("delayed_60")),
                         counts, batch_id)

    q = (_source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)
    return (spark.read.schema(f"{_COUNTED}, departures long, delayed_60 long").parquet(counts).groupBy(*COUNTER_KEYS)
            .agg(F.sum("departures").alias("departures"), F.sum("delayed_60").alias("delayed_60")))


# --------------------------------------------------------------------------- surcharge pairs

def carrier_legs(rows: DataFrame, aliases=("DL",)) -> DataFrame:
    """The carrier's arrivals and departures that have an id."""
    return upsert_rows(normalize_movements(rows)).where(F.col("carrier").isin(*aliases))


def surcharge_pair_state(rows: DataFrame, aliases=("DL",)) -> DataFrame:
    """Per id, the latest arrival and departure of the carrier."""
    return turnaround_legs(carrier_legs(rows, aliases))


def surcharge_pairs(state: DataFrame) -> DataFrame:
    """Pair rows with the daytime surcharge, from the per-id leg state."""
    p = pair_frame(state, "a", "d", "inner")
    return p.select(
        "id", "flight_type_in", "flight_type_out", "std", "atd", "real_delay",
        daytime_surcharge(F.col("real_delay"), F.col("atd"), F.col("flight_type_in"),
                          F.col("flight_type_out"), DAYTIME_SURCHARGE).alias("surcharge"))


def run_surcharge_pairs(spark: SparkSession, source_dir: str, schema: T.StructType,
                        sink_dir: str, checkpoint_dir: str, aliases=("DL",),
                        files_per_batch: int | None = None) -> DataFrame:
    """Keep each turnaround's surcharge current as legs arrive; return the current pairs.

    The latest legs are kept in a table, into which each batch is merged, so a leg may come
    any time later and the stream itself holds no state.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, ["id", "direction"], MOVEMENT_SCHEMA.names)

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_parts(carrier_legs(batch, aliases), sink_dir, ["id"], latest)

    q = (_source(spark, source_dir, schema, files_per_batch).writeStream.foreachBatch(write)
         .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    _run(q)
    return surcharge_pairs(read_parts(spark, sink_dir, MOVEMENT_SCHEMA, turnaround_legs))


# --------------------------------------------------------------------------- file ingest

def run_file_ingest(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                    checkpoint_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse export files as they land into a movements table and a rejected-files table.

    Each landed Parquet file holds whole export files, so a batch sees every
    line of the files it contains and can validate their headers.
    """
    lines = _source(spark, source_dir, LOG_LINE_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch_once(parse_movement_lines(batch), table_dir, batch_id)
            write_batch_once(rejected_files(batch), quarantine_dir, batch_id)
        finally:
            batch.unpersist()

    q = (lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(table_dir).drop("_batch")
