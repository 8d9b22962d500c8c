"""The monthly billing run: master table, nine airline reports and a manifest.

One run parses the movements once, writes the master table for the
month (per scope, when run for every station or every month at once) and all
legs that the reports need, and makes each output from these tables. Outputs are
committed one by one, so those written before a failure stay.

A rerun over the same output root makes only what is missing, if the caller says
what the movements were read from and that hasn't changed; otherwise it makes
everything anew and replaces the outputs whose rows differ. The root notes the
month and rules that each output was made with, and a run with others is refused.

Scopes let one Spark job stand for many runs: ``scope="station"`` runs the
month separately per handling station (legs never pair across stations) and
``scope="month"`` runs every month of the year. Each scope gets its own
folder under the output root.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions.delays import HANDLING_CODES
from tarmac.functions.tariffs import STANDARD_SCHEMES, Tier
from tarmac.operators.month import check_month, master_order, scoped_master
from tarmac.plans.contracts import MASTER_OUTPUT, STANDARD_CONTRACTS, CarrierContract
from tarmac.plans.reports import build_report, flag_columns, report_input, report_legs, report_order
from tarmac.plans.sink import FileSystem, Receipt, claim_output, final_path, read_receipt, write_scoped
from tarmac.plans.workspace import written_tables

MANIFEST_FIELDS = [
    T.StructField("output", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("flagged", T.LongType()),
    T.StructField("written", T.BooleanType()),
]


def manifest_schema(scope_field: T.StructField | None = None) -> T.StructType:
    return T.StructType(([scope_field] if scope_field else []) + MANIFEST_FIELDS)


def run_terms(months: Sequence[int], scope: str | None = None, contract: CarrierContract | None = None,
              schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
              codes: Iterable[int] = HANDLING_CODES) -> str:
    """What an output is made with: its months and scope, and a report's contract, tiers and codes."""
    # Month folders are independent, so a later run may add other months.
    terms = {"scope": scope, "months": None if scope == "month" else list(months)}
    if contract:
        terms |= {"contract": contract, "tiers": schemes.get(contract.tier_scheme), "codes": sorted(codes)}
    return repr(terms)


def write_output(frame: DataFrame, out_root: str, name: str, order: list[Column], terms: str) -> DataFrame:
    """Write one output to ``<out_root>/<name>`` unless it is empty; return its rows in ``order``.

    Rows that an earlier call with the same ``terms`` left there are replaced if
    they differ; an output made with other terms raises ``ValueError``.
    """
    spark = frame.sparkSession
    fs = FileSystem(spark, out_root)
    fs.mkdirs(out_root)
    claim_output(fs, out_root, name, terms)
    receipt = write_scoped(spark, frame.withColumn("_scope", F.lit("")), out_root, name, order, [""])[""]
    if not receipt.rows:
        return spark.createDataFrame([], frame.schema)
    return spark.read.schema(frame.schema).parquet(final_path(out_root, name, "")).orderBy(*order)


def _flagged(flags: Sequence[str]) -> Column | None:
    if not flags:
        return None
    return F.greatest(*map(F.col, flags)) if len(flags) > 1 else F.col(flags[0])


def _outputs(master: DataFrame, master_in: DataFrame, legs: DataFrame,
             contracts: Sequence[CarrierContract], schemes, codes):
    """(name, frame, order, flag columns) for the master and each report."""
    yield MASTER_OUTPUT, master, master_order(), ()
    for c in contracts:
        frame = build_report(c, master_in, legs, schemes=schemes, codes=codes, extra=("_scope",))
        yield c.report, frame, report_order(c), flag_columns(c)


def run_billing(spark: SparkSession, movements: DataFrame, out_root: str, months: Iterable[int],
                scope: str | None = None, scope_values: Sequence[str] = ("",),
                contracts: Sequence[CarrierContract] = STANDARD_CONTRACTS,
                schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
                codes: Iterable[int] = HANDLING_CODES, made_from: str | None = None,
                parallel_outputs: int = 4) -> list[tuple[str, str, int, int | None, bool]]:
    """Run the master and all contracts for every scope; return manifest tuples.

    ``movements`` are normalised movements with the raw carrier text, and
    ``made_from`` names the exact input that they come from (see
    :func:`tarmac.sources.tables.snapshot`). Each tuple is ``(scope, output,
    rows, flagged, written)`` for every value of ``scope_values`` and every
    output, including empty ones.
    """
    months = [check_month(m) for m in months]
    codes = tuple(codes)
    contracts = sorted(contracts, key=lambda c: c.run_order)
    fs = FileSystem(spark, out_root)
    fs.mkdirs(out_root)
    claim_output(fs, out_root, MASTER_OUTPUT, run_terms(months, scope))
    for c in contracts:
        claim_output(fs, out_root, c.report, run_terms(months, scope, c, schemes, codes))
    # Month folders read month=01 ... month=12; station folders carry the code.
    prefix = "month=" if scope == "month" else ""

    names = [MASTER_OUTPUT, *(c.report for c in contracts)]
    receipts: dict[tuple[str, str], Receipt] = {}
    if made_from:
        for key in [(name, value) for name in names for value in scope_values]:
            receipt = read_receipt(fs, out_root, *key, prefix)
            if receipt and receipt.made_from == made_from:
                receipts[key] = receipt
    missing = {name: [v for v in scope_values if (name, v) not in receipts] for name in names}
    wanted = sorted({v for values in missing.values() for v in values})
    if wanted:
        if scope == "month":
            months = [m for m in months if f"{m:02d}" in wanted]
        elif scope == "station":
            movements = movements.where(F.col("station").isin(*wanted))
        with written_tables(spark, "billing-run") as written:
            # The master table reads its movements three times, so they are parsed once beforehand.
            legs_only = written(movements.where(F.col("direction").isin("A", "D")), "movements")
            master = written(scoped_master(legs_only, months, scope), "master")
            master_in = report_input(master)
            legs = written(report_legs(master_in, contracts, keys=("_scope", "id")), "legs")

            def produce(output) -> None:
                name, frame, order, flags = output
                if missing[name]:
                    made = write_scoped(spark, frame.where(F.col("_scope").isin(*missing[name])), out_root, name, order,
                                        missing[name], _flagged(flags), made_from, prefix)
                    receipts.update({(name, value): receipt for value, receipt in made.items()})

            # The outputs are independent small jobs over the same tables; running a
            # few at once keeps the executors busy. Each output commits on its own.
            with ThreadPoolExecutor(max_workers=parallel_outputs) as pool:
                list(pool.map(produce, _outputs(master, master_in, legs, contracts, schemes, codes)))
    found = [(value, name, receipts[name, value]) for value in scope_values for name in names]
    return [(value, name, r.rows, r.flagged, r.rows > 0) for value, name, r in found]


def monthly_billing_run(spark: SparkSession, movements: DataFrame, out_root: str, month: int = 2,
                        **kw) -> DataFrame:
    """Master table and standard reports for one month; returns the manifest."""
    check_month(month)
    rows = run_billing(spark, movements, out_root, [month], **kw)
    return spark.createDataFrame([r[1:] for r in rows], manifest_schema())


def backfill(spark: SparkSession, movements: DataFrame, out_root: str,
             months: Iterable[int] = range(1, 13), **kw) -> DataFrame:
    """The monthly run for every month, one job, outputs under ``month=MM`` folders.

    With ``made_from``, months whose outputs were all made from the same input
    are left alone, so a rerun after a stop computes the missing months only.
    """
    months = [check_month(m) for m in months]
    values = [f"{m:02d}" for m in months]
    rows = run_billing(spark, movements, out_root, months, scope="month",
                       scope_values=values, **kw)
    schema = manifest_schema(T.StructField("month", T.IntegerType()))
    return spark.createDataFrame([(int(r[0]),) + r[1:] for r in rows], schema)


def by_station(spark: SparkSession, movements: DataFrame, out_root: str, stations: Sequence[str],
               month: int = 2, **kw) -> DataFrame:
    """The monthly run separately for each station, as one job; one folder per station."""
    check_month(month)
    rows = run_billing(spark, movements, out_root, [month], scope="station",
                       scope_values=list(stations), **kw)
    schema = manifest_schema(T.StructField("station", T.StringType()))
    return spark.createDataFrame(rows, schema)


CHANGES_SCHEMA = T.StructType([
    T.StructField("output", T.StringType()), T.StructField("rows_before", T.LongType()), T.StructField("rows", T.LongType()),
    T.StructField("gained", T.LongType()), T.StructField("lost", T.LongType()), T.StructField("flagged", T.LongType()),
    T.StructField("written", T.BooleanType())])


def compare_outputs(spark: SparkSession, before: Mapping[str, DataFrame], manifest: Iterable[Row], out_root: str) -> DataFrame:
    """Per output of a run, how many rows its folder has gained and lost against ``before``, repeats counted."""
    changes = []
    for output, rows, flagged, written in manifest:
        now = spark.read.parquet(final_path(out_root, output, "")) if written else None
        old = before.get(output)
        kinds = now or old
        if kinds is None:
            changes.append((output, 0, 0, 0, 0, flagged, False))
            continue
        none = spark.createDataFrame([], kinds.schema)
        now, old = now or none, old or none
        columns = kinds.columns
        side = F.lit(1).alias("n")
        net = (now.select(*columns, side).unionByName(old.select(*columns, (-side).alias("n")))
               .groupBy(*columns).agg(F.sum("n").alias("n")))
        gained, lost = net.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
        changes.append((output, old.count(), rows, gained or 0, lost or 0, flagged, written))
    return spark.createDataFrame(changes, CHANGES_SCHEMA)
