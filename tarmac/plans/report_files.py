"""The airline reports of a saved master table, as Parquet folders or as text files for spreadsheets."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.delays import HANDLING_CODES
from tarmac.functions.tariffs import STANDARD_SCHEMES, Tier
from tarmac.plans.billing_run import run_terms, write_output
from tarmac.plans.contracts import STANDARD_CONTRACTS, CarrierContract
from tarmac.plans.reports import build_report, flag_columns, report_input, report_legs, report_order
from tarmac.plans.sink import FileSystem, join, set_aside

LIST_COLUMNS = ("id", "sta", "ata", "std", "atd")


def all_reports(master: DataFrame, contracts: Sequence[CarrierContract] = STANDARD_CONTRACTS,
                schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
                codes: Iterable[int] = HANDLING_CODES) -> Iterator[tuple[CarrierContract, DataFrame]]:
    """Each contract with its report. ``master`` is read several times, so pass a stored table."""
    codes = tuple(codes)
    rows = report_input(master)
    legs = report_legs(rows, contracts)
    for contract in contracts:
        yield contract, build_report(contract, rows, legs, schemes=schemes, codes=codes)


def reports_from_master(master: DataFrame, out_root: str, month: int, contracts: Sequence[CarrierContract] = STANDARD_CONTRACTS,
                        schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
                        codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Write every report of a saved master table to its own folder; list their rows.

    Times may be text. Returns (report, id, sta, ata, std, atd, flagged), where
    ``flagged`` is whether any flag of the row is true. A master that lacks a
    needed column raises ``KeyError`` naming it; an empty report gets no folder.
    """
    listed = []
    for contract, report in all_reports(master, contracts, schemes, codes):
        written = write_output(report, out_root, contract.report, report_order(contract),
                               run_terms([month], None, contract, schemes, codes))
        times = [F.col(c) if c in report.columns else F.lit(None).cast("timestamp_ntz").alias(c) for c in LIST_COLUMNS]
        flags = [F.col(c) for c in flag_columns(contract)]
        listed.append(written.select(F.lit(contract.report).alias("report"), *times,
                                     reduce(Column.__or__, flags).alias("flagged")))
    return reduce(DataFrame.union, listed)


def _field(name: str, kind: str) -> Column:
    """A value as spreadsheet text: times as dd-MM-yyyy HH:mm, quoted where a tab, break or quote needs it."""
    text = F.col(name).cast("string")
    if kind == "timestamp_ntz":
        part = lambda start, length: F.substring(text, start, length)
        text = F.concat(part(9, 2), F.lit("-"), part(6, 2), F.lit("-"), part(1, 4), F.lit(" "), part(12, 5))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(text.rlike('[\t\n\r"]'), quoted).otherwise(text), F.lit(""))


def write_text_reports(master: DataFrame, out_root: str, contracts: Sequence[CarrierContract] = STANDARD_CONTRACTS,
                       schemes: Mapping[str, tuple[Tier, ...]] = STANDARD_SCHEMES,
                       codes: Iterable[int] = HANDLING_CODES) -> DataFrame:
    """Write each report with rows to ``<out_root>/<report>.tsv``; return (report, record_no, record).

    A file has a header and then the rows by scheduled time, missing times last
    and ties by their text. A file of an earlier run is moved to ``_superseded``,
    also when its report is empty now.
    """
    spark = master.sparkSession
    rows, headers = [], {}
    for contract, report in all_reports(master, contracts, schemes, codes):
        fields = [_field(name, kind) for name, kind in report.dtypes]
        rows.append(report.select(F.lit(contract.report).alias("report"), F.col(contract.order_by).alias("time"),
                                  F.concat_ws("\t", *fields).alias("record")))
        headers[contract.report] = "\t".join(report.columns)
    place = F.row_number().over(Window.partitionBy("report").orderBy(F.asc_nulls_last("time"), "record"))
    # Written once; the files and the returned rows both come from here.
    fs = FileSystem(spark, out_root)
    run = join(out_root, "_records", uuid.uuid4().hex)
    reduce(DataFrame.union, rows).select("report", (place + 1).cast("long").alias("record_no"), "record").write.parquet(join(run, "rows"))
    body = spark.read.schema("report string, record_no long, record string").parquet(join(run, "rows"))
    found = {r[0] for r in body.select("report").distinct().collect()}
    first = spark.createDataFrame([(name, 1, headers[name]) for name in sorted(found)], body.schema)
    records = first.union(body)
    for name in headers:
        target = join(out_root, f"{name}.tsv")
        set_aside(fs, out_root, target)
        if name in found:
            # One file each, as airlines expect; the sort can spill.
            (records.where(F.col("report") == name).repartition(1).sortWithinPartitions("record_no")
             .select("record").write.text(join(run, name)))
            part = next(child for child in fs.children(join(run, name)) if child.startswith("part-"))
            fs.rename(join(run, name, part), target)
    return records
