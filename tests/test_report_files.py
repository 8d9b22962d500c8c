"""Reports from a saved master, text files for spreadsheets, and chosen columns of export files."""

import os

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators.month import monthly_movements
from tarmac.operators.normalize import normalize_movements
from tarmac.plans.contracts import STANDARD_CONTRACTS
from tarmac.plans.report_files import reports_from_master, write_text_reports
from tests.rows import leg, log


@pytest.fixture
def master(spark):
    """Made-up departures of one airline; one has a tab and quotes in its registration."""
    rows = [leg("R2", "P", "EY", "10/02/2025", "10:00", "10/02/2025 11:30:59"), leg("R1", "P", "EY", "10/02/2025", "10:00"),
            leg("R3", "P", "EY", "09/02/2025", "23:59", "10/02/2025 00:10")]
    odd = F.when(F.col("id") == "R3", 'a\t"b"').otherwise(F.col("registration"))
    return monthly_movements(normalize_movements(log(spark, rows)).withColumn("registration", odd), 2)


def test_text_files(spark, master, tmp_root):
    contracts = [c for c in STANDARD_CONTRACTS if c.report in ("Delays_ETHIAD", "Delays_DELTA")]
    for _ in range(2):  # the second run replaces the files of the first
        records = write_text_reports(master, tmp_root, contracts).orderBy("record_no").collect()
    assert sorted(f for f in os.listdir(tmp_root) if f.endswith(".tsv")) == ["Delays_ETHIAD.tsv"]
    text = open(os.path.join(tmp_root, "Delays_ETHIAD.tsv")).read()
    assert text == "".join(r.record + "\n" for r in records) and [r.record_no for r in records] == [1, 2, 3, 4]
    assert records[0].record.startswith("id\tdirection\t") and records[0].record.endswith("\tflagged")
    assert '\t"a\t""b"""\t' in records[1].record and "\t09-02-2025 23:59\t10-02-2025 00:10\t11\t" in records[1].record
    assert [r.record[:2] for r in records[1:]] == ["R3", "R1", "R2"]
    assert records[3].record.endswith("\ttrue") and "\t10-02-2025 11:30\t91\t" in records[3].record


def test_master_with_text_times(spark, master, tmp_root):
    contracts = [c for c in STANDARD_CONTRACTS if c.report == "Delays_ETHIAD"]
    text = master.drop("real_delay").withColumns({c: F.date_format(c, "dd/MM/yyyy HH:mm:ss") for c in ("std", "atd")})
    rows = lambda saved, name: sorted(map(str, reports_from_master(saved, f"{tmp_root}/{name}", 2, contracts).collect()))
    assert rows(text, "text") == rows(master, "times") and len(rows(text, "text")) == 3
    with pytest.raises(KeyError, match="flight_no"):
        reports_from_master(text.drop("flight_no"), tmp_root, 2, contracts)


def test_chosen_columns(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.01"
    some = jobs.load_file_columns(spark, d, quarantine_dir=f"{tmp_root}/all-wide-enough")
    assert some.columns == ["file_name", "line_no", "registration", "field_5", "id", "flight_no"]
    assert spark.read.parquet(f"{tmp_root}/all-wide-enough").count() == 0
    standard = jobs.load_movement_files(spark, d)
    keys = ["file_name", "line_no", "id", "flight_no", "registration"]
    assert standard.select(keys).exceptAll(some.select(keys)).count() == 0 and some.count() > standard.count()
    jobs.load_file_columns(spark, d, [63, 1], ["atd", "origin"], quarantine_dir=f"{tmp_root}/narrow")
    assert {tuple(r.lacking) for r in spark.read.parquet(f"{tmp_root}/narrow").collect()} == {(63,)}
    with pytest.raises(ValueError):
        jobs.load_file_columns(spark, d, [1, 2], ["one"])
