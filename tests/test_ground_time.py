"""Ground time, versions and billing adjustments, against plain Python over the same rows and hand-worked cases."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators import ground_time, history
from tarmac.operators.legs import turnaround_pairs
from tarmac.operators.month import monthly_movements
from tarmac.operators.normalize import normalize_movements
from tarmac.plans import adjustments
from tarmac.plans.contracts import STANDARD_CONTRACTS
from tarmac.plans.reports import build_report, report_input
from tarmac.streaming import upsert
from tests.rows import leg, log


@pytest.fixture(scope="module")
def movements(spark, data_root):
    rows = jobs.movements(spark, f"{data_root}/sf0.001").cache()
    yield rows
    rows.unpersist()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_occupancy_peaks(movements):
    stays = ground_time.stays(movements).collect()
    days = defaultdict(list)
    for s in stays:
        there = sum(o.station == s.station and o.ata <= s.ata < o.atd for o in stays)
        days[s.station, s.ata.date()].append((-there, s.ata))
    expected = [(*day, len(found), -min(found)[0], min(found)[1]) for day, found in days.items()]
    assert len(stays) > 100 and rows_of(ground_time.occupancy_peaks(movements)) == sorted(expected, key=str)


def test_overlapping_stays(movements):
    # So few aircraft that many of them overlap.
    few = movements.withColumn("registration", F.substring("registration", 1, 1))
    by_aircraft = defaultdict(list)
    for s in ground_time.stays(few).where("registration is not null").collect():
        by_aircraft[s.registration].append(s)
    expected = []
    for own in by_aircraft.values():
        own.sort(key=lambda s: (s.ata, s.id))
        for i, s in enumerate(own[1:], 1):
            last = max(o.atd for o in own[:i])
            other = min((o for o in own[:i] if o.atd == last), key=lambda o: o.id)
            if s.ata < last:
                expected.append((s.id, s.registration, s.station, s.ata, s.atd, other.id, other.station, other.ata, other.atd))
    assert expected and rows_of(ground_time.overlapping_stays(few)) == sorted(expected, key=str)


def test_versions_give_the_table_at_any_time(movements):
    versions = history.movement_history(movements.union(movements.limit(50)))
    columns = [c for c in versions.columns if c not in ("version", "valid_from", "valid_to")]
    for time in ("2024-11-05 12:00:00", "2025-01-20 00:00:00", "2026-01-01 00:00:00"):
        at = F.lit(time).cast("timestamp_ntz")
        then = versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        table = upsert.merge(None, movements.where(F.col("received_at") <= at))
        assert rows_of(then.select(columns)) == rows_of(table.select(columns))
    assert versions.where("version > 1").count() > 0


def test_versions_of_one_leg(spark):
    """A made-up departure: sent, sent again unchanged, delayed, and set back."""
    sent = [leg("R1", "P", "EY", "10/01/2025", "10:00", atd, received=datetime(2025, 1, day))
            for day, atd in ((10, None), (11, None), (12, "10/01/2025 11:30"), (13, None))]
    got = history.movement_history(normalize_movements(log(spark, sent + sent))).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.real_delay) for r in got] == [
        (1, 10, 12, None), (2, 12, 13, 90), (3, 13, None, None)]


def labels(movements, year, month):
    """Labels of all reports of one month of one year, each report built on its own."""
    rows = report_input(monthly_movements(movements.where((F.col("direction") == "A") | (F.year("std") == year)), month))
    found = {}
    for contract in STANDARD_CONTRACTS:
        for row in build_report(contract, rows).where("id is not null").collect():
            r = row.asDict()
            rates = f"{r.get('turn_rate_in')}/{r.get('turn_rate_out')}"
            label = r["surcharge"] if "surcharge" in r else ("" if rates == "0%/0%" else rates) if "turn_rate_in" in r \
                else "YES" if r["flagged"] else ""
            key = year, month, contract.report, r["id"]
            found[key] = max(found.get(key, ""), label)
    return found


def test_adjustments_equal_two_separate_runs(spark, data_root):
    movements = jobs.movements(spark, f"{data_root}/sf0.01")
    got = {tuple(r)[:4]: tuple(r)[4:] for r in adjustments.billing_adjustments(movements).collect()}
    billed = labels(movements.where("received_at < '2025-02-01'"), 2025, 1)
    current = labels(movements, 2025, 1)
    expected = {key: (billed.get(key, ""), current.get(key, "")) for key in billed | current
                if billed.get(key, "") != current.get(key, "")}
    assert expected and {key: both for key, both in got.items() if key[:2] == (2025, 1)} == expected


def test_adjustment_by_a_late_line(spark):
    """Made-up departures; one is sent again in March with a longer delay, the other within its month."""
    rows = [leg("R1", "P", "EY", "10/02/2025", "10:00", "10/02/2025 10:30", received=datetime(2025, 2, 10)),
            leg("R1", "P", "EY", "10/02/2025", "10:05", "10/02/2025 12:00", received=datetime(2025, 3, 1)),
            leg("R2", "P", "EY", "10/02/2025", "10:00", "10/02/2025 12:00", received=datetime(2025, 2, 28, 23, 59)),
            leg(None, "P", "EY", "10/02/2025", "10:00", "10/02/2025 12:00", received=datetime(2025, 3, 5))]
    got = adjustments.billing_adjustments(normalize_movements(log(spark, rows * 2)))
    assert rows_of(got) == [(2025, 2, "Delays_ETHIAD", "R1", "", "YES")]


def test_lost_turnarounds(spark):
    """Made-up strays of one aircraft: a pair with two ids, one without ids, one too far apart, and a whole turnaround."""
    rows = [leg("R1", "A", "DL", "01/02/2025", "08:00"), leg("R2", "P", "DL", "01/02/2025", "10:00"),
            leg(None, "A", "DL", "02/02/2025", "08:00"), leg(None, "P", "XX", "02/02/2025", "08:00"),
            leg("R3", "A", "DL", "03/02/2025", "08:00"), leg("R4", "P", "DL", "04/02/2025", "08:01"),
            leg("R5", "A", "DL", "01/02/2025", "09:00"), leg("R5", "P", "DL", "01/02/2025", "09:30"),
            leg("R6", "A", "DL", None, None)]
    got = ground_time.lost_turnarounds(normalize_movements(log(spark, rows + rows)))
    assert [(r.id_in, r.id_out, r.carrier_out) for r in got.orderBy("sta").collect()] == [("R1", "R2", "DL"), (None, None, "XX")]


def test_disputed_claims(spark):
    """Made-up turnarounds that arrive 60 minutes late; the first leaves as late, the second 90 minutes late."""
    rows = []
    for id, atd, claimed in (("R1", "12:00", "40"), ("R2", "12:30", "30"), ("R3", "12:30", "31")):
        rows += [leg(id, "A", "DL", "01/02/2025", "09:00", "01/02/2025 10:00"),
                 leg(id, "P", "DL", "01/02/2025", "11:00", f"01/02/2025 {atd}", code1="31", min1=claimed, code2="93", min2="500")]
    got = ground_time.disputed_claims(turnaround_pairs(normalize_movements(log(spark, rows))))
    assert [(r.id, r.claimed, r.overrun, r.disputed) for r in got.orderBy("id").collect()] == [
        ("R1", 40.0, 0, 40.0), ("R3", 31.0, 30, 1.0)]
