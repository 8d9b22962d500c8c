"""The monthly run, its sink, restarts, scopes, streams, upsert and risk scoring."""

import math
import os
import random
from datetime import datetime, timedelta
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.operators import risk
from tarmac.plans import billing_run
from tarmac.plans.contracts import STANDARD_CONTRACTS, contract_by_report
from tarmac.plans.reports import sorted_report
from tarmac.streaming import parts, streams, upsert
from tests.rows import leg, log


def manifest(df):
    return {r["output"]: (r["rows"], r["flagged"], r["written"]) for r in df.collect()}


def test_run_writes_each_output_once_and_matches_reports(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.01"
    got = manifest(jobs.monthly_billing_run(spark, d, out_root=tmp_root))
    assert len(got) == 10 and got["output"][1] is None
    for c in STANDARD_CONTRACTS:
        rep = jobs._report(spark, d, c, 2)
        rows = rep.count()
        assert got[c.report][0] == rows
        folder = os.path.join(tmp_root, c.report)
        assert os.path.isfile(os.path.join(folder, "_SUCCESS")) == (rows > 0)
        if rows:
            written = spark.read.parquet(folder)
            assert written.count() == rows and set(rep.columns) <= set(written.columns)
    master = spark.read.parquet(os.path.join(tmp_root, "output"))
    assert master.count() == got["output"][0] == jobs.monthly_movements(spark, d).count()


def test_single_reports_write_their_folder_unless_empty(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.01"
    made = {"Delays_DELTA": jobs.report_delta(spark, d, out_root=tmp_root),
            "Delays_MU_30": jobs.report_late_departures(spark, d, "MU", 30, out_root=tmp_root),
            "Early_CI_30": jobs.report_early_arrivals(spark, d, "CI", 30, out_root=tmp_root),
            "late": jobs.report_late_departures(spark, d, "MU", 30, out_root=tmp_root, report="late"),
            "output": jobs.monthly_movements(spark, d, out_root=tmp_root)}
    for name, rows in made.items():
        written = spark.read.parquet(os.path.join(tmp_root, name))
        assert rows.count() and sorted(map(str, written.collect())) == sorted(map(str, rows.collect()))
    times = [r["std"] for r in made["Delays_DELTA"].collect()]
    assert times == sorted(times, key=lambda t: (t is None, t))

    # No airline has this code.
    empty = jobs.report_late_departures(spark, d, "?!", 30, out_root=tmp_root, report="nobody")
    assert empty.count() == 0 and empty.columns == made["late"].columns
    assert not os.path.exists(os.path.join(tmp_root, "nobody"))

    with pytest.raises(ValueError):
        jobs.report_delta(spark, d, month=3, out_root=tmp_root)


def test_run_rejects_bad_month(spark, data_root, tmp_root):
    with pytest.raises(ValueError):
        jobs.monthly_billing_run(spark, f"{data_root}/sf0.001", month=13, out_root=tmp_root)


def test_empty_report_writes_nothing(spark, data_root, tmp_root):
    norm = jobs.movements(spark, f"{data_root}/sf0.001", raw_carrier=True).where(F.col("carrier") != "DL")
    got = manifest(billing_run.monthly_billing_run(spark, norm, tmp_root, 2))
    assert got["Delays_DELTA"] == (0, 0, False)
    assert not os.path.exists(os.path.join(tmp_root, "Delays_DELTA"))


def test_folder_of_another_month_is_refused(spark, data_root, tmp_root):
    norm = jobs.movements(spark, f"{data_root}/sf0.001", raw_carrier=True).where(F.col("carrier") != "DL")
    left = os.path.join(tmp_root, "Delays_DELTA")
    os.makedirs(left)  # as a stopped run leaves it
    billing_run.monthly_billing_run(spark, norm, tmp_root, 2, contracts=STANDARD_CONTRACTS[:2])
    assert not os.path.exists(left)
    with pytest.raises(ValueError, match="another run"):
        billing_run.monthly_billing_run(spark, norm, tmp_root, 3, contracts=STANDARD_CONTRACTS[:2])


def test_restart_replaces_partial_output_and_keeps_finished_ones(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.001"
    clean = manifest(jobs.monthly_billing_run(spark, d, out_root=f"{tmp_root}/clean"))
    root = f"{tmp_root}/stopped"
    norm = jobs.movements(spark, d, raw_carrier=True)
    billing_run.monthly_billing_run(spark, norm, root, 2, contracts=STANDARD_CONTRACTS[:2])
    kept = os.path.getmtime(os.path.join(root, "Delays_DELTA", "_SUCCESS"))
    partial = os.path.join(root, "Delays_UNITED")
    jobs.master(spark, d).limit(3).write.parquet(partial)
    os.remove(os.path.join(partial, "_SUCCESS"))
    again = manifest(jobs.monthly_run_restart(spark, d, root))
    assert again == clean
    assert os.path.getmtime(os.path.join(root, "Delays_DELTA", "_SUCCESS")) == kept
    united = spark.read.parquet(partial)
    assert united.count() == clean["Delays_UNITED"][0] and "turn_rate_in" in united.columns


def test_rerun_follows_a_longer_log(spark, data_root, tmp_root):
    """A run and a single report, made again in the same place after more lines have come."""
    d = f"{data_root}/sf0.001"
    early = manifest(jobs.monthly_billing_run(spark, d, out_root=tmp_root, received_before="2025-02-10"))
    whole = manifest(jobs.monthly_billing_run(spark, d, out_root=tmp_root))
    assert whole == manifest(jobs.monthly_billing_run(spark, d)) and whole["output"][0] > early["output"][0] > 0
    for name, (rows, _, written) in whole.items():
        folder = os.path.join(tmp_root, name)
        assert os.path.exists(folder) == written and (not written or spark.read.parquet(folder).count() == rows)
    norm = jobs.movements(spark, d, raw_carrier=True)
    billing_run.monthly_billing_run(spark, norm.where("upper(carrier) not like '%DL%'"), tmp_root, 2)
    assert not os.path.exists(os.path.join(tmp_root, "Delays_DELTA"))
    assert jobs.report_delta(spark, d, out_root=tmp_root).count() == whole["Delays_DELTA"][0]


def test_rerun_reports_gained_and_lost_rows(spark, data_root):
    d = f"{data_root}/sf0.001"
    changes = {r["output"]: r for r in jobs.monthly_rerun_after_late_lines(spark, d, received_before="2025-02-20").collect()}
    whole = manifest(jobs.monthly_billing_run(spark, d))
    assert {o: (r["rows"], r["flagged"], r["written"]) for o, r in changes.items()} == whole
    assert all(r["rows"] == r["rows_before"] + r["gained"] - r["lost"] for r in changes.values())
    assert changes["output"]["gained"] > 0


def test_backfill_rerun_makes_the_missing_month_only(spark, data_root, tmp_root, monkeypatch):
    d = f"{data_root}/sf0.001"
    first = jobs.monthly_backfill(spark, d, out_root=tmp_root).collect()
    os.rename(f"{tmp_root}/month=02/output", f"{tmp_root}/gone")
    computed, master = [], billing_run.scoped_master
    monkeypatch.setattr(billing_run, "scoped_master", lambda rows, months, scope: computed.append(months) or master(rows, months, scope))
    assert jobs.monthly_backfill(spark, d, out_root=tmp_root).collect() == first
    assert jobs.monthly_backfill(spark, d, out_root=tmp_root).collect() == first
    assert computed == [[2]] and os.path.exists(f"{tmp_root}/month=02/output/_SUCCESS")


def test_backfill_equals_single_month_runs(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.001"
    back = {(r["month"], r["output"]): (r["rows"], r["flagged"], r["written"])
            for r in jobs.monthly_backfill(spark, d, out_root=f"{tmp_root}/all").collect()}
    assert len(back) == 120
    for m in (1, 2, 7):
        single = manifest(jobs.monthly_billing_run(spark, d, month=m, out_root=f"{tmp_root}/m{m}"))
        assert {o: back[(m, o)] for o in single} == single


def test_by_station_never_pairs_across_stations(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.001"
    got = jobs.monthly_billing_run_by_station(spark, d, out_root=tmp_root).collect()
    stations = [r["station"] for r in spark.read.parquet(f"{d}/stations.parquet").collect()]
    assert len(got) == 10 * len(stations)
    for s in stations[:2]:
        norm = jobs.movements(spark, d, raw_carrier=True).where(F.col("station") == s)
        single = manifest(billing_run.monthly_billing_run(spark, norm, f"{tmp_root}/one-{s}", 2))
        assert {r["output"]: (r["rows"], r["flagged"], r["written"]) for r in got if r["station"] == s} == single


def _land(spark, d, root, slices=3):
    log = spark.read.parquet(f"{d}/movement_log.parquet")
    lo, hi = log.agg(F.min("received_at"), F.max("received_at")).first()
    step = (hi - lo) / slices
    for i in range(slices):
        cond = F.col("received_at") >= F.lit(lo + step * i) if i else F.lit(True)
        if i < slices - 1:
            cond = cond & (F.col("received_at") < F.lit(lo + step * (i + 1)))
        log.where(cond).coalesce(1).write.parquet(f"{root}/src/part-{i}")
    return log.schema


def test_stream_alerts_equal_batch_filter_and_survive_restart(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.001"
    schema = _land(spark, d, tmp_root)
    src, sink, ck = f"{tmp_root}/src/part-*", f"{tmp_root}/alerts", f"{tmp_root}/ck"
    first = streams.run_delay_alerts(spark, src, schema, sink, ck, files_per_batch=1)
    again = streams.run_delay_alerts(spark, src, schema, sink, ck, files_per_batch=1)
    batch = streams.delay_alerts(spark.read.parquet(f"{d}/movement_log.parquet"))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert first.count() == again.count()


def test_stream_counters_and_pairs_equal_batch(spark, data_root, tmp_root):
    d = f"{data_root}/sf0.001"
    schema = _land(spark, d, tmp_root)
    src = f"{tmp_root}/src/part-*"
    counts = streams.run_monthly_counters(spark, src, schema, f"{tmp_root}/c", f"{tmp_root}/ck1", 1)
    norm = jobs.movements(spark, d).distinct().where((F.col("direction") == "D") & F.col("std").isNotNull())
    expect = norm.groupBy("station", "carrier", F.year("std").alias("year"), F.month("std").alias("month")) \
        .agg(F.count(F.lit(1)).alias("departures"), F.count_if(F.col("real_delay") >= 60).alias("delayed_60"))
    assert sorted(map(tuple, counts.collect()), key=str) == sorted(map(tuple, expect.collect()), key=str)
    pairs = streams.run_surcharge_pairs(spark, src, schema, f"{tmp_root}/p", f"{tmp_root}/ck2", files_per_batch=1)
    whole = streams.surcharge_pairs(streams.surcharge_pair_state(spark.read.parquet(f"{d}/movement_log.parquet")))
    assert sorted(map(tuple, pairs.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)


def test_late_rows_count_once_across_restarts(spark, tmp_root):
    """Made-up departures; one comes weeks after the rest, twice, and once more after a restart."""
    new = [leg("R1", "P", "EY", "10/01/2025", "10:00", "10/01/2025 12:00", received=datetime(2025, 1, 10)),
           leg("R2", "P", "EY", "11/01/2025", "10:00", received=datetime(2025, 2, 20))]
    late = leg("R3", "P", "EY", "02/01/2025", "10:00", received=datetime(2025, 1, 2))
    for i, rows in enumerate([new, [late, late, new[0]], [late], []]):
        log(spark, rows).write.parquet(f"{tmp_root}/in/part-{i}")
        found = streams.run_monthly_counters(spark, f"{tmp_root}/in/part-*", log(spark, []).schema, f"{tmp_root}/out", f"{tmp_root}/ck")
        assert [tuple(r) for r in found.collect()] == [("QRN", "EY", 2025, 1, 3 if i else 2, 1)]


def test_upsert_is_idempotent_and_split_independent(spark, data_root, tmp_root):
    norm = jobs.movements(spark, f"{data_root}/sf0.001")
    cut = norm.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early, late = norm.where(F.col("received_at") < cut), norm.where(F.col("received_at") >= cut)
    assert upsert.current_table(spark, f"{tmp_root}/a").count() == 0
    split = upsert.upsert_batches(spark, f"{tmp_root}/a", [early, late, late, norm.limit(0)])
    whole = upsert.upsert_batches(spark, f"{tmp_root}/b", [norm])
    assert sorted(map(tuple, split.collect()), key=str) == sorted(map(tuple, whole.collect()), key=str)
    assert whole.groupBy("id", "direction").count().where("count > 1").count() == 0


def test_small_batch_rewrites_its_parts_only(spark, data_root, tmp_root):
    norm = jobs.movements(spark, f"{data_root}/sf0.001")
    assert len(upsert.upsert_batch(tmp_root, norm)) == parts.PARTS
    before = sorted(map(tuple, upsert.current_table(spark, tmp_root).collect()), key=str)
    one = norm.join(norm.agg(F.min("id").alias("id")), "id")
    assert len(upsert.upsert_batch(tmp_root, one)) == 1
    assert sorted(map(tuple, upsert.current_table(spark, tmp_root).collect()), key=str) == before
    assert parts.outdated_folders(spark, tmp_root) == []


def test_batches_do_not_rewrite_the_table(spark, tmp_root, monkeypatch):
    monkeypatch.setattr(parts, "PIECES", 3)
    def greatest(rows):
        return rows.groupBy("id").agg(F.max("v").alias("v"))
    batches = [spark.range(40 * i, 40 * i + 50).select("id", F.lit(i).alias("v")) for i in range(10)]
    for i, batch in enumerate(batches):
        parts.merge_parts(batch, tmp_root, ["id"], greatest, parts=2)
        if i == 1:
            assert spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_root}/data").count() == 100
    # Every row is written once, and once more for each size that it reaches.
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{tmp_root}/data").count() <= 500 * 3
    whole = greatest(reduce(DataFrame.unionByName, batches))
    assert sorted(parts.read_parts(spark, tmp_root, batches[0].schema, greatest).collect()) == sorted(whole.collect())


def test_risk_beats_a_constant_rate(spark, data_root):
    """Even the rate of the scored departures themselves, which nobody knows beforehand, is worse."""
    scored = risk.late_departure_risk(jobs.billing(spark, f"{data_root}/sf0.1"))
    late = F.col("late").cast("double")
    held = scored.where("late is not null and history_departures > 1000")
    model, rate, in_order = held.agg(F.avg((F.col("risk") - late) ** 2), F.avg(late), F.corr("risk", late)).first()
    assert model < 0.985 * rate * (1 - rate) and in_order > 0.12


def test_risk_uses_earlier_months_only(spark):
    """Made-up departures, some without a carrier or an actual time, against the same odds in plain Python."""
    rnd = random.Random(6)
    deps = [(f"R{i}", rnd.choice(["AA", "BB", None]), rnd.choice(["X", "Y"]), datetime(2024, 11, 1) + timedelta(hours=rnd.randrange(3000)),
             rnd.choice([0, 20, 60, 90, None])) for i in range(400)]
    log = spark.createDataFrame([(*d[:4], d[3] if d[4] is not None else None, d[4]) for d in deps] + [("R", "AA", "X", None, None, 70)],
                                "id string, carrier string, station string, std timestamp_ntz, atd timestamp_ntz, real_delay long")
    got = {r.id: r for r in risk.late_departure_risk(log).collect()}
    assert got.keys() == {d[0] for d in deps}
    odds = lambda p: math.log(p / (1 - p))
    for id, carrier, station, std, _ in deps:
        past = [d for d in deps if d[3] < datetime(std.year, std.month, 1) and d[4] is not None]
        common = (sum(d[4] >= 60 for d in past) + 1) / (len(past) + 2)
        total = odds(common)
        for value, of in ((std.hour, lambda d: d[3].hour), (carrier, lambda d: d[1]), (station, lambda d: d[2])):
            if value is not None:
                same = [d for d in past if of(d) == value]
                total += odds((sum(d[4] >= 60 for d in same) + 100 * common) / (len(same) + 100)) - odds(common)
        assert got[id].risk == pytest.approx(1 / (1 + math.exp(-total))) and got[id].history_departures == len(past)


def test_upsert_goes_on_after_a_stopped_batch(spark, data_root, tmp_root, monkeypatch):
    norm = jobs.movements(spark, f"{data_root}/sf0.001")
    upsert.upsert_batch(tmp_root, norm.where("direction = 'A'"))
    with monkeypatch.context() as broken:
        broken.setattr(parts.FileSystem, "write_text", lambda *a: 1 / 0)  # stops before the new list is there
        with pytest.raises(ZeroDivisionError):
            upsert.upsert_batch(tmp_root, norm.where("direction = 'D'"))
    assert upsert.current_table(spark, tmp_root).where("direction = 'D'").count() == 0
    upsert.upsert_batch(tmp_root, norm.where("direction = 'D'"))
    assert len(parts.outdated_folders(spark, tmp_root)) >= 1
    got = upsert.current_table(spark, tmp_root)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, upsert.merge(None, norm).collect()), key=str)
