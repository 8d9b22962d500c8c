"""Latest-leg rule, month selection, pairing and reports on rows built here."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.functions.tariffs import STANDARD_SCHEMES
from tarmac.operators import aggregates, quality
from tarmac.operators.legs import arrivals_with_departures, latest_leg_per_id, turnaround_pairs
from tarmac.operators.month import linked_arrivals, month_departures, monthly_movements
from tarmac.operators.normalize import normalize_movements
from tarmac.plans import adjustments
from tarmac.plans.contracts import STANDARD_CONTRACTS, contract_by_report
from tarmac.plans.reports import sorted_report
from tests.rows import leg, log


def test_latest_leg_rule(spark):
    rows = [leg("R1", "P", "DL", "03/02/2025", "10:00"), leg("R1", "P", "DL", "03/02/2025", "11:00"),
            leg("R2", "A", "DL", "03/02/2025", "10:00"), leg("R2", "A", "DL", "bad-date", "00:00"),
            leg(None, "D", "DL", "03/02/2025", "10:00"), leg(None, "D", "DL", "04/02/2025", "10:00")]
    kept = latest_leg_per_id(normalize_movements(log(spark, rows))).collect()
    by_key = {(r["direction"], r["id"]): r["std"] for r in kept}
    assert by_key == {("D", "R1"): datetime(2025, 2, 3, 11), ("A", "R2"): None,
                      ("D", None): datetime(2025, 2, 4, 10)}


def test_latest_leg_is_idempotent(spark):
    rows = [leg("R1", "D", "DL", "03/02/2025", "10:00", flight_no="2"),
            leg("R1", "D", "DL", "03/02/2025", "10:00", flight_no="1")]
    once = latest_leg_per_id(normalize_movements(log(spark, rows)))
    twice = latest_leg_per_id(once)
    assert once.collect() == twice.collect()
    assert once.first()["flight_no"] == "2"


def test_month_selection_links_arrivals_of_other_months(spark):
    rows = [leg("R1", "A", "DL", "31/01/2025", "22:00"), leg("R1", "D", "DL", "01/02/2025", "06:00"),
            leg("R2", "A", "DL", "28/02/2025", "22:00"), leg("R2", "D", "DL", "01/03/2025", "06:00"),
            leg("R3", "D", "DL", "10/02/2024", "06:00")]
    norm = normalize_movements(log(spark, rows))
    assert sorted(r["id"] for r in month_departures(norm, 2).collect()) == ["R1", "R3"]
    assert [r["id"] for r in linked_arrivals(norm, 2).collect()] == ["R1"]
    assert monthly_movements(norm, 2).count() == 3


def test_inner_pairing_drops_carrier_switch_but_left_pairing_keeps_it(spark):
    rows = [leg("R1", "A", "AZ", "03/02/2025", "08:00"), leg("R1", "D", "DL", "03/02/2025", "10:00"),
            leg("R2", "A", "AZ", "03/02/2025", "08:00"), leg("R2", "D", "IZ", "03/02/2025", "10:00")]
    master = monthly_movements(normalize_movements(log(spark, rows), raw_carrier=True), 2)
    assert sorted_report(contract_by_report("Delays_DELTA"), master).count() == 0
    arkia = sorted_report(contract_by_report("Delays_ARKIA"), master).collect()
    assert [(r["id"], r["flight_no_in"] is not None) for r in arkia] == [("R2", True)]


def test_etihad_keeps_repeated_ids(spark):
    rows = [leg("R1", "D", "ETIHAD", "03/02/2025", "10:00", atd="03/02/2025 11:00:00"),
            leg("R1", "D", " ey", "03/02/2025", "12:00")]
    master = monthly_movements(normalize_movements(log(spark, rows), raw_carrier=True), 2)
    rep = sorted_report(contract_by_report("Delays_ETHIAD"), master).collect()
    assert [(r["carrier"], r["flagged"]) for r in rep] == [("ETIHAD", True), ("EY", False)]


def test_unpaired_arrival_keeps_null_departure_columns(spark):
    rows = [leg("R1", "A", "CI", "03/02/2025", "08:00", atd="03/02/2025 06:00:00"),
            leg(None, "A", "CI", "03/02/2025", "09:00"), leg(None, "D", "CI", "03/02/2025", "10:00")]
    out = {r["id"]: r for r in arrivals_with_departures(normalize_movements(log(spark, rows))).collect()}
    assert out["R1"]["early_min"] == 120 and out["R1"]["std"] is None
    assert out[None]["std"] is None and out[None]["registration"] is None
    assert turnaround_pairs(normalize_movements(log(spark, rows))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_root):
    from tarmac.sources.tables import read_table
    raw = read_table(spark, f"{data_root}/sf0.001", "movement_log")
    a = latest_leg_per_id(normalize_movements(raw))
    b = latest_leg_per_id(normalize_movements(raw.repartition(7, F.rand(3))))
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


def test_report_plans_stay_in_the_jvm_without_cartesian_products(spark, data_root):
    from tarmac import jobs
    for name in ("report_delta", "report_united", "report_arkia", "early_arrivals_aerolineas",
                 "monthly_movements", "turnaround_pairs"):
        plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_odd_tables_run(spark, data_root):
    import os

    from tarmac import jobs
    odd = os.path.join(data_root, "odd")
    assert jobs.report_united(spark, odd).count() >= 0
    dup = jobs.latest_leg_per_id(spark, odd).groupBy("direction", "id").count().where("count > 1")
    assert dup.count() == 0


def _executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_keys_are_reduced_before_the_shuffle(spark, data_root):
    from tarmac import jobs
    d = f"{data_root}/sf0.001"
    assert "partial_max" in _executed(jobs.latest_leg_per_id(spark, d))
    assert "partial_max" in _executed(jobs.turnaround_pairs(spark, d))
    assert "WindowGroupLimit" in _executed(jobs.top_delayed_turnarounds(spark, d))
    assert "partial_percentile_approx" in _executed(jobs.approx_delay_quantiles(spark, d))


@pytest.mark.parametrize("job", [
    "early_arrival_histogram", "tiered_surcharge_all", "arrival_after_departure", "arrivals_with_departures",
    "carrier_switch_turnarounds", "cross_month_turnarounds", "departures_with_arrivals", "handling_claims_to_dispute"])
def test_pairing_sorts_rows_after_the_shuffle_only(spark, data_root, job):
    plan = getattr(jobs, job)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    _, shuffled, before = plan.partition("REPARTITION_BY_COL")
    assert shuffled and "Sort" not in before.split("FileScan")[0]


def test_identical_rows_are_counted_after_the_shuffle_only(spark, data_root):
    plan = jobs.duplicate_log_rows(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]


def test_reports_accept_a_master_without_optional_columns(spark):
    from tarmac.plans.reports import REQUIRED_COLUMNS
    rows = [leg("R1", "A", "UA", "03/02/2025", "08:00", atd="03/02/2025 06:00:00"),
            leg("R1", "D", "UA", "03/02/2025", "10:00", atd="03/02/2025 13:30:00", code1="31", min1="30")]
    master = monthly_movements(normalize_movements(log(spark, rows), raw_carrier=True), 2)
    slim = master.select(*REQUIRED_COLUMNS)
    full = sorted_report(contract_by_report("Delays_UNITED"), master).collect()
    lean = sorted_report(contract_by_report("Delays_UNITED"), slim).collect()
    assert full == lean
    r = full[0]
    assert (r["early_min"], r["real_delay"], r["net_delay"], r["turn_rate_in"], r["turn_rate_out"]) == \
        (120, 210, 180, "15%", "25%")


def test_delay_attribution_adds_up(spark, data_root):
    rows = jobs.carrier_delay_attribution(spark, f"{data_root}/sf0.001").collect()
    for r in rows:
        parts = r["handling_minutes"] + r["other_declared_minutes"] + r["undeclared_minutes"]
        assert abs(parts - r["real_minutes"]) < 1e-6 and min(r["handling_minutes"], r["undeclared_minutes"]) > -1e-6
    assert rows


def test_compiled_steps_stay_small_and_parse_once(spark):
    movements = normalize_movements(log(spark, [leg("R1", "A", "DL", "01/02/2025", "10:00"), leg("R1", "D", "DL", "01/02/2025", "12:00")]))
    codes = movements._jdf.queryExecution().debug().codegenToSeq()
    # The JVM only interprets methods of more than 8000 bytes.
    assert all(codes.apply(i)._3().maxMethodCodeSize() < 8000 for i in range(codes.size()))
    for df in (adjustments.billing_adjustments(movements),
               aggregates.surcharge_totals_monthly(movements, STANDARD_CONTRACTS, STANDARD_SCHEMES, (31,))):
        # What the result still has to do reads stored rows, not the log's own text.
        assert "sched_date" not in df._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_rows_are_told_apart_by_hashes(spark):
    rows = [leg("R1", "D", "DL", "01/02/2025", "12:00"), leg("R1", "D", "DL", "01/02/2025", "12:00"),
            leg("R1", "D", None, "01/02/2025", "12:00"), leg("R2", "D", "DL", "01/02/2025", "12:00")]
    movements = normalize_movements(log(spark, rows))
    found = quality.multi_leg_ids(movements)
    assert [(r.id, r.legs) for r in found.collect()] == [("R1", 2)]
    stations = spark.createDataFrame([("QRN", "Quorn", "XX")], "station string, city string, country string")
    overview = aggregates.station_monthly_overview(movements, stations)
    assert [r.departures for r in overview.collect()] == [3]
    for df in (found, overview):
        keys = [x for x in df._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Aggregate [" in x]
        assert keys and not any("mtow" in x.split("], [")[0] for x in keys)
