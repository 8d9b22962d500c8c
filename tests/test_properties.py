"""Properties over generated rows (each example batch is one Spark job)."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tarmac.functions import handling_minutes, net_delay, parse_timestamp, real_delay, tier_rate
from tarmac.functions.tariffs import TIERED_SURCHARGE, TURN_RATE

CODES = st.sampled_from(["12", "31", "93", "31A", "12.0", " 35", "X", None])
MINUTES = st.one_of(st.none(), st.integers(0, 600).map(str), st.sampled_from(["1,5", "abc", "7.5"]))
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 900)), CODES, MINUTES, CODES, MINUTES),
                min_size=1, max_size=60))
def test_net_delay_is_within_zero_and_real_delay(spark, rows):
    df = spark.createDataFrame(rows, "real bigint, c1 string, m1 string, c2 string, m2 string")
    out = df.select("real", net_delay("real", handling_minutes("c1", "m1"),
                                      handling_minutes("c2", "m2")).alias("net")).collect()
    for r in out:
        assert r["net"] is not None
        assert 0 <= r["net"] <= (r["real"] or 0)


@SETTINGS
@given(st.lists(st.integers(-10, 400), min_size=2, max_size=80))
def test_tiers_never_decrease(spark, values):
    order = {"0%": 0, "15%": 1, "25%": 2, "50%": 3, "100%": 4, "": 0, "20%": 1, "30%": 2, "45%": 3}
    df = spark.createDataFrame([(v,) for v in sorted(values)], "x bigint")
    for scheme in (TURN_RATE, TIERED_SURCHARGE):
        rates = [order[r[0]] for r in df.select(tier_rate(F.col("x"), scheme)).collect()]
        assert rates == sorted(rates)


@SETTINGS
@given(st.lists(st.tuples(st.datetimes(datetime(2023, 1, 1), datetime(2026, 1, 1)),
                          st.integers(-7200, 36000)), min_size=1, max_size=40))
def test_results_do_not_depend_on_session_zone(spark, rows):
    texts = [(s.strftime("%d/%m/%Y %H:%M:%S"), (s + timedelta(seconds=d)).strftime("%d/%m/%Y %H:%M:%S"))
             for s, d in rows]
    df = spark.createDataFrame(texts, "s string, a string")
    q = df.select(parse_timestamp("s").alias("std"), parse_timestamp("a").alias("atd")).select(
        "std", "atd", real_delay("std", "atd").alias("r"))
    results = []
    for zone in ("UTC", "Europe/Rome", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        results.append([tuple(r) for r in q.collect()])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]
    for (s, d), (std, atd, r) in zip(rows, results[0]):
        secs = d
        expected = None if secs <= 0 else round(secs / 60)
        assert r == expected
