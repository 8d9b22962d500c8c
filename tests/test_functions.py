"""Hand-derived edge cases of the column functions, on rows built here."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.functions import (
    code_key,
    daytime_surcharge,
    early_minutes,
    flag_at_least,
    flag_handling_code,
    flag_nonempty,
    flag_rate,
    handling_minutes,
    info_required,
    missing_to_null,
    net_delay,
    normalize_direction,
    normalize_flight_type,
    normalize_transport,
    parse_timestamp,
    real_delay,
    scheduled_time,
    tier_rate,
)
from tarmac.functions.tariffs import TIERED_SURCHARGE, TURN_RATE

BASE = datetime(2024, 2, 3, 10, 0, 0)


def values(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_real_delay_rounds_half_even_and_is_null_unless_late(spark):
    secs = [-60, 0, 20, 30, 31, 90, 150, 3570, 10830, 10831, None]
    rows = [(BASE, None if s is None else BASE + timedelta(seconds=s)) for s in secs]
    schema = "std timestamp_ntz, atd timestamp_ntz"
    got = values(spark, rows, schema, real_delay("std", "atd"))
    assert got == [None, None, 0, 0, 1, 2, 2, 60, 180, 181, None]


def test_real_delay_ignores_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
    try:
        rows = [(datetime(2024, 3, 31, 1, 30), datetime(2024, 3, 31, 2, 30))]
        got = values(spark, rows, "std timestamp_ntz, atd timestamp_ntz", real_delay("std", "atd"))
        assert got == [60]
        text = values(spark, [("31/03/2024", "02:30")], "d string, t string", scheduled_time("d", "t"))
        assert text == [datetime(2024, 3, 31, 2, 30)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_early_minutes(spark):
    secs = [-600, 0, 90, 150, None]
    rows = [(BASE, None if s is None else BASE - timedelta(seconds=s)) for s in secs]
    got = values(spark, rows, "sta timestamp_ntz, ata timestamp_ntz", early_minutes("sta", "ata"))
    assert got == [0, 0, 2, 2, None]


@pytest.mark.parametrize("causes,expected", [
    ([("31", "30")], 70), ([("93", "30")], 100), ([("31", "30"), ("31", "20")], 50),
    ([("12", "150")], 0), ([("12.0", "30")], 70), ([("31A", "30")], 100), ([("12D", "30")], 100),
    ([("31", "1,5")], 100), ([("31", "1.5")], 98),
])
def test_net_delay(spark, causes, expected):
    c1, m1 = causes[0]
    c2, m2 = causes[1] if len(causes) > 1 else (None, None)
    schema = "real bigint, c1 string, m1 string, c2 string, m2 string"
    expr = net_delay("real", handling_minutes("c1", "m1"), handling_minutes("c2", "m2"))
    assert values(spark, [(100, c1, m1, c2, m2)], schema, expr) == [expected]


def test_net_delay_never_null(spark):
    schema = "real bigint, c1 string, m1 string"
    expr = net_delay("real", handling_minutes("c1", "m1"), F.lit(0.0))
    assert values(spark, [(None, "31", "30")], schema, expr) == [0]


def test_turn_rate_tiers(spark):
    xs = [None, 60, 61, 120, 121, 180, 181, 240, 241]
    got = values(spark, [(x,) for x in xs], "x bigint", tier_rate(F.col("x"), TURN_RATE))
    assert got == ["0%", "0%", "15%", "15%", "25%", "25%", "50%", "50%", "100%"]


def test_tiered_surcharge(spark):
    xs = [None, 90, 91, 120, 121, 180, 181]
    got = values(spark, [(x,) for x in xs], "x bigint", tier_rate(F.col("x"), TIERED_SURCHARGE))
    assert got == ["", "", "20%", "20%", "30%", "30%", "45%"]


def test_daytime_surcharge(spark):
    noon, late = datetime(2024, 2, 3, 12, 0), datetime(2024, 2, 3, 22, 0)
    rows = [(180, noon, "SCHEDULE", "SCHEDULE"), (181, noon, "SCHEDULE", "SCHEDULE"),
            (181, noon, "FERRY", "SCHEDULE"), (181, noon, "FERRY", "FERRY"),
            (181, noon, None, None), (181, late, "SCHEDULE", "SCHEDULE"),
            (181, datetime(2024, 2, 3, 6, 59, 59), None, None),
            (181, datetime(2024, 2, 3, 7, 0, 0), None, None),
            (181, datetime(2024, 2, 3, 21, 59, 59), None, None), (181, None, None, None)]
    schema = "r bigint, atd timestamp_ntz, ti string, to string"
    got = values(spark, rows, schema, daytime_surcharge(F.col("r"), F.col("atd"), F.col("ti"), F.col("to")))
    assert got == ["", "30%", "15%", "15%", "30%", "", "", "30%", "30%", ""]


def test_info_required(spark):
    rows = [(50, "30", "20"), (50, "30", None), (50, "50.5", None), (0, None, None), (None, "30", "20")]
    got = values(spark, rows, "r bigint, m1 string, m2 string", info_required("r", "m1", "m2"))
    assert got == ["", "YES", "", "", None]


def test_flags(spark):
    th = values(spark, [("59",), ("60",), ("60,5",), ("abc",), (None,)], "v string",
                flag_at_least(F.col("v"), 60))
    assert th == [False, True, True, False, False]
    ne = values(spark, [("30%",), ("",), ("  ",), (None,)], "v string", flag_nonempty(F.col("v")))
    assert ne == [True, False, False, False]
    rate = values(spark, [("0%",), ("15%",)], "v string", flag_rate(F.col("v")))
    assert rate == [False, True]
    codes = values(spark, [("31",), ("31A",), ("x031",), ("93/31",), ("AB",), (None,)], "v string",
                   flag_handling_code("v"))
    assert codes == [True, True, True, False, False, False]


def test_parse_timestamp_forms(spark):
    texts = ["03/04/2024 07:05", "31/02/2024 10:00", "03-04-24", "03.04.2024 7:05:09",
             "2024-04-03 07:05:09", "2024-13-01", "00/00/0000", "bad-date 00:00", "03/04-2024",
             "03/04/2024 24:00", "03/04/2024 10:00:60", "2024-04-03T07:05", None]
    got = values(spark, [(t,) for t in texts], "t string", parse_timestamp("t"))
    assert got == [datetime(2024, 4, 3, 7, 5), None, datetime(2024, 4, 3), datetime(2024, 4, 3, 7, 5, 9),
                   datetime(2024, 4, 3, 7, 5, 9), None, None, None, None, None, None, None, None]


def test_scheduled_time_needs_both_parts(spark):
    rows = [("03/04/2024", "07:05"), (None, "07:05"), ("03/04/2024", None), ("NA", "07:05")]
    got = values(spark, rows, "d string, t string", scheduled_time("d", "t"))
    assert got == [datetime(2024, 4, 3, 7, 5), None, None, None]


def test_text_cleaning(spark):
    schema = T.StructType([T.StructField("v", T.StringType())])
    assert values(spark, [("NA",), ("",), ("n/a",), (" NA",)], schema, missing_to_null("v")) == \
        [None, None, None, " NA"]
    assert values(spark, [(" dl\t",), (" ua ",)], schema, code_key("v")) == ["DL", "UA"]
    assert values(spark, [("p",), (" d ",), ("a",), ("X",)], schema, normalize_direction("v")) == \
        ["D", "D", "A", "X"]
    assert values(spark, [(" postale ",), ("Scalo Tecnico",), ("ALTRO",)], schema,
                  normalize_transport("v")) == ["FREIGHTER", "PASSENGERS", "ALTRO"]
    assert values(spark, [("Ferry",), ("FERRY / POSIZIONAMENTO",), (" linea ",), ("CHARTER",), (None,)],
                  schema, normalize_flight_type("v")) == ["FERRY", "FERRY", "SCHEDULE", "CHARTER", None]


def test_time_with_a_line_break_is_unreadable(spark):
    rows = spark.createDataFrame([("03/02/2025", "10:00\n"), ("03/02/2025", "10:00")], "d string, t string")
    assert [r[0] is None for r in rows.select(scheduled_time("d", "t")).collect()] == [True, False]
