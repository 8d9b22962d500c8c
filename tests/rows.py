"""Small raw movement logs built by tests (all values made up for the tests)."""

from datetime import datetime

from tarmac.sources.tables import MOVEMENT_LOG_COLUMNS

SCHEMA = ", ".join(f"{c} timestamp_ntz" if c == "received_at" else f"{c} string"
                   for c in MOVEMENT_LOG_COLUMNS)


def leg(id, direction, carrier, date, time, atd=None, flight_no="00000001", station="QRN",
        flight_type="LINEA", code1=None, min1=None, code2=None, min2=None,
        received=datetime(2025, 2, 1)):
    values = {c: None for c in MOVEMENT_LOG_COLUMNS}
    values.update(id=id, direction=direction, carrier=carrier, sched_date=date, sched_time=time,
                  atd=atd, flight_no=flight_no, station=station, flight_type=flight_type,
                  transport="PASSEGGERI", registration="REG1", model="A320", stand="11",
                  delay_code_1=code1, delay_min_1=min1, delay_code_2=code2, delay_min_2=min2,
                  received_at=received)
    return tuple(values[c] for c in MOVEMENT_LOG_COLUMNS)


def log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)
