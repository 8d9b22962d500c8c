"""Reference SQL in the DuckDB dialect, over the tables registered under their names.

Each entry states what one job returns, written independently of the Spark
code: windows with ``row_number`` instead of struct maxima, explicit regular
expressions per separator instead of back-references, and DuckDB's own
rounding (``round_even``). Tests run both and compare the results as
multisets.
"""

from __future__ import annotations

# Whole-field spellings of a missing value.
_TOKENS = ("#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
           "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
_TOKEN_LIST = ", ".join(f"'{t}'" for t in _TOKENS)

# Code points of Unicode white space and the information separators.
_WS_POINTS = (9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, 8192, 8193, 8194, 8195,
              8196, 8197, 8198, 8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288)
_WS = "||".join(f"chr({p})" for p in _WS_POINTS)

_HANDLING = "12, 13, 15, 18, 31, 32, 33, 34, 35, 39, 52"
_HANDLING_D = ", ".join(f"{c}.0" for c in _HANDLING.split(", "))


def _nz(c: str) -> str:
    return f"(CASE WHEN {c} = '' OR {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END)"


def _t(c: str) -> str:
    return f"upper(trim({c}, {_WS}))"


_TIME = r"(?: +([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?"


def _mk(text: str, pat: str, y: int, m: int, d: int, short: bool) -> str:
    def g(i):
        return f"regexp_extract({text}, '{pat}', {i})"

    def clock(i):
        return f"coalesce(try_cast(nullif({g(i)}, '') AS INTEGER), 0)"
    year = f"(CAST({g(y)} AS INTEGER){' + 2000' if short else ''})"
    date = f"try_cast(printf('%04d-%02d-%02d', {year}, CAST({g(m)} AS INTEGER), CAST({g(d)} AS INTEGER)) AS DATE)"
    h, mi, s = clock(4), clock(5), clock(6)
    return (f"CASE WHEN regexp_full_match({text}, '{pat}') AND {h} <= 23 AND {mi} <= 59 AND {s} <= 59 "
            f"THEN CAST({date} AS TIMESTAMP) + to_seconds(CAST({h} * 3600 + {mi} * 60 + {s} AS BIGINT)) END")


def _ts(text: str) -> str:
    forms = []
    for sep in ("/", "-", "\\."):
        forms.append(_mk(text, f"^([0-9]{{1,2}}){sep}([0-9]{{1,2}}){sep}([0-9]{{4}}){_TIME}$", 3, 2, 1, False))
        forms.append(_mk(text, f"^([0-9]{{1,2}}){sep}([0-9]{{1,2}}){sep}([0-9]{{2}}){_TIME}$", 3, 2, 1, True))
    forms.append(_mk(text, f"^([0-9]{{4}})-([0-9]{{1,2}})-([0-9]{{1,2}}){_TIME}$", 1, 2, 3, False))
    return "coalesce(" + ", ".join(forms) + ")"


def _map(expr: str, pairs: list[tuple[str, str]]) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in pairs)
    return f"(CASE {expr} {whens} ELSE {expr} END)"


_TRANSPORT = [("PASSEGGERI", "PASSENGERS"), ("SCALO TECNICO", "PASSENGERS"), ("VARI", "PASSENGERS"),
              ("CARGO", "FREIGHTER"), ("POSTALE", "FREIGHTER")]
_FLIGHT_TYPE = [("LINEA", "SCHEDULE"), ("BIS", "EXTRA"), ("STATO", "STATE"),
                ("VOLO TECNICO", "TECHNICAL"), ("FERRY/POSIZIONAMENTO", "FERRY"),
                ("FERRY / POSIZIONAMENTO", "FERRY"), ("FERRY-POSIZIONAMENTO", "FERRY"),
                ("POSIZIONAMENTO", "FERRY"), ("FERRY", "FERRY")]

_PLAIN = ("registration", "model", "mtow", "seats", "stand", "flight_no", "origin", "destination",
          "delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2", "atot")

MOVEMENT_COLS = ("id, direction, transport, flight_type, registration, model, mtow, seats, stand, "
                 "carrier, flight_no, origin, destination, std, atd, real_delay, delay_code_1, "
                 "delay_min_1, delay_code_2, delay_min_2, atot")


def _normalized(raw_carrier: bool) -> str:
    d = _t(_nz("direction"))
    carrier = _nz("carrier") if raw_carrier else _t(_nz("carrier"))
    plain = ", ".join(f"{_nz(c)} AS {c}" for c in _PLAIN)
    return f"""
_base AS (
  SELECT {_nz('id')} AS id,
         CASE WHEN {d} = 'P' THEN 'D' ELSE {d} END AS direction,
         {_map(_t(_nz('transport')), _TRANSPORT)} AS transport,
         {_map(_t(_nz('flight_type')), _FLIGHT_TYPE)} AS flight_type,
         {carrier} AS carrier, {plain},
         {_nz('sched_date')} || ' ' || {_nz('sched_time')} AS _std_text,
         trim({_nz('atd')}, {_WS}) AS _atd_text,
         station, CAST(received_at AS TIMESTAMP) AS received_at
  FROM movement_log),
_timed AS (SELECT *, {_ts('_std_text')} AS std, {_ts('_atd_text')} AS atd FROM _base),
norm AS (
  SELECT {MOVEMENT_COLS}, station, received_at FROM (
    SELECT *, CASE WHEN epoch(atd) - epoch(std) > 0
                   THEN CAST(round_even((epoch(atd) - epoch(std)) / 60.0, 0) AS BIGINT) END AS real_delay
    FROM _timed))"""


NORM = "WITH " + _normalized(False)
NORM_RAW_CARRIER = "WITH " + _normalized(True)

# Tie-break columns of the latest-leg rule after std and flight_no.
_REST = ("id", "direction", "transport", "flight_type", "registration", "model", "mtow", "seats",
         "stand", "carrier", "origin", "destination", "atd", "real_delay", "delay_code_1",
         "delay_min_1", "delay_code_2", "delay_min_2", "atot")


def _latest_order(with_received: bool, extra_rest: tuple[str, ...] = ("station",)) -> str:
    keys = ["std", "flight_no"] + (["received_at"] if with_received else []) + list(_REST)
    if with_received:
        keys += list(extra_rest)
    return ", ".join(f"{k} DESC NULLS FIRST" for k in keys)


def _num(c: str) -> str:
    pat = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return f"(CASE WHEN regexp_full_match({c}, '{pat}') THEN try_cast(trim({c}) AS DOUBLE) END)"


def _h(i: int, p: str = "") -> str:
    code, mins = f"{p}delay_code_{i}", f"{p}delay_min_{i}"
    return f"(CASE WHEN {_num(code)} IN ({_HANDLING_D}) THEN coalesce({_num(mins)}, 0) ELSE 0 END)"


def _net(real: str = "real_delay", p: str = "") -> str:
    return f"CAST(round_even(greatest(coalesce({real}, 0) - {_h(1, p)} - {_h(2, p)}, 0), 0) AS BIGINT)"


def _info(real: str = "real_delay") -> str:
    total = f"coalesce({_num('delay_min_1')}, 0) + coalesce({_num('delay_min_2')}, 0)"
    return (f"(CASE WHEN {real} IS NULL THEN NULL WHEN CAST(round_even({total}, 0) AS BIGINT) <> {real} "
            "THEN 'YES' ELSE '' END)")


def _flag_code(c: str) -> str:
    return (f"coalesce(try_cast(nullif(regexp_extract({c}, '([0-9]+)', 1), '') AS BIGINT) IN ({_HANDLING}), "
            "false)")


def _early(sta: str = "sta", ata: str = "ata") -> str:
    m = f"((epoch({sta}) - epoch({ata})) / 60.0)"
    return f"(CASE WHEN {m} < 0 THEN 0 ELSE CAST(round_even({m}, 0) AS BIGINT) END)"


def _real(std: str = "std", atd: str = "atd") -> str:
    s = f"(epoch({atd}) - epoch({std}))"
    return f"(CASE WHEN {s} > 0 THEN CAST(round_even({s} / 60.0, 0) AS BIGINT) END)"


LATEST = NORM + f""",
latest AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY direction, id ORDER BY {_latest_order(True)}) AS _r
    FROM norm WHERE direction IN ('A', 'D')) WHERE _r = 1)"""


def _pairs(how: str) -> str:
    join = {"inner": "a JOIN d ON a.id = d.id",
            "from_departure": "d LEFT JOIN a ON a.id = d.id",
            "from_arrival": "a LEFT JOIN d ON a.id = d.id"}[how]
    key = {"inner": "a.id", "from_departure": "d.id", "from_arrival": "a.id"}[how]
    return LATEST + f""",
a AS (SELECT * FROM latest WHERE direction = 'A'),
d AS (SELECT * FROM latest WHERE direction = 'D')
SELECT {key} AS id, a.transport AS transport_in, d.transport AS transport_out,
       a.flight_type AS flight_type_in, d.flight_type AS flight_type_out, d.registration, d.model,
       d.mtow, d.stand, d.origin, d.destination, a.carrier AS carrier_in, a.flight_no AS flight_no_in,
       a.std AS sta, a.atd AS ata, {_early('a.std', 'a.atd')} AS early_min, d.carrier AS carrier_out,
       d.flight_no AS flight_no_out, d.std, d.atd, d.real_delay, d.delay_code_1, d.delay_min_1,
       d.delay_code_2, d.delay_min_2
FROM {join}"""


def _month_master(month: int = 2) -> str:
    return NORM_RAW_CARRIER + f""",
deps AS (SELECT * FROM norm WHERE direction = 'D' AND std IS NOT NULL AND month(std) = {month}),
master AS (
  SELECT {MOVEMENT_COLS} FROM deps
  UNION ALL
  SELECT {MOVEMENT_COLS} FROM norm
  WHERE direction = 'A' AND id IN (SELECT id FROM deps WHERE id IS NOT NULL)),
rin AS (SELECT * REPLACE ({_t('carrier')} AS carrier, {_t('direction')} AS direction) FROM master)"""


def _legs(name: str, cond: str) -> str:
    return f"""{name} AS (
  SELECT * EXCLUDE (_r) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_latest_order(False)}) AS _r
    FROM rin WHERE {cond}) WHERE _r = 1)"""


_HEAD = ("{id} AS id, a.transport AS transport_in, d.transport AS transport_out, "
         "a.flight_type AS flight_type_in, d.flight_type AS flight_type_out, d.registration, d.model, "
         "d.mtow, d.stand")
_CAUSES = "d.delay_code_1, d.delay_min_1, d.delay_code_2, d.delay_min_2"


def _report_pairs(carrier: str, how: str) -> str:
    mine = f"carrier = '{carrier}'"
    a_cond = f"direction = 'A' AND {mine}" if how in ("inner", "from_arrival") else "direction = 'A'"
    d_cond = f"direction = 'D' AND {mine}" if how in ("inner", "from_departure") else "direction = 'D'"
    join = {"inner": "a JOIN d ON a.id = d.id",
            "from_departure": "d LEFT JOIN a ON a.id = d.id",
            "from_arrival": "a LEFT JOIN d ON a.id = d.id"}[how]
    return _month_master() + ",\n" + _legs("a", a_cond) + ",\n" + _legs("d", d_cond) + f""",
p AS (SELECT * FROM {join})"""


def _daytime(real: str, atd: str, t_in: str, t_out: str) -> str:
    ferry = f"(coalesce(upper({t_in}) = 'FERRY', false) OR coalesce(upper({t_out}) = 'FERRY', false))"
    day = f"coalesce(hour({atd}) BETWEEN 7 AND 21, false)"
    return f"(CASE WHEN {real} > 180 AND {day} THEN CASE WHEN {ferry} THEN '15%' ELSE '30%' END ELSE '' END)"


def _tier(x: str, tiers: list[tuple[int | None, str]], top: str) -> str:
    whens = " ".join(f"WHEN {x} <= {up} THEN '{rate}'" for up, rate in tiers)
    first = tiers[0][1]
    return f"(CASE WHEN {x} IS NULL THEN '{first}' {whens} ELSE '{top}' END)"


_TURN = [(60, "0%"), (120, "15%"), (180, "25%"), (240, "50%")]
_TIERED = [(90, ""), (120, "20%"), (180, "30%")]


def _report_delta() -> str:
    real = _real("d.std", "d.atd")
    return _report_pairs("DL", "inner") + f"""
SELECT {_HEAD.format(id='a.id')}, 'DL' AS carrier, d.origin, d.destination, a.flight_no AS flight_no_in,
       a.std AS sta, a.atd AS ata, d.flight_no AS flight_no_out, d.std, d.atd, {real} AS real_delay,
       {_CAUSES}, {_daytime(real, 'd.atd', 'a.flight_type', 'd.flight_type')} AS surcharge,
       {_daytime(real, 'd.atd', 'a.flight_type', 'd.flight_type')} <> '' AS flagged
FROM a JOIN d ON a.id = d.id"""


def _report_etihad() -> str:
    return _month_master() + f"""
SELECT {MOVEMENT_COLS}, coalesce(real_delay >= 60, false) AS flagged
FROM rin WHERE direction = 'D' AND carrier IN ('EY', 'ETIHAD', 'ETHIAD')"""


def _report_united() -> str:
    real = _real("d.std", "d.atd")
    net = _net(real, "d.")
    early = _early("a.std", "a.atd")
    info_total = "coalesce(" + _num("d.delay_min_1") + ", 0) + coalesce(" + _num("d.delay_min_2") + ", 0)"
    info = (f"(CASE WHEN {real} IS NULL THEN NULL WHEN CAST(round_even({info_total}, 0) AS BIGINT) <> {real} "
            "THEN 'YES' ELSE '' END)")
    rin, rout = _tier(early, _TURN, "100%"), _tier(net, _TURN, "100%")
    return _report_pairs("UA", "inner") + f"""
SELECT {_HEAD.format(id='a.id')}, d.origin, d.destination, 'UA' AS carrier_in, a.flight_no AS flight_no_in,
       a.std AS sta, a.atd AS ata, {early} AS early_min, 'UA' AS carrier_out,
       d.flight_no AS flight_no_out, d.std, d.atd, {real} AS real_delay, {net} AS net_delay, {_CAUSES},
       {rin} AS turn_rate_in, {rout} AS turn_rate_out, {info} AS info_required,
       {rin} <> '0%' AS flag_rate_in, {rout} <> '0%' AS flag_rate_out,
       {_flag_code('d.delay_code_1')} AS flag_code_1, {_flag_code('d.delay_code_2')} AS flag_code_2
FROM a JOIN d ON a.id = d.id"""


def _report_departures(carrier: str, minutes: int | None) -> str:
    real = _real("d.std", "d.atd")
    net = _net(real, "d.")
    a = lambda c: f"CASE WHEN d.id IS NOT NULL THEN a.{c} END"
    tail = (f"{net} AS net_delay, coalesce({net} >= {minutes}, false) AS flagged" if minutes is not None else
            f"{net} AS net_delay, {_tier(net, _TIERED, '45%')} AS surcharge, "
            f"{_tier(net, _TIERED, '45%')} <> '' AS flagged")
    head = (f"d.id AS id, {a('transport')} AS transport_in, d.transport AS transport_out, "
            f"{a('flight_type')} AS flight_type_in, d.flight_type AS flight_type_out, d.registration, "
            "d.model, d.mtow, d.stand")
    return _report_pairs(carrier, "from_departure") + f"""
SELECT {head}, '{carrier}' AS carrier, d.origin, d.destination, {a('flight_no')} AS flight_no_in,
       {a('std')} AS sta, {a('atd')} AS ata, d.flight_no AS flight_no_out, d.std, d.atd,
       {real} AS real_delay, {_CAUSES}, {tail}
FROM d LEFT JOIN a ON a.id = d.id"""


def _report_arrivals(carrier: str, minutes: int) -> str:
    dd = lambda c: f"CASE WHEN a.id IS NOT NULL THEN d.{c} END"
    early = _early("a.std", "a.atd")
    head = (f"a.id AS id, a.transport AS transport_in, {dd('transport')} AS transport_out, "
            f"a.flight_type AS flight_type_in, {dd('flight_type')} AS flight_type_out, "
            f"{dd('registration')} AS registration, {dd('model')} AS model, {dd('mtow')} AS mtow, "
            f"{dd('stand')} AS stand")
    causes = ", ".join(f"{dd(c)} AS {c}" for c in ("delay_code_1", "delay_min_1", "delay_code_2", "delay_min_2"))
    return _report_pairs(carrier, "from_arrival") + f"""
SELECT {head}, '{carrier}' AS carrier, {dd('origin')} AS origin, {dd('destination')} AS destination,
       a.flight_no AS flight_no_in, a.std AS sta, a.atd AS ata, {early} AS early_min,
       {dd('flight_no')} AS flight_no_out, {dd('std')} AS std, {dd('atd')} AS atd, {causes},
       coalesce({early} >= {minutes}, false) AS flagged
FROM a LEFT JOIN d ON a.id = d.id"""


PARSE_TIMES_SQL = f"""
WITH _base AS (
  SELECT id, direction, {_nz('sched_date')} || ' ' || {_nz('sched_time')} AS _std_text,
         trim({_nz('atd')}, {_WS}) AS _atd_text, CAST(received_at AS TIMESTAMP) AS received_at
  FROM movement_log)
SELECT id, direction, {_ts('_std_text')} AS std, {_ts('_atd_text')} AS atd, received_at FROM _base"""

NORMALIZED_MOVEMENTS_SQL = NORM + f"\nSELECT {MOVEMENT_COLS}, station, received_at FROM norm"

LATEST_LEG_PER_ID_SQL = LATEST + "\nSELECT * FROM latest"

MONTH_DEPARTURES_SQL = NORM + """
SELECT * FROM norm WHERE direction = 'D' AND std IS NOT NULL AND month(std) = 2"""

MONTH_DEPARTURE_IDS_SQL = NORM + """
SELECT DISTINCT id FROM norm WHERE direction = 'D' AND std IS NOT NULL AND month(std) = 2
  AND id IS NOT NULL"""

LINKED_ARRIVALS_SQL = NORM + """
SELECT * FROM norm WHERE direction = 'A' AND id IN (
  SELECT id FROM norm WHERE direction = 'D' AND std IS NOT NULL AND month(std) = 2 AND id IS NOT NULL)"""

MONTHLY_MOVEMENTS_SQL = _month_master() + "\nSELECT * FROM master"

TURNAROUND_PAIRS_SQL = _pairs("inner")
DEPARTURES_WITH_ARRIVALS_SQL = _pairs("from_departure")
ARRIVALS_WITH_DEPARTURES_SQL = _pairs("from_arrival")

DEPARTURE_DELAYS_SQL = NORM + f"""
SELECT id, carrier, station, std, atd, real_delay, delay_code_1, delay_min_1, delay_code_2, delay_min_2,
       {_net()} AS net_delay, {_info()} AS info_required, {_flag_code('delay_code_1')} AS flag_code_1,
       {_flag_code('delay_code_2')} AS flag_code_2, received_at
FROM norm WHERE direction = 'D'"""

FILE_HEADER_CHECK_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM log_lines),
w AS (SELECT file_name, line_no, body, len(string_split(body, chr(9))) AS n FROM l),
h AS (SELECT file_name, max(n) AS header_fields FROM w WHERE line_no = 1 GROUP BY file_name),
f AS (SELECT DISTINCT file_name FROM log_lines)
SELECT f.file_name, CAST(h.header_fields AS INTEGER) AS header_fields,
       coalesce(h.header_fields >= 64, false) AS accepted,
       CAST(count(w.line_no) AS BIGINT) AS data_lines,
       CAST(count(CASE WHEN w.n < h.header_fields THEN 1 END) AS BIGINT) AS short_lines,
       CAST(count(CASE WHEN w.n > h.header_fields THEN 1 END) AS BIGINT) AS long_lines
FROM f LEFT JOIN h ON f.file_name = h.file_name
LEFT JOIN w ON w.file_name = f.file_name AND w.line_no > 1 AND w.body <> ''
GROUP BY f.file_name, h.header_fields"""

DELTA_SURCHARGE_REPORT_SQL = _report_delta()
ETIHAD_DEPARTURES_REPORT_SQL = _report_etihad()
UNITED_TURN_RATE_REPORT_SQL = _report_united()
ARKIA_SURCHARGE_REPORT_SQL = _report_departures("IZ", None)
SICHUAN_LATE_DEPARTURES_SQL = _report_departures("3U", 60)
CHINA_SOUTHERN_LATE_DEPARTURES_SQL = _report_departures("CZ", 120)
CHINA_EASTERN_LATE_DEPARTURES_SQL = _report_departures("MU", 120)
AEROLINAS_EARLY_ARRIVALS_SQL = _report_arrivals("AR", 120)
CHINA_AIRLINES_EARLY_ARRIVALS_SQL = _report_arrivals("CI", 60)

REFERENCE_SQL = {
    "parse_times": PARSE_TIMES_SQL,
    "normalize_movements": NORMALIZED_MOVEMENTS_SQL,
    "latest_leg_per_id": LATEST_LEG_PER_ID_SQL,
    "month_departures": MONTH_DEPARTURES_SQL,
    "month_departure_ids": MONTH_DEPARTURE_IDS_SQL,
    "linked_arrivals": LINKED_ARRIVALS_SQL,
    "monthly_movements": MONTHLY_MOVEMENTS_SQL,
    "turnaround_pairs": TURNAROUND_PAIRS_SQL,
    "departures_with_arrivals": DEPARTURES_WITH_ARRIVALS_SQL,
    "arrivals_with_departures": ARRIVALS_WITH_DEPARTURES_SQL,
    "departure_delays": DEPARTURE_DELAYS_SQL,
    "file_header_check": FILE_HEADER_CHECK_SQL,
    "report_delta": DELTA_SURCHARGE_REPORT_SQL,
    "report_etihad": ETIHAD_DEPARTURES_REPORT_SQL,
    "report_united": UNITED_TURN_RATE_REPORT_SQL,
    "report_arkia": ARKIA_SURCHARGE_REPORT_SQL,
    "late_departures_sichuan": SICHUAN_LATE_DEPARTURES_SQL,
    "report_late_departures": SICHUAN_LATE_DEPARTURES_SQL,
    "late_departures_china_southern": CHINA_SOUTHERN_LATE_DEPARTURES_SQL,
    "late_departures_china_eastern": CHINA_EASTERN_LATE_DEPARTURES_SQL,
    "early_arrivals_aerolineas": AEROLINAS_EARLY_ARRIVALS_SQL,
    "report_early_arrivals": AEROLINAS_EARLY_ARRIVALS_SQL,
    "early_arrivals_china_airlines": CHINA_AIRLINES_EARLY_ARRIVALS_SQL,
}


# --------------------------------------------------------------------------- analytics and checks

BILLING = LATEST + f""",
billing AS (
  SELECT *, {_h(1)} AS h1, {_h(2)} AS h2, {_net()} AS net_delay, {_info()} AS info_required
  FROM latest WHERE direction = 'D')"""


def _with_pairs(how: str) -> str:
    body = _pairs(how)
    head, select = body.rsplit("\nSELECT ", 1)
    return head + ",\npairs AS (SELECT " + select + ")"


def _pair_net() -> str:
    return _net("real_delay")


CARRIER_PUNCTUALITY_MONTHLY_SQL = BILLING + """
SELECT carrier, CAST(year(std) AS INTEGER) AS year, CAST(month(std) AS INTEGER) AS month,
       count(*) AS departures, count(atd) AS with_actual, count(real_delay) AS delayed,
       count(*) FILTER (WHERE real_delay >= 15) AS delayed_15,
       count(*) FILTER (WHERE real_delay >= 60) AS delayed_60,
       avg(CASE WHEN atd IS NOT NULL THEN coalesce(real_delay, 0) END) AS avg_delay,
       max(real_delay) AS max_delay
FROM billing WHERE std IS NOT NULL GROUP BY 1, 2, 3"""

HANDLING_MINUTES_BY_STATION_SQL = BILLING + """
SELECT station, CAST(year(std) AS INTEGER) AS year, CAST(month(std) AS INTEGER) AS month,
       count(*) AS departures, CAST(coalesce(sum(real_delay), 0) AS BIGINT) AS real_minutes,
       CAST(sum(h1 + h2) AS DOUBLE) AS handling_minutes, CAST(sum(net_delay) AS BIGINT) AS net_minutes
FROM billing WHERE std IS NOT NULL GROUP BY 1, 2, 3"""

DELAY_MINUTES_BY_CODE_SQL = BILLING + f""",
causes AS (
  SELECT carrier, delay_code_1 AS code, delay_min_1 AS mins FROM billing
  UNION ALL SELECT carrier, delay_code_2, delay_min_2 FROM billing)
SELECT carrier, trim(code, {_WS}) AS code, count(*) AS causes,
       CAST(sum(coalesce({_num('mins')}, 0)) AS DOUBLE) AS minutes,
       bool_or(coalesce({_num('code')} IN ({_HANDLING_D}), false)) AS handling
FROM causes WHERE code IS NOT NULL GROUP BY 1, 2"""

STAND_DELAY_PROFILE_SQL = BILLING + """
SELECT station, stand, count(*) AS departures, avg(net_delay) AS avg_net_delay,
       max(net_delay) AS max_net_delay, count(*) FILTER (WHERE net_delay >= 60) AS over_60
FROM billing GROUP BY 1, 2"""

ROUTE_DELAY_RANKING_SQL = BILLING + """
SELECT station, destination, count(*) AS departures, avg(net_delay) AS avg_net_delay,
       count(*) FILTER (WHERE net_delay >= 60) AS delayed_60
FROM billing GROUP BY 1, 2"""

RECONCILIATION_RATE_BY_CARRIER_SQL = BILLING + """
SELECT carrier, count(*) AS delayed, count(*) FILTER (WHERE info_required = 'YES') AS mismatched,
       count(*) FILTER (WHERE info_required = 'YES') / count(*) AS share
FROM billing WHERE real_delay IS NOT NULL GROUP BY 1"""

HOURLY_DELAY_PROFILE_SQL = BILLING + """
SELECT station, CAST(hour(std) AS INTEGER) AS hour, count(*) AS departures, count(atd) AS with_actual,
       count(*) FILTER (WHERE real_delay >= 15) AS delayed_15, avg(net_delay) AS avg_net_delay
FROM billing WHERE std IS NOT NULL GROUP BY 1, 2"""

YEAR_OVER_YEAR_DELAY_SQL = BILLING + """,
monthly AS (
  SELECT carrier, CAST(year(std) AS INTEGER) AS year, CAST(month(std) AS INTEGER) AS month,
         count(*) AS departures, avg(coalesce(real_delay, 0)) AS avg_delay
  FROM billing WHERE std IS NOT NULL AND atd IS NOT NULL GROUP BY 1, 2, 3)
SELECT m.carrier, m.year, m.month, m.departures, m.avg_delay, p.avg_delay AS prev_avg_delay
FROM monthly m LEFT JOIN monthly p
  ON m.carrier IS NOT DISTINCT FROM p.carrier AND p.year = m.year - 1 AND p.month = m.month"""

TOP_DELAYED_TURNAROUNDS_SQL = _with_pairs("inner") + f"""
SELECT carrier_out, CAST(rank AS INTEGER) AS rank, id, net_delay, real_delay, std FROM (
  SELECT carrier_out, id, net_delay, real_delay, std,
         row_number() OVER (PARTITION BY carrier_out
                            ORDER BY net_delay DESC, real_delay DESC NULLS LAST, id ASC) AS rank
  FROM (SELECT *, {_pair_net()} AS net_delay FROM pairs WHERE carrier_out IS NOT NULL))
WHERE rank <= 10"""

TURN_RATES_ALL_SQL = _with_pairs("inner") + f"""
SELECT carrier_out, {_tier('early_min', _TURN, '100%')} AS rate_in,
       {_tier('net_delay', _TURN, '100%')} AS rate_out, count(*) AS turnarounds
FROM (SELECT *, {_pair_net()} AS net_delay FROM pairs) GROUP BY 1, 2, 3"""

TIERED_SURCHARGE_ALL_SQL = _with_pairs("from_departure") + f"""
SELECT carrier_out, CAST(year(std) AS INTEGER) AS year, CAST(month(std) AS INTEGER) AS month,
       {_tier('net_delay', _TIERED, '45%')} AS surcharge, count(*) AS departures,
       CAST(sum(net_delay) AS BIGINT) AS net_minutes
FROM (SELECT *, {_pair_net()} AS net_delay FROM pairs) GROUP BY 1, 2, 3, 4"""

DAYTIME_SURCHARGE_ALL_SQL = _with_pairs("inner") + f"""
SELECT carrier_out, {_daytime('real_delay', 'atd', 'flight_type_in', 'flight_type_out')} AS surcharge,
       count(*) AS turnarounds, CAST(coalesce(sum(real_delay), 0) AS BIGINT) AS real_minutes
FROM pairs GROUP BY 1, 2"""

GROUND_TIME_BY_MODEL_SQL = _with_pairs("inner") + """
SELECT model, count(*) AS turnarounds, avg(g) AS avg_ground_min, min(g) AS min_ground_min,
       max(g) AS max_ground_min
FROM (SELECT model, (epoch(std) - epoch(sta)) / 60.0 AS g FROM pairs
      WHERE sta IS NOT NULL AND std IS NOT NULL AND std >= sta) GROUP BY 1"""

EARLY_ARRIVAL_HISTOGRAM_SQL = _with_pairs("from_arrival") + """
SELECT carrier_in, CAST(least(floor(early_min / 15) * 15, 240) AS BIGINT) AS bin_from, count(*) AS arrivals
FROM pairs WHERE early_min IS NOT NULL GROUP BY 1, 2"""

CARRIER_SWITCH_TURNAROUNDS_SQL = _with_pairs("inner") + """
SELECT id, carrier_in, carrier_out, sta, std FROM pairs WHERE carrier_in IS DISTINCT FROM carrier_out"""

CROSS_MONTH_TURNAROUNDS_SQL = _with_pairs("inner") + """
SELECT id, carrier_out, sta, std, CAST(year(sta) * 100 + month(sta) AS INTEGER) AS arrival_ym,
       CAST(year(std) * 100 + month(std) AS INTEGER) AS departure_ym
FROM pairs WHERE sta IS NOT NULL AND std IS NOT NULL
  AND year(sta) * 100 + month(sta) <> year(std) * 100 + month(std)"""

ARRIVAL_AFTER_DEPARTURE_SQL = _with_pairs("inner") + """
SELECT id, carrier_out, sta, std, (epoch(sta) - epoch(std)) / 60.0 AS gap_min
FROM pairs WHERE sta IS NOT NULL AND std IS NOT NULL AND sta > std"""


def _orphans(direction: str, other: str) -> str:
    return LATEST + f"""
SELECT id, carrier, station, std FROM latest l
WHERE direction = '{direction}' AND id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM norm n WHERE n.direction = '{other}' AND n.id = l.id)"""


ORPHAN_DEPARTURES_SQL = _orphans("D", "A")
ORPHAN_ARRIVALS_SQL = _orphans("A", "D")

UNPARSABLE_TIMES_SQL = f"""
WITH _base AS (
  SELECT id, direction, station, sched_date, sched_time, atd, CAST(received_at AS TIMESTAMP) AS received_at,
         {_nz('sched_date')} AS _d, {_nz('sched_time')} AS _t, {_nz('atd')} AS _a,
         {_nz('sched_date')} || ' ' || {_nz('sched_time')} AS _std_text,
         trim({_nz('atd')}, {_WS}) AS _atd_text
  FROM movement_log),
_p AS (SELECT *, {_ts('_std_text')} AS _std, {_ts('_atd_text')} AS _atd FROM _base),
_f AS (SELECT *, (_d IS NOT NULL AND _t IS NOT NULL AND _std IS NULL) AS bad_std,
              (_a IS NOT NULL AND _atd IS NULL) AS bad_atd FROM _p)
SELECT id, direction, station, sched_date, sched_time, atd, bad_std, bad_atd, received_at
FROM _f WHERE bad_std OR bad_atd"""


def _bad(i: int) -> str:
    code, mins = f"delay_code_{i}", f"delay_min_{i}"
    valid_code = f"coalesce({_num(code)} = floor({_num(code)}) AND {_num(code)} BETWEEN 0 AND 99, false)"
    return f"""
SELECT id, station, received_at, 'bad_code_{i}' AS problem, {code} AS value FROM deps
WHERE {code} IS NOT NULL AND NOT {valid_code}
UNION ALL
SELECT id, station, received_at, 'bad_minutes_{i}', {mins} FROM deps
WHERE {mins} IS NOT NULL AND NOT coalesce({_num(mins)} >= 0, false)
UNION ALL
SELECT id, station, received_at, 'minutes_without_code_{i}', {mins} FROM deps
WHERE {mins} IS NOT NULL AND {code} IS NULL"""


INVALID_DELAY_FIELDS_SQL = NORM + ",\ndeps AS (SELECT * FROM norm WHERE direction = 'D')" + \
    _bad(1) + "\nUNION ALL" + _bad(2)

DIRECTION_ANOMALIES_SQL = f"""
SELECT station, direction AS raw_direction, count(*) AS rows FROM movement_log
WHERE coalesce((CASE WHEN {_t(_nz('direction'))} = 'P' THEN 'D' ELSE {_t(_nz('direction'))} END)
               IN ('A', 'D'), false) = false
GROUP BY 1, 2"""

_LOG_COLS = ("id, direction, transport, flight_type, registration, model, mtow, seats, stand, carrier, "
             "flight_no, origin, destination, sched_date, sched_time, delay_code_1, delay_min_1, "
             "delay_code_2, delay_min_2, atd, atot, station, remarks, received_at")

DUPLICATE_LOG_ROWS_SQL = f"""
SELECT {_LOG_COLS}, count(*) AS copies FROM movement_log GROUP BY ALL HAVING count(*) >= 2"""

MULTI_LEG_IDS_SQL = NORM + """
SELECT id, direction, count(*) AS legs, min(std) AS first_std, max(std) AS last_std,
       bool_or(std IS NULL) AS undated
FROM (SELECT DISTINCT * FROM norm WHERE direction IN ('A', 'D') AND id IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2"""

LATE_RECEIVED_ROWS_SQL = NORM + """
SELECT id, direction, station, event_time, received_at, lateness_hours FROM (
  SELECT *, (epoch(received_at) - epoch(event_time)) / 3600.0 AS lateness_hours
  FROM (SELECT *, coalesce(atd, std) AS event_time FROM norm) WHERE event_time IS NOT NULL)
WHERE lateness_hours > 24"""


def _vocab(field: str, pairs: list[tuple[str, str]]) -> str:
    listed = ", ".join(f"'{k}'" for k, _ in pairs)
    return f"""
SELECT '{field}' AS field, {field} AS raw_value, {_map(_t(_nz(field)), pairs)} AS normalized,
       coalesce({_t(_nz(field))} IN ({listed}), false) AS mapped, count(*) AS rows
FROM movement_log GROUP BY {field}"""


VOCABULARY_AUDIT_SQL = _vocab("transport", _TRANSPORT) + "\nUNION ALL" + _vocab("flight_type", _FLIGHT_TYPE)

CARRIER_CODE_VARIANTS_SQL = f"""
WITH v AS (SELECT carrier AS raw_carrier, {_t(_nz('carrier'))} AS normalized, count(*) AS rows
           FROM movement_log GROUP BY carrier),
a AS (SELECT upper(trim(alias)) AS alias, min(upper(trim(carrier))) AS canonical
      FROM (SELECT carrier, unnest(aliases) AS alias FROM carrier_rules) GROUP BY 1)
SELECT raw_carrier, normalized, coalesce(a.canonical, normalized) AS canonical, rows
FROM v LEFT JOIN a ON v.normalized = a.alias"""

_DELAYS_CTE = NORM + f""",
delays AS (
  SELECT id, carrier, station, std, atd, real_delay, delay_code_1, delay_min_1, delay_code_2, delay_min_2,
         {_net()} AS net_delay, {_info()} AS info_required, {_flag_code('delay_code_1')} AS flag_code_1,
         {_flag_code('delay_code_2')} AS flag_code_2, {_h(1)} AS h1, {_h(2)} AS h2, received_at
  FROM norm WHERE direction = 'D')"""

DELAY_RECONCILIATION_SQL = _DELAYS_CTE + f"""
SELECT id, carrier, station, std, real_delay, d AS declared_minutes, real_delay - d AS gap,
       delay_code_1, delay_min_1, delay_code_2, delay_min_2
FROM (SELECT *, CAST(round_even(coalesce({_num('delay_min_1')}, 0) + coalesce({_num('delay_min_2')}, 0), 0)
                     AS BIGINT) AS d FROM delays)
WHERE info_required = 'YES'"""

HANDLING_CODE_FLAGS_SQL = _DELAYS_CTE + """
SELECT station, carrier, count(*) AS departures, count(*) FILTER (WHERE flag_code_1 OR flag_code_2) AS flagged,
       CAST(sum(h1 + h2) AS DOUBLE) AS handling_minutes, CAST(coalesce(sum(real_delay), 0) AS BIGINT) AS real_minutes
FROM delays GROUP BY 1, 2"""

STATION_MONTHLY_OVERVIEW_SQL = NORM + """
SELECT n.station, s.city, s.country, n.year, n.month, n.arrivals, n.departures, n.aircraft FROM (
  SELECT station, CAST(year(std) AS INTEGER) AS year, CAST(month(std) AS INTEGER) AS month,
         count(*) FILTER (WHERE direction = 'A') AS arrivals,
         count(*) FILTER (WHERE direction = 'D') AS departures,
         CAST(count(DISTINCT registration) AS BIGINT) AS aircraft
  FROM (SELECT DISTINCT * FROM norm WHERE direction IN ('A', 'D') AND std IS NOT NULL) GROUP BY 1, 2, 3) n
JOIN stations s ON s.station = n.station"""

_FIELDS = (("id", 26), ("direction", 10), ("transport", 14), ("flight_type", 12), ("registration", 27),
           ("model", 16), ("mtow", 62), ("seats", 7), ("stand", 8), ("carrier", 2), ("flight_no", 3),
           ("origin", 1), ("destination", 28), ("sched_date", 41), ("sched_time", 30),
           ("delay_code_1", 19), ("delay_min_1", 23), ("delay_code_2", 20), ("delay_min_2", 24),
           ("atd", 63), ("atot", 42))


def _field(pos: int) -> str:
    f = f"f[{pos + 1}]"
    unq = (f"(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
           f"THEN substr({f}, 2, length({f}) - 2) ELSE {f} END)")
    return _nz(unq)


LOAD_MOVEMENT_FILES_SQL = r"""
WITH l AS (SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS body FROM log_lines),
h AS (SELECT file_name FROM l WHERE line_no = 1 AND len(string_split(body, chr(9))) >= 64),
d AS (SELECT l.file_name, l.line_no, string_split(l.body, chr(9)) AS f FROM l JOIN h USING (file_name)
      WHERE l.line_no > 1 AND l.body <> '')
SELECT file_name, line_no, """ + ", ".join(f"{_field(p)} AS {n}" for n, p in _FIELDS) + "\nFROM d"

REFERENCE_SQL.update({
    "carrier_punctuality_monthly": CARRIER_PUNCTUALITY_MONTHLY_SQL,
    "handling_minutes_by_station": HANDLING_MINUTES_BY_STATION_SQL,
    "delay_minutes_by_code": DELAY_MINUTES_BY_CODE_SQL,
    "stand_delay_profile": STAND_DELAY_PROFILE_SQL,
    "route_delay_ranking": ROUTE_DELAY_RANKING_SQL,
    "reconciliation_rate_by_carrier": RECONCILIATION_RATE_BY_CARRIER_SQL,
    "hourly_delay_profile": HOURLY_DELAY_PROFILE_SQL,
    "year_over_year_delay": YEAR_OVER_YEAR_DELAY_SQL,
    "top_delayed_turnarounds": TOP_DELAYED_TURNAROUNDS_SQL,
    "turn_rates_all": TURN_RATES_ALL_SQL,
    "tiered_surcharge_all": TIERED_SURCHARGE_ALL_SQL,
    "daytime_surcharge_all": DAYTIME_SURCHARGE_ALL_SQL,
    "ground_time_by_model": GROUND_TIME_BY_MODEL_SQL,
    "early_arrival_histogram": EARLY_ARRIVAL_HISTOGRAM_SQL,
    "carrier_switch_turnarounds": CARRIER_SWITCH_TURNAROUNDS_SQL,
    "cross_month_turnarounds": CROSS_MONTH_TURNAROUNDS_SQL,
    "arrival_after_departure": ARRIVAL_AFTER_DEPARTURE_SQL,
    "orphan_departures": ORPHAN_DEPARTURES_SQL,
    "orphan_arrivals": ORPHAN_ARRIVALS_SQL,
    "unparsable_times": UNPARSABLE_TIMES_SQL,
    "invalid_delay_fields": INVALID_DELAY_FIELDS_SQL,
    "direction_anomalies": DIRECTION_ANOMALIES_SQL,
    "duplicate_log_rows": DUPLICATE_LOG_ROWS_SQL,
    "multi_leg_ids": MULTI_LEG_IDS_SQL,
    "late_received_rows": LATE_RECEIVED_ROWS_SQL,
    "vocabulary_audit": VOCABULARY_AUDIT_SQL,
    "carrier_code_variants": CARRIER_CODE_VARIANTS_SQL,
    "delay_reconciliation": DELAY_RECONCILIATION_SQL,
    "handling_code_flags": HANDLING_CODE_FLAGS_SQL,
    "station_monthly_overview": STATION_MONTHLY_OVERVIEW_SQL,
    "load_movement_files": LOAD_MOVEMENT_FILES_SQL,
})

CARRIER_DELAY_ATTRIBUTION_SQL = BILLING + f""",
d AS (
  SELECT carrier, CAST(year(std) AS INTEGER) AS year, CAST(month(std) AS INTEGER) AS month, real_delay,
         greatest(h1 + h2, 0) AS h, coalesce({_num('delay_min_1')}, 0) + coalesce({_num('delay_min_2')}, 0) AS declared
  FROM billing WHERE real_delay IS NOT NULL AND std IS NOT NULL),
r AS (
  SELECT *, greatest(declared - h, 0) AS o,
         CASE WHEN greatest(declared, h) > real_delay THEN real_delay / greatest(declared, h) ELSE 1 END AS scale FROM d)
SELECT carrier, year, month, count(*) AS departures, CAST(sum(real_delay) AS BIGINT) AS real_minutes,
       CAST(sum(h * scale) AS DOUBLE) AS handling_minutes, CAST(sum(o * scale) AS DOUBLE) AS other_declared_minutes,
       CAST(sum(real_delay - (h + o) * scale) AS DOUBLE) AS undeclared_minutes,
       CASE WHEN sum(real_delay) = 0 THEN NULL ELSE sum(h * scale) / sum(real_delay) END AS handling_share
FROM r GROUP BY 1, 2, 3"""

REFERENCE_SQL["carrier_delay_attribution"] = CARRIER_DELAY_ATTRIBUTION_SQL
