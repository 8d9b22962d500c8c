"""Runnable jobs: each takes a Spark session and a data folder of Parquet tables.

Every job reads the tables it needs from ``data_dir`` (``movement_log``,
``log_lines``, ``stations``, ``delay_codes``, ``carrier_rules``,
``tariff_tiers``) and returns a DataFrame. Jobs that write outputs take an
``out_root``; without one they use a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.functions.tariffs import load_schemes
from tarmac.operators import aggregates, ground_time, history, quality, risk
from tarmac.operators.departures import billing_departures, departure_delays as _departure_delays
from tarmac.operators.legs import (
    arrivals_with_departures as _arrivals_with_departures,
    departures_with_arrivals as _departures_with_arrivals,
    latest_leg_per_id as _latest_leg_per_id,
    turnaround_pairs as _turnaround_pairs,
)
from tarmac.operators.month import (
    check_month,
    linked_arrivals as _linked_arrivals,
    master_order,
    month_departure_ids as _month_departure_ids,
    month_departures as _month_departures,
    monthly_movements as _monthly_movements,
)
from tarmac.operators.normalize import MASTER_COLUMNS, normalize_movements as _normalize
from tarmac.operators.normalize import parse_times as _parse_times
from tarmac.plans import adjustments, billing_run
from tarmac.plans.contracts import (
    MASTER_OUTPUT,
    CarrierContract,
    contract_by_report,
    early_arrivals_contract,
    late_departures_contract,
    load_contracts,
)
from tarmac.plans.report_files import write_text_reports
from tarmac.plans.reports import build_report, report_input, report_master, report_order
from tarmac.plans.workspace import fresh_dir, written_tables
from tarmac.sources.export_files import (
    MIN_HEADER_FIELDS,
    check_files,
    files_lacking,
    parse_movement_lines,
    rejected_files,
    validate_names,
)
from tarmac.sources.tables import (
    collect_rule_rows,
    read_handling_codes,
    read_movement_log,
    read_table,
    snapshot,
)


_log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- inputs

def movements(spark: SparkSession, data_dir: str, raw_carrier: bool = False) -> DataFrame:
    """Normalised movement log."""
    return _normalize(read_movement_log(spark, data_dir), raw_carrier=raw_carrier)


def master(spark: SparkSession, data_dir: str, month: int = 2) -> DataFrame:
    """Unsorted master table of one month."""
    return _monthly_movements(movements(spark, data_dir, raw_carrier=True), check_month(month))


def rules(spark: SparkSession, data_dir: str):
    """(contracts, tier schemes, handling codes) as the rule tables say now."""
    return (load_contracts(read_table(spark, data_dir, "carrier_rules")),
            load_schemes(read_table(spark, data_dir, "tariff_tiers")),
            read_handling_codes(spark, data_dir))


def codes_of(spark: SparkSession, data_dir: str) -> tuple[int, ...]:
    """Handling codes of the ``delay_codes`` table."""
    return read_handling_codes(spark, data_dir)


# --------------------------------------------------------------------------- cleaning

def parse_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_times(read_movement_log(spark, data_dir))


def normalize_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements(spark, data_dir)


def latest_leg_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return _latest_leg_per_id(movements(spark, data_dir))


# --------------------------------------------------------------------------- month selection

def month_departures(spark: SparkSession, data_dir: str, month: int = 2) -> DataFrame:
    return _month_departures(movements(spark, data_dir), month)


def month_departure_ids(spark: SparkSession, data_dir: str, month: int = 2) -> DataFrame:
    return _month_departure_ids(movements(spark, data_dir), month)


def linked_arrivals(spark: SparkSession, data_dir: str, month: int = 2) -> DataFrame:
    return _linked_arrivals(movements(spark, data_dir), month)


def monthly_movements(spark: SparkSession, data_dir: str, month: int = 2,
                      out_root: str | None = None) -> DataFrame:
    """Master table of the month in presentation order, written to the folder ``output``."""
    rows = master(spark, data_dir, month)
    return billing_run.write_output(rows, out_root or fresh_dir(spark, "monthly_movements"), MASTER_OUTPUT,
                                    master_order(), billing_run.run_terms([month]))


# --------------------------------------------------------------------------- pairing

def turnaround_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _turnaround_pairs(movements(spark, data_dir))


def departures_with_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _departures_with_arrivals(movements(spark, data_dir))


def arrivals_with_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _arrivals_with_departures(movements(spark, data_dir))


def departure_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return _departure_delays(movements(spark, data_dir), codes_of(spark, data_dir))


# --------------------------------------------------------------------------- airline reports

def _report(spark: SparkSession, data_dir: str, contract: CarrierContract | str, month: int,
            out_root: str | None = None) -> DataFrame:
    """One report, written to the folder of its name unless empty; a standard one is given by that name."""
    contracts, schemes, codes = rules(spark, data_dir)
    if isinstance(contract, str):
        contract = contract_by_report(contract, contracts)
    rows = report_master(movements(spark, data_dir, raw_carrier=True), contract, check_month(month))
    return billing_run.write_output(
        build_report(contract, report_input(rows), schemes=schemes, codes=codes),
        out_root or fresh_dir(spark, contract.report), contract.report, report_order(contract),
        billing_run.run_terms([month], None, contract, schemes, codes))


def report_delta(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_DELTA", month, out_root)


def report_etihad(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_ETHIAD", month, out_root)


def report_united(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_UNITED", month, out_root)


def report_arkia(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_ARKIA", month, out_root)


def report_late_departures(spark: SparkSession, data_dir: str, carrier: str = "3U", minutes: int = 60,
                           month: int = 2, out_root: str | None = None, report: str | None = None) -> DataFrame:
    """One carrier's report, in the folder ``report`` (by default ``Delays_<carrier>_<minutes>``)."""
    return _report(spark, data_dir, late_departures_contract(carrier, minutes, report), month, out_root)


def report_early_arrivals(spark: SparkSession, data_dir: str, carrier: str = "AR", minutes: int = 120,
                          month: int = 2, out_root: str | None = None, report: str | None = None) -> DataFrame:
    """One carrier's report, in the folder ``report`` (by default ``Early_<carrier>_<minutes>``)."""
    return _report(spark, data_dir, early_arrivals_contract(carrier, minutes, report), month, out_root)


def late_departures_sichuan(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_SICHUAN", month, out_root)


def late_departures_china_southern(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_CHINA_SOUTHERN", month, out_root)


def late_departures_china_eastern(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Delays_CHINA_EASTERN", month, out_root)


def early_arrivals_aerolineas(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Advance_AEROLINAS_ARGENTINAS", month, out_root)


def early_arrivals_china_airlines(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    return _report(spark, data_dir, "Advance_CHINA_AIRLINES", month, out_root)


# --------------------------------------------------------------------------- ground time and history

def movement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each turnaround leg, with the time span in which it was the latest known."""
    return history.movement_history(movements(spark, data_dir))


def apron_occupancy_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most aircraft on the ground at once per station and day."""
    return ground_time.occupancy_peaks(movements(spark, data_dir))


def overlapping_aircraft_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnarounds during which the same aircraft is logged as already on the ground."""
    return ground_time.overlapping_stays(movements(spark, data_dir))


def lost_turnarounds(spark: SparkSession, data_dir: str, longest_hours: int = 24) -> DataFrame:
    """Turnarounds that billing loses as an id is missing or wrong, matched by aircraft and time."""
    return ground_time.lost_turnarounds(movements(spark, data_dir), longest_hours)


def handling_claims_to_dispute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turnarounds whose airline blames handling for more minutes than the aircraft overstayed."""
    return ground_time.disputed_claims(turnaround_pairs(spark, data_dir), codes_of(spark, data_dir))


# --------------------------------------------------------------------------- runs

def _received(log: DataFrame, before: str | None) -> DataFrame:
    return log if before is None else log.where(F.col("received_at") < F.lit(before).cast("timestamp_ntz"))


def monthly_billing_run(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None,
                        received_before: str | None = None) -> DataFrame:
    """Full monthly run on the landed log, or on the lines received before a time; returns the manifest.

    Run again in the same ``out_root``, it makes what is missing; once the log
    has changed, it replaces the outputs that come out differently.
    """
    check_month(month)
    contracts, schemes, codes = rules(spark, data_dir)
    log = read_movement_log(spark, data_dir)
    made_from = snapshot(log, received_before) if out_root else None
    out_root = out_root or fresh_dir(spark, "monthly_billing_run")
    return billing_run.monthly_billing_run(
        spark, _normalize(_received(log, received_before), raw_carrier=True), out_root, month,
        contracts=contracts, schemes=schemes, codes=codes, made_from=made_from)


def monthly_run_restart(spark: SparkSession, data_dir: str, out_root: str, month: int = 2) -> DataFrame:
    """Rerun a monthly run over an output root a stopped attempt left behind."""
    return monthly_billing_run(spark, data_dir, month, out_root=out_root)


def monthly_rerun_after_late_lines(spark: SparkSession, data_dir: str, month: int = 2,
                                   received_before: str = "2025-03-01", out_root: str | None = None) -> DataFrame:
    """Run a month on the lines received before a time, then on all in the same place; count what changed per output."""
    out_root = out_root or fresh_dir(spark, "monthly_rerun")
    first = monthly_billing_run(spark, data_dir, month, out_root, received_before).collect()
    with written_tables(spark, "before-rerun") as written:
        before = {r["output"]: written(spark.read.parquet(f"{out_root}/{r['output']}"), r["output"]) for r in first if r["written"]}
        second = monthly_billing_run(spark, data_dir, month, out_root).collect()
        return billing_run.compare_outputs(spark, before, second, out_root)


def billing_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report charges of all months that lines received after the month's end have changed."""
    contracts, schemes, codes = rules(spark, data_dir)
    return adjustments.billing_adjustments(movements(spark, data_dir), contracts, schemes, codes)


def monthly_backfill(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """The monthly run for months 1–12 in one job; returns one manifest."""
    contracts, schemes, codes = rules(spark, data_dir)
    log = read_movement_log(spark, data_dir)
    made_from = snapshot(log) if out_root else None
    out_root = out_root or fresh_dir(spark, "monthly_backfill")
    return billing_run.backfill(spark, _normalize(log, raw_carrier=True), out_root,
                                contracts=contracts, schemes=schemes, codes=codes, made_from=made_from)


def monthly_billing_run_by_station(spark: SparkSession, data_dir: str, month: int = 2,
                                   out_root: str | None = None) -> DataFrame:
    """The monthly run per handling station, as one job."""
    contracts, schemes, codes = rules(spark, data_dir)
    stations = [r["station"] for r in collect_rule_rows(
        read_table(spark, data_dir, "stations").select("station").distinct())]
    log = read_movement_log(spark, data_dir)
    made_from = snapshot(log) if out_root else None
    out_root = out_root or fresh_dir(spark, "monthly_billing_run_by_station")
    return billing_run.by_station(spark, _normalize(log, raw_carrier=True), out_root, sorted(stations), month,
                                  contracts=contracts, schemes=schemes, codes=codes, made_from=made_from)


# --------------------------------------------------------------------------- export files

def load_movement_files(spark: SparkSession, data_dir: str,
                        quarantine_dir: str | None = None) -> DataFrame:
    """Parsed movements of every accepted export file; rejected files are reported.

    Files whose header is too narrow are left out, logged with their count,
    and written with their header width to ``quarantine_dir`` when given.
    """
    lines = read_table(spark, data_dir, "log_lines")
    rejected = rejected_files(lines)
    if quarantine_dir:
        rejected.write.mode("errorifexists").parquet(quarantine_dir)
        count = spark.read.parquet(quarantine_dir).count()
    else:
        count = rejected.count()
    if count:
        _log.warning("%d export file(s) rejected for a header narrower than %d fields",
                    count, MIN_HEADER_FIELDS)
    return parse_movement_lines(lines)


def load_file_columns(spark: SparkSession, data_dir: str, positions: Sequence[int] = (27, 5, 26, 3),
                      names: Sequence[str] = ("registration", "field_5", "id", "flight_no"),
                      quarantine_dir: str | None = None) -> DataFrame:
    """Any columns of the export files by position, in the order and under the names given.

    A file whose header lacks one of the positions is left out, logged with
    what it lacks, and written to ``quarantine_dir`` when given.
    """
    validate_names(names, positions)
    if min(positions) < 0:
        raise IndexError("positions count from 0")
    wanted = list(zip(names, positions))
    lines = read_table(spark, data_dir, "log_lines")
    lacking = files_lacking(lines, wanted)
    if quarantine_dir:
        lacking.write.parquet(quarantine_dir)
        lacking = spark.read.parquet(quarantine_dir)
    for row in lacking.groupBy("lacking").agg(F.count("*"), F.min("file_name")).collect():
        _log.warning("%d export file(s) left out, such as %s: no header field at %s", row[1], row[2], row[0])
    return parse_movement_lines(lines, wanted)


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_files(read_table(spark, data_dir, "log_lines"))


def monthly_billing_run_files(spark: SparkSession, data_dir: str, month: int = 2,
                              out_root: str | None = None) -> DataFrame:
    """Full monthly run starting from raw export files; returns the manifest.

    The files are parsed once into a Parquet table that every output then reads.
    """
    check_month(month)
    contracts, schemes, codes = rules(spark, data_dir)
    lines = read_table(spark, data_dir, "log_lines")
    made_from = snapshot(lines) if out_root else None
    out_root = out_root or fresh_dir(spark, "monthly_billing_run_files")
    with written_tables(spark, "parsed-files") as written:
        parsed = written(parse_movement_lines(lines).drop("file_name", "line_no"), "movements")
        return billing_run.monthly_billing_run(spark, _normalize(parsed, raw_carrier=True), out_root, month,
                                               contracts=contracts, schemes=schemes, codes=codes, made_from=made_from)


def airline_report_files(spark: SparkSession, data_dir: str, month: int = 2, out_root: str | None = None) -> DataFrame:
    """The month's airline reports as text files for spreadsheets; returns their records."""
    contracts, schemes, codes = rules(spark, data_dir)
    with written_tables(spark, "report-files") as written:
        saved = written(master(spark, data_dir, month), "master")
        return write_text_reports(saved, out_root or fresh_dir(spark, "airline_report_files"), contracts, schemes, codes)


# --------------------------------------------------------------------------- quality checks

def unparsable_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unparsable_times(read_movement_log(spark, data_dir))


def invalid_delay_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_delay_fields(movements(spark, data_dir))


def direction_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.direction_anomalies(read_movement_log(spark, data_dir))


def duplicate_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_log_rows(read_movement_log(spark, data_dir))


def multi_leg_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.multi_leg_ids(movements(spark, data_dir))


def late_received_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_received_rows(movements(spark, data_dir))


def vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.vocabulary_audit(read_movement_log(spark, data_dir))


def carrier_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    contracts = load_contracts(read_table(spark, data_dir, "carrier_rules"))
    return quality.carrier_code_variants(read_movement_log(spark, data_dir), contracts)


def orphan_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_legs(movements(spark, data_dir), "D")


def orphan_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_legs(movements(spark, data_dir), "A")


def carrier_switch_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carrier_switch_turnarounds(turnaround_pairs(spark, data_dir))


def cross_month_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cross_month_turnarounds(turnaround_pairs(spark, data_dir))


def arrival_after_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_after_departure(turnaround_pairs(spark, data_dir))


def delay_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.delay_reconciliation(departure_delays(spark, data_dir))


def handling_code_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.handling_code_flags(movements(spark, data_dir), codes_of(spark, data_dir))


# --------------------------------------------------------------------------- analytics

def billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest departure per id with delay metrics (the billing departures)."""
    return billing_departures(movements(spark, data_dir), codes_of(spark, data_dir))


def carrier_punctuality_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.carrier_punctuality_monthly(billing(spark, data_dir))


def delay_minutes_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.delay_minutes_by_code(billing(spark, data_dir), codes_of(spark, data_dir))


def handling_minutes_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.handling_minutes_by_station(billing(spark, data_dir))


def ground_time_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.ground_time_by_model(turnaround_pairs(spark, data_dir))


def early_arrival_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.early_arrival_histogram(arrivals_with_departures(spark, data_dir))


def hourly_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.hourly_delay_profile(billing(spark, data_dir))


def stand_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.stand_delay_profile(billing(spark, data_dir))


def route_delay_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.route_delay_ranking(billing(spark, data_dir))


def reconciliation_rate_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.reconciliation_rate_by_carrier(billing(spark, data_dir))


def top_delayed_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.top_delayed_turnarounds(turnaround_pairs(spark, data_dir),
                                              codes_of(spark, data_dir))


def year_over_year_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.year_over_year_delay(billing(spark, data_dir))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_delay_quantiles(billing(spark, data_dir))


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.approx_distinct_aircraft(billing(spark, data_dir))


def station_monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.station_monthly_overview(movements(spark, data_dir),
                                               read_table(spark, data_dir, "stations"))


def turn_rates_all(spark: SparkSession, data_dir: str) -> DataFrame:
    _, schemes, codes = rules(spark, data_dir)
    return aggregates.turn_rates_all(turnaround_pairs(spark, data_dir), codes, schemes)


def tiered_surcharge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    _, schemes, codes = rules(spark, data_dir)
    return aggregates.tiered_surcharge_all(departures_with_arrivals(spark, data_dir), codes, schemes)


def daytime_surcharge_all(spark: SparkSession, data_dir: str) -> DataFrame:
    _, schemes, _ = rules(spark, data_dir)
    return aggregates.daytime_surcharge_all(turnaround_pairs(spark, data_dir), schemes)


def surcharge_totals_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rate label of the Delta, Arkia and United reports for every month, in one job."""
    contracts, schemes, codes = rules(spark, data_dir)
    return aggregates.surcharge_totals_monthly(
        movements(spark, data_dir, raw_carrier=True), contracts, schemes, codes)


def late_departure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.late_departure_risk(billing(spark, data_dir))


def carrier_delay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real delay minutes per carrier and month split into handling, other declared and undeclared."""
    return aggregates.carrier_delay_attribution(billing(spark, data_dir))
