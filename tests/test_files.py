"""Raw export files on disk: positional reading, header checks, round trips."""

import os

import pytest

from tarmac.plans.reports import report_input
from tarmac.sources.export_files import FIELD_POSITIONS, read_movement_files, read_text_files

WIDTH = 66


def _line(values: dict, width: int = WIDTH) -> str:
    fields = [f"junk{i}" for i in range(width)]
    for name, pos in FIELD_POSITIONS:
        if name in values:
            fields[pos] = values[name]
    return "\t".join(fields)


def _write(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")


def test_round_trip_pads_short_keeps_long_skips_blank_and_reads_na(spark, tmp_root):
    header = "\t".join(f"h{i}" for i in range(WIDTH))
    full = _line({"id": "R1", "carrier": "DL", "registration": '"REG1"', "atd": "NA"})
    short = "\t".join(["x"] * 40)
    long = _line({"id": "R3"}, WIDTH + 3)
    _write(tmp_root, "mvt_a.tsv", [header, full, "", short, long + "\r"])
    rows = {r["line_no"]: r for r in read_movement_files(spark, tmp_root).collect()}
    assert sorted(rows) == [2, 4, 5]
    assert rows[2]["id"] == "R1" and rows[2]["registration"] == "REG1" and rows[2]["atd"] is None
    assert rows[4]["id"] == "x" and rows[4]["sched_date"] is None and rows[4]["atd"] is None
    assert rows[5]["id"] == "R3" and rows[5]["atot"] == "junk42"


def test_narrow_header_raises_and_bad_names_raise(spark, tmp_root):
    _write(tmp_root, "mvt_b.tsv", ["\t".join(f"h{i}" for i in range(63)), _line({"id": "R1"}, 63)])
    with pytest.raises(IndexError):
        read_movement_files(spark, tmp_root)
    assert read_movement_files(spark, tmp_root, strict=False).count() == 0
    with pytest.raises(ValueError):
        read_movement_files(spark, tmp_root, names=["a"] * 20)


def test_other_positions_need_only_a_header_that_holds_them(spark, tmp_root):
    _write(tmp_root, "mvt_c.tsv", ["\t".join(f"h{i}" for i in range(10)), "\t".join(f"v{i}" for i in range(10))])
    got = read_movement_files(spark, tmp_root, positions=[("id", 5), ("carrier", 6)], names=["x", "y"])
    assert [(r["x"], r["y"]) for r in got.collect()] == [("v5", "v6")]
    with pytest.raises(IndexError):
        read_movement_files(spark, tmp_root, positions=[("id", 10)])


def test_large_files_are_read_in_blocks(spark, tmp_root):
    """Made-up lines; some are empty, some longer than a block, and two files share a name."""
    texts = {"a/x.tsv": [f"{i}" * (i % 7) for i in range(3000)] + ["é" * 3000, "", "end\r"], "b/x.tsv": ["one", "", "two"], "b/y.tsv": []}
    for name, lines in texts.items():
        folder, file = name.split("/")
        _write(f"{tmp_root}/{folder}", file, lines)
    with open(f"{tmp_root}/b/z.tsv", "w") as f:
        f.write("no line break")
    expected = {(n, i, x) for n, lines in texts.items() for i, x in enumerate(lines or [""], 1)} | {("b/z.tsv", 1, "no line break")}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    try:
        assert spark.read.text(f"{tmp_root}/a").rdd.getNumPartitions() > 10
        lines = read_text_files(spark, f"{tmp_root}/*")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = lines.collect()
    assert {("/".join(r.file_name.split("/")[-2:]), r.line_no, r.line) for r in got} == expected and len(got) == len(expected)


def test_files_of_one_name_are_judged_apart(spark, tmp_root):
    for folder, width in (("a", 63), ("b", WIDTH)):
        _write(f"{tmp_root}/{folder}", "mvt.tsv", ["\t".join(f"h{i}" for i in range(width)), _line({"id": folder}, WIDTH)])
    with pytest.raises(IndexError):
        read_movement_files(spark, f"{tmp_root}/*")
    assert [r.id for r in read_movement_files(spark, f"{tmp_root}/*", strict=False).collect()] == ["b"]


def test_report_input_requires_columns(spark):
    df = spark.createDataFrame([("R1", "D")], "id string, direction string")
    with pytest.raises(KeyError):
        report_input(df)


def test_rejected_files_are_quarantined(spark, data_root, tmp_root):
    from tarmac import jobs
    d = f"{data_root}/sf0.01"
    rows = jobs.load_movement_files(spark, d, quarantine_dir=f"{tmp_root}/rejected")
    rejected = spark.read.parquet(f"{tmp_root}/rejected").collect()
    checks = {r["file_name"]: r for r in jobs.file_header_check(spark, d).collect()}
    assert {r["file_name"] for r in rejected} == {f for f, r in checks.items() if not r["accepted"]}
    assert all(r["header_fields"] < 64 for r in rejected)
    kept = {r["file_name"] for r in rows.select("file_name").distinct().collect()}
    assert not kept & {r["file_name"] for r in rejected}


def test_command_line_runs_a_report(spark, data_root, tmp_root):
    from tarmac.__main__ import main
    assert main(["report", "report_delta", "--data", f"{data_root}/sf0.001", "--out", tmp_root]) == 0
    assert spark.read.parquet(f"{tmp_root}/Delays_DELTA").columns[-2:] == ["surcharge", "flagged"]
