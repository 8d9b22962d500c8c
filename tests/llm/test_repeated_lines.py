"""Lines that many documents share. All texts are made up for the tests."""

from collections import Counter
from pathlib import Path

import pytest

from tarmac.llm import repeated_lines
from tests.compare import compare, duck

SCHEMA = "doc_id long, text string, line string, hash string"
COMMON = "This line is in many documents"


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_same_as_sql(spark, data_root, size):
    path = f"{data_root}/{size}"
    con = duck(path)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    sql = Path(repeated_lines.__file__).with_suffix(".sql").read_text()
    found = repeated_lines.kept_text_digests(spark.read.parquet(f"{path}/documents.parquet"))
    assert found.where("n_dropped > 0").count() > 0
    assert not compare(found, con, sql)


def test_odd_rows(rows):
    docs = [(1, f"a\n  {COMMON.upper()}\r\nb\n"), (2, f"{COMMON}\n\n{COMMON}"), (3, f"{COMMON}\nlast\n{COMMON}"),
            (3, f"{COMMON}\nlast\n{COMMON}"), (3, f"other\n{COMMON}"), (None, COMMON), (None, f"x\n{COMMON}\t"),
            (4, None), (5, ""), (6, "short\n" * 3), (7, "short"), (8, "short"), (9, f"É{COMMON}")]
    long = "\n".join(f"line {i} of a very long text" if i % 100 else COMMON for i in range(20_000))
    found = repeated_lines.without_repeated_lines(rows([(*d, "c", "c") for d in [*docs, (0, long)]], SCHEMA))
    got = Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.where("doc_id is null or doc_id > 0").collect())
    assert got == Counter([
        (1, "a\nb\n", 4, 1), (2, "", 3, 2), *[(3, f"{COMMON}\nlast\n{COMMON}", 3, 0)] * 2, (3, f"other\n{COMMON}", 2, 0),
        (None, "", 1, 1), (None, "x", 2, 1), (4, "", 1, 0), (5, "", 1, 0), (6, "short\n" * 3, 4, 0), (7, "short", 1, 0),
        (8, "short", 1, 0), (9, f"É{COMMON}", 1, 0)])
    assert [r.n_dropped for r in found.where("doc_id = 0").collect()] == [200]


def test_two_documents_may_share_a_line(rows):
    found = repeated_lines.kept_text_digests(rows([(i, COMMON, None, None) for i in (1, 2)], SCHEMA))
    assert [r.n_dropped for r in found.collect()] == [0, 0]
    assert repeated_lines.kept_text_digests(rows([], SCHEMA)).collect() == []
