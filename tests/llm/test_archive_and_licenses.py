"""The archive's exact round trip, and licence texts in disguise."""

from base64 import b32encode
from hashlib import sha1
from textwrap import fill

from tarmac.llm import licenses, warc
from tarmac.plans.workspace import fresh_dir

PAGES = "page_id long, url string, html string, payload string"


def test_round_trip(spark, rows):
    pages = [(3, "http://a/", "<p>é</p>", "x"), (1, "http://b/\r\nX: y", "<p>é</p>", "x"), (2, None, None, None),
             (5, "u", "", None), (9, "v", "Content\r\n\r\nWARC/1.1\r\n", None), (None, "w", "<p>é</p>", None)]
    first = {"<p>é</p>": 1, "": 2}
    got = {(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
           for r in warc.archive_round_trip(rows(pages, PAGES)).collect()}
    expected = set()
    for page, _, html, _ in pages:
        data = (html or "").encode()
        refers = first.get(html or "") if page not in (1, 2, 9, None) else None
        expected.add((page, len(data), b32encode(sha1(data).digest()).decode(),
                      "response" if refers is None else "revisit", refers))
    assert got == expected
    assert warc.archive_round_trip(rows([], PAGES)).collect() == []


def test_records_and_store(spark, rows):
    path = fresh_dir(spark, "archive-test")
    warc.write_archive(rows([(i, "http://a/", "same" if i < 50 else "x", "") for i in range(60)], PAGES), path, 2)
    assert spark.read.parquet(path + "/payloads").count() == 2
    records = [bytes(r[0]) for r in warc.read_archive(spark, path).select(warc.warc_record()).collect()]
    assert sum(b"WARC-Type: revisit" in r for r in records) == 49  # payloads under two bytes are stored as responses
    for record in records:
        head, body = record.split(b"\r\n\r\n", 1)
        assert len(body) - 4 == int(head.rsplit(b"Content-Length: ", 1)[1])


def test_licenses(spark, rows):
    mit = licenses.LICENSE_TEXTS["MIT"]
    docs = rows([(1, "Copyright (c) 2020 Someone\n\n" + mit.upper().replace(",", " ,")), (2, mit + " And more."),
                 (3, "Some text.\n  released under the mit Licence!\nReleased under the MIT License."), (4, None), (5, ""),
                 (6, "..."), (7, "Licensed under CC BY-NC 4.0."), (8, "I like the MIT License.")], "doc_id long, text string")
    found = sorted(map(tuple, licenses.scan_licenses(docs, licenses.known_licenses(spark)).collect()), key=str)
    assert found == [(1, "MIT", None), (3, "MIT", 2), (7, "CC-BY-NC-4.0", None)]
    own = rows([("Mine", "My own terms"), ("Empty", "")], "license string, text string")
    assert licenses.scan_licenses(rows([(1, "MY OWN TERMS")], "doc_id long, text string"), own).collect()[0][1] == "Mine"
    assert licenses.scan_licenses(docs.limit(0), own).collect() == []


def test_whole_licenses_in_other_layouts(spark, rows):
    """Every licence text, as it is, without its title, and with other line breaks."""
    docs, expected = [], set()
    for spdx, text in licenses.LICENSE_TEXTS.items():
        bare = licenses.license_variants(spdx)[0]
        forms = [text, "Copyright 2020 Someone\nAll rights reserved.\n\n" + bare]
        # The GPL family has a sentence in the paragraph of its copyright line, whose end other breaks would hide.
        if "GPL" not in spdx:
            forms += ["\n\n".join(fill(" ".join(p.split()), width) for p in bare.split("\n\n")) for width in (50, 64, 10_000)]
        for form in forms:
            expected.add((len(docs), spdx))
            docs.append((len(docs), form))
    found = licenses.scan_licenses(rows(docs, "doc_id long, text string"), licenses.known_licenses(spark)).where("line is null")
    assert {(r.doc_id, r.license) for r in found.collect()} == expected
    assert {s for _, s in expected} >= {"MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "BSD-3-Clause"}
