"""Record parsing on hand-written landed pieces with the dirty cases of real files.

All molecule texts here are made up for the test.
"""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from calibra.functions import records as R
from calibra.sources import sdf


def _record(title, cls=None, extra=""):
    body = (f"{title}\n  prog\n\n  2  1  0  0  0  0  0  0  0  0999 V2000\n"
            "    0.0000    0.0000    0.0000 C   0  0  0  0  0  0  0  0  0  0  0  0\n"
            "    1.5000    0.0000    0.0000 O   0  0  0  0  0  0  0  0  0  0  0  0\n"
            "  1  2  1  0\nM  END\n")
    if cls is not None:
        body += f">  <class>\n{cls}\n\n"
    return body + extra + ">  <n>\n1\n\n"


def _pieces(spark, items):
    t = datetime.datetime(2026, 3, 1)
    rows = [(i, path, chunk, text, t) for i, (path, chunk, text) in enumerate(items)]
    return spark.createDataFrame(rows, "text_id bigint, path string, chunk int, text string, landed_at timestamp")


def test_dirty_files(spark):
    plain = _record("a1", "1") + "$$$$\n" + _record("a2", "-1") + "$$$$\n"
    crlf = (_record("b1", "1") + "$$$$\n" + _record("b2", "-1") + "$$$$\n").replace("\n", "\r\n")
    blank_after = _record("c1", "1") + "$$$$\n\n" + _record("c2", "-1") + "$$$$\n\n"
    no_final = _record("d1", "-1") + "$$$$\n" + _record("d2", "1")
    odd_labels = (_record("e1", "10") + "$$$$\n" + _record("e2", "active") + "$$$$\n"
                  + _record("e3") + "$$$$\n" + _record("e4", " 1") + "$$$$\n" + _record("e5", "") + "$$$$\n")
    pcs = _pieces(spark, [("/x/p/A.sdf", 0, plain), ("/x/p/B.v2.sdf", 0, crlf), ("/x/q/C.sdf", 0, blank_after),
                          ("/x/q/D.sdf", 0, no_final), ("/x/q/E.sdf", 0, odd_labels)])
    kept = {(r.name, r.title): r for r in sdf.records_from_pieces(pcs).collect()}
    assert {k: r.label for k, r in kept.items()} == {
        ("A", "a1"): "1", ("A", "a2"): "-1", ("B", "b1"): "1", ("B", "b2"): "-1",
        ("C", "c1"): "1", ("C", "c2"): "-1", ("D", "d1"): "-1", ("D", "d2"): "1", ("E", "e1"): "1"}
    assert all("\r" not in r.record and r.record.startswith(r.title) for r in kept.values())
    rejects = {r.title: r.reason for r in sdf.rejects_from_pieces(pcs).collect()}
    assert rejects == {"e2": "bad_label", "e3": "no_class", "e4": "bad_label", "e5": "bad_label"}


def test_pieces_of_one_file(spark):
    first = _record("m1", "1") + "$$$$\n\n" + _record("m2", "-1") + "$$$$\n"
    second = "\n" + _record("m3", "1") + "$$$$\n"
    pcs = _pieces(spark, [("/y/F.sdf", 1, second), ("/y/F.sdf", 0, first)])
    got = sorted((r.title, r.label) for r in sdf.records_from_pieces(pcs).collect())
    assert got == [("m1", "1"), ("m2", "-1"), ("m3", "1")]


def test_repeats_are_kept_as_occurrences(spark):
    text = _record("r1", "1") + "$$$$\n" + _record("r1", "1") + "$$$$\n"
    pcs = _pieces(spark, [("/z/G.sdf", 0, text)])
    rows = sdf.records_from_pieces(pcs, with_id=True).collect()
    assert len(rows) == 2 and len({(r.text_id, r.pos) for r in rows}) == 2


def test_written_files_read_back(spark, tmp_path):
    from calibra.sinks.records import write_record_sets
    text = _record("w1", "1") + "$$$$\n" + _record("w2", "-1") + "$$$$\n"
    recs = sdf.records_from_pieces(_pieces(spark, [("/w/H.sdf", 0, text)]))
    out = str(tmp_path / "sets")
    write_record_sets(recs, out, ["name"])
    back = sdf.kept(sdf.read_record_files(spark, out))
    assert sorted((r.name, r.title, r.label, r.record) for r in back.collect()) == \
        sorted((r.name, r.title, r.label, r.record) for r in recs.collect())


def test_class_lines_and_blank_texts(spark):
    cases = {">  <class>\n1\nx": (True, "1", False), "a\n>  <class>": (True, "", False), "a\n>  <class>\n\n1": (True, "", False),
             "a >  <class>\n1": (False, "", False), "a\n>  <class> \n1": (False, "", False),
             "a\n>  <class>\n-1\n>  <class>\n1": (True, "-1", False),
             "": (False, "", True), " \t\n\r\n": (False, "", True), " \u2028": (False, "", True), "\u2028 ": (False, "", False)}
    x = F.col("x")
    rows = spark.createDataFrame([(k,) for k in cases], "x string").select(x, R.has_class(x), R.class_value(x), R.is_blank(x))
    assert {r[0]: tuple(r)[1:] for r in rows.collect()} == cases


def test_line_breaks_after_a_marker(spark):
    texts = ["a", "\na", "\n\na", "\n\n\na", "", "\n", "é\n"]
    rows = spark.createDataFrame([(k,) for k in texts], "x string").select(R.strip_after_marker(F.col("x"))).collect()
    assert [r[0] for r in rows] == ["a", "a", "a", "\na", "", "", "é\n"]
