import csv
import tempfile

from pyspark.sql import functions as F

from churnlab.plans import extract as X
from churnlab.sources import extract as E
from tests.oracle import duckdb_result


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, text in files.items() for i, line in enumerate(text)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


# Made-up export lines: quoting, missing tokens, a blank line and wrong widths.
AWKWARD = ["n,x,flag,answer,code,note,day",
           '1,1.5,True,yes,1d,"a ""b"", c",2020-01-01',
           "NA,,False,no,2d,N/A,2020-01-02",
           "3,NaN,True,yes,3f,null,2020-01-03",
           "",
           "4,2.5,True",
           "5,1,False,no,4d,x,2020-01-04,extra"]


def test_awkward_csv_types_and_quarantine(spark):
    rows, columns = E.parse_lines(_lines(spark, {"a.csv": AWKWARD}))
    assert columns == ["n", "x", "flag", "answer", "code", "note", "day"]
    valid = rows.where(F.col("status") == "valid")
    types = E.infer_types(valid, columns)
    assert types == {"n": "bigint", "x": "double", "flag": "boolean", "answer": "string",
                     "code": "string", "note": "string", "day": "string"}
    out = E.typed(valid, types).orderBy("line_no").collect()
    assert [r["n"] for r in out] == [1, None, 3]
    assert [r["x"] for r in out] == [1.5, None, None]
    assert out[0]["note"] == 'a "b", c' and out[1]["note"] is None and out[2]["note"] is None
    bad = {r["line_no"]: r["reason"] for r in E.quarantined(rows).collect()}
    assert bad == {5: "blank", 6: "wrong_width", 7: "wrong_width"}
    report = E.quality_report(rows, columns).first()
    assert (report["lines"], report["accepted"], report["blank"], report["wrong_width"]) == (7, 3, 1, 2)
    assert report["missing_cells"] == 5


def test_fields_match_python_csv(spark, odd_dir):
    lines = duckdb_result(odd_dir, "SELECT file_name, line_no, line FROM extract_lines")
    rows, columns = E.parse_lines(spark.createDataFrame(lines))
    got = {r["line_no"]: r for r in rows.where(F.col("status") == "valid").collect()}
    header = next(csv.reader([lines.loc[lines.line_no == 1, "line"].iloc[0]]))
    for _, rec in lines[lines.line_no > 1].iterrows():
        if not rec.line.strip():
            assert rec.line_no not in got
            continue
        fields = next(csv.reader([rec.line]))
        if len(fields) != len(header):
            assert rec.line_no not in got
            continue
        for name, value in zip(header, fields):
            expected = None if value == "" or value in E.MISSING_TOKENS else value
            assert got[rec.line_no][name] == expected, (rec.line_no, name)


def test_rerun_ingests_no_file_twice(spark):
    out = tempfile.mkdtemp(prefix="ingest-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = _lines(spark, {"a.csv": AWKWARD})
    assert X.ingest(spark, first, out).count() == 3
    assert X.ingest(spark, first, out).count() == 3
    both = _lines(spark, {"a.csv": AWKWARD, "b.csv": AWKWARD[:3]})
    table = X.ingest(spark, both, out)
    assert table.count() == 5
    assert dict(table.groupBy("file_name").count().collect()) == {"a.csv": 3, "b.csv": 2}


def test_ingest_and_report_match_sql(spark, small_dir, odd_dir):
    from tests.oracle import assert_same
    for d in (small_dir, odd_dir):
        assert_same(X.extract_csv_ingest(spark, d), duckdb_result(d, X.EXTRACT_CSV_INGEST_SQL))
        assert_same(X.extract_quality_report(spark, d), duckdb_result(d, X.EXTRACT_QUALITY_REPORT_SQL))


def test_fields_at_the_edges_and_of_any_length(spark):
    long = "a,b" * 70_000
    lines = ["a,b,c", ",x,", f'"{long}",1,2', '"say ""hi"", now",,"""q"""']
    rows, _ = E.parse_lines(_lines(spark, {"a.csv": lines}))
    got = {r["line_no"]: (r["status"], r["a"], r["b"], r["c"]) for r in rows.collect()}
    assert got[2] == ("valid", None, "x", None) and got[3] == ("valid", long, "1", "2")
    assert got[4] == ("valid", 'say "hi", now', None, '"q"')


def test_later_files_widen_and_add_columns(spark):
    out = tempfile.mkdtemp(prefix="ingest-", dir=spark.conf.get("spark.checkpoint.dir"))
    first = {"a.csv": ["n,big", "1,1234567890123456789", "2,5"]}
    table = X.ingest(spark, _lines(spark, first), out)
    assert dict(table.dtypes)["n"] == "bigint" and {r.big for r in table.collect()} == {1234567890123456789, 5}
    table = X.ingest(spark, _lines(spark, first | {"b.csv": ["n,big,new", "7.5,12345678901234567890,x"]}), out)
    got = {(r.file_name, r.line_no): (r.n, r.big, r.new) for r in table.collect()}
    assert got == {("a.csv", 2): (1.0, "1234567890123456789", None), ("a.csv", 3): (2.0, "5", None), ("b.csv", 2): (7.5, "12345678901234567890", "x")}
