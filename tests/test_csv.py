import os
import tempfile

from churnlab.sources.csv import read_csv

# Made-up CSV rows with quoting, missing-value tokens and malformed lines.
AWKWARD = ["n,x,flag,answer,code,note,day",
           '1,1.5,True,yes,1d,"a ""b"", c",2020-01-01',
           "NA,,False,no,2d,N/A,2020-01-02",
           "3,NaN,True,yes,3f,null,2020-01-03",
           "",
           "4,2.5,True",
           "5,1,False,no,4d,x,2020-01-04,extra"]


def _write(spark, lines):
    folder = tempfile.mkdtemp(prefix="csv-", dir=spark.conf.get("spark.checkpoint.dir"))
    with open(os.path.join(folder, "data.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")
    return folder


def test_types_nulls_and_quotes(spark):
    rows, bad = read_csv(spark, _write(spark, AWKWARD), keep_malformed=True)
    assert dict(rows.dtypes) == {"n": "bigint", "x": "double", "flag": "boolean", "answer": "string",
                                 "code": "string", "note": "string", "day": "string"}
    out = rows.orderBy("code").collect()
    assert [r["n"] for r in out] == [1, None, 3]
    assert [r["x"] for r in out] == [1.5, None, None]
    assert out[0]["note"] == 'a "b", c'
    assert sorted(r["line"] for r in bad.collect()) == ["4,2.5,True", "5,1,False,no,4d,x,2020-01-04,extra"]


def test_export_file_matches_line_parser(spark, odd_dir):
    from pyspark.sql import functions as F
    from churnlab.sources import extract as E
    lines = spark.read.parquet(os.path.join(odd_dir, "extract_lines.parquet")).orderBy("line_no").collect()
    rows = read_csv(spark, _write(spark, [r["line"] for r in lines]))
    parsed, columns = E.parse_lines(spark.read.parquet(os.path.join(odd_dir, "extract_lines.parquet")))
    valid = parsed.where(F.col("status") == "valid")
    expected = E.typed(valid, E.infer_types(valid, columns)).drop("file_name", "line_no")
    assert rows.columns == expected.columns
    def key(r):
        return tuple((v is None, str(v)) for v in r)
    assert sorted(rows.collect(), key=key) == sorted(expected.collect(), key=key)


def test_files_are_read_by_their_own_headers(spark):
    # Made-up files: another column order, a further column, a lacking one, and a quoted name.
    folder = _write(spark, ["name,city,n", "Ann,Rome,1", "Bob,Oslo,2"])
    for name, lines in (("b.csv", ["n,city,name", "3,Bern,Cem", "4,Bern"]), ("c.csv", ["", 'name,"city","extra, more"', "Dee,Lima,x"]), ("d.csv", ["name,city,n", "Eve,Kiev,5"])):
        with open(os.path.join(folder, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    rows, bad = read_csv(spark, folder, keep_malformed=True)
    assert set(rows.columns) == {"name", "city", "n", "extra, more"} and dict(rows.dtypes)["n"] == "bigint"
    got = {r["name"]: (r["city"], r["n"], r["extra, more"]) for r in rows.collect()}
    assert got == {"Ann": ("Rome", 1, None), "Bob": ("Oslo", 2, None), "Cem": ("Bern", 3, None), "Dee": ("Lima", None, "x"), "Eve": ("Kiev", 5, None)}
    assert [r["line"] for r in bad.collect()] == ["4,Bern"]
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType
    few = read_csv(spark, folder, StructType([StructField("n", DoubleType()), StructField("city", StringType()), StructField("none", StringType())]))
    assert few.dtypes == [("n", "double"), ("city", "string"), ("none", "string")]
    assert sorted(r["n"] for r in few.where("n IS NOT NULL").collect()) == [1.0, 2.0, 3.0, 5.0]
