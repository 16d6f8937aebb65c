"""Delimited files keep their text as it is, and rows of the wrong type are set aside."""

import os

from warcscope.plans.imports import import_collection_files
from warcscope.session import run_dir

TEXT = ' "quoted", with \\ backslash\\, outer spaces\r\nand lines\n\n\\N '


def test_rows_read_rejected_and_loaded(spark, tmp_path):
    def write(name, *parts):
        (tmp_path / name).mkdir()
        for k, part in enumerate(parts):
            (tmp_path / name / f"part-{k}.csv").write_bytes(part.encode())

    quoted = '"' + TEXT.replace('"', '""') + '"'
    write("webpages", "h1,20240101000000,a.example,http://a.example\nh1,20230101000000,,http://b.example\n", "h2,unknown,x,y\nh3,,x,y\nh4,12 ,x,y\nh5,1.5,x,y\n")
    write("content", f"h1,{quoted},230101000000\n", "h2,,5\nh1,later,230101000001\nh3,text,99999999999999999999\n")
    write("scores", "h1,Q1,0.5,1\nh1,Q1,0.7,0\nh2,Q1,n/a,1\nh3,Q1,NaN,1\nh4,Q1,1e999,1\nh5,,1.5E-3,1\nh6,Q1,,1\nh7,Q1,1d,1\n")
    write("vocab", 'Q1\tOne, two\nQ2\t"a\ttab"\nQ3\t\n')
    out = run_dir(spark, "import-test")
    report = {x.table_name: tuple(x)[1:] for x in import_collection_files(spark, str(tmp_path), out).collect()}
    assert report == {"webpages": (6, 4, 1, 1, len("h1http://b.example")), "content": (4, 1, 1, 2, len("h1h2" + TEXT)),
                      "scores": (8, 5, 1, 2, len("h1Q1h5")), "vocab": (3, 0, 0, 3, len("Q1Q2Q3One, twoa\ttab"))}
    texts = {x.hash: x.text for x in spark.read.parquet(os.path.join(out, "loaded", "content")).collect()}
    assert texts == {"h1": TEXT, "h2": ""}
    rejected = spark.read.parquet(os.path.join(out, "rejected", "scores")).collect()
    assert sorted((x.reason, x.column_name or "", x.fields[0]) for x in rejected) == [
        ("duplicate", "", "h1"), ("mistyped", "score", "h2"), ("mistyped", "score", "h3"), ("mistyped", "score", "h4"),
        ("mistyped", "score", "h6"), ("mistyped", "score", "h7")]
