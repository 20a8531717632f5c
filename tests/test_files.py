"""Lossless CSV export and the text line feed."""

from flock.sources import files
from flock.sources.posts import RAW_POST_SCHEMA, read_raw_posts


def test_csv_round_trip(spark, odd, tmp_path):
    raw = read_raw_posts(spark, odd)
    for sep in [",", "|"]:
        path = str(tmp_path / f"csv{ord(sep)}")
        files.write_csv(raw, path, sep)
        back = files.read_csv(spark, path, RAW_POST_SCHEMA, sep)
        assert raw.exceptAll(back).count() == 0 and back.exceptAll(raw).count() == 0


def test_csv_odd_strings(spark, tmp_path):
    # Made-up strings covering every character class the exporter must keep.
    vals = [None, "", " a ", "x,y|z", 'q"uo"te', "back\\slash", "l1\nl2", "cr\rlf\r\n", "\\N", "🔥", '""']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i long, s string")
    files.write_csv(df, str(tmp_path / "x"), "|")
    back = dict(files.read_csv(spark, str(tmp_path / "x"), df.schema, "|").collect())
    assert [back[i] for i in range(len(vals))] == vals


def test_text_lines(spark, odd, tmp_path):
    raw = read_raw_posts(spark, odd)
    path = str(tmp_path / "lines")
    files.write_text(files.text_lines(raw), path)
    got = sorted(r[0] for r in files.read_text(spark, path).collect())
    expected = sorted(t.replace("\r\n", " ").replace("\n", " ").replace("\r", " ")
                      for t in (r[0] for r in raw.select("tweet").collect()) if t is not None)
    assert got == expected
