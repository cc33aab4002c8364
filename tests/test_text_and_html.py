"""Callsign cleaning, airline codes and extraction of saved pages."""

from __future__ import annotations

from pyspark.sql import functions as F

from skytrace.functions.html import kept_page_rows
from skytrace.functions.text import airline_code, normalize_callsign


def test_normalize_callsign_edges(spark):
    cases = [
        ("VJC101  ", "VJC101"), ("", None), ("        ", None), ("\tVJC101", "VJC101"),
        ("\t\t", None), (None, None), ("A B ", "A B"), ("　X1 ", "X1"), ("\x0bab\x0c", "ab"),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    got = [r.n for r in df.select(normalize_callsign(F.col("c")).alias("n")).collect()]
    assert got == [want for _, want in cases]
    twice = df.select(normalize_callsign(normalize_callsign(F.col("c"))).alias("n")).collect()
    assert [r.n for r in twice] == got


def test_airline_code(spark):
    cases = [("VJC101  ", "VJC"), ("vjc101", "UNKNOWN"), ("VJ101", "UNKNOWN"), ("VJCA01", "UNKNOWN"),
             (None, "UNKNOWN"), ("  HVN9 ", "HVN"), ("ÄBC1", "UNKNOWN")]
    df = spark.createDataFrame([(c,) for c, _ in cases], "c string")
    assert [r.a for r in df.select(airline_code(F.col("c")).alias("a")).collect()] == [w for _, w in cases]


# A made-up saved page for the test: a header row, a six-cell row, and rows
# exercising each cell rule.
PAGE = (
    "<table><thead><tr><th>ICAO</th><th>Callsign</th></tr></thead><tbody>\n"
    "<tr><td>880001</td><td>VJC101 </td><td>Nation &amp; Isles</td><td>1</td>"
    "<td>105.80 E</td><td>21.2000</td><td>3000 m</td></tr>\n"
    "<tr><td>a</td><td>b</td><td>c</td><td>d</td><td>1.5</td><td>2.5</td></tr>\n"
    "<tr><td><b> 880002 </b></td><td>&nbsp;</td><td>X</td><td></td><td>-73.5</td><td>40.25</td><td>10,500</td></tr>\n"
    "<tr><td>880003</td><td>C</td><td>X</td><td></td><td>105</td><td>21.5</td><td>n/a</td></tr>\n"
    "<tr><td>880004</td><td>C</td><td>X</td><td></td><td>0.0</td><td>21.5</td><td>1</td></tr>\n"
    "<tr><td> </td><td>C</td><td>X</td><td></td><td>1.5</td><td>21.5</td><td>1</td></tr>\n"
    "<tr><td>880005</td><td>&lt;b&gt;</td><td>X</td><td></td><td>1.25</td><td>-2.5</td><td>-50</td></tr>\n"
    "</tbody></table>"
)


def test_page_rows(spark):
    df = spark.createDataFrame([(PAGE,)], "html string")
    rows = df.select(F.explode(kept_page_rows(F.col("html"))).alias("r")).select("r.*").collect()
    got = [(r.row_index, r.icao24, r.callsign, r.origin_country, r.longitude, r.latitude, r.altitude) for r in rows]
    assert got == [
        (1, "880001", "VJC101", "Nation & Isles", 105.8, 21.2, 3000.0),
        (3, "880002", None, "X", -73.5, 40.25, 10.0),
        (7, "880005", "<b>", "X", 1.25, -2.5, 50.0),
    ]


def test_page_without_table(spark):
    df = spark.createDataFrame([("<html><script>notice</script></html>",), (None,)], "html string")
    sizes = [r.n for r in df.select(F.size(kept_page_rows(F.col("html"))).alias("n")).collect()]
    assert sizes[0] == 0 and sizes[1] in (None, -1)


def test_normalize_callsign_matches_python_strip(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    spaces = [c for c in map(chr, range(0x3001)) if c.isspace()]
    text = st.text(alphabet=st.sampled_from(spaces + list("AB1 ​-")), max_size=12)

    every_space = [f"{c}X{c}" for c in spaces] + spaces

    @settings(max_examples=5, deadline=None)
    @given(st.lists(text, min_size=300, max_size=300))
    def check(values):
        values = values + every_space
        df = spark.createDataFrame([(v,) for v in values], "c string")
        got = [r.n for r in df.select(normalize_callsign(F.col("c")).alias("n")).collect()]
        assert got == [v.strip() or None for v in values]

    check()
