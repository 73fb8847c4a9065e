import datetime as dt

from pyspark.sql import functions as F
from ledgerloom.functions.codes import STATE_CODES, map_code
from ledgerloom.functions.dates import anniversary_of, date_from_parts, format_date
from ledgerloom.functions.layout import Field, Layout, render_padded
from ledgerloom.functions.text import blank_if_null, fit, pad_left, pad_right, zero_pad


def one(spark, expr, data, schema):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr).collect()]


def test_padding_and_zero_pad(spark):
    df = spark.createDataFrame([("ab", 5), ("abcdefgh", -5), (None, None)], "s string, n bigint")
    out = df.select(
        pad_right(blank_if_null("s"), 4).alias("l"),
        pad_left(blank_if_null("s"), 4).alias("r"),
        fit(blank_if_null("s"), 4).alias("f"),
        zero_pad("n").alias("z"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("ab  ", "  ab", "ab  ", "00000000005"),
        ("abcdefgh", "abcdefgh", "abcd", "-0000000005"),
        ("    ", "    ", "    ", None),
    ]


def test_blank_if_null_zero_form(spark):
    got = one(spark, blank_if_null("n", zero_as_blank=True), [(0,), (7,), (None,)], "n int")
    assert got == ["", "7", ""]


def test_layout_render_and_parse_round_trip(spark):
    layout = Layout((Field("a", 1, 3), Field("b", 6, 4)), length=12)
    df = spark.createDataFrame([("xy", "long value"), (None, ".")], "a string, b string")
    lines = df.select(layout.render({"a": F.col("a"), "b": F.col("b")}).alias("line"))
    assert [r.line for r in lines.collect()] == ["xy   long   ", "     .      "]
    back = lines.select(*layout.parse("line")).collect()
    assert [tuple(r) for r in back] == [("xy", "long"), ("", "")]


def test_render_padded_never_cuts(spark):
    df = spark.createDataFrame([("abcdef", "x")], "a string, b string")
    line = df.select(render_padded([(F.col("a"), 3), (F.col("b"), 2)])).first()[0]
    assert line == "abcdefx "


def test_state_codes(spark):
    data = [(k,) for k in ["01", "08", "16", "17", "99", "", None]]
    assert one(spark, map_code("s", STATE_CODES, ""), data, "s string") == [
        "JOH", "PRK", "PUT", "", "", "", ""
    ]
    assert one(spark, map_code("s", STATE_CODES), data, "s string")[3:] == [None, None, None, None]


def test_date_from_parts_never_fails(spark):
    data = [(2023, 2, 30), (0, 0, 0), (2023, 13, 1), (2024, 2, 29), (2023, 2, 29), (98, 5, 1), (None, 1, 1),
            (2023, 4, 31), (9999, 12, 31), (10000, 1, 1)]
    got = one(spark, date_from_parts("y", "m", "d"), data, "y int, m int, d int")
    assert got == [None, None, None, dt.date(2024, 2, 29), None, dt.date(98, 5, 1), None, None,
                   dt.date(9999, 12, 31), None]


def test_anniversary_predicate(spark):
    data = [(2023, 3, 15), (2024, 3, 15), (2023, 3, 14), (2020, 2, 29), (2019, 2, 29)]
    df = spark.createDataFrame(data, "y int, m int, d int")
    kept = df.where(anniversary_of("y", "m", "d", dt.date(2024, 3, 15))).collect()
    assert [tuple(r) for r in kept] == [(2023, 3, 15)]
    leap = df.where(anniversary_of("y", "m", "d", dt.date(2024, 2, 29))).collect()
    assert [tuple(r) for r in leap] == [(2020, 2, 29)]
    assert df.where(anniversary_of("y", "m", "d", dt.date(2023, 2, 28))).count() == 0


def test_format_date(spark):
    assert one(spark, format_date("d"), [(dt.date(2024, 3, 5),)], "d date") == ["05-03-2024"]


def test_date_literals_for_early_years(spark):
    from ledgerloom.functions.dates import date_lit

    got = spark.range(1).select(date_lit(dt.date(97, 12, 2)), date_lit(dt.date(1, 1, 1)), date_lit(None)).first()
    assert tuple(got) == (dt.date(97, 12, 2), dt.date(1, 1, 1), None)
