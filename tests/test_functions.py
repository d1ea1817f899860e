"""Scalar behaviour of the calendar labels and the guarded ratios."""

from datetime import date

from pyspark.sql import functions as F

from clickcredit.functions import calendar
from clickcredit.functions.predicates import is_purchase


def _one(spark, expr, **cols):
    schema = ", ".join(f"{k} {v[1]}" for k, v in cols.items())
    df = spark.createDataFrame([tuple(v[0] for v in cols.values())], schema)
    return df.select(expr.alias("x")).first().x


def test_week_label_counts_blocks_from_new_year(spark):
    days = [date(2023, 1, 1), date(2023, 6, 3), date(2023, 6, 4), date(2023, 12, 31), date(2024, 1, 1)]
    df = spark.createDataFrame([(x,) for x in days] + [(None,)], "d date")
    got = [r.w for r in df.select(calendar.week_label("d").alias("w")).collect()]
    assert got == ["01", "22", "23", "53", "01", None]


def test_week_start(spark):
    df = spark.createDataFrame([(date(2023, 6, 4),), (date(2024, 1, 7),)], "d date")
    got = [r.s for r in df.select(calendar.week_start("d").alias("s")).collect()]
    assert got == [date(2023, 6, 4), date(2024, 1, 1)]


def test_other_labels(spark):
    df = spark.createDataFrame([(date(2023, 6, 1),)], "d date")
    r = df.select(
        calendar.day_label("d").alias("dd"),
        calendar.month_label("d").alias("mm"),
        calendar.year_label("d").alias("yy"),
    ).first()
    assert (r.dd, r.mm, r.yy) == ("01", "06", "2023")


def test_purchase_flag(spark):
    rows = [(142, None), (143, "Успешно реализовано"), (143, "Успешно реализовано "), (None, None), (143, "успешно реализовано")]
    df = spark.createDataFrame(rows, "s long, r string")
    got = [x.p for x in df.select(is_purchase("s", "r").alias("p")).collect()]
    assert got == [True, True, False, False, False]


def test_epoch_micros_ignores_session_zone(spark):
    from clickcredit.functions.ordering import epoch_micros

    df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t")
    prev = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(epoch_micros(F.col("t")).alias("m")).first().m
    finally:
        spark.conf.set("spark.sql.session.timeZone", prev)
    assert got == 1710037800000000
