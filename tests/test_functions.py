import datetime as dt

from pyspark.sql import functions as F

from strata.functions import cleaning as C


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_sale_date_layouts(spark):
    values = ["05-03-2023", "5/3/2023", "12/15/2023", "2023-03-05", "5-3-2023", "2/27/23", " 5/3/2023",
              "5/3/2023 ", "2/30/2023", "00/00/0000", "n/a", "TBD", "", None, "05-03-2023/1", "31-12-2023"]
    got = _one(spark, values, C.parse_sale_date)
    assert got == [dt.date(2023, 3, 5), dt.date(2023, 5, 3), dt.date(2023, 12, 15), None, None, None, None,
                   None, None, None, None, None, None, None, None, dt.date(2023, 12, 31)]


def test_int_truncates_toward_zero(spark):
    values = ["41", " 41", "45 ", "41.0", "99.9", "0.5", "-0.5", "-1", "+7", "2.5", "1,200", "N/A", "abc",
              "two", "", None, "2147483647", "2147483648", "-2147483648", "1e3", "12.", ".5"]
    got = _one(spark, values, C.parse_int)
    assert got == [41, 41, 45, 41, 99, 0, 0, -1, 7, 2, None, None, None, None, None, None, 2147483647, None,
                   -2147483648, None, None, None]


def test_text_strips_spaces_only(spark):
    # Made-up spellings as they occur in delivered files.
    values = [" male ", "Female\t", "Female ", "Beauté", "", None, "Électronique", "  "]
    got = _one(spark, values, C.standardize_text)
    assert got == ["MALE", "FEMALE\t", "FEMALE ", "BEAUTÉ", "", None, "ÉLECTRONIQUE", ""]


def test_bands(spark):
    prices = _one(spark, [99, 100, 499, 500, 0, None], C.price_category, "v int")
    assert prices == ["LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "LOW"]
    totals = _one(spark, [999, 1000, -50, 0], C.purchase_type, "v int")
    assert totals == ["REGULAR_PURCHASE", "BULK_PURCHASE", "REGULAR_PURCHASE", "REGULAR_PURCHASE"]
    ages = _one(spark, [18, 29, 30, 49, 50, 69], C.expected_age_group, "v int")
    assert ages == ["ADOLESCENT", "ADOLESCENT", "ADULT", "ADULT", "SENIOR", "SENIOR"]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
