"""Column expressions on small hand-made values."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.functions import age_at, parse_date, parse_money


def _one(spark, expr, value, kind):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_parse_date_accepts_only_real_month_day_year_dates(spark):
    cases = {
        "1/5/2020": dt.date(2020, 1, 5),
        "01/05/2020": dt.date(2020, 1, 5),
        "2/29/2020": dt.date(2020, 2, 29),
        "2/30/2019": None,
        "13/13/2020": None,
        "29/2/1990": None,
        "2018-07-04": None,
        "00/00/0000": None,
        "12/31/20199": None,
        " 1/5/2020": None,
        "": None,
        "soon": None,
        None: None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_date, text, "string") == want, text


def test_age_reaches_a_leap_day_birthday_on_the_first_of_march(spark):
    born = dt.date(2000, 2, 29)
    df = spark.createDataFrame([(born,)], "b date")
    assert df.select(age_at("b", dt.date(2021, 2, 28))).first()[0] == 20
    assert df.select(age_at("b", dt.date(2021, 3, 1))).first()[0] == 21
    assert df.select(age_at("b", "2024-02-29")).first()[0] == 24
    assert spark.createDataFrame([(None,)], "b date").select(age_at("b", "2022-01-01")).first()[0] is None


def test_money_text(spark):
    cases = {
        "$1,234.50 ": Decimal("1234.50"),
        "$12.5": Decimal("12.50"),
        "$1,200": Decimal("1200.00"),
        "$0.00": Decimal("0.00"),
        "tbd": None,
        "$--": None,
        "": None,
        None: None,
        "$123,456,789,012.00": None,
    }
    for text, want in cases.items():
        assert _one(spark, parse_money, text, "string") == want, text
    stripped = {"$1,234.50 ": Decimal("123450"), "$12.5": Decimal("125"), "$1,200": Decimal("1200"), "tbd": None}
    for text, want in stripped.items():
        assert _one(spark, lambda c: parse_money(c, keep_point=False), text, "string") == want, text
