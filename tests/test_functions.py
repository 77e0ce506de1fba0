from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vitrine.functions import (
    add_months,
    format_amount,
    month_id_label,
    month_name_label,
    parse_amount,
    previous_month,
    reporting_month,
    reporting_month_col,
    text_month,
    text_year,
)


@pytest.mark.parametrize(
    "as_of, expected",
    [
        (date(2018, 4, 3), date(2018, 3, 1)),
        (date(2018, 4, 5), date(2018, 4, 1)),
        (date(2018, 1, 4), date(2017, 12, 1)),
        (date(2018, 1, 31), date(2018, 1, 1)),
    ],
)
def test_reporting_month(as_of, expected):
    assert reporting_month(as_of) == expected


def test_previous_month_rolls_over_the_year():
    assert previous_month(date(2018, 1, 1)) == date(2017, 12, 1)
    assert add_months(date(2017, 11, 1), 3) == date(2018, 2, 1)


def test_column_periods_and_labels(spark):
    frame = spark.createDataFrame(
        [(date(2018, 4, 3), "2018-01-01T00:30:00+01:00"), (date(2018, 12, 5), "2017-12-31 23:59:59")],
        "run date, text string",
    )
    report = reporting_month_col(F.col("run"))
    rows = frame.select(
        report.alias("m"),
        month_id_label(report).alias("id"),
        month_name_label(report).alias("name"),
        text_year(F.col("text")).alias("y"),
        text_month(F.col("text")).alias("mo"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (date(2018, 3, 1), "20183", "March", 2018, 1),
        (date(2018, 12, 1), "201812", "December", 2017, 12),
    ]


def test_parse_amount_accepts_dot_decimals(spark):
    frame = spark.createDataFrame([("245.0",), ("49.00",), ("27",), ("-3.5",), (None,)], "t string")
    values = [r[0] for r in frame.select(parse_amount(F.col("t"))).collect()]
    assert [None if v is None else str(v) for v in values] == ["245.00", "49.00", "27.00", "-3.50", None]


@pytest.mark.parametrize("text", ["12,5", "n/a", "", "1 250.00", "EUR 35", "-", "1.255", " 5", ".5", "5."])
def test_parse_amount_rejects_other_text(spark, text):
    # Made-up malformed amount texts of the kinds the exports contain.
    frame = spark.createDataFrame([(text,)], "t string")
    with pytest.raises((PySparkException, Py4JJavaError)):
        frame.select(parse_amount(F.col("t"))).collect()


def test_format_amount(spark):
    frame = spark.createDataFrame(
        [("150.50",), ("100.00",), ("20.25",), ("0.00",), (None,), ("10000000.00",), ("-5.50",)],
        "t string",
    )
    rendered = [r[0] for r in frame.select(format_amount(F.col("t").cast("decimal(28,2)"))).collect()]
    assert rendered == ["150,5", "100,0", "20,25", "0", "0", "10000000,0", "-5,5"]


def test_amount_text_ends_with_its_digits(spark):
    from vitrine.functions.parsing import is_amount_text

    texts = spark.createDataFrame([("12",), ("12\n",), ("12.5\r\n",)], "text string")
    assert [row[0] for row in texts.select(is_amount_text(F.col("text"))).collect()] == [True, False, False]
