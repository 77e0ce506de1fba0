"""The report on the hand-sized marketplace, against results worked out by hand."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tests.golden import ORDERS, PARAMS, SHOPS, MANAGERS, marketplace
from vitrine.plans import kpis, scorecard
from vitrine.plans.params import ReportParams


def _scorecard(spark, **tables):
    rows = scorecard.shop_scorecard(marketplace(spark, **tables), PARAMS).collect()
    return {r["shop_id"]: r for r in rows}


def test_scorecard_rows(spark):
    card = _scorecard(spark)
    assert set(card) == {"s1", "s2", "s3", "s4", "s7"}
    expected = {
        "s1": ("Ana", "2017-03-02T09:00:00Z", 3, 2017, 1, 1, Decimal("150.50"), Decimal("230.50")),
        "s2": ("Zoé", "2017-12-10T10:00:00Z", 12, 2017, 1, 1, Decimal("25.25"), Decimal("25.25")),
        "s4": ("Zoé", "2018-02-01T10:00:00Z", 2, 2018, 0, 0, Decimal("150.50"), Decimal("230.50")),
        "s3": ("Ana", None, None, None, 0, 0, Decimal("0.00"), Decimal("0.00")),
        "s7": ("Lee", None, None, None, 0, 0, Decimal("0.00"), Decimal("0.00")),
    }
    columns = ("manager", "first_listed_at", "first_month", "first_year", "listings_m", "listings_prev", "gmv_m", "gmv_2m")
    for shop, values in expected.items():
        assert tuple(card[shop][c] for c in columns) == values, shop


def test_display_rows(spark):
    tables = marketplace(spark)
    display = scorecard.scorecard_display(scorecard.shop_scorecard(tables, PARAMS)).orderBy("position").collect()
    lines = [";".join(r[c] for c in scorecard.DISPLAY_COLUMNS) for r in display]
    assert lines == [
        's1;oak;pro;dealer;0.15;Oak, "Old" & Co;u1;a1;Ana;2017-03-02T09:00:00Z;3;2017;1;1;150,5;;230,5',
        "s2;elm;individual;0;0.25;Elm;u2;a2;Zoé;2017-12-10T10:00:00Z;12;2017;1;1;25,25;;25,25",
        "s4;ash;pro;dealer;0.15;Ash;u1;a2;Zoé;2018-02-01T10:00:00Z;2;2018;0;0;150,5;;230,5",
        "s3;0;pro;maker;0.20;0;u3;a1;Ana;0;0;0;0;0;0;;0",
        "s7;box;individual;0;0.25;Box;u7;a3;Lee;0;0;0;0;0;0;;0",
    ]
    assert [r["position"] for r in display] == [1, 2, 3, 4, 5]


def test_fresh_listing_sales(spark):
    tables = marketplace(spark)
    loose = {r["manager"]: r["fresh_sales"] for r in kpis.fresh_listing_sales(tables, PARAMS).collect()}
    strict = {r["manager"]: r["fresh_sales"] for r in kpis.fresh_listing_sales(tables, PARAMS, False).collect()}
    assert loose == {"Ana": 2, "Zoé": 5, "Lee": 0}
    assert strict == {"Ana": 2, "Zoé": 4, "Lee": 0}


def test_fresh_sales_by_shop_sums_to_managers(spark):
    tables = marketplace(spark)
    per_shop = kpis.fresh_sales_by_shop(tables, PARAMS).collect()
    totals = {}
    for r in per_shop:
        totals[r["manager"]] = totals.get(r["manager"], 0) + r["fresh_sales"]
    assert totals == {"Ana": 2, "Zoé": 5, "Lee": 0}


def test_order_count(spark):
    rows = kpis.monthly_order_count(marketplace(spark), PARAMS).collect()
    assert [(r["report_month"], r["order_count"]) for r in rows] == [(date(2018, 1, 1), 5)]


def test_cutoff_day_moves_the_month(spark):
    tables = marketplace(spark)
    before = ReportParams(date(2018, 2, 4), PARAMS.managers)
    after = ReportParams(date(2018, 2, 5), PARAMS.managers)
    assert before.month == date(2018, 1, 1) and after.month == date(2018, 2, 1)
    assert kpis.monthly_order_count(tables, before).first()["order_count"] == 5
    assert kpis.monthly_order_count(tables, after).first()["order_count"] == 0


def test_no_nulls_keeps_full_digits(spark):
    shops = [s for s in SHOPS if s[0] in ("s1", "s2")]
    card = _scorecard(spark, shops=shops)
    assert card["s1"]["first_year"] == 2017 and card["s2"]["first_month"] == 12


def _fails(frame) -> bool:
    try:
        frame.collect()
    except (PySparkException, Py4JJavaError):
        return True
    return False


def test_repeated_managed_shop_fails(spark):
    assert _fails(scorecard.shop_scorecard(marketplace(spark, shops=SHOPS + [SHOPS[0]]), PARAMS))
    assert _fails(scorecard.shop_scorecard(marketplace(spark, managers=MANAGERS + [MANAGERS[0]]), PARAMS))


def test_repeated_unmanaged_shop_does_not_fail(spark):
    card = _scorecard(spark, shops=SHOPS + [SHOPS[4]])
    assert len(card) == 5


def test_unparseable_summed_amount_fails(spark):
    # A made-up order line of the reporting month whose amount uses a decimal comma.
    bad = [o if o[0] != "o6" else (*o[:6], "12,5") for o in ORDERS]
    assert _fails(scorecard.shop_scorecard(marketplace(spark, orders=bad), PARAMS))


def test_unparseable_amount_outside_the_report_is_ignored(spark):
    # The same made-up amount on a cancelled line, which the report never sums.
    bad = [o if o[0] != "o4" else (*o[:6], "12,5") for o in ORDERS]
    assert len(scorecard.shop_scorecard(marketplace(spark, orders=bad), PARAMS).collect()) == 5


@pytest.mark.parametrize("months", [[date(2017, 12, 1), date(2018, 1, 1)]])
def test_many_months_equal_single_months(spark, months):
    tables = marketplace(spark)
    together = scorecard.shop_scorecards(tables, months, PARAMS.managers).collect()
    separately = []
    for m in months:
        separately += scorecard.shop_scorecards(tables, [m], PARAMS.managers).collect()
    assert sorted(together) == sorted(separately)


def test_fresh_sales_as_one_row_in_manager_order(spark):
    row = kpis.fresh_sales_row(marketplace(spark), PARAMS)
    assert row.columns == ["Ana", "Zoé", "Lee"]
    assert tuple(row.first()) == (2, 5, 0)


def test_month_slices_union_to_the_two_month_filter(spark):
    from vitrine.operators.filters import month_slice, union_months, valid_order_lines

    lines = valid_order_lines(marketplace(spark).order_lines)
    both = month_slice(lines, "ordered_at", [PARAMS.previous, PARAMS.month])
    stacked = union_months([month_slice(lines, "ordered_at", [m]) for m in (PARAMS.previous, PARAMS.month)])
    assert sorted(both.collect()) == sorted(stacked.collect())


def test_pivot_fills_an_absent_manager_with_zero(spark):
    from vitrine.operators.aggregates import pivot_managers

    counts = spark.createDataFrame([("Ana", 3), ("Zoé", 1)], "manager string, n bigint")
    row = pivot_managers(counts, ["Ana", "Zoé", "Lee"], "n")
    assert row.columns == ["Ana", "Zoé", "Lee"] and tuple(row.first()) == (3, 1, 0)


def test_calendar_rolls_january_back_to_december(spark):
    from vitrine.plans import steps

    # Made-up order dates on both sides of the cut-off day around a new year.
    orders = [(f"x{i}", at, "paid", "NEW", "K1", "u1", "1") for i, at in enumerate(
        ["2018-01-04 23:59:59", "2018-01-05 00:00:00", "2017-12-31 12:00:00"])]
    rows = {r["run_date"]: r for r in steps.report_calendar(marketplace(spark, orders=orders)).collect()}
    assert rows[date(2018, 1, 4)]["report_month"] == date(2017, 12, 1)
    assert rows[date(2018, 1, 4)]["previous_month"] == date(2017, 11, 1)
    assert (rows[date(2018, 1, 4)]["month_id"], rows[date(2018, 1, 4)]["month_name"]) == ("201712", "December")
    assert rows[date(2018, 1, 5)]["report_month"] == date(2018, 1, 1)
    assert rows[date(2018, 1, 5)]["previous_month"] == date(2017, 12, 1)
    assert rows[date(2018, 1, 5)]["month_id"] == "20181"


def test_unmanaged_shop_reasons(spark):
    from vitrine.plans import steps

    # A made-up extra shop whose manager id is not in the lookup.
    shops = SHOPS + [("s8", "pine", "pro", None, "0.1", "Pine", "u8", "a9")]
    rows = {r["shop_id"]: r["reason"] for r in steps.unmanaged_shops(marketplace(spark, shops=shops), PARAMS).collect()}
    assert rows == {"s5": "not_listed", "s6": "no_am_id", "s8": "unknown_am_id"}


def test_repeated_keys_report_shared_sellers(spark):
    from vitrine.plans import steps

    rows = [tuple(r) for r in steps.repeated_key_check(marketplace(spark), PARAMS).collect()]
    assert rows == [("shop_seller_id", "u1", 2)]
    repeated = steps.repeated_key_check(marketplace(spark, shops=SHOPS + [SHOPS[0]]), PARAMS).collect()
    assert ("managed_shop_id", "s1", 2) in [tuple(r) for r in repeated]
