"""Asking prices, restated KPIs and the month's reconciliation, worked out by hand on made-up rows."""

from datetime import date, datetime
from decimal import Decimal

from tests.golden import PARAMS, marketplace
from vitrine.operators.asof import latest_not_after
from vitrine.plans import restatement
from vitrine.plans.discounts import shop_discounts
from vitrine.plans.reconciliation import gmv_reconciliation
from vitrine.plans.scorecard import shop_scorecard


def test_latest_record_not_after_each_event(spark):
    records = [("k", date(2018, 1, 1), "p1", 1), ("k", date(2018, 1, 5), "p2", 2), ("k", date(2018, 1, 5), "p3", None), (None, date(2018, 1, 1), "p4", 4), ("m", None, "p5", 5)]
    events = [(1, "k", date(2017, 12, 31)), (2, "k", date(2018, 1, 4)), (3, "k", date(2018, 1, 5)), (4, "k", date(2019, 1, 1)), (5, None, date(2018, 1, 1)), (6, "m", date(2018, 1, 1)), (7, "k", None), (4, "k", date(2019, 1, 1))]
    found = latest_not_after(
        spark.createDataFrame(events, "id int, k string, at date"), spark.createDataFrame(records, "k string, since date, name string, price int"), "k", "at", "since", "name", ["name", "price"]
    )
    got = sorted((r.id, r._found, r.name, r.price) for r in found.collect())
    nothing = (False, None, None)
    assert got == [(1, *nothing), (2, True, "p1", 1), (3, True, "p3", None), (4, True, "p3", None), (4, True, "p3", None), (5, *nothing), (6, *nothing), (7, *nothing)]


def test_discounts_take_the_listing_of_the_time(spark):
    products = [
        ("p1", "K1", "2018-01-01T10:00:00Z", "published", "u1", "s1", None, "100"),
        ("p2", "K1", "2018-02-01T10:00:00Z", "published", "u1", "s1", None, "50"),
        ("p3", "K1", "2018-02-01T09:00:00Z", "sold_out", "u1", "s2", None, "80"),
        ("p4", "K1", "2018-02-20T09:00:00Z", "draft", "u1", "s1", None, "1"),
        ("p5", "K2", "2018-01-01T10:00:00Z", "published", "u1", "s1", None, None),
        ("p6", "K2", "2017-01-01T10:00:00Z", "published", "u1", "s1", None, "9"),
    ]

    def sale(sku, day, gmv, status="paid"):
        return ("o", f"{day} 10:00:00", status, "NEW", sku, "u1", gmv)

    orders = [
        sale("K1", "2017-12-31", "90"),
        sale("K1", "2018-01-31", "75"),
        sale("K1", "2018-01-31", "100.00"),
        sale("K1", "2018-02-01", "60"),
        sale("K1", "2018-03-01", "20"),
        sale("K1", "2018-03-01", "0"),
        sale("K1", "2018-03-01", "n/a", "pending"),
        sale("K2", "2018-03-01", "5"),
        sale(None, "2018-03-01", "5"),
    ]
    tables = marketplace(spark, products=products, orders=orders)
    repeated = type(tables)(tables.managers, tables.shops, tables.products, tables.order_lines.union(tables.order_lines))
    for one in (tables, repeated):
        rows = {r.shop_id: (r.priced_lines, r.discounted_lines, r.mean_discount) for r in shop_discounts(one).collect()}
        assert rows == {"s1": (2, 1, 0.25), "s2": (2, 2, 0.5)}


def test_every_line_has_one_outcome(spark):
    orders = [
        ("o1", "2018-01-06 10:00:00", "paid", "SHIPPED", "K", "u1", "10.50"),
        ("o1", "2018-01-06 10:00:00", "paid", "SHIPPED", "K", "u1", "10.50"),
        ("o2", "2018-01-06 10:00:00", "paid", "NEW", "K", "u2", None),
        ("o3", "2018-01-06 10:00:00", "paid", "NEW", "K", "u5", "3"),
        ("o4", "2018-01-06 10:00:00", "paid", "NEW", "K", "nobody", "4"),
        ("o5", "2018-01-06 10:00:00", "paid", "NEW", "K", None, "5"),
        ("o6", "2018-01-06 10:00:00", "paid", "CANCELLED", "K", None, "n/a"),
        ("o7", "2018-01-06 10:00:00", "Paid", "NEW", "K", "u1", "12,5"),
        ("o8", "2018-02-06 10:00:00", "paid", "NEW", "K", "u1", "99"),
    ]
    tables = marketplace(spark, orders=orders)
    rows = {r.outcome: tuple(r)[1:] for r in gmv_reconciliation(tables, PARAMS).collect()}
    # u1 owns two managed shops, and the scorecard credits its sales to both.
    assert rows == {
        "not_paid": (1, None, 0),
        "dropped_line": (1, None, 0),
        "no_seller": (1, Decimal(5), 0),
        "no_shop": (1, Decimal(4), 0),
        "unmanaged": (1, Decimal(3), 0),
        "credited": (3, Decimal(21), Decimal(42)),
    }
    assert sum(r.gmv_m for r in shop_scorecard(tables, PARAMS).collect()) == 42


def test_late_lines_restate_their_month_and_the_next(spark, scratch):
    products = [("p1", "K1", "2018-01-02T10:00:00Z", "published", "u1", "s2", None, "80")]
    orders = [("o1", "2018-01-06 10:00:00", "paid", "NEW", "K1", "u2", "10"), ("o2", "2018-01-07 10:00:00", "paid", "NEW", "K1", "u2", "10"), ("o3", "2018-02-07 10:00:00", "paid", "NEW", None, "u9", "10")]
    tables = marketplace(spark, products=products, orders=orders)
    lines = tables.order_lines.toPandas()

    def with_landing(*landed):
        lines["synced_at"] = [datetime.fromisoformat(day) for day in landed]
        return type(tables)(tables.managers, tables.shops, tables.products, spark.createDataFrame(lines, tables.order_lines.schema))

    table = restatement.restated_kpi_table(spark, f"{scratch}/kpis")
    restatement.publish_restated_history(with_landing("2018-01-06", "2018-02-05", "2018-02-07"), ["Zoé"], table)
    january, february = date(2018, 1, 1), date(2018, 2, 1)
    expected = {
        (january, "Zoé"): (1, 2, True),
        (january, None): (1, 2, True),
        (february, "Zoé"): (2, 2, False),
        (february, None): (1, 1, False),
    }

    def rows():
        return {(r.report_month, r.manager): (r.first_value, r.republished_value, r.restated) for r in restatement.restated_kpis(table).collect()}

    assert rows() == expected
    # Publishing again keeps what was first published.
    restatement.publish_restated_history(with_landing("2018-03-06", "2018-03-06", "2018-03-07"), ["Zoé"], table)
    assert rows() == expected
