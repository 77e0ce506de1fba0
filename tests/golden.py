"""A hand-sized marketplace whose report results were worked out by hand.

All rows are made up for the tests. Run date 2018-01-20 (M = 2018-01, the month before
2017-12); listed managers Ana, Zoé and Lee.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from vitrine.plans.params import ReportParams
from vitrine.sources.tables import SCHEMAS, Marketplace

PARAMS = ReportParams(as_of=date(2018, 1, 20), managers=("Ana", "Zoé", "Lee"))

MANAGERS = [("a1", "Ana"), ("a2", "Zoé"), ("a3", "Lee"), ("a4", "Kim")]

SHOPS = [
    ("s1", "oak", "pro", "dealer", "0.15", 'Oak, "Old" & Co', "u1", "a1"),
    ("s2", "elm", "individual", None, "0.25", "Elm", "u2", "a2"),
    ("s3", None, "pro", "maker", "0.20", None, "u3", "a1"),
    ("s4", "ash", "pro", "dealer", "0.15", "Ash", "u1", "a2"),
    ("s5", "fir", "pro", "dealer", "0.15", "Fir", "u5", "a4"),
    ("s6", "yew", "individual", None, "0.25", "Yew", "u6", None),
    ("s7", "box", "individual", None, "0.25", "Box", "u7", "a3"),
]

PRODUCTS = [
    ("p1", "K1", "2017-03-02T09:00:00Z", "sold_out", "u1", "s1", "Oak", "80"),
    ("p2", "K2", "2017-12-31T23:59:59Z", "published", "u1", "s1", "Oak", "100"),
    ("p3", "K3", "2018-01-01T00:30:00+01:00", "accepted", "u1", "s1", "Oak", "50"),
    ("p4", None, "2018-01-09T10:00:00Z", "awaiting_crop", "u1", "s1", "Oak", "10"),
    ("p5", "K5", "2016-05-05T10:00:00Z", "draft", "u2", "s2", "Elm", "10"),
    ("p6", "K6", "2017-12-10T10:00:00Z", "removed", "u2", "s2", "Elm", "20"),
    ("p7", "K6", "2018-01-11T10:00:00Z", "removed_by_seller", "u2", "s2", "Elm", "20"),
    ("p8", "K8", "2018-01-12T10:00:00Z", "draft", "u3", "s3", None, "30"),
    ("p9", "K9", "2018-02-01T10:00:00Z", "published", "u1", "s4", "Ash", "40"),
    ("p10", "K10", "2018-01-03T10:00:00Z", "published", "u5", "s5", "Fir", "60"),
]

ORDERS = [
    ("o1", "2018-01-06 10:00:00", "paid", "SHIPPED", "K2", "u1", "100.50"),
    ("o1", "2018-01-06 10:00:00", "paid", "DELIVERED", "K6", "u2", "20.25"),
    ("o2", "2017-12-15 10:00:00", "paid", "TRANSFER_PROCESSED", "K1", "u1", "80"),
    ("o3", "2018-01-07 10:00:00", "paid", "ABORTED", "K3", "u1", "50"),
    ("o4", "2018-01-08 10:00:00", "paid", "CANCELLED", "K3", "u1", "999"),
    ("o5", "2018-01-08 10:00:00", "pending", "NEW", "K3", "u1", "999"),
    ("o6", "2018-01-10 10:00:00", "paid", "CONFIRMED", "K10", "u5", "60"),
    ("o7", "2017-11-30 23:59:59", "paid", "TRANSFER_REQUESTED", "K1", "u1", "999"),
    ("o8", "2018-01-13 10:00:00", "paid", "NEW", None, "u2", "5"),
    ("o9", "2018-01-14 10:00:00", "paid", "PENDING", "K8", "u3", None),
    (None, "2018-01-15 10:00:00", "paid", "NEW", "K1", "u6", "7"),
]


def order_line_rows(orders=ORDERS):
    """Order rows with a line id and a landing time ten minutes after the order."""
    rows = []
    for i, (number, at, status, line_status, sku, seller, gmv) in enumerate(orders, start=1):
        landed = datetime.fromisoformat(at) + timedelta(minutes=10)
        rows.append((i, number, at, status, line_status, sku, seller, gmv, landed))
    return rows


def marketplace(spark: SparkSession, managers=MANAGERS, shops=SHOPS, products=PRODUCTS, orders=ORDERS) -> Marketplace:
    return Marketplace(
        managers=spark.createDataFrame(managers, SCHEMAS["managers"]),
        shops=spark.createDataFrame(shops, SCHEMAS["shops"]),
        products=spark.createDataFrame(products, SCHEMAS["products"]),
        order_lines=spark.createDataFrame(order_line_rows(orders), SCHEMAS["order_lines"]),
    )
