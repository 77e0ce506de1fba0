"""Properties on small random marketplaces: the report's pre-counted joins give the same
numbers as a brute-force count over the rows, however the input is partitioned."""

from datetime import datetime, timedelta
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.golden import PARAMS
from vitrine.plans import kpis, scorecard
from vitrine.sources.tables import SCHEMAS, Marketplace

SELLERS = ["u1", "u2", "u3"]
SKUS = ["K1", "K2", "K3", None]
DAYS = ["2017-11-20", "2017-12-05", "2017-12-28", "2018-01-02", "2018-01-15", "2018-02-01"]
ONLINE = ["published", "sold_out", "removed"]
OFFLINE = ["draft", "Published"]
LINE_STATES = ["SHIPPED", "ABORTED", "CANCELLED", "delivered"]

# Made-up marketplace: three listed managers, one unlisted, shops sharing sellers.
MANAGERS = [("a1", "Ana"), ("a2", "Zoé"), ("a3", "Lee"), ("a4", "Kim")]
SHOPS = [
    ("s1", None, "pro", None, "0.1", None, "u1", "a1"),
    ("s2", None, "pro", None, "0.1", None, "u1", "a2"),
    ("s3", None, "pro", None, "0.1", None, "u2", "a3"),
    ("s4", None, "pro", None, "0.1", None, "u3", "a4"),
]

products = st.lists(
    st.tuples(st.sampled_from(SKUS), st.sampled_from(DAYS), st.sampled_from(ONLINE + OFFLINE), st.sampled_from(["s1", "s2", "s3", "s4"])),
    max_size=12,
)
lines = st.lists(
    st.tuples(
        st.sampled_from(SKUS),
        st.sampled_from(DAYS),
        st.sampled_from(["paid", "pending"]),
        st.sampled_from(LINE_STATES),
        st.sampled_from(SELLERS + [None]),
        st.sampled_from(["10", "2.5", None]),
        st.integers(0, 2),
    ),
    max_size=14,
)


def _tables(spark, product_rows, line_rows, partitions):
    product_data = [
        (f"p{i}", sku, f"{day}T10:00:00Z", status, "u", shop, "n", "1")
        for i, (sku, day, status, shop) in enumerate(product_rows)
    ]
    line_data = []
    for i, (sku, day, order_status, line_status, seller, gmv, copies) in enumerate(line_rows):
        landed = datetime.fromisoformat(day) + timedelta(hours=1)
        for _ in range(copies + 1):
            line_data.append((i, f"o{i % 5}", f"{day} 09:00:00", order_status, line_status, sku, seller, gmv, landed))
    return Marketplace(
        managers=spark.createDataFrame(MANAGERS, SCHEMAS["managers"]).repartition(partitions),
        shops=spark.createDataFrame(SHOPS, SCHEMAS["shops"]).repartition(partitions),
        products=spark.createDataFrame(product_data, SCHEMAS["products"]).repartition(partitions),
        order_lines=spark.createDataFrame(line_data, SCHEMAS["order_lines"]).repartition(partitions),
    ), product_data, line_data


def _in_two_months(text):
    return text[:7] in ("2017-12", "2018-01")


def _valid(row):
    return row[3] == "paid" and row[4] in ("SHIPPED", "ABORTED")


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(product_rows=products, line_rows=lines, partitions=st.integers(1, 5))
def test_fresh_sales_and_gmv_match_brute_force(spark, product_rows, line_rows, partitions):
    tables, product_data, line_data = _tables(spark, product_rows, line_rows, partitions)
    managed = [(shop, seller, {"a1": "Ana", "a2": "Zoé", "a3": "Lee"}[am]) for shop, *_, seller, am in SHOPS if am != "a4"]
    fresh = [p for p in product_data if p[3] in ONLINE and _in_two_months(p[2])]
    expected = {"Ana": 0, "Zoé": 0, "Lee": 0}
    for line in line_data:
        if not (_valid(line) and _in_two_months(line[2])):
            continue
        for shop, seller, manager in managed:
            if line[6] == seller:
                expected[manager] += sum(1 for p in fresh if p[1] == line[5])
    got = {r["manager"]: r["fresh_sales"] for r in kpis.fresh_listing_sales(tables, PARAMS).collect()}
    assert got == expected

    card = {r["shop_id"]: r for r in scorecard.shop_scorecard(tables, PARAMS).collect()}
    assert set(card) == {shop for shop, _, _ in managed}
    for shop, seller, _ in managed:
        month = sum(
            (Decimal(l[7]) for l in line_data if _valid(l) and l[6] == seller and l[2][:7] == "2018-01" and l[7]),
            Decimal("0"),
        )
        both = sum(
            (Decimal(l[7]) for l in line_data if _valid(l) and l[6] == seller and _in_two_months(l[2]) and l[7]),
            Decimal("0"),
        )
        assert (card[shop]["gmv_m"], card[shop]["gmv_2m"]) == (month, both)
