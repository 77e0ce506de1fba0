"""Reports that read the order lines, the largest table, once."""

import pytest

from vitrine.plans import jobs


@pytest.mark.parametrize(
    "report",
    [
        jobs.orphan_order_lines,
        jobs.attribute_sales,
        jobs.match_fresh_listings,
        jobs.listing_sell_through,
    ],
)
def test_order_lines_are_scanned_once(spark, sf0001, report):
    plan = report(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in plan.splitlines() if "Relation" in line and "line_status" in line]
    assert len(scans) == 1
