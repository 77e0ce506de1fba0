import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.golden import PARAMS, marketplace
from vitrine.sinks import publish
from vitrine.sources.landing import Extract, land_extract_snapshot, read_landed
from vitrine.sources.schema_check import csv_headers, validate_extract_schema

# Made-up shop rows with quoted commas, doubled quotes, a line break, blanks and NA tokens.
SHOP_CSV = (
    "_id,slug,shopType,proType,commissionRate,displayName,user,accountManager,notes\n"
    's1,oak,pro,dealer,0.15,"Oak, ""Old"" & Co",u1,a1,x\n'
    's2,,individual,,0.25,"two\nlines",u2,a2,x\n'
    "s3,NA,pro,maker,15%,  padded  ,u3,null,x\n"
    "s4,ash,Pro,N/A,0,2,Ash,u1,,x\n"
)


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as handle:
        handle.write(text)
    return path


def test_header_report(spark, scratch):
    path = _write(os.path.join(scratch, "shops.csv"), "shop_id,slug,notes\ns1,oak,x\n")
    report = validate_extract_schema(spark, {"shops": csv_headers(spark, path)}).collect()
    status = {r["column_name"]: r["status"] for r in report}
    assert status["shop_id"] == "ok" and status["am_id"] == "missing" and status["notes"] == "extra"


def test_publishing_a_month_twice_equals_once(spark, scratch):
    tables = marketplace(spark)
    table = publish.scorecard_table(spark, os.path.join(scratch, "card"))
    months = [date(2017, 12, 1), date(2018, 1, 1)]
    publish.publish_scorecards(tables, months, PARAMS.managers, table)
    once = sorted(table.read().collect())
    publish.publish_scorecards(tables, [date(2018, 1, 1)], PARAMS.managers, table)
    assert sorted(table.read().collect()) == once
    assert table.read().groupBy("report_month", "shop_id").count().where("count > 1").count() == 0


def test_empty_month_replaces_stale_rows(spark, scratch):
    tables = marketplace(spark)
    table = publish.scorecard_table(spark, os.path.join(scratch, "card"))
    publish.publish_scorecards(tables, [date(2018, 1, 1)], PARAMS.managers, table)
    nobody = ("Nobody",)
    publish.publish_scorecards(tables, [date(2018, 1, 1)], nobody, table)
    assert table.read().count() == 0


def test_backfill_resumes_without_redoing_months(spark, scratch):
    tables = marketplace(spark)
    months = [date(2017, 10, 1), date(2017, 11, 1), date(2017, 12, 1), date(2018, 1, 1)]
    table = publish.scorecard_table(spark, os.path.join(scratch, "card"))
    publish.backfill_scorecards(tables, months[:2], PARAMS.managers, table, months_per_step=1)
    first_runs = table.committed_months()
    steps = publish.backfill_scorecards(tables, months, PARAMS.managers, table, months_per_step=1)
    assert [s.months for s in steps] == [(months[2],), (months[3],)]
    assert {m: table.committed_months()[m] for m in months[:2]} == first_runs
    straight = publish.scorecard_table(spark, os.path.join(scratch, "straight"))
    publish.backfill_scorecards(tables, months, PARAMS.managers, straight)
    assert sorted(table.read().collect()) == sorted(straight.read().collect())


def test_export_round_trip(spark, scratch):
    from vitrine.plans import scorecard

    display = scorecard.scorecard_display(scorecard.shop_scorecard(marketplace(spark), PARAMS))
    path = publish.export_display(display, os.path.join(scratch, "export"))
    with open(path, encoding="utf-8") as handle:
        header = handle.readline().rstrip("\n")
    assert header == ";".join(scorecard.DISPLAY_COLUMNS)
    back = sorted(tuple(r) for r in publish.read_export(spark, path).collect())
    assert back == sorted(tuple(r) for r in display.collect())


def test_monthly_report_fails_before_publishing(spark, scratch):
    from tests.golden import SHOPS

    tables = marketplace(spark, shops=SHOPS + [SHOPS[0]])
    with pytest.raises(Exception):
        publish.monthly_report(tables, PARAMS, os.path.join(scratch, "out"))
    assert publish.scorecard_table(spark, os.path.join(scratch, "out", "scorecard")).committed_months() == {}


def test_write_metrics_counts_cells(spark, scratch):
    tables = marketplace(spark)
    table = publish.scorecard_table(spark, os.path.join(scratch, "card"))
    staged = publish.publish_scorecards(tables, [PARAMS.month], PARAMS.managers, table)
    row = publish.write_metrics(PARAMS.month, staged).first()
    assert (row["rows_written"], row["cells_written"]) == (5, 85)
    assert table.read().where(F.col("report_month") == PARAMS.month).count() == 5


def test_missing_table_column_names_every_missing_column(spark, sf0001, scratch):
    from vitrine.sources.tables import MissingTableColumnsError, read_table

    folder = os.path.join(scratch, "tables")
    spark.read.parquet(f"{sf0001}/shops.parquet").drop("am_id", "slug").write.parquet(f"{folder}/shops.parquet")
    with pytest.raises(MissingTableColumnsError, match="am_id"):
        read_table(spark, folder, "shops")


def test_monthly_report_publishes_every_output(spark, scratch):
    out = os.path.join(scratch, "out")
    rows = publish.monthly_report(marketplace(spark), PARAMS, out)
    assert rows.count() == 5
    metrics = publish.write_metrics_table(spark, os.path.join(out, "write_metrics")).read().collect()
    assert [(r["report_month"], r["rows_written"], r["cells_written"]) for r in metrics] == [(PARAMS.month, 5, 85)]
    kpi = publish.kpi_history_table(spark, os.path.join(out, "kpi_history")).read()
    assert kpi.count() == 4
    again = publish.monthly_report(marketplace(spark), PARAMS, out)
    assert sorted(again.collect()) == sorted(rows.collect())
    assert kpi.count() == 4


def test_export_quotes_separators_quotes_and_line_breaks(spark, scratch):
    from tests.golden import SHOPS
    from vitrine.plans import scorecard

    # Made-up display names that need quoting in a ;-separated file.
    odd_names = {"s1": 'A;B "quoted"', "s2": "two\nlines", "s7": "  padded  "}
    shops = [(s[0], s[1], s[2], s[3], s[4], odd_names.get(s[0], s[5]), s[6], s[7]) for s in SHOPS]
    display = scorecard.scorecard_display(scorecard.shop_scorecard(marketplace(spark, shops=shops), PARAMS))
    path = publish.export_display(display, os.path.join(scratch, "export"))
    with open(path, encoding="utf-8") as handle:
        text = handle.read()
    assert '"A;B ""quoted"""' in text and '"two\nlines"' in text
    back = {r["shop_id"]: r for r in publish.read_export(spark, path).collect()}
    assert {k: back[k]["display_name"] for k in odd_names} == odd_names
    assert sorted(tuple(r) for r in back.values()) == sorted(tuple(r) for r in display.collect())


def test_a_month_has_one_current_export_in_position_order(spark, scratch):
    month = PARAMS.month
    assert publish.current_export(spark, scratch, month) is None
    publish.monthly_report(marketplace(spark), PARAMS, scratch)
    first = publish.current_export(spark, scratch, month)
    rows = publish.monthly_report(marketplace(spark), PARAMS, scratch).count()
    second = publish.current_export(spark, scratch, month)
    assert first != second
    # A run that fails before its commit leaves the current export as it is.
    os.makedirs(os.path.join(scratch, "export", f"report_month={month}", "run=zz"))
    assert publish.current_export(spark, scratch, month) == second
    assert publish.read_export(spark, second).count() == rows


def _shops_in_parts(folder):
    """A shops extract of two part files with a header each."""
    header, *_ = SHOP_CSV.splitlines()
    os.makedirs(os.path.join(folder, "shops.csv"))
    _write(os.path.join(folder, "shops.csv", "part-0.csv"), SHOP_CSV.replace("0,2,Ash", '"0,2",Ash'))
    _write(os.path.join(folder, "shops.csv", "part-1.csv"), f'{header}\ns5,elm,pro,maker,1,"three\nlines",u4,a1,x\n')


def test_an_extract_may_be_a_folder_of_part_files(spark, scratch):
    _shops_in_parts(scratch)
    landed = land_extract_snapshot(spark, scratch, f"{scratch}/snapshots", date(2018, 4, 3), [Extract("shops")])
    assert [tuple(row) for row in landed.collect()] == [("shops", "landed", 5)]
    names = {r["_id"]: r["displayName"] for r in read_landed(spark, f"{scratch}/snapshots", date(2018, 4, 3), "shops").collect()}
    assert names["s2"] == "two\nlines" and names["s5"] == "three\nlines"


def test_headers_of_part_files_are_read_once(spark, scratch):
    _shops_in_parts(scratch)
    assert csv_headers(spark, f"{scratch}/shops.csv") == SHOP_CSV.splitlines()[0].split(",")
