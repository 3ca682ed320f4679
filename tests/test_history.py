"""History tables, the daily run, the resumable backfill and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from haulmetrics.plans import daily_run as D
from haulmetrics.plans import reports as R
from haulmetrics.sources.csv import read_csv

from conftest import canonical, sf_dir

BASE = sf_dir("0.01")


def test_replace_day_twice_keeps_one_copy(spark, scratch):
    root = os.path.join(scratch, "h")
    for _ in range(2):
        D.run_day(spark, BASE, "2024-03-15", root, os.path.join(scratch, "x"))
    history = D.ReportHistory(spark, root)
    rows = {(r.report, r.report_date): r.rows for r in history.rows_per_date().collect()}
    assert rows[("demand", dt.date(2024, 3, 15))] == R.daily_demand_report(spark, BASE).count()
    assert rows[("supply", dt.date(2024, 3, 15))] == R.daily_supply_report(spark, BASE).count()


def test_append_doubles_rows(spark, scratch):
    history = D.ReportHistory(spark, os.path.join(scratch, "h"))
    report = R.daily_demand_report(spark, BASE)
    history.demand.append(report)
    history.demand.append(report)
    assert history.demand.read().count() == 2 * report.count()


def test_empty_report_clears_its_date(spark, scratch):
    history = D.ReportHistory(spark, os.path.join(scratch, "h"))
    day = dt.date(2024, 3, 15)
    report = R.daily_demand_report(spark, BASE)
    history.demand.replace_day(report, day)
    history.demand.replace_day(report.limit(0), day)
    assert history.demand.read().filter(F.col("report_date") == day).count() == 0


def test_backfill_equals_reports_of_each_day(spark, scratch):
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 16)
    history = D.backfill(spark, BASE, first, last, os.path.join(scratch, "h"), days_per_job=3)
    expected = []
    for i in range((last - first).days + 1):
        expected += R.daily_demand_report(spark, BASE, first + dt.timedelta(days=i)).collect()
    assert canonical(history.demand.read().collect()) == canonical(expected)
    supply = []
    for i in range((last - first).days + 1):
        supply += R.daily_supply_report(spark, BASE, first + dt.timedelta(days=i)).collect()
    assert canonical(history.supply.read().collect()) == canonical(supply)


def test_backfill_resumes_after_a_stop(spark, scratch):
    root = os.path.join(scratch, "h")
    first, last = dt.date(2024, 2, 1), dt.date(2024, 2, 9)
    D.backfill(spark, BASE, first, last, root, days_per_job=3, stop_after_chunks=1)
    partial = D.ReportHistory(spark, root)
    assert partial.finished_dates() == {first + dt.timedelta(days=i) for i in range(3)}
    D.backfill(spark, BASE, first, last, root, days_per_job=3)
    D.backfill(spark, BASE, first, last, root, days_per_job=3)
    resumed = D.ReportHistory(spark, root).demand.read()
    fresh = D.backfill(spark, BASE, first, last, os.path.join(scratch, "fresh")).demand.read()
    assert canonical(resumed.collect()) == canonical(fresh.collect())
    keys = resumed.groupBy("geo_region_id", "report_date").count()
    assert keys.filter("count > 1").count() == 0


def test_csv_round_trip_and_quarantine(spark, scratch):
    history = D.backfill(spark, BASE, "2024-03-14", "2024-03-15", os.path.join(scratch, "h"))
    demand_path, supply_path = history.export(os.path.join(scratch, "export"), dt.date(2024, 3, 15))
    assert demand_path.endswith("2024-03-15/demand")
    parsed, quarantined = D.read_typed_csv(spark, demand_path, D.schema_ddl(D.DEMAND_TYPES),
                                           os.path.join(scratch, "parsed"))
    assert canonical(parsed.collect()) == canonical(history.demand.read().collect())
    assert quarantined.count() == 0
    # Made-up damaged lines: a field missing, and text where a count belongs.
    good = open(next(p for p in (os.path.join(demand_path, f) for f in os.listdir(demand_path))
                     if p.endswith(".csv") and os.path.getsize(p) > 0)).read().splitlines()
    header, first = good[0], good[1]
    fields = first.split(",")
    short = ",".join(fields[:-1])
    wrong = ",".join(fields[:3] + ["many"] + fields[4:])
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    with open(os.path.join(bad_dir, "part.csv"), "w") as fh:
        fh.write("\n".join([header, first, short, wrong]) + "\n")
    parsed, quarantined = D.read_typed_csv(spark, bad_dir, D.schema_ddl(D.DEMAND_TYPES),
                                           os.path.join(scratch, "parsed-bad"))
    assert parsed.count() == 1
    assert sorted(r.line for r in quarantined.collect()) == sorted([short, wrong])


def test_labelled_export_uses_display_names(spark, scratch):
    history = D.backfill(spark, BASE, "2024-03-15", "2024-03-15", os.path.join(scratch, "h"))
    demand_path, supply_path = history.export(os.path.join(scratch, "export"), dt.date(2024, 3, 15), labelled=True)
    header = spark.read.option("header", True).csv(demand_path).columns
    assert header[:6] == ["City id", "City", "Date", "Completed orders", "Cancelled orders", "Cancelled through the platform's fault"]
    inferred = read_csv(spark, supply_path)
    assert dict(inferred.dtypes)["Mean hours logged in"] == "double"


def test_command_line_daily_run_and_backfill(spark, scratch):
    from haulmetrics.__main__ import main
    out = main(["daily-run", "--base", BASE, "--date", "2024-03-15", "--history", os.path.join(scratch, "h"),
                "--exports", os.path.join(scratch, "x")])
    assert out == {"demand": R.daily_demand_report(spark, BASE).count(),
                   "supply": R.daily_supply_report(spark, BASE).count()}
    assert main(["backfill", "--base", BASE, "--first", "2024-03-01", "--last", "2024-03-03",
                 "--history", os.path.join(scratch, "b")]) == {"dates": 3}


def test_report_invariants_over_a_quarter(spark, scratch):
    history = D.backfill(spark, BASE, "2024-01-01", "2024-03-31", os.path.join(scratch, "q"))
    demand = history.demand.read()
    broken = demand.filter(
        (F.col("fos_customer_orders") + F.col("organic_customer_orders") != F.col("completed"))
        | (F.col("by_old_customer") + F.col("by_new_customer") < F.col("completed"))
        | (F.col("delayed_0_15_mins") + F.col("delayed_15_30_mins") + F.col("delayed_30_60_mins")
           + F.col("delayed_by_1_hour") > F.col("completed"))
        | (F.col("cc_orders") + F.col("app_orders") > F.col("completed"))
        | (F.col("platform_cancellations") > F.col("cancelled"))
        | (F.col("unique_customers") > F.col("completed"))
        | (F.col("cancellation_percentage") < 0) | (F.col("cancellation_percentage") > 100))
    assert broken.count() == 0
    supply = history.supply.read()
    broken = supply.filter(
        (F.col("with_1_order") + F.col("with_2_orders") + F.col("with_3_and_more_orders")
         > F.col("unique_drivers_on_orders"))
        | (F.col("logged_in_4hours") < F.col("logged_in_6hours"))
        | (F.col("logged_in_6hours") < F.col("logged_in_8hours"))
        | (F.col("logged_in_drivers") < F.col("logged_in_4hours"))
        | (F.col("loggedin4hrs_zero_orders") < F.col("loggedin6hrs_zero_orders"))
        | (F.col("loggedin6hrs_zero_orders") < F.col("loggedin8hrs_zero_orders"))
        | (F.col("loggedin4hrs_zero_orders") > F.col("logged_in_4hours")))
    assert broken.count() == 0
    assert demand.select("report_date").distinct().count() == 91


def test_replace_range_clears_dates_that_became_empty(spark, scratch):
    history = D.ReportHistory(spark, os.path.join(scratch, "h"))
    first, last = dt.date(2024, 3, 10), dt.date(2024, 3, 12)
    ctx = R.context(spark, BASE, first, last=last)
    report = R.daily_demand_report(spark, BASE, ctx=ctx)
    history.demand.replace_range(report, first, last)
    gone = dt.date(2024, 3, 11)
    history.demand.replace_range(report.filter(F.col("report_date") != gone), first, last)
    dates = {r[0] for r in history.demand.read().select("report_date").distinct().collect()}
    assert dates == {first, last}
    assert history.demand.read().count() == report.filter(F.col("report_date") != gone).count()
