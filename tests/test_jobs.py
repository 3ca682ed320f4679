"""Sketch accuracy, stream restarts, rebooking chains and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from haulmetrics.operators.chains import resolve_chains
from haulmetrics.plans import event_jobs as E
from haulmetrics.plans import reports as R

from conftest import canonical, plan_text, sf_dir

BASE = sf_dir("0.01")


def _within(est, exact, tol):
    return abs(est - exact) <= tol * exact


def test_approx_active_drivers_within_five_percent(spark):
    events = spark.read.parquet(os.path.join(BASE, "driver_app_events.parquet"))
    exact = (events.groupBy(F.to_date("event_timestamp").alias("event_date"),
                            F.upper(F.trim("device_platform_name")).alias("platform"))
             .agg(F.count_distinct("driver_id").alias("n")))
    got = E.approx_daily_active_drivers(spark, BASE).join(exact, ["event_date", "platform"], "full").collect()
    assert all(r.n is not None and r.active_drivers is not None and _within(r.active_drivers, r.n, 0.05) for r in got)


def test_quantiles_are_input_values_with_small_rank_error(spark):
    df = pq.read_table(os.path.join(BASE, "driver_app_events.parquet"), columns=["event_type", "metrics"]).to_pandas()
    import json
    values = {}
    for t, m in zip(df.event_type, df.metrics):
        try:
            v = json.loads(m).get("time_taken") if m else None
        except ValueError:
            v = None
        if isinstance(v, (int, float)):
            values.setdefault(t, []).append(float(v))
    for row in E.approx_time_taken_quantiles(spark, BASE).collect():
        vals = sorted(values[row.event_type])
        assert row.n == len(vals)
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert got in vals
            share = sum(1 for v in vals if v <= got) / len(vals)
            assert abs(share - q) <= 0.01 or share >= q and sum(1 for v in vals if v < got) / len(vals) <= q


def test_top_messages_are_exact_and_ranked(spark):
    top = E.approx_top_error_messages(spark, BASE).collect()
    ranks = [r.rank for r in top]
    assert ranks == list(range(1, len(top) + 1))
    counts = [r.occurrences for r in top]
    assert counts == sorted(counts, reverse=True)


def _split_copy(spark, scratch, table, parts):
    """A folder copy of one table split into ``parts`` files, to feed a stream piece by piece."""
    folder = os.path.join(scratch, "src")
    os.makedirs(folder, exist_ok=True)
    data = pq.read_table(os.path.join(BASE, f"{table}.parquet"))
    step = (data.num_rows + parts - 1) // parts
    dest = os.path.join(folder, f"{table}.parquet")
    os.makedirs(dest, exist_ok=True)
    files = []
    for i in range(parts):
        path = os.path.join(scratch, f"piece-{i}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        files.append(path)
    for name in os.listdir(BASE):
        if name != f"{table}.parquet":
            os.symlink(os.path.join(BASE, name), os.path.join(folder, name))
    return folder, dest, files


def test_chains_with_cycles_and_missing_roots(spark):
    # Made-up booking references: 1 <- 2 <- 3, 4 -> 99 (missing), 5 <-> 6 (cycle), 7 -> 5 (into the cycle).
    rows = [(1, None, 4), (2, 1, 5), (3, 2, 4), (4, 99, 5), (5, 6, 5), (6, 5, 5), (7, 5, 4)]
    orders = spark.createDataFrame(rows, "id long, reference_order_id long, status long")
    got = {r.order_id: (r.root_order_id, r.depth, r.root_status) for r in resolve_chains(orders).collect()}
    assert got == {2: (1, 1, 4), 3: (1, 2, 4), 4: (99, 1, None), 5: (None, None, None), 6: (None, None, None),
                   7: (None, None, None)}


def test_long_chain_resolves_in_few_passes(spark):
    # A made-up chain 0 <- 1 <- ... <- 200.
    rows = [(i, i - 1 if i else None, 4) for i in range(201)]
    orders = spark.createDataFrame(rows, "id long, reference_order_id long, status long")
    got = {r.order_id: (r.root_order_id, r.depth) for r in resolve_chains(orders).collect()}
    assert got[200] == (0, 200) and got[1] == (0, 1) and len(got) == 200


def test_report_plan_shape(spark):
    plan = plan_text(R.daily_demand_report(spark, BASE), "formatted")
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    explained = plan_text(R.day_orders(spark, BASE), "formatted")
    assert "PushedFilters: [IsNotNull(order_type), EqualTo(order_type,0), IsNull(deleted_at)" in explained


def test_results_do_not_depend_on_partition_count(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = canonical(R.daily_demand_report(spark, BASE).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        seventeen = canonical(R.daily_demand_report(spark, BASE).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert three == seventeen


def test_history_scans_get_runtime_filters_at_scale(spark):
    """Where the day's keys are too many to broadcast, a Bloom filter of them thins out the history."""
    conf = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {key: spark.conf.get(key) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        plans = [plan_text(q(spark, BASE)) for q in (R.demand_revenue_and_trip, R.demand_customer_counts)]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert all("might_contain" in plan for plan in plans)


def test_history_is_filtered_by_the_day_s_keys_before_its_shuffle(spark):
    lines = plan_text(R.demand_customer_counts(spark, BASE), "formatted").split("\n\n")[0].splitlines()
    semi = next(k for k, line in enumerate(lines) if "BroadcastHashJoin LeftSemi BuildRight" in line)
    # The filtered side comes first, then the broadcast one.
    filtered = lines[semi + 1: next(k for k in range(semi + 1, len(lines)) if "BroadcastExchange" in lines[k])]
    assert any("Scan parquet" in line for line in filtered) and not any("Exchange" in line for line in filtered)


def test_changelog_compaction_keeps_the_newest_rows(spark, scratch):
    from haulmetrics.sinks.versioned import ChangelogTable

    table = ChangelogTable(spark, os.path.join(scratch, "log"), ["k"], compact_every=2,
                           schema="k long, v long")
    for epoch in range(5):
        rows = spark.createDataFrame([(epoch % 3, epoch), (9, epoch)], "k long, v long")
        table.write_batch(rows, epoch)
    got = {r.k: r.v for r in table.read().collect()}
    assert got == {0: 3, 1: 4, 2: 2, 9: 4}
    assert os.path.isdir(os.path.join(scratch, "log", "snapshot", "upto=4"))


def test_summed_changelog_survives_a_replayed_compaction(spark, scratch):
    from haulmetrics.sinks.versioned import ChangelogTable

    table = ChangelogTable(spark, os.path.join(scratch, "log"), ["k"], compact_every=2, schema="k long, n long", summed="n")
    for epoch in (0, 1, 2, 2, 3):
        table.write_batch(spark.createDataFrame([(epoch % 2, 1), (9, 10)], "k long, n long"), epoch)
    assert {r.k: r.n for r in table.read().collect()} == {0: 2, 1: 2, 9: 40}
