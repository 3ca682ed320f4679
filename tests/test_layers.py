"""Layered loads: refusal reasons against a plain-Python reading, defaults, merges and batch ledger."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from haulmetrics.layers import loads
from haulmetrics.layers.catalog import create_layer_tables, insert_by_name
from haulmetrics.layers.contracts import ADMINISTRATORS, AWARD_RUNS, CONTRACTS
from haulmetrics.layers.schema_drift import schema_drift
from haulmetrics.layers.staging import stage, with_payload
from haulmetrics.plans import layer_jobs as L
from haulmetrics.sinks.merged import MergedTable

from conftest import canonical, sf_dir

BASE = sf_dir("0.01")
CLOCK = dt.datetime(2024, 4, 1)


def _python_reasons(text: str, contract) -> list[str]:
    """An independent reading of the refusal rules for scalar columns."""
    try:
        doc = json.loads(text)
    except ValueError:
        return ["malformed"]
    if not isinstance(doc, dict):
        return ["malformed"]
    found = set()
    for spec in contract.columns:
        present = spec.name in doc
        raw = doc.get(spec.name)
        value, bad = None, False
        if present and raw is not None:
            t = spec.type
            if t.startswith("decimal"):
                if isinstance(raw, bool):
                    bad = True
                else:
                    try:
                        value = decimal.Decimal(str(raw))
                    except decimal.InvalidOperation:
                        bad = True
                    bad |= isinstance(raw, str) and not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)", raw)
            elif t == "timestamp_ntz":
                bad = not (isinstance(raw, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", raw))
                value = None if bad else raw
            elif t == "date":
                bad = not (isinstance(raw, str) and re.fullmatch(r"\d{4}-\d\d-\d\d", raw))
                value = None if bad else raw
            elif t == "boolean":
                bad = not isinstance(raw, bool)
                value = None if bad else raw
            else:
                value = raw if isinstance(raw, str) else json.dumps(raw)
        elif not present and spec.has_default:
            value = spec.default
        if bad:
            found.add(f"type:{spec.name}")
        elif spec.required and value is None:
            found.add(f"required:{spec.name}")
        if spec.max_length is not None and isinstance(value, str) and len(value) > spec.max_length:
            found.add(f"length:{spec.name}")
    return sorted(found)


def test_reasons_match_plain_python(spark):
    raw = pq.read_table(os.path.join(BASE, "raw_payloads.parquet")).to_pandas()
    for contract in (ADMINISTRATORS, AWARD_RUNS, CONTRACTS["sfms_public.sf_account_histories"],
                     CONTRACTS["commons_public.ar_internal_metadata"]):
        rows = raw[raw.entity == contract.entity]
        want = sorted((text, tuple(_python_reasons(text, contract))) for text in rows.raw_data)
        staged = stage(spark.read.parquet(os.path.join(BASE, "raw_payloads.parquet"))
                       .filter(F.col("entity") == contract.entity), contract, CLOCK)
        got = sorted((r.raw_data, tuple(r.reasons)) for r in staged.select("raw_data", "reasons").collect())
        assert got == want, contract.entity


def _records(spark, docs, entity="oms_public.administrators"):
    rows = [(entity, d, "b1", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)) for d in docs]
    return spark.createDataFrame(rows, "entity string, raw_data string, _etl_batch_id string, "
                                       "_etl_insert_date_time timestamp_ntz, _etl_update_date_time timestamp_ntz")


# Made-up administrator records for the edge cases of the contract.
BASE_ADMIN = {"id": 1, "admin_mobile": 5, "email": "a@example.test", "encrypted_password": "x", "sign_in_count": 1,
              "status": 0}


def test_defaults_only_for_absent_keys(spark):
    absent = dict(BASE_ADMIN)
    nulled = dict(BASE_ADMIN, first_name=None)
    staged = stage(_records(spark, [json.dumps(absent), json.dumps(nulled)]), ADMINISTRATORS, CLOCK)
    got = {r.raw_data: (r.first_name, r.level, r.use_new_order_detail, tuple(r.reasons)) for r in staged.collect()}
    assert got[json.dumps(absent)] == ("null", 0, False, ())
    assert got[json.dumps(nulled)] == (None, 0, False, ())


def test_each_refusal_has_its_reason(spark):
    docs = [
        json.dumps({k: v for k, v in BASE_ADMIN.items() if k != "id"}),
        json.dumps(dict(BASE_ADMIN, unique_session_id="x" * 21)),
        json.dumps(dict(BASE_ADMIN, sign_in_count="abc")),
        json.dumps(dict(BASE_ADMIN, email=None)),
        '{"id": 1, "admin_mobile": ',
        "[1, 2]",
    ]
    staged = stage(_records(spark, docs), ADMINISTRATORS, CLOCK)
    got = {r.raw_data: list(r.reasons) for r in staged.collect()}
    assert got[docs[0]] == ["required:id"]
    assert got[docs[1]] == ["length:unique_session_id"]
    assert got[docs[2]] == ["type:sign_in_count"]
    assert got[docs[3]] == ["required:email"]
    assert got[docs[4]] == ["malformed"]
    assert got[docs[5]] == ["malformed"]


def test_zoned_times_and_points(spark):
    banner = {"id": 1, "image_url": "u", "created_at": "2022-11-24T15:05:22+05:30", "updated_at": "2024-03-20T23:34:22Z",
              "priority": 1, "status": "ACTIVE "}
    staged = stage(_records(spark, [json.dumps(banner)], "commons_crm.banners"), CONTRACTS["commons_crm.banners"], CLOCK)
    row = staged.first()
    assert row.created_at == dt.datetime(2022, 11, 24, 9, 35, 22)
    assert row.status == "ACTIVE " and list(row.reasons) == []
    orders = [{"id": 1, "customer_location": "POINT(77.27322 13.0281)"},
              {"id": 2, "customer_location": {"type": "Point", "coordinates": [78.7, 12.8]}},
              {"id": 3, "customer_location": "somewhere"}]
    staged = stage(_records(spark, [json.dumps(o) for o in orders], "oms_agg.completed_spot_orders"),
                   CONTRACTS["oms_agg.completed_spot_orders"], CLOCK)
    got = {int(r.id): (r.customer_location, list(r.reasons)) for r in staged.collect()}
    assert tuple(got[1][0]) == (77.27322, 13.0281)
    assert tuple(got[2][0]) == (78.7, 12.8)
    assert got[3] == (None, ["type:customer_location"])


def test_merge_is_order_free_and_idempotent(spark, scratch):
    v = [
        dict(BASE_ADMIN, id=7, first_name="old", updated_at="2024-01-01 00:00:00"),
        dict(BASE_ADMIN, id=7, first_name="new", updated_at="2024-02-01 00:00:00"),
        dict(BASE_ADMIN, id=7, first_name="nullts"),
        dict(BASE_ADMIN, id=8, first_name="only", deleted_at="2024-03-01 00:00:00", updated_at="2024-03-01 00:00:00"),
    ]
    staged = stage(_records(spark, [json.dumps(x) for x in v]), ADMINISTRATORS, CLOCK).filter(F.size("reasons") == 0)
    rows = staged.select(*ADMINISTRATORS.names, *loads.AUDIT, "_raw_update_date_time")
    a, b = rows.filter(F.col("first_name").isin("old", "only")), rows.filter(~F.col("first_name").isin("old", "only"))
    one = MergedTable(spark, os.path.join(scratch, "m1"), "id", loads.ADMIN_VERSION_ORDER)
    one.merge(a)
    one.merge(b)
    one.merge(b)
    two = MergedTable(spark, os.path.join(scratch, "m2"), "id", loads.ADMIN_VERSION_ORDER)
    two.merge(b)
    two.merge(a)
    def names(table):
        return sorted((int(r.id), r.first_name) for r in table.read().collect())

    assert names(one) == names(two) == [(7, "new"), (8, "only")]


def test_incremental_load_resumes_and_loads_each_batch_once(spark, scratch):
    root = os.path.join(scratch, "inc")
    raw = spark.read.parquet(os.path.join(BASE, "raw_payloads.parquet"))
    assert L.load_pending_batches(spark, raw, root, max_batches=5) > 0
    L.load_pending_batches(spark, raw, root)
    assert L.load_pending_batches(spark, raw, root) == 0
    counts = L.batch_counts(spark, root)
    per_batch = raw.groupBy("entity", "_etl_batch_id").count()
    joined = counts.join(per_batch, ["entity", "_etl_batch_id"], "full")
    assert joined.filter(F.col("count").isNull() | F.col("accepted").isNull()
                         | (F.col("accepted") + F.col("rejected") != F.col("count"))).count() == 0


def test_stopped_load_goes_on_and_equals_one_full_load(spark, scratch, monkeypatch):
    import pytest

    raw = spark.read.parquet(os.path.join(sf_dir("0.001"), "raw_payloads.parquet"))
    # Made up for the test: some rows without a batch id.
    raw = raw.withColumn("_etl_batch_id", F.when(F.crc32("raw_data") % 9 != 0, F.col("_etl_batch_id")))
    contracts = [ADMINISTRATORS, CONTRACTS["commons_rnr.award_computer_runs"]]
    one, parts = os.path.join(scratch, "one"), os.path.join(scratch, "parts")
    L.load_pending_batches(spark, raw, one, contracts=contracts)
    record, calls = L.BatchLedger.record, []

    def stop_third(self, batches, run_id):
        calls.append(run_id)
        if len(calls) == 3:
            raise RuntimeError("stopped before the third commit")
        record(self, batches, run_id)

    monkeypatch.setattr(L.BatchLedger, "record", stop_third)
    with pytest.raises(RuntimeError):
        for _ in range(3):
            L.load_pending_batches(spark, raw, parts, max_batches=2, contracts=contracts)
    monkeypatch.undo()
    before = L.BatchLedger(spark, f"{parts}/_batches").finished().count()
    assert before > 0
    total = raw.where(F.col("entity").isin([c.entity for c in contracts])).select("entity", "_etl_batch_id").distinct().count()
    assert L.load_pending_batches(spark, raw, parts, contracts=contracts) == total - before
    assert L.load_pending_batches(spark, raw, parts, contracts=contracts) == 0
    for contract in contracts:
        whole, resumed = (L.curated_rows(spark, root, contract).select(*contract.names, "_etl_batch_id") for root in (one, parts))
        assert whole.count() > 0
        assert whole.exceptAll(resumed).isEmpty() and resumed.exceptAll(whole).isEmpty()


def test_rejects_cover_every_refused_row(spark, scratch):
    rejects = L.layer_rejects(spark, BASE, root=os.path.join(scratch, "r"))
    malformed = rejects.filter(F.array_contains("reasons", "malformed"))
    assert malformed.filter(F.size("reasons") != 1).count() == 0
    raw = pq.read_table(os.path.join(BASE, "raw_payloads.parquet")).to_pandas()
    want = []
    for contract in loads.REJECT_SOURCES:
        for text, batch in zip(raw[raw.entity == contract.entity].raw_data,
                               raw[raw.entity == contract.entity]._etl_batch_id):
            reasons = _python_reasons(text, contract)
            if reasons and contract is not CONTRACTS["oms_agg.completed_spot_orders"]:
                want.append((contract.entity, batch, text, tuple(reasons)))
    got = [tuple(r) for r in rejects.filter(F.col("entity") != "oms_agg.completed_spot_orders").collect()]
    assert canonical(got) == canonical(want)


def test_empty_layer_tables_have_contract_schemas(spark, scratch):
    names = create_layer_tables(spark, ADMINISTRATORS, os.path.join(scratch, "t"))
    assert spark.table(names["raw"]).columns[0] == "raw_data"
    curated = spark.table(names["curated"])
    assert curated.columns == ADMINISTRATORS.names + loads.AUDIT
    assert dict(curated.dtypes)["id"] == "decimal(38,0)" and curated.count() == 0


def test_merge_rewrites_only_touched_buckets(spark, scratch):
    docs = [json.dumps(dict(BASE_ADMIN, id=i, updated_at="2024-01-01 00:00:00")) for i in range(40)]
    staged = stage(_records(spark, docs), ADMINISTRATORS, CLOCK).filter(F.size("reasons") == 0)
    rows = staged.select(*ADMINISTRATORS.names, *loads.AUDIT, "_raw_update_date_time")
    root = os.path.join(scratch, "m")
    table = MergedTable(spark, root, "id", loads.ADMIN_VERSION_ORDER, buckets=8)
    table.merge(rows)
    newer = stage(_records(spark, [json.dumps(dict(BASE_ADMIN, id=3, first_name="x",
                                                   updated_at="2024-02-01 00:00:00"))]),
                  ADMINISTRATORS, CLOCK).select(*ADMINISTRATORS.names, *loads.AUDIT, "_raw_update_date_time")
    def files():
        return {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root) if d.startswith("bucket=")}

    before = files()
    merged = table.merge(newer)
    assert sum(before[d] != names for d, names in files().items()) == 1
    assert merged.count() == 40
    assert merged.filter("id = 3").first().first_name == "x"


def test_stopped_batch_run_leaves_nothing_visible(spark, scratch, monkeypatch):
    import pytest

    root = os.path.join(scratch, "inc")
    raw = spark.read.parquet(os.path.join(BASE, "raw_payloads.parquet"))

    def stop(self, batches, run_id):
        raise RuntimeError("stopped before the ledger entry")

    monkeypatch.setattr(L.BatchLedger, "record", stop)
    with pytest.raises(RuntimeError):
        L.load_pending_batches(spark, raw, root, max_batches=3)
    monkeypatch.undo()
    assert L.batch_counts(spark, root).count() == 0
    L.load_pending_batches(spark, raw, root)
    counts = L.batch_counts(spark, root)
    per_batch = raw.groupBy("entity", "_etl_batch_id").count()
    joined = counts.join(per_batch, ["entity", "_etl_batch_id"], "full")
    assert joined.filter(F.col("count").isNull() | F.col("accepted").isNull()
                         | (F.col("accepted") + F.col("rejected") != F.col("count"))).count() == 0


def test_command_line_curate(spark, scratch):
    from haulmetrics.__main__ import main
    out = main(["curate", "--base", sf_dir("0.001"), "--root", os.path.join(scratch, "layers")])
    raw = pq.read_table(os.path.join(sf_dir("0.001"), "raw_payloads.parquet")).to_pandas()
    want = sum(1 for e, t in zip(raw.entity, raw.raw_data)
               if e in CONTRACTS and _python_reasons(t, CONTRACTS[e]) and e != "oms_agg.completed_spot_orders")
    assert out["rejected"] >= want
    assert os.path.isdir(os.path.join(scratch, "layers", "curated", "administrators"))


def test_text_around_an_object_is_malformed(spark):
    # Made-up records: the object alone is accepted after blanks and line breaks, nothing may follow it.
    good = ['{"id": 1}', ' \n\t{"id": 1}\n ']
    bad = ['{"id": 1} junk', '{"id": 1}, {"id": 2}', '{"id": 1}] []', '{"id": 1}, "b": 2', '[1]', '"x"', '7', '']
    rows = spark.createDataFrame([(x,) for x in good + bad], "raw_data string")
    assert {r.raw_data for r in with_payload(rows).where("_payload IS NOT NULL").collect()} == set(good)


def test_zoned_times_need_date_time_and_offset(spark):
    # Made-up banner times; each bad one lacks a part or isn't text.
    good = ["2024-01-03T11:30:43+05:30", "2024-01-03T06:00:43Z"]
    bad = [1704280243, "2024", "2024-01-03", "2024-01-03 11:30:43", "2024-01-03T11:30:43"]
    docs = [json.dumps({"id": k, "created_at": t, "updated_at": good[1]}) for k, t in enumerate(good + bad)]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = stage(_records(spark, docs, "commons_crm.banners"), CONTRACTS["commons_crm.banners"], CLOCK)
            got = {r.id: (r.micros, r.bad) for r in rows.selectExpr(
                "id", "unix_micros(created_at) AS micros", "array_contains(reasons, 'type:created_at') AS bad").collect()}
            assert [got[k] for k in range(2)] == [(1_704_261_643_000_000, False)] * 2
            assert all(got[k] == (None, True) for k in range(2, len(docs)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_inserts_take_declared_defaults(spark, scratch):
    names = create_layer_tables(spark, ADMINISTRATORS, os.path.join(scratch, "t"))
    given = {"id": 1, "admin_mobile": 2, "last_name": None}
    insert_by_name(spark.createDataFrame([(1, 2, None)], "id long, admin_mobile long, last_name string"),
                   names["curated"])
    row = spark.table(names["curated"]).first().asDict()
    assert row == {c.name: given.get(c.name, c.default) for c in ADMINISTRATORS.columns} | dict.fromkeys(loads.AUDIT)
    assert create_layer_tables(spark, ADMINISTRATORS, os.path.join(scratch, "t")) == names
    assert spark.table(names["curated"]).count() == 1


def test_layer_tables_list_every_column(spark, scratch):
    rows = L.layer_table_columns(spark, sf_dir("0.001"), os.path.join(scratch, "t")).collect()
    assert len({(r.layer, r.table_name) for r in rows}) == 3 * len(CONTRACTS)
    assert len(rows) == sum(2 * (len(c.columns) + 3) + 4 for c in CONTRACTS.values())
    level = next(r for r in rows if r.table_name == "curated_administrators" and r.column_name == "email")
    assert (level.data_type, level.required, level.column_default, level.records) == ("varchar(255)", True, "''", 0)
    raw = pq.read_table(os.path.join(sf_dir("0.001"), "raw_payloads.parquet")).to_pandas()
    for contract in CONTRACTS.values():
        want = sum(_python_reasons(t, contract) != ["malformed"] for t in raw[raw.entity == contract.entity].raw_data)
        assert {r.records for r in rows if r.table_name == f"raw_{contract.table}"} == {want}


def _kinds(value):
    if value is None:
        return "null"
    return {bool: "boolean", int: "number", float: "number", str: "string", list: "array", dict: "object"}[type(value)]


def test_schema_drift_matches_a_plain_reading(spark):
    raw = pq.read_table(os.path.join(BASE, "raw_payloads.parquet")).to_pandas()
    # Made-up records: another spelling of a key, an unknown entity, an empty record and no record.
    made = [("x.y", '{"Id": 1, "id": null, "a b.c": [1]}'), ("x.y", "{}"), ("x.z", "[1]"), ("commons_crm.banners", '{"Id": {}, "id": 1.5}')]
    pairs = [*zip(raw.entity, raw.raw_data), *made]
    records, seen = {}, {}
    for entity, text in pairs:
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if isinstance(doc, dict):
            records[entity] = records.get(entity, 0) + 1
            for key, value in doc.items():
                seen.setdefault((entity, key), []).append(_kinds(value))
    declared = {(c.entity, name) for c in CONTRACTS.values() if c.entity in records for name in c.names}
    want = []
    for entity, key in declared | seen.keys():
        kinds = seen.get((entity, key), [])
        want.append((entity, key, (entity, key) in declared, records[entity], len(kinds), kinds.count("null"),
                     sorted(set(kinds) - {"null"})))
    got = schema_drift(spark.createDataFrame(pairs, "entity string, raw_data string"))
    assert got.columns == ["entity", "key", "declared", "records", "present", "nulls", "kinds"]
    assert canonical(got.collect()) == canonical(want)


def test_numbers_as_text_are_plain_digits(spark):
    # Made-up levels: only plain digits are numbers; a fraction is rounded.
    given = [12, "12", "-3", "1.5", 1.5, "1e3", " 12 ", "1,200", "abc", True]
    docs = [json.dumps(dict(BASE_ADMIN, id=k, level=v)) for k, v in enumerate(given)]
    rows = {int(r.id): r for r in stage(_records(spark, docs), ADMINISTRATORS, CLOCK).select("id", "level", "reasons").collect()}
    assert [rows[k].level for k in range(5)] == [12, 12, -3, 2, 2]
    assert all(rows[k].level is None and "type:level" in rows[k].reasons for k in range(5, 10))
