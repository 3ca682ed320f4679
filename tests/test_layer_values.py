"""Curated values and the jobs built on them, against plain-Python readings of the raw records."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow.parquet as pq

from haulmetrics.layers.contracts import ACCOUNT_HISTORIES, ADMINISTRATORS, AWARD_RUNS
from haulmetrics.plans import layer_jobs as L

from conftest import sf_dir
from test_layers import _python_reasons

BASE = sf_dir("0.01")
RAW = pq.read_table(os.path.join(BASE, "raw_payloads.parquet")).to_pandas()


def _accepted(contract):
    """Accepted raw records of an entity, parsed, with the raw row's audit fields."""
    rows = RAW[RAW.entity == contract.entity]
    out = []
    for text, batch, upd in zip(rows.raw_data, rows._etl_batch_id, rows._etl_update_date_time):
        if not _python_reasons(text, contract):
            out.append((json.loads(text), batch, upd.to_pydatetime()))
    return out


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _newest(records, key="id"):
    """Newest version per key: greatest updated_at (null lowest), then raw update time, then batch."""
    best = {}
    for doc, batch, upd in records:
        rank = (doc.get("updated_at") is not None, _ts(doc.get("updated_at")) or dt.datetime.min, upd, batch)
        k = doc[key]
        if k not in best or rank > best[k][0]:
            best[k] = (rank, doc)
    return {k: v[1] for k, v in best.items()}


def test_curated_administrators_values(spark, scratch):
    def typed(doc):
        count = doc.get("sign_in_count", 0)
        return (Decimal(str(doc["id"])), Decimal(str(doc["admin_mobile"])), doc.get("first_name", "null"),
                doc.get("email", ""), None if count is None else Decimal(str(count)).quantize(Decimal(1)),
                doc.get("use_new_order_detail", False), _ts(doc.get("updated_at")))

    want = sorted((typed(d) for d, _, _ in _accepted(ADMINISTRATORS)), key=repr)
    got = sorted(((r.id, r.admin_mobile, r.first_name, r.email, r.sign_in_count, r.use_new_order_detail, r.updated_at)
                  for r in L.curate_administrators(spark, BASE, root=os.path.join(scratch, "a")).collect()), key=repr)
    assert got == want


def test_award_totals_against_plain_python(spark, scratch):
    runs = _newest(_accepted(AWARD_RUNS))
    want = {}
    for doc in runs.values():
        key = (Decimal(str(doc["driver_id"])), doc["type"])
        n, wallet, mult, end = want.get(key, (0, None, None, None))
        w = doc.get("wallet_amount")
        wallet = wallet if w is None else (w if wallet is None else wallet + w)
        m = doc.get("multiplier_value")
        m = None if m is None else Decimal(str(m))
        mult = m if mult is None else (mult if m is None else max(mult, m))
        e = doc.get("end_date")
        end = e if end is None else (end if e is None else max(end, e))
        want[key] = (n + 1, wallet, mult, end)
    got = {(r.driver_id, r.type): (r.runs, None if r.wallet_total is None else int(r.wallet_total),
                                   r.max_multiplier, None if r.last_end_date is None else r.last_end_date.isoformat())
           for r in L.driver_award_totals(spark, BASE, root=os.path.join(scratch, "w")).collect()}
    assert got == want


def test_field_history_as_of_against_plain_python(spark, scratch):
    asof = dt.datetime(2024, 3, 1)
    changes = _newest(_accepted(ACCOUNT_HISTORIES))
    want = {}
    for doc in changes.values():
        created = _ts(doc["created_date"])
        if created > asof:
            continue
        key = (doc["account_salesforce_id"], doc["field"])
        rank = (created, doc["id"])
        n, best = want.get(key, (0, None))
        if best is None or rank > best[0]:
            best = (rank, doc.get("new_value"), created)
        want[key] = (n + 1, best)
    want = {k: (best[1], best[2], n) for k, (n, best) in want.items()}
    got = {(r.account_salesforce_id, r.field): (r.value, r.changed_at, r.changes)
           for r in L.account_field_history_asof(spark, BASE, root=os.path.join(scratch, "h")).collect()}
    assert got == want


def test_merged_administrators_hold_the_newest_version(spark, scratch):
    newest = _newest(_accepted(ADMINISTRATORS))
    got = {int(r.id): r for r in L.curated_merge_administrators(spark, BASE, root=os.path.join(scratch, "m")).collect()}
    assert set(got) == set(newest)
    for k, doc in newest.items():
        assert got[k].updated_at == _ts(doc.get("updated_at"))
        assert got[k].email == doc.get("email", "")
