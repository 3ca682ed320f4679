"""Record typing against a plain-Python reading of the rules, on generated documents (made up)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from haulmetrics.layers.contracts import ADMINISTRATORS
from haulmetrics.layers.staging import stage

from test_layers import _python_reasons, _records

ABSENT = object()
number = st.integers(0, 10**12) | st.sampled_from(["12", " 7 ", "1,200", "abc", True, 1.5])
text = st.text(alphabet="abcxyz@.", min_size=0, max_size=30) | st.sampled_from(["x" * 256, "y" * 21, 7])
stamp = st.sampled_from(["2024-01-03 11:30:43", "2024-01-03 11:30:43.039042", "2024-01-03T11:30:43Z", "yesterday",
                         1704280243])
flag = st.booleans() | st.sampled_from(["true", 1])


def field(values):
    return st.just(ABSENT) | st.none() | values


doc = st.fixed_dictionaries({
    "id": field(number), "admin_mobile": field(number), "email": field(text), "encrypted_password": field(text),
    "sign_in_count": field(number), "status": field(number), "first_name": field(text),
    "unique_session_id": field(text), "updated_at": field(stamp), "use_new_order_detail": field(flag),
    "level": field(number),
})


@settings(max_examples=4, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(docs=st.lists(doc, min_size=1, max_size=40))
def test_typing_matches_plain_python(spark, docs):
    texts = [json.dumps({k: v for k, v in d.items() if v is not ABSENT}) for d in docs]
    staged = stage(_records(spark, texts), ADMINISTRATORS, dt.datetime(2024, 4, 1))
    got = sorted((r.raw_data, tuple(r.reasons)) for r in staged.select("raw_data", "reasons").collect())
    want = sorted((t, tuple(_python_reasons(t, ADMINISTRATORS))) for t in texts)
    assert got == want
