"""Decoding queries against plain-Python versions of the same rules, and
wire-format round trips."""

import datetime as dt
import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from shopstream.plans import orders, promotions
from shopstream.schemas import ORDER_FIELDS

TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
TEXT_FIELDS = {"creditCardNumber", "itemName", "orderLocation", "orderNumber"}


def unique_rows(folder, table):
    rows = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    return {(r["record_partition"], r["record_offset"]): r for r in rows}


def _no_constants(token):
    raise ValueError(token)


def parse_object(value):
    """A JSON object in standard syntax, or None."""
    if value is None or not value.strip():
        return None
    try:
        obj = json.loads(value, parse_constant=_no_constants)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    raise ValueError("not a scalar")


def decode_order(value, strict):
    obj = parse_object(value)
    if obj is None or (strict and not set(obj) <= set(ORDER_FIELDS)):
        return None
    out = {}
    try:
        for field in TEXT_FIELDS:
            out[field] = as_text(obj.get(field))
        for field in ("price", "quantity"):
            v = obj.get(field)
            if v is None:
                out[field] = 0
            elif isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31:
                out[field] = v
            else:
                return None
        t = obj.get("orderDateTime")
        if t is None:
            out["orderDateTime"] = None
        elif isinstance(t, str) and TIME.match(t):
            out["orderDateTime"] = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
        else:
            return None
    except ValueError:
        return None
    return out


def decode_promotion(value, strict):
    obj = parse_object(value)
    if obj is None or (strict and not set(obj) <= {"promotionCode"}):
        return None
    code = obj.get("promotionCode")
    if isinstance(code, (dict, list)):
        return None
    return {"promotionCode": as_text(code)}


@pytest.mark.parametrize("strict", [False, True])
def test_order_decoding_matches_python(spark, sf001, strict):
    want = {}
    rejected = set()
    for key, r in unique_rows(sf001, "order_wire").items():
        if r["value"] is None:
            continue
        decoded = decode_order(r["value"], strict)
        if decoded is None:
            rejected.add(key)
        else:
            want[key] = tuple(decoded[f] for f in ORDER_FIELDS)
    got = {(r.record_partition, r.record_offset): tuple(r[f] for f in ORDER_FIELDS)
           for r in orders.decoded_orders(spark, sf001, strict=strict).collect()}
    assert got == want
    if strict:
        got_rejects = {(r.record_partition, r.record_offset) for r in orders.strict_order_rejects(spark, sf001).collect()}
        assert got_rejects == rejected


def test_promotion_queries_match_python(spark, sf001):
    rows = unique_rows(sf001, "promotion_wire")
    typed = {k: decode_promotion(r["value"], False) for k, r in rows.items() if r["value"] is not None}
    strict = {k: decode_promotion(r["value"], True) for k, r in rows.items() if r["value"] is not None}

    def upper(code):
        return None if code is None else code.upper()

    got_typed = {(r.record_partition, r.record_offset): r.promotionCode
                 for r in promotions.typed_promotions(spark, sf001).collect()}
    assert got_typed == {k: upper(v["promotionCode"]) for k, v in typed.items() if v is not None}
    got_strict = {(r.record_partition, r.record_offset): r.promotionCode
                  for r in promotions.strict_promotions(spark, sf001).collect()}
    assert got_strict == {k: upper(v["promotionCode"]) for k, v in strict.items() if v is not None}
    got_rejects = {(r.record_partition, r.record_offset) for r in promotions.strict_promotion_rejects(spark, sf001).collect()}
    assert got_rejects == {k for k, v in strict.items() if v is None}
    got_json = {(r.record_partition, r.record_offset): r.value for r in promotions.upper_json_promotions(spark, sf001).collect()}
    want_json = {}
    for k, r in rows.items():
        if r["value"] is None:
            want_json[k] = None
            continue
        d = strict[k]
        code = None if d is None else d["promotionCode"]
        want_json[k] = "" if code is None else json.dumps({"promotionCode": code.upper()}, ensure_ascii=False,
                                                          separators=(",", ":"))
    assert got_json == want_json
    got_raw = {(r.record_partition, r.record_offset): r.value for r in promotions.upper_raw_promotions(spark, sf001).collect()}
    assert got_raw == {k: upper(r["value"]) for k, r in rows.items()}


def test_published_json_round_trips(spark, sf001):
    """Masked orders published as wire JSON decode back to the same rows."""
    masked = {(r.record_partition, r.record_offset): tuple(r[f] for f in ORDER_FIELDS)
              for r in orders.masked_orders(spark, sf001).collect()}
    published = orders.published_orders(spark, sf001).collect()
    back = {}
    for r in published:
        decoded = decode_order(r.value, strict=True)
        back[(r.record_partition, r.record_offset)] = tuple(decoded[f] for f in ORDER_FIELDS)
        assert r.value == json.dumps(json.loads(r.value), ensure_ascii=False, separators=(",", ":"))
    assert back == masked


def test_fraud_bytes_decode_to_wrapped_amounts(spark, sf001):
    wrapped = {(r.record_partition, r.record_offset): r.amount for r in orders.fraud_amounts_wrapped(spark, sf001).collect()}
    got = {(r.record_partition, r.record_offset): (bytes(r.key).decode(), int.from_bytes(r.value, "big", signed=True))
           for r in orders.fraud_amount_messages(spark, sf001).collect()}
    assert got == {k: ("C***", v) for k, v in wrapped.items()}
    assert all(len(r.value) == 4 for r in orders.fraud_amount_messages(spark, sf001).collect())
    assert not math.isnan(sum(wrapped.values()))
