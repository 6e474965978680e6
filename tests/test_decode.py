"""Decoding and flattening checked against a brute-force model of the format."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from message_model import decode
from salesflow.operators import messages
from salesflow.plans.inputs import Inputs


def _spark_rows(spark, folder):
    df = messages.decode_transactions(Inputs(spark, folder).topic())
    out = {}
    for r in df.toLocalIterator():
        items = None
        if r["products"] is not None:
            items = [None if e is None else (e["product_id"], e["quantity"], e["unit_price"]) for e in r["products"]]
        et = r["event_time"]
        if et is not None:
            et = et.astimezone(dt.timezone.utc).replace(tzinfo=None) if et.tzinfo else et
        out[(r["topic_partition"], r["topic_offset"])] = {
            "is_corrupt": r["is_corrupt"],
            "transaction_id": r["transaction_id"],
            "event_time": et,
            "store_id": r["store_id"],
            "customer_id": r["customer_id"],
            "products": items,
            "total_amount": r["total_amount"],
        }
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_decode_matches_model(spark, which):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], which)
    got = _spark_rows(spark, folder)
    table = pq.read_table(os.path.join(folder, "pos_messages.parquet")).to_pylist()
    assert len(got) == len(table)
    bad = []
    for rec in table:
        want = decode(rec["value"])
        have = got[(rec["topic_partition"], rec["topic_offset"])]
        if want["is_corrupt"]:
            same = have["is_corrupt"] and have["transaction_id"] is None and have["products"] is None
        else:
            same = have == want
        if not same:
            bad.append((rec["value"][:300], want, have))
    assert not bad, f"{len(bad)} records differ, first: {bad[:3]}"


def test_sale_lines_from_model(spark, sf01):
    lines = messages.sale_lines(messages.decode_transactions(Inputs(spark, sf01).topic()))
    table = pq.read_table(os.path.join(sf01, "pos_messages.parquet")).to_pylist()
    want_rows, want_total = 0, Decimal(0)
    for rec in table:
        d = decode(rec["value"])
        if d["is_corrupt"] or not d["products"]:
            continue
        for e in d["products"]:
            want_rows += 1
            if e is not None and e[1] is not None and e[2] is not None:
                want_total += e[1] * e[2]
    row = lines.selectExpr("count(*) n", "sum(line_item_total) s").first()
    assert row["n"] == want_rows
    assert row["s"] == want_total


def _df(spark, payloads):
    rows = [("pos_transactions", 0, i, dt.datetime(2025, 1, 1), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "topic string, topic_partition int, topic_offset bigint, broker_time timestamp, value binary"
    )


def test_hand_made_payloads(spark):
    # Made-up payloads covering the format's odd cases.
    payloads = [
        b'{"transaction_id":"t1","timestamp_utc":"2024-07-08T10:00:10Z","store_id":1,"customer_id":"c1",'
        b'"products":[{"product_id":101,"quantity":1,"unit_price":75.5},{"product_id":102,"quantity":2,"unit_price":45}],'
        b'"total_amount":165.5}',
        b'{"transaction_id":"t2","store_id":"7","products":[{"product_id":1,"quantity":"2","unit_price":"12.50"},null],'
        b'"total_amount":"3.00","timestamp_utc":"2025-02-30T10:00:00"}',
        b'{broken',
        b'null',
        b'',
        b'[{"transaction_id":"x"}]',
        b'{"transaction_id":"t3","note":"\xff\xfe"}',
        b'{"transaction_id":"t4","timestamp_utc":"2025-01-04 09:32:09.5+02:00","products":[],'
        b'"total_amount":2.675}',
        None,
    ]
    rows = messages.decode_transactions(_df(spark, payloads)).orderBy("topic_offset").collect()
    assert [r["is_corrupt"] for r in rows] == [False, False, True, True, True, True, True, False, True]
    assert rows[0]["products"][1]["unit_price"] == Decimal("45.00")
    assert rows[1]["store_id"] is None and rows[1]["total_amount"] is None
    assert rows[1]["products"][0]["quantity"] is None and rows[1]["products"][0]["unit_price"] is None
    assert rows[1]["products"][1] is None and rows[1]["event_time"] is None
    assert rows[7]["total_amount"] == Decimal("2.68")
    assert rows[7]["event_time"].astimezone(dt.timezone.utc).replace(tzinfo=None) == dt.datetime(
        2025, 1, 4, 7, 32, 9, 500000
    )
    lines = messages.sale_lines(messages.decode_transactions(_df(spark, payloads))).collect()
    assert len(lines) == 4
    reasons = {
        r["topic_offset"]: r["reason"] for r in messages.quarantine(_df(spark, payloads)).collect()
    }
    assert reasons == {2: "corrupt", 3: "corrupt", 4: "corrupt", 5: "corrupt", 6: "corrupt",
                       7: "no_items", 8: "corrupt", 1: "bad_event_time"}


def test_odd_json_types_cost_only_their_own_field(spark):
    # Made-up payloads: values after the object, numbers as ids, elements that aren't objects.
    item = '{"product_id": 1, "quantity": 2, "unit_price": 3.5}'
    payloads = {
        '{"transaction_id": "a"}{"transaction_id": "b"}': None,
        '{"transaction_id": "a"} junk}': None,
        '{"transaction_id": "a"},{}': None,
        '{"transaction_id": 123, "customer_id": "c"}': (None, "c", None),
        '{"transaction_id": "a", "customer_id": true}': ("a", None, None),
        f'{{"transaction_id": "a", "products": [{item}, 7, null, {item}]}}': (
            "a", None, [(1, 2, Decimal("3.50")), None, None, (1, 2, Decimal("3.50"))],
        ),
        '{"transaction_id": "a", "products": [{"product_id": "1", "quantity": 2, "unit_price": "3"}]}': (
            "a", None, [(None, 2, None)],
        ),
    }
    rows = [("t", 0, i, dt.datetime(2025, 1, 1), p.encode()) for i, p in enumerate(payloads)]
    schema = "topic string, topic_partition int, topic_offset long, broker_time timestamp, value binary"
    decoded = messages.decode_transactions(spark.createDataFrame(rows, schema)).orderBy("topic_offset").collect()
    for row, want in zip(decoded, payloads.values(), strict=True):
        items = row.products and [e and tuple(e) for e in row.products]
        assert row.is_corrupt == (want is None)
        assert (row.transaction_id, row.customer_id, items) == (want or (None, None, None))
