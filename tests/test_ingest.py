"""All-or-nothing order ingest, checked against sequential insertion, in batch and as a stream.

Order documents here are made up for the tests; one body is deliberately cut off mid-JSON.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bosun import schemas
from bosun.plans.ingest import IngestTables, append_order_lines
from bosun.sources import webhooks
from bosun.streaming.orders import start_order_ingest
from builders import UTC, line, order


def body(number: str, line_ids: list[str], long_sku: bool = False) -> str:
    lines = [line("2026 Family Membership", [("Home Phone", "1")], id=i, sku=("S" * 21 if long_sku else "S1")) for i in line_ids]
    doc = order(number, lines)
    doc.pop("fetchedAt")
    return json.dumps(doc)


def stored_table(spark, ids):
    rows = [
        {f.name: None for f in schemas.ORDER_LINES.fields}
        | {"id": i, "order_number": "0", "created_on": dt.datetime(2025, 1, 1), "modified_on": dt.datetime(2025, 1, 1)}
        for i in ids
    ]
    return spark.createDataFrame(rows, schemas.ORDER_LINES)


def deliveries_df(spark, items):
    base = dt.datetime(2026, 9, 1, tzinfo=UTC)
    rows = []
    for n, (ids, long_sku, bad) in enumerate(items, start=1):
        text = body(str(1000 + n), ids, long_sku)
        rows.append({"event_id": n, "received_at": base + dt.timedelta(minutes=n), "isBase64Encoded": False, "body": text[:40] if bad else text})
    return spark.createDataFrame(rows, schemas.WEBHOOK)


def sequential(items, stored_ids):
    stored = set(stored_ids)
    out = {}
    for n, (ids, long_sku, bad) in enumerate(items, start=1):
        if bad:
            out[n] = (400, "bad_json", 0)
        elif len(set(ids)) != len(ids) or stored & set(ids):
            out[n] = (500, "duplicate_id", 0)
        elif long_sku and ids:
            out[n] = (500, "too_long", 0)
        else:
            stored |= set(ids)
            out[n] = (200, None, len(ids))
    return out, stored


def run_batch(spark, tmp_path, items, stored_ids):
    tables = append_order_lines(spark, deliveries_df(spark, items), stored_table(spark, stored_ids), str(tmp_path / uuid.uuid4().hex), buckets=4)
    outcomes = {r.event_id: (r.status, r.reason, r.lines_stored) for r in tables.outcomes().collect()}
    appended = {r.id for r in tables.appended().collect()}
    return outcomes, appended


def test_rejected_delivery_reserves_no_ids(spark, tmp_path):
    items = [(["1"], False, False), (["1", "2"], False, False), (["2"], False, False)]
    outcomes, appended = run_batch(spark, tmp_path, items, [])
    assert outcomes == {1: (200, None, 1), 2: (500, "duplicate_id", 0), 3: (200, None, 1)}
    assert appended == {"1", "2"}


def test_long_sku_rejects_whole_order_and_bad_json_and_empty_lines(spark, tmp_path):
    items = [(["a", "b"], True, False), ([], False, False), (["c"], False, True)]
    outcomes, appended = run_batch(spark, tmp_path, items, [])
    assert outcomes == {1: (500, "too_long", 0), 2: (200, None, 0), 3: (400, "bad_json", 0)}
    assert appended == set()


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(
        st.tuples(st.lists(st.sampled_from("abcd"), max_size=3), st.booleans(), st.booleans()),
        min_size=1,
        max_size=5,
    )
)
def test_batch_ingest_matches_sequential_insertion(spark, tmp_path_factory, items):
    outcomes, appended = run_batch(spark, tmp_path_factory.mktemp("ingest"), items, ["d"])
    want, stored = sequential(items, ["d"])
    assert outcomes == want
    assert appended == stored - {"d"}


def test_missing_modified_on_is_rejected(spark, tmp_path):
    doc = json.loads(body("7", ["x"]))
    del doc["modifiedOn"]
    raw = spark.createDataFrame(
        [{"event_id": 1, "received_at": dt.datetime(2026, 9, 1, tzinfo=UTC), "isBase64Encoded": False, "body": json.dumps(doc)}],
        schemas.WEBHOOK,
    )
    decoded = webhooks.decode_order_webhooks(raw).first()
    assert (decoded.accepted, decoded.has_modified_on, decoded.line_count) == (True, False, 1)
    tables = append_order_lines(spark, raw, stored_table(spark, []), str(tmp_path / "out"), buckets=4)
    assert [(r.status, r.reason) for r in tables.outcomes().collect()] == [(500, "missing_key")]


def test_stream_restart_neither_loses_nor_doubles_lines(spark, tmp_path):
    items = [(["1"], False, False), (["1", "2"], False, False), (["2"], False, False), (["3"], False, False), (["4"], False, True)]
    df = deliveries_df(spark, items)
    landing = tmp_path / "landing"
    # Land each delivery as its own file, in arrival order, so each trigger reads one.
    for eid in range(1, 6):
        df.where(f"event_id = {eid}").write.mode("append").parquet(str(landing))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stored = stored_table(spark, [])
    q = start_order_ingest(spark, str(landing), stored, out, ckpt, max_files_per_trigger=2, buckets=4)
    q.awaitTermination()
    # Same rows again, landed once more as a retried delivery of event 3.
    df.where("event_id = 3").write.mode("append").parquet(str(landing))
    q = start_order_ingest(spark, str(landing), stored, out, ckpt, max_files_per_trigger=2, buckets=4)
    q.awaitTermination()
    tables = IngestTables(spark, out)
    outcomes = {r.event_id: (r.status, r.reason) for r in tables.outcomes().collect()}
    assert outcomes == {1: (200, None), 2: (500, "duplicate_id"), 3: (200, None), 4: (200, None), 5: (400, "bad_json")}
    ids = [r.id for r in tables.appended().collect()]
    assert sorted(ids) == ["1", "2", "3"]


def test_decode_order_bodies_base64_and_broken(spark):
    import base64

    good = body("11", ["p"])
    rows = [
        {"event_id": 1, "received_at": dt.datetime(2026, 9, 1, tzinfo=UTC), "isBase64Encoded": True, "body": base64.b64encode(good.encode()).decode()},
        # A made-up delivery whose base64 text is corrupt.
        {"event_id": 2, "received_at": dt.datetime(2026, 9, 1, tzinfo=UTC), "isBase64Encoded": True, "body": "%%%not-base64"},
        {"event_id": 3, "received_at": dt.datetime(2026, 9, 1, tzinfo=UTC), "isBase64Encoded": False, "body": "[1, 2]"},
        {"event_id": 4, "received_at": dt.datetime(2026, 9, 1, tzinfo=UTC), "isBase64Encoded": False, "body": json.dumps({"orderNumber": "9", "lineItems": []})},
    ]
    got = {r.event_id: (r.accepted, r.order_number, r.line_count) for r in webhooks.decode_order_webhooks(spark.createDataFrame(rows, schemas.WEBHOOK)).collect()}
    assert got == {1: (True, "11", 1), 2: (False, None, None), 3: (False, None, None), 4: (True, "9", 0)}


def delivery(event_id: int, text: str, day: int = 1) -> dict:
    return {"event_id": event_id, "received_at": dt.datetime(2026, 9, day, tzinfo=UTC), "isBase64Encoded": False, "body": text}


def test_single_quoted_text_is_no_json(spark):
    raw = spark.createDataFrame([delivery(1, "{'orderNumber':'1'}"), delivery(2, '{"orderNumber":"it\'s"}')], schemas.WEBHOOK)
    assert {r.event_id: (r.accepted, r.order_number) for r in webhooks.decode_order_webhooks(raw).collect()} == {1: (False, None), 2: (True, "it's")}


def test_later_batches_meet_stored_ids_through_the_index(spark, tmp_path):
    out = str(tmp_path / "out")
    unread = stored_table(spark, []).withColumn("id", F.raise_error(F.lit("the line table was read")).cast("string"))

    def run(batch_id, orders, stored):
        raw = [delivery(10 * batch_id + n, body(number, ids), 1 + batch_id) for n, (number, ids) in enumerate(orders.items())]
        tables = append_order_lines(spark, spark.createDataFrame(raw, schemas.WEBHOOK), stored, out, batch_id, buckets=4)
        return {r.order_number: r.reason for r in tables.outcomes().where(F.col("batch_id") == batch_id).collect()}

    assert run(0, {"a": ["x", "y"]}, stored_table(spark, ["s"])) == {"a": None}
    assert run(1, {"b": ["y", "z"]}, unread) == {"b": "duplicate_id"}
    for _ in range(2):  # a batch that runs again doesn't meet its own lines
        assert run(2, {"c": ["z"], "d": ["s"]}, unread) == {"c": None, "d": "duplicate_id"}
