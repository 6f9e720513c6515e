"""Validation, derivation, collapse and merge on hand-built messages."""

import json
import random

from pyspark.sql import functions as F

from changefold.operators.collapse import collapse_batch
from changefold.operators.derive import derive_changes
from changefold.operators.envelope import valid_records, validate_messages
from changefold.operators.merge import change_feed, evolve_schema, touched_partitions, upsert, upsert_outcomes
from changefold.plans.batch import process_batch
from changefold.sources.tables import create_table, read_table
from changefold.sources.topic import FEED_SCHEMA

from messages import feed_rows, message


def feed(spark, payloads):
    return spark.createDataFrame(feed_rows(payloads), FEED_SCHEMA)


def batch(spark, payloads):
    v = validate_messages(feed(spark, payloads))
    return collapse_batch(derive_changes(valid_records(v), (), now="2026-02-01 00:00:00"))


def t(n):
    """Change time n minutes past 10:00 on 5 Jan 2026, as producers write it."""
    return f"05Jan2026 10:{n:02d}:00.000"


def test_reject_reasons(spark):
    # Made-up payloads: a truncated envelope, a missing key, a bad time, a mistyped field.
    payloads = [None, b"", b'{"metadata":{"messageTime":"x"', message(customer=None), message(customer="  "),
                message(changed="soon"), message(changed="31Feb2026 10:00:00.000"), message(changed=None),
                message(), b'[1,2]',
                json.dumps({"metadata": {"messageUUID": 5}, "message": {"customerID": "7", "addressDetails": "oops"}}).encode()]
    got = [r["reject_reason"] for r in validate_messages(feed(spark, payloads)).orderBy("record_offset").collect()]
    assert got == ["null_payload", "null_payload", "malformed_json", "missing_key", "missing_key",
                   "bad_change_time", "bad_change_time", None, None, "malformed_json", None]


def test_minimal_message(spark):
    row = batch(spark, [message()]).first()
    assert row["customer_number"] == "42"
    assert row["changed_date_time"] == "2026-01-05 11:51:02.423"
    assert row["last_updated"] == 1767613862423
    assert row["source_records"][0]["first_record_uuid"] == "r-1"
    assert row["created_year"] is None and row["preferences"] is None


def test_newest_non_null_per_column(spark):
    rows = batch(spark, [message(changed=t(10), name="a", uuid="m1"), message(changed=t(20), name="b", uuid="m2"),
                         message(changed=t(30), name=None, uuid="m3")]).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["message_name"] == "b" and r["message_uuid"] == "m3" and r["changed_date_time"].endswith("10:30:00.000")


def pref(cust, cat, typ, value):
    return {"customerID": cust, "preferenceCategoryCode": cat, "preferenceTypeCode": typ, "preference": value}


def test_child_entries_newest_wins_whole(spark):
    r = batch(spark, [
        message(changed=t(10), uuid="m1", preferenceDetails=[pref("42", "A", "1", "a"), pref("42", "B", "1", "b")]),
        message(changed=t(20), uuid="m2", preferenceDetails=[pref("42", "A", "1", "c")]),
    ]).first()
    assert r["preferences"]["42.A.1"]["preference_detail"] == "c"
    assert r["preferences"]["42.B.1"]["preference_detail"] == "b"


def test_collapse_ignores_order_and_copies(spark):
    payloads = [message(changed=t(i % 7), uuid=f"m{i}", record=f"r{i}", record_ts=str(1000 - i), name=f"n{i % 3}",
                        preferenceDetails=[pref("42", "A", str(i % 2), f"v{i}")]) for i in range(12)]
    payloads += payloads[:3]
    a = batch(spark, payloads).first().asDict()
    random.Random(7).shuffle(payloads)
    b = batch(spark, payloads).first().asDict()
    a.pop("processing_time"), b.pop("processing_time")
    assert a == b
    lineage = a["source_records"][0]
    assert lineage["first_record_timestamp"] == "989" and lineage["first_record_uuid"] == "r11"


def merge_seq(spark, *versions):
    """Apply one-message batches in turn; each is (change minute, message name)."""
    table = None
    for i, (minute, name) in enumerate(versions):
        inc = batch(spark, [message(changed=t(minute), name=name, uuid=f"m{i}", record=f"r{minute}", record_ts=str(minute))])
        table = inc if table is None else upsert(table, inc)
    return table.first()


def test_merge_newer_patches_and_advances(spark):
    r = merge_seq(spark, (10, "a"), (20, None))
    assert r["message_name"] == "a" and r["changed_date_time"].endswith("10:20:00.000")


def test_merge_late_fills_only_gaps(spark):
    r = merge_seq(spark, (20, None), (10, "a"))
    assert r["message_name"] == "a" and r["changed_date_time"].endswith("10:20:00.000")
    assert merge_seq(spark, (10, "a"), (10, "b"))["message_name"] == "a"


def test_merge_sequences(spark):
    assert merge_seq(spark, (10, "a"), (30, "c"), (20, "b"))["message_name"] == "c"
    assert merge_seq(spark, (10, "a"), (30, None), (20, "b"))["message_name"] == "a"
    lineage = merge_seq(spark, (30, "x"), (10, "y"), (20, "z"))["source_records"][0]
    assert lineage["first_record_uuid"] == "r10" and lineage["record_uuid"] == "r30"


def test_merge_is_idempotent(spark, small_dir):
    from changefold.plans import inputs as I

    stored = evolve_schema(I.store(spark, small_dir))
    inc = I.feed_batch(spark, small_dir)
    cols = [c for c in stored.columns if c != "processing_time"]

    def rows(df):
        return sorted(
            (json.dumps(r.asDict(recursive=True), sort_keys=True, default=str) for r in df.select(*cols).collect())
        )

    a = upsert(stored, inc)
    assert rows(upsert(a, inc)) == rows(a)
    assert a.count() == a.select("customer_number").distinct().count()
    feed_rows = change_feed(stored, a).groupBy("_change_type").count().collect()
    assert {r[0] for r in feed_rows} <= {"insert", "update_preimage", "update_postimage", "delete"}


def test_outcomes(spark):
    stored = batch(spark, [message(customer="1", changed=t(10)), message(customer="2", changed=t(10)),
                           message(customer="3", changed=t(10))])
    inc = batch(spark, [message(customer="1", changed=t(20)), message(customer="2", changed=t(10)),
                        message(customer="4", changed=t(10))])
    got = {r["customer_number"]: r["outcome"] for r in upsert_outcomes(stored, inc).collect()}
    assert got == {"1": "newer", "2": "late", "3": "untouched", "4": "inserted"}


def test_partition_move_is_stored_once(spark, tmp_path):
    table = str(tmp_path / "table")
    create_table(spark, table)
    first = feed(spark, [message(customer="5", changed=t(10)), message(customer="6", changed=t(10), created="2019-03-04 00:00:00")])
    process_batch(spark, first, table, str(tmp_path / "s0"), 0)
    rows = read_table(spark, table).collect()
    assert {(r["customer_number"], r["created_year"]) for r in rows} == {("5", None), ("6", "2019")}
    second = feed(spark, [message(customer="5", changed=t(20), created="2020-07-01 00:00:00"), message(customer="6", changed=t(5), created="2021-01-01 00:00:00")])
    stored = read_table(spark, table)
    inc = batch(spark, [message(customer="5", changed=t(20), created="2020-07-01 00:00:00")])
    pairs = {tuple(r) for r in touched_partitions(stored, inc).collect()}
    assert pairs == {("2020", "07"), (None, None)}
    process_batch(spark, second, table, str(tmp_path / "s1"), 1)
    process_batch(spark, second, table, str(tmp_path / "s1"), 1)  # delivered again: republished, same rows
    rows = read_table(spark, table).collect()
    assert sorted((r["customer_number"], r["created_year"], r["created_month"]) for r in rows) == [
        ("5", "2020", "07"), ("6", "2019", "03")]
    assert len(rows) == 2


def test_a_batch_stages_only_what_it_changes(spark, tmp_path):
    """And its rows can be published again over a table that holds only some of them."""
    table, first, second = (str(tmp_path / name) for name in ("table", "first", "second"))
    create_table(spark, table)
    old = [message(customer=str(n), changed=t(1), created="2018-05-05 00:00:00") for n in range(4)]
    process_batch(spark, feed(spark, old), table, first)
    moved = message(customer="1", changed=t(2), created="2019-01-01 00:00:00", name="moved")
    process_batch(spark, feed(spark, [moved]), table, second)
    assert [r.customer_number for r in spark.read.parquet(f"{second}/rows").collect()] == ["1"]

    def rows():
        return sorted(map(tuple, read_table(spark, table).select("customer_number", "message_name", "created_year").collect()))

    want = rows()
    assert [r[0] for r in want] == ["0", "1", "2", "3"] and want[1][1:] == ("moved", "2019")
    half = read_table(spark, table).filter("created_year = '2018'").localCheckpoint()
    half.write.mode("overwrite").partitionBy("created_year", "created_month").parquet(table)  # the moved row is lost
    assert process_batch(spark, feed(spark, [moved]), table, second).republished
    assert rows() == want
