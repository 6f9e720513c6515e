"""Interrupted work, odd records and long chains, on messages made up for the tests."""

import json
import random

import pytest
from pyspark.sql import functions as F

from changefold.operators.components import connected_components
from changefold.operators.envelope import validate_messages, validate_newer_messages
from changefold.operators.merge import upsert
from changefold.plans import changes, inputs as I, merging
from changefold.plans.batch import seed_table
from changefold.sources import tables
from changefold.sources.topic import FEED_SCHEMA
from messages import feed_rows, message


def test_long_chain_is_one_component(spark):
    names = [str(i) for i in range(1000, 1300)]
    random.Random(2).shuffle(names)
    edges = [*zip(names, names[1:]), ("2", "2"), ("5", "4"), (None, "1")]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a string, b string")).collect()}
    assert got == {**{n: "1000" for n in names}, "4": "4", "5": "4"}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_only_one_complete_json_object_is_valid(spark):
    good = message()
    texts = {b"null": good, b"spaces": b"  " + good + b"\n", b"junk": good + b" junk", b"two": good + good, b"list": good + b"," + good,
             b"brace": good + b"}}", b"cut": good[:-5], b"quotes": str(json.loads(good)).encode()}
    df = spark.createDataFrame(list(texts.items()), "name binary, payload binary")
    got = {bytes(r.name): r.reject_reason for r in validate_messages(df).select("name", "reject_reason").collect()}
    assert {n for n, reason in got.items() if reason is None} == {b"null", b"spaces"}
    assert set(got.values()) == {None, "malformed_json"}


def test_newer_forms_become_valid(spark):
    old = json.loads(message(customer=" "))
    forms = {"2026-01-05T10:00:00": "2026-01-05 10:00:00.000", "2026-01-05T10:00:00.5": "2026-01-05 10:00:00.500",
             "05Jan2026 10:00:00.000": "2026-01-05 10:00:00.000", "2026-02-31T10:00:00": None}
    rows = []
    for i, form in enumerate(forms):
        old["message"] |= {"customerNumber": "77 ", "createdDateTime": form}
        rows.append((i, json.dumps(old)))
    got = validate_newer_messages(spark.createDataFrame(rows, "id int, payload string")).orderBy("id").collect()
    assert [r.reject_reason for r in got] == [None, None, None, "bad_change_time"]
    assert {r.customer_number for r in got} == {"77"}


def test_replay_twice_changes_nothing(spark, small_dir):
    first = merging.quarantine_replay(spark, small_dir)
    before = {r[0]: r[1] for r in I.store(spark, small_dir).select("customer_number", "last_updated").collect()}
    after = {r[0]: r[1] for r in first.select("customer_number", "last_updated").collect()}
    assert before.keys() <= after.keys() and len(after) > len(before)
    assert all(after[c] >= v for c, v in before.items() if v is not None)


def test_first_lineage_pair_prefers_a_real_id(spark, small_dir):
    table = I.store(spark, small_dir).limit(1)

    def with_record(uuid, version):
        record = f"array(map('record_uuid', {uuid}, 'record_timestamp', '9', 'first_record_uuid', {uuid}, 'first_record_timestamp', '9', 'source', 's'))"
        return table.selectExpr("* except (source_records, last_updated, customer_number)", "'1' customer_number", f"{version}L last_updated", f"{record} source_records")

    for stored, incoming in (("cast(null as string)", "'r1'"), ("'r1'", "cast(null as string)")):
        merged = upsert(with_record(stored, 1), with_record(incoming, 2)).first()
        assert merged.source_records[0]["first_record_uuid"] == "r1"


def test_interrupted_compaction_loses_no_row(spark, small_dir, tmp_path, monkeypatch):
    path, staging = str(tmp_path / "table"), str(tmp_path / "staging")
    seed_table(spark, I.store(spark, small_dir), path)
    seed = tables.read_table(spark, path)
    seed.limit(20).write.mode("append").partitionBy("created_year", "created_month").parquet(path)
    rows = sorted(str(r.customer_number) for r in tables.read_table(spark, path).collect())

    class Stopped(RuntimeError):
        pass

    def stop(session, table, *rest, **more):  # a publish that dies after removing a partition
        year, month = tables.staged_touched(session, staging)[0]
        tables.remove_folder(session, f"{table}/{tables.partition_folder((year, month))}")
        raise Stopped

    with monkeypatch.context() as patch:
        patch.setattr(tables, "publish", stop)
        with pytest.raises(Stopped):
            tables.compact_table(spark, path, staging, 1 << 30)
    assert tables.read_table(spark, path).count() < len(rows)
    tables.compact_table(spark, path, staging, 1 << 30)
    assert sorted(str(r.customer_number) for r in tables.read_table(spark, path).collect()) == rows


def test_lists_with_repeated_names_and_null_elements(spark, tmp_path, odd_dir):
    names = [str(r[0]) for r in I.store(spark, odd_dir).filter(F.size("preferences") > 0).select("customer_number").limit(2).collect()]
    # Made-up messages with a name twice in one element, and with a null element.
    keys = '"customerID":"%s","preferenceCategoryCode":"C","preferenceTypeCode":"T"'
    element = "{" + keys % names[0] + ',"usage":"x","usage":"y"}'
    payloads = [message(customer=n, changed="05Jan2027 10:00:00.000", preferenceDetails=["here"]).replace(b'"here"', b"null," + element.encode()) for n in names]
    spark.createDataFrame(feed_rows(payloads), FEED_SCHEMA).write.parquet(str(tmp_path / "profile_feed.parquet"))
    I.store(spark, odd_dir).write.parquet(str(tmp_path / "profile_store.parquet"))
    stamped = changes.stamp_list_elements(spark, str(tmp_path)).collect()
    assert [(r.position, r.element and r.element["usage"]) for r in stamped] == [(0, None), (1, "y")] * 2
    latest = changes.latest_list_elements(spark, str(tmp_path)).collect()
    assert {(r.customer_number, r.pk) for r in latest} == {(n, f"{names[0]}.C.T") for n in names}
    stored = {r.customer_number: set(r.preferences) for r in I.store(spark, odd_dir).collect() if r.customer_number in names}
    for r in changes.upsert_list_elements(spark, str(tmp_path)).collect():
        assert r.pks[:2] == ["", f"{names[0]}.C.T"] and set(r.pks[2:]) == stored[r.customer_number] - {r.pks[1]}
    for r in changes.delete_list_elements(spark, str(tmp_path)).collect():
        assert set(r.remaining_pks) == stored[r.customer_number] - {f"{names[0]}.C.T"}
