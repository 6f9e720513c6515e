"""Histories, the contact sheet, the replica and the archive's upkeep, against plain Python."""

import collections
import json
import re

import pytest
from pyspark.sql import functions as F

from changefold.operators import reports
from changefold.operators.actions import deleted_persons
from changefold.plans import changes, history, maintenance, merging, replica
from changefold.plans import inputs as I
from changefold.sources.tables import read_table


def canonical(value):
    """A row's values as comparable text, whatever the order of map entries."""
    return json.dumps(value, sort_keys=True, default=str)


def rows_without_time(df):
    return sorted(canonical(r.asDict(recursive=True)) for r in df.drop("processing_time").collect())


def test_source_trail(spark, odd_dir):
    info = collections.defaultdict(list)
    for r in changes.add_source_info(spark, odd_dir).collect():
        info[r.topic_partition, r.record_offset].append(r.source_info)
    sent = collections.defaultdict(list)
    for r in I.feed_changes(spark, odd_dir).collect():
        order = (r.last_updated, r.message_uuid is not None, r.message_uuid or "", r.topic_partition, r.record_offset)
        sent[r.customer_number].append((order, info[r.topic_partition, r.record_offset][0]))
    want = {c: [m for _, m in sorted(v, key=lambda x: x[0], reverse=True)] for c, v in sent.items()}
    for r in I.store(spark, odd_dir).select("customer_number", "source_records").collect():
        want[r.customer_number] = want.get(r.customer_number, []) + list(r.source_records or [])
    got = collections.defaultdict(dict)
    for r in history.prepend_source_info(spark, odd_dir).collect():
        assert r.position not in got[r.customer_number]
        got[r.customer_number][r.position] = r.source_info
    assert {c: [v[i] for i in range(len(v))] for c, v in got.items()} == {c: v for c, v in want.items() if v}


def test_preference_intervals(spark, odd_dir):
    from changefold.operators.derive import clean_fields
    from changefold.operators.envelope import valid_records, validate_messages

    said = {}
    for records in (I.feed(spark, odd_dir), I.archive(spark, odd_dir)):
        valid = clean_fields(valid_records(validate_messages(records)), ())
        for r in valid.select("customer_number", "message_uuid", "changed_date_time", "_raw_preferences").collect():
            found = {}
            for e in r["_raw_preferences"] or []:
                parts = [e and e.get(k) for k in ("customerID", "preferenceCategoryCode", "preferenceTypeCode")]
                if all(parts):
                    found[".".join(parts)] = re.sub(r"^[\x00-\x20]+|[\x00-\x20]+$", "", e.get("preference") or "") or None
            for key, value in found.items():
                rank = (r.message_uuid is not None, r.message_uuid or "", value is not None, value or "")
                times = said.setdefault((r.customer_number, key), {})
                times[r.changed_date_time] = max(times.get(r.changed_date_time, ((),)), (rank, value))
    want = []
    for (customer, key), times in said.items():
        starts = []
        for t, (_, value) in sorted(times.items()):
            if not starts or starts[-1][1] != value:
                starts.append((t, value))
        want += [(customer, key, t, end, v) for (t, v), end in zip(starts, [t for t, _ in starts[1:]] + [None])]
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in history.preference_history(spark, odd_dir).collect())


def test_contact_sheet_picks(spark):
    def entry(flag, time, **more):
        return {"pref_address_flag": flag, "pref_contact_flag": flag, "last_updated_timestamp": time, **more}

    place = json.dumps({"addressline1": " A 1 ", "postal_code": 123, "town": ""})
    # Customers made up for this test.
    rows = [
        ("flag first", {"a": entry("N", "2026"), "b": entry("Y", "2025", city_code="DXB", location_details=place)}, None),
        ("newest, then key", {"c": entry(None, "2026", city_code="c"), "b": entry("N", "2026", city_code="b"), "a": entry("N", None)}, {}),
        ("cut JSON", {"a": entry("Y", "1", location_details=place[:-1])}, {"p": entry("Y", "1", contact_no="5 ", isd_code="")}),
        ("nothing", {}, None),
    ]
    kind = "map<string,map<string,string>>"
    table = spark.createDataFrame(rows, f"customer_number string, address_details {kind}, contact_details {kind}")
    assert {r[0]: tuple(r[1:]) for r in reports.contact_sheet(table).collect()} == {
        "flag first": ("DXB", " A 1 ", "123", "", None, None, None, None),
        "newest, then key": ("b", None, None, None, None, None, None, None),
        "cut JSON": (None, None, None, None, None, "", None, "5 "),
    }


def test_contact_sheet_covers_the_table(spark, odd_dir):
    sizes = {r.customer_number for r in merging.child_map_sizes(spark, odd_dir).collect()}
    got = [r.customer_number for r in merging.contact_sheet(spark, odd_dir).collect()]
    assert len(got) == len(set(got)) > 0 and set(got) <= sizes


def test_replica_equals_the_table(spark, odd_dir):
    gone = {r[0] for r in deleted_persons(I.actions(spark, odd_dir)).collect()}
    table = merging.upsert_batch(spark, odd_dir)
    want = rows_without_time(table.filter(~F.col("customer_number").isin(*gone)))
    assert rows_without_time(replica.sync_replica(spark, odd_dir)) == want


def test_nullify_empty(spark, odd_dir):
    def rule(name, value):
        return None if name != "customer_number" and value in ("", {}, []) else value

    want = [{n: rule(n, v) for n, v in r.asDict(recursive=True).items()} for r in I.store(spark, odd_dir).collect()]
    got = [r.asDict(recursive=True) for r in maintenance.nullify_empty(spark, odd_dir).collect()]
    assert sorted(map(canonical, got)) == sorted(map(canonical, want))
