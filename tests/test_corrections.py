"""Taking data out again: deletions, a faulty source, needless records and personal data."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from changefold.plans import corrections, inputs as I, merging
from changefold.profile import PROFILE
from changefold.sources.topic import FEED_KEYS, FEED_SCHEMA
from messages import feed_rows, message
from test_layout import contents


@pytest.fixture
def folder(spark, tmp_path, small_dir):
    """Makes a folder with the stored table and the given feed and actions."""

    def make(name, feed, actions=()):
        path = str(tmp_path / name)
        feed.write.parquet(f"{path}/profile_feed.parquet")
        I.store(spark, small_dir).write.parquet(f"{path}/profile_store.parquet")
        rows = spark.createDataFrame(list(actions), "person_id string, change_time string, action_id string")
        rows.write.parquet(f"{path}/profile_actions.parquet")
        return path

    return make


def without_source(feed, source):
    sent = F.get_json_object(F.col("payload").cast("string"), "$.metadata.messageSource")
    return feed.filter(~F.coalesce(sent == source, F.lit(False)))


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_retraction_is_as_if_never_sent(spark, request, which, folder, tmp_path):
    data_dir = request.getfixturevalue(which)
    left = without_source(I.feed(spark, data_dir), "batchload")
    assert 0 < left.count() < I.feed(spark, data_dir).count()
    path = folder("left", left)
    I.store(spark, data_dir).write.mode("overwrite").parquet(f"{path}/profile_store.parquet")
    got = corrections.retract_source(spark, data_dir)
    assert contents(got) == contents(merging.upsert_batch(spark, path))
    table = os.path.dirname(got.inputFiles()[0].removeprefix("file://")).split("/table/")[0] + "/table"
    messages = I.valid_records(I.validated_feed(spark, data_dir))
    want = contents(got)
    assert corrections.retract(spark, table, I.store(spark, data_dir), messages, "no such source", str(tmp_path / "s")) == []
    corrections.retract(spark, table, I.store(spark, data_dir), messages, "batchload", str(tmp_path / "again"))
    assert contents(corrections.read_table(spark, table)) == want


def test_retraction_reads_the_topic_once(spark, small_dir, monkeypatch):
    reads, feed = [], I.feed
    monkeypatch.setattr(I, "feed", lambda *args: reads.append(args) or feed(*args))
    corrections.retract_source(spark, small_dir)
    assert len(reads) == 1


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_compacted_topic_builds_the_same_profiles(spark, request, which, folder):
    data_dir = request.getfixturevalue(which)
    got = corrections.compact_topic(spark, data_dir)
    path = folder("compact", got)
    assert 0 < got.count() < I.feed(spark, data_dir).count()
    assert contents(I.feed_batch(spark, path)) == contents(I.feed_batch(spark, data_dir))
    assert corrections.compact_topic(spark, path).count() == got.count() == got.select(*FEED_KEYS).distinct().count()


def test_needless_records_go(spark, folder):
    phone = [{"customerID": "1", "contactType": "home", "contactNumber": "7"}]
    payloads = [
        message("1", "05Jan2026 10:00:00.000", "m0", "r0", "100", name="first"),  # the earliest record
        message("1", "05Jan2026 11:00:00.000", "m1", "r1", "200", name="gone"),  # replaced in everything
        message("1", "05Jan2026 12:00:00.000", "m2", "r2", "300", name="gone", profileContactDetails=phone),  # its phone stays
        message("1", "05Jan2026 13:00:00.000", "m3", "r3", "400", name="last"),  # its name stays
        message("1", "05Jan2026 14:00:00.000", "m4", "r4", "500", name=None),  # the newest
        message("1", "05Jan2026 14:00:00.000", "m4", "r4", "500", name=None),  # a copy of it
        None,
    ]
    path = folder("few", spark.createDataFrame(feed_rows(payloads), FEED_SCHEMA))
    assert sorted(r.record_offset for r in corrections.compact_topic(spark, path).collect()) == [0, 2, 3, 4]


def test_deletions_end_what_came_before(spark, folder, small_dir):
    feed = I.feed(spark, small_dir)
    assert contents(corrections.upsert_with_deletes(spark, folder("none", feed))) == contents(merging.upsert_batch(spark, small_dir))
    stored = I.store(spark, small_dir).orderBy("last_updated").collect()
    old, new = stored[0].customer_number, stored[-1].customer_number
    payloads = [message("1", f"05Jan2026 {h}:00:00.000", f"m{h}", name=n) for h, n in ((10, "a"), (12, "b"), (13, None))] + [message("2"), message("3", changed=None)]
    actions = [(" 1", "05Jan2026 12:00:00.000", "D"), ("1", "05Jan2026 11:00:00.000", "D"), ("1", "06Jan2026 11:00:00.000", "I"), ("1", "junk", "D"),
               ("2", "05JAN2026 11:51:02.423", "D"), ("3", "01Jan1986 00:00:00.000", "D"), (old, "01Jan2027 00:00:00.000", "D"), (new, "01Jan2001 00:00:00.000", "D"), (None, "x", "D")]
    got = {r.customer_number: r for r in corrections.upsert_with_deletes(spark, folder("some", spark.createDataFrame(feed_rows(payloads), FEED_SCHEMA), actions)).collect()}
    assert got["1"].message_uuid == "m13" and got["1"].message_name is None and got["1"].source_records[0]["first_record_uuid"] == "r-1"
    assert got.keys() == {"1"} | {r.customer_number for r in stored[1:]}
    assert got[new].last_updated == stored[-1].last_updated


def test_masked_copy_keeps_relations(spark, small_dir):
    def token(text):
        return None if text is None else hashlib.sha256(f"example-secret{text}".encode()).hexdigest()

    profiles = {token(r.customer_number): r for r in I.merged_profiles(spark, small_dir).collect()}
    rows = corrections.masked_copy(spark, small_dir).collect()
    assert {r.customer_number for r in rows} == profiles.keys() and len(rows) == len(profiles)
    for row in rows:
        plain = profiles[row.customer_number]
        assert row.message_uuid is row.record_uuid is row.source_records is None
        for name in set(PROFILE.scalars) - {"message_uuid", "record_uuid", "processing_time"}:
            assert row[name] == plain[name]
        for name in PROFILE.child_names:
            want = plain[name] and {
                token(key): {
                    k: token(v) if k.endswith(("customer_number", "card_number")) or k == "link_id" else None if k in ("contact_no", "location_id", "location_details") else v
                    for k, v in entry.items()
                }
                for key, entry in plain[name].items()
            }
            assert row[name] == want


def test_replayed_quarantine_keeps_only_what_still_fails(spark, small_dir):
    table = merging.quarantine_replay(spark, small_dir).inputFiles()[0].removeprefix("file://").split("/table/")[0]
    left = spark.read.parquet(f"{table}/quarantine").collect()
    before = spark.read.parquet(f"{small_dir}/profile_quarantine.parquet")
    assert 0 < len(left) < before.count() and all(r.reject_reason for r in left)
    payloads = {r.quarantine_id: r.payload for r in before.collect()}
    assert all(r.payload == payloads[r.quarantine_id] for r in left if r.payload)
