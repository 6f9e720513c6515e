"""Jobs over the given tables, checked against reference SQL or brute force."""

import bisect
import collections
import math
import os

import duckdb
import pytest

from changefold.plans import changes, maintenance, merging, monitoring
from changefold.plans import inputs as I

TABLES = ("profile_feed", "profile_archive", "profile_store", "profile_actions")


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def norm(rows):
    return sorted(tuple(("", "") if v is None else ("v", str(v)) for v in r) for r in rows)


SQL_CASES = [
    (monitoring.offset_coverage, monitoring.OFFSET_COVERAGE_SQL),
    (maintenance.classify_actions, maintenance.ACTION_CLASSES_SQL),
    (maintenance.validate_actions, maintenance.ACTION_REJECTS_SQL),
    (merging.earliest_record_id, merging.EARLIEST_RECORD_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[j.__name__ for j, _ in SQL_CASES])
def test_matches_reference_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert norm(job(spark, data_dir).collect()) == norm(duck(data_dir, sql))


def test_evolve_schema_keeps_rows(spark, odd_dir):
    got = merging.evolve_schema(spark, odd_dir)
    want = duck(odd_dir, merging.WIDENED_STORE_SQL)
    assert got.count() == len(want)
    assert all(r["minor_details"] is None for r in got.select("minor_details").collect())
    key = [(r[0], r[11]) for r in want]
    assert sorted(key) == sorted((r[0], r[1]) for r in got.select("customer_number", "last_updated").collect())


def order_key(row):
    return (row["last_updated"], "" if row["message_uuid"] is None else "\x01" + row["message_uuid"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_collapse_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = [r.asDict(recursive=True) for r in I.feed_changes(spark, data_dir, keep=()).collect()]
    got = {r["customer_number"]: r.asDict(recursive=True) for r in I.feed_batch(spark, data_dir).collect()}
    by_key = collections.defaultdict(list)
    for r in rows:
        if r["customer_number"] is not None:
            by_key[r["customer_number"]].append(r)
    assert set(got) == set(by_key)
    for key, msgs in by_key.items():
        out = got[key]
        for col in ("message_time", "message_name", "created_year", "created_month", "record_uuid", "changed_date_time"):
            cands = [m for m in msgs if m[col] is not None]
            want = max(cands, key=lambda m: (order_key(m), m[col]))[col] if cands else None
            assert out[col] == want, (key, col)
        assert out["last_updated"] == max(m["last_updated"] for m in msgs)
        entries = {}
        for m in msgs:
            for k, e in (m["preferences"] or {}).items():
                cur = entries.get(k)
                rank = (e["last_updated_timestamp"], m["message_uuid"] or "")
                if cur is None or rank > cur[0]:
                    entries[k] = (rank, e)
        assert (out["preferences"] or {}) == {k: v for k, (_, v) in entries.items()}, key


def test_hot_customers_topk(spark, odd_dir):
    rows = I.feed_changes(spark, odd_dir, keep=()).select("customer_number").collect()
    counts = collections.Counter(r[0] for r in rows)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = monitoring.hot_customers_topk(spark, odd_dir).orderBy("top_rank").collect()
    assert [(r[0], r[1], r[2]) for r in got] == [(k, n, i + 1) for i, (k, n) in enumerate(want)]


def test_approx_daily_customers_within_bound(spark, odd_dir):
    exact = {r["day"]: r["customers"] for r in monitoring.daily_message_counts(spark, odd_dir).collect()}
    for r in monitoring.approx_daily_customers(spark, odd_dir).collect():
        assert abs(r["approx_customers"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


def test_lag_quantiles_rank_tolerance(spark, small_dir):
    from pyspark.sql import functions as F

    ch = I.feed_changes(spark, small_dir, keep=("broker_time",)).filter(F.col("changed_date_time") != "1985-01-01 01:01:01.001")
    lags = collections.defaultdict(list)
    for r in ch.select("broker_time", "last_updated").collect():
        lag = r["broker_time"].timestamp() - (r["last_updated"] - 14_400_000) / 1000.0
        lags[r["broker_time"].astimezone(__import__("datetime").timezone.utc).date()].append(lag)
    for r in monitoring.ingest_lag_quantiles(spark, small_dir).collect():
        values = sorted(lags[r["day"]])
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            exact_rank = max(1, math.ceil(q * n))
            lo = bisect.bisect_left(values, got - 1e-3) + 1
            hi = bisect.bisect_right(values, got + 1e-3)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


def test_households_match_union_find(spark, small_dir):
    edges = monitoring.household_edges(spark, small_dir).collect()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a is None or b is None or a == b:
            continue
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(set)
    for x in list(parent):
        members[find(x)].add(x)
    want = {x: (min(g), len(g)) for g in members.values() for x in g}
    got = {r[0]: (r[1], r[2]) for r in monitoring.household_groups(spark, small_dir).collect()}
    assert got == want


def test_reject_reason_shares(spark, odd_dir):
    rows = monitoring.reject_reason_counts(spark, odd_dir).collect()
    total = I.feed(spark, odd_dir).count()
    for r in rows:
        assert r["share"] == pytest.approx(r["records"] / total)
    assert {r[0] for r in rows} <= {"null_payload", "malformed_json", "missing_key", "bad_change_time"}


def test_child_element_rejects_add_up(spark, odd_dir):
    counts = {r["collection"]: r["entries"] for r in monitoring.child_element_rejects(spark, odd_dir).collect()}
    assert counts["preferences"] == changes.derive_preferences(spark, odd_dir).count()
    assert counts["address_details"] == changes.derive_addresses(spark, odd_dir).count()


def test_pruned_merge_equals_full(spark, small_dir):
    cols = ["customer_number", "last_updated", "message_name", "created_year", "created_month"]
    full = sorted(tuple(r) for r in merging.upsert_batch(spark, small_dir).select(*cols).collect())
    pruned = sorted(tuple(r) for r in merging.upsert_pruned(spark, small_dir).select(*cols).collect())
    computed = sorted(tuple(r) for r in I.merged_profiles(spark, small_dir).select(*cols).collect())
    assert full == pruned == computed
    assert len({r[0] for r in full}) == len(full)


def test_purge_removes_latest_deletes(spark, odd_dir):
    from changefold.operators.actions import deleted_persons

    gone = {r[0] for r in deleted_persons(I.actions(spark, odd_dir)).collect()}
    before = {r[0] for r in I.store(spark, odd_dir).select("customer_number").collect()}
    after = {r[0] for r in maintenance.purge_deleted_profiles(spark, odd_dir).select("customer_number").collect()}
    assert after == before - gone
