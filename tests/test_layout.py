"""Tables split by a hash of the customer, the index of partitions, and changes left by the merge."""

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from changefold.operators.merge import change_feed, evolve_schema, touched_partitions
from changefold.plans import inputs as I, merging
from changefold.plans.batch import process_batch, seed_table
from changefold.profile import PROFILE
from changefold.sources import topic
from changefold.sources.locations import index_path, located_partitions
from changefold.sources.tables import partition_folder, partitions_of, read_table

SPLIT = replace(PROFILE, key_parts=8)


def files_of(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")}


def contents(df):
    """Rows in an order of their own, without the time of processing."""
    return sorted(str([sorted(v.items()) if isinstance(v, dict) else v for v in r]) for r in df.drop("processing_time").collect())


@pytest.fixture(scope="module")
def middle_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def few_customers(spark, middle_dir):
    """The messages of ten customers, and those customers."""
    feed = I.feed(spark, middle_dir)
    known = I.store(spark, middle_dir).select(F.col("customer_number").alias("c"))
    changed = I.feed_batch(spark, middle_dir).select("customer_number").join(known, F.col("customer_number") == F.col("c"), "left_semi")
    names = [r[0] for r in changed.orderBy("customer_number").limit(10).collect()]
    return feed.filter(F.trim(F.get_json_object(F.col("payload").cast("string"), "$.message.customerID")).isin(names)), names


def test_small_batch_rewrites_only_its_parts(spark, middle_dir, few_customers, tmp_path):
    messages, names = few_customers
    rewritten = {}
    for spec in (PROFILE, SPLIT):
        table = str(tmp_path / f"table-{spec.key_parts}")
        seed_table(spark, I.store(spark, middle_dir), table, spec)
        before, total = files_of(table), read_table(spark, table, spec).count()
        done = process_batch(spark, messages, table, str(tmp_path / f"staging-{spec.key_parts}"), spec=spec)
        after = files_of(table)
        same = [f for f in before if after.get(f) == before[f]]
        folders = {os.path.dirname(os.path.relpath(f, table)) for f in same}
        assert done.incoming_rows == len(names) and not folders & {partition_folder(t, spec) for t in done.touched}
        kept = spark.read.option("basePath", table).parquet(*same)
        assert kept.filter(F.col("customer_number").isin(names)).count() == 0
        rewritten[spec.key_parts] = total - kept.count()
    assert len(names) <= rewritten[8] < rewritten[0] / 2
    whole, split = read_table(spark, str(tmp_path / "table-0")), read_table(spark, str(tmp_path / "table-8"), SPLIT)
    assert contents(whole) == contents(split.select(*PROFILE.columns))


def test_index_tells_the_same_partitions_without_the_table(spark, small_dir, few_customers, tmp_path):
    table = str(tmp_path / "table")
    seed_table(spark, I.store(spark, small_dir), table, SPLIT)

    def compare(incoming):
        found = located_partitions(spark, table, incoming, SPLIT)
        files = [f for f in found.inputFiles() if f"{table}/" in f]
        assert not files and any(index_path(table) in f for f in found.inputFiles())
        assert set(partitions_of(found, SPLIT)) == set(partitions_of(touched_partitions(read_table(spark, table, SPLIT), incoming, SPLIT, always_null=False), SPLIT))

    batch = I.feed_batch(spark, small_dir).withColumn("created_year", F.lit("2001"))  # all customers move
    batch.write.parquet(str(tmp_path / "batch"))
    batch = spark.read.parquet(str(tmp_path / "batch"))
    compare(batch)
    for again in range(2):  # a batch delivered twice leaves the same index
        process_batch(spark, few_customers[0], table, str(tmp_path / "staging"), spec=SPLIT)
        compare(batch)
        index = spark.read.parquet(index_path(table))
        assert index.count() == index.select("customer_number").distinct().count() == read_table(spark, table, SPLIT).count()


def test_merge_leaves_the_changes_a_comparison_finds(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        job = merging.publish_feed_batch(spark, folder, True, "changes", changes=True)
        got = spark.read.parquet(f"{job}/changes").drop("batch_id")
        want = change_feed(evolve_schema(I.store(spark, folder)), read_table(spark, f"{job}/table"))
        assert got.columns == want.columns
        assert contents(got) == contents(want) != []


def test_profiles_at_a_cutoff(spark, small_dir):
    got = {r.customer_number: r.last_updated for r in merging.profiles_as_of(spark, small_dir).collect()}
    want = {r.customer_number: r.last_updated for r in I.store(spark, small_dir).collect()}
    for r in I.feed_changes(spark, small_dir).filter(F.col("last_updated") < merging.AS_OF_CUTOFF).collect():
        want[r.customer_number] = max(want.get(r.customer_number, r.last_updated), r.last_updated)
    assert got == want


def test_reports_on_the_merge_read_the_topic_once(spark, small_dir):
    for job in (merging.contact_sheet, merging.change_feed, merging.child_map_sizes):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert I.FEED not in plan


def test_tasks_do_not_grow_with_the_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topic, "RECORDS_PER_TASK", 5)
    spark.range(100).coalesce(1).write.parquet(str(tmp_path / "rows"))
    spread = topic.spread_files(spark.read.parquet(str(tmp_path / "rows")))
    assert spread.rdd.getNumPartitions() == 20
    assert max(map(len, spread.rdd.glom().collect())) <= 10
