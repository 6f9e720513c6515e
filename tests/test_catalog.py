"""Tables in Spark's catalog: joins without a shuffle, and partitions that are switched whole."""

import re

from pyspark.sql import functions as F

from changefold.operators.merge import evolve_schema, upsert
from changefold.plans import inputs as I
from changefold.sources import catalog
from test_layout import contents


def test_merge_leaves_the_bucketed_side_in_place(spark, small_dir, tmp_path, monkeypatch):
    stored = evolve_schema(I.store(spark, small_dir))
    I.feed_batch(spark, small_dir).write.parquet(str(tmp_path / "batch"))
    batch = spark.read.parquet(str(tmp_path / "batch"))
    catalog.save_table(stored, "bucketed_profiles", str(tmp_path / "table"), buckets=4)
    # Tables this small would be sent to all tasks.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = upsert(spark.table("bucketed_profiles"), batch)._jdf.queryExecution().executedPlan().toString()
        between = [re.split(r"Join|Union", part)[-1] for part in plan.split("bucketed_profiles[")[:-1]]
        assert between and not any("Exchange" in part for part in between)
        want = contents(upsert(stored, batch))
        before = spark.table("bucketed_profiles").count()
        catalog.merge_into(spark, "bucketed_profiles", batch, str(tmp_path / "merged"), buckets=4)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert contents(spark.table("bucketed_profiles")) == want and len(want) > before


def test_readers_see_whole_partitions_during_compaction(spark, small_dir, tmp_path, monkeypatch):
    rows = evolve_schema(I.store(spark, small_dir))
    rows.repartition(9).write.partitionBy("created_year", "created_month").parquet(str(tmp_path / "small"))
    catalog.register_table(spark, "small_files", str(tmp_path / "small"))
    want, seen, sql = contents(rows), [], type(spark).sql
    early = spark.table("small_files")

    def look_between_steps(session, text):
        found = sql(session, text)
        seen.append(contents(session.table("small_files")) == want)
        return found

    files = len(early.inputFiles())
    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", look_between_steps)
        touched = catalog.compact_table(spark, "small_files", str(tmp_path / "compacted"), 1 << 30)
    assert touched and len(seen) >= 2 * len(touched) and all(seen)
    assert contents(early) == contents(spark.table("small_files")) == want
    assert len(spark.table("small_files").inputFiles()) < files
    assert catalog.compact_table(spark, "small_files", str(tmp_path / "again"), 1 << 30) == []


def test_emptied_partitions_hold_nothing(spark, small_dir, tmp_path):
    rows = evolve_schema(I.store(spark, small_dir))
    catalog.save_table(rows, "moving_profiles", str(tmp_path / "table"), buckets=2)
    moved = rows.withColumn("last_updated", F.lit(1 << 50)).withColumn("created_year", F.lit("2001")).withColumn("created_month", F.lit("01"))
    catalog.merge_into(spark, "moving_profiles", moved, str(tmp_path / "merged"), buckets=2)
    assert spark.table("moving_profiles").select("created_year").distinct().count() == 1
    assert spark.table("moving_profiles").count() == rows.count()
