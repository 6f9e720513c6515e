"""Monitoring and diagnostic reports over the topic, the archive and the table.

All of them are aggregates with a partial phase (counts, min/max, HyperLogLog
sketches, quantile sketches), so a busy key or a busy day costs one partial
row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changefold.functions.children import ENTRY_TIME, child_key, has_key_parts
from changefold.operators.envelope import PARSED_COL, REASON_COL, envelope_field
from changefold.functions.strings import clean_string
from changefold.functions.times import UNKNOWN_CHANGE_TIME
from changefold.profile import CHILDREN, PROFILE
from changefold.spec import EntitySpec

# Offset of the producers' local clock from UTC, in milliseconds (+04:00).
PRODUCER_UTC_OFFSET_MS = 4 * 3600 * 1000


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def redelivered_messages(validated: DataFrame) -> DataFrame:
    """Message ids held by two or more parsed records, with copy count,
    byte-for-byte identity and offset range."""
    uuid = clean_string(envelope_field("metadata.messageUUID"))
    parsed = validated.filter(F.col(PARSED_COL)).select(
        uuid.alias("message_uuid"), "payload", "record_offset"
    ).filter(F.col("message_uuid").isNotNull())
    agg = parsed.groupBy("message_uuid").agg(
        F.count(F.lit(1)).alias("copies"),
        (F.min("payload") == F.max("payload")).alias("identical"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )
    return agg.filter(F.col("copies") >= 2)


def late_messages(changes: DataFrame, stored: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Change rows older than the stored version of their key.

    The stored side is one row per key; a busy key on the change side is
    split by adaptive skew-join handling.
    """
    s = stored.select(spec.key, F.col(spec.version).alias("stored_last_updated"))
    j = changes.join(s, spec.key, "inner")
    return j.filter(F.col(spec.version) < F.col("stored_last_updated")).select(
        "topic_partition", "record_offset", spec.key, spec.version, "stored_last_updated"
    )


def hot_keys_topk(changes: DataFrame, k: int = 10, spec: EntitySpec = PROFILE) -> DataFrame:
    """The ``k`` keys with the most change rows; ties by key ascending."""
    counts = changes.groupBy(spec.key).agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col(spec.key).asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col(spec.key).asc())
    return top.select(spec.key, "records", F.row_number().over(w).cast("int").alias("top_rank"))


def daily_message_counts(validated: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per broker day: records, valid, rejected, tombstones and distinct valid keys."""
    valid = F.col(REASON_COL).isNull()
    return validated.groupBy(utc_day(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(valid, F.lit(1))).alias("valid"),
        F.count(F.when(~valid, F.lit(1))).alias("rejected"),
        F.count(F.when(F.col("payload").isNull(), F.lit(1))).alias("tombstones"),
        F.count_distinct(F.when(valid, F.col(spec.key))).alias("customers"),
    )


def approx_daily_customers(validated: DataFrame, rsd: float = 0.01, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per broker day, a HyperLogLog estimate of distinct valid keys."""
    valid = validated.filter(F.col(REASON_COL).isNull())
    return valid.groupBy(utc_day(F.col("broker_time")).alias("day")).agg(
        F.approx_count_distinct(spec.key, rsd).cast("double").alias("approx_customers")
    )


def ingest_lag_quantiles(changes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per broker day, approximate 50th, 90th and 99th percentile of the lag
    from change time (producer local time at +04:00) to broker append time."""
    timed = changes.filter(F.col("changed_date_time") != F.lit(UNKNOWN_CHANGE_TIME))
    change_ms = F.col("last_updated") - F.lit(PRODUCER_UTC_OFFSET_MS)
    lag = (F.unix_micros(F.col("broker_time")) / F.lit(1_000_000.0)) - change_ms / F.lit(1000.0)
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    agg = timed.groupBy(utc_day(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("day", "n", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def offset_coverage(feed: DataFrame) -> DataFrame:
    """Per topic partition: offset range, rows, offsets missing in the range, tombstones."""
    agg = feed.groupBy("topic_partition").agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("payload").isNull(), F.lit(1))).alias("tombstones"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + F.lit(1) - F.col("records")
    return agg.select("topic_partition", "first_offset", "last_offset", "records", missing.alias("missing"), "tombstones")


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Records per rejection reason and their share of all records."""
    counts = validated.groupBy(REASON_COL).agg(F.count(F.lit(1)).alias("records"))
    # At most one row per reason plus the valid row: a tiny, single-task window.
    share = F.col("records") / F.sum("records").over(Window.partitionBy(F.lit(0)))
    return counts.select(REASON_COL, "records", share.cast("double").alias("share")).filter(
        F.col(REASON_COL).isNotNull()
    )


def _per_collection(valid: DataFrame, build) -> DataFrame:
    """One row per (record, collection): ``build(spec, raw_list)`` gives a struct."""
    items = [
        F.struct(F.lit(c.name).alias("collection"), build(c, envelope_field(f"message.{c.source}")).alias("v"))
        for c in CHILDREN
    ]
    return valid.select("topic_partition", "record_offset", F.explode(F.array(*items)).alias("_r")).select(
        "topic_partition", "record_offset", "_r.collection", "_r.v"
    )


def child_element_rejects(valid: DataFrame) -> DataFrame:
    """Per collection: lists, empty lists, elements, elements skipped for a bad
    key, elements superseded by a later one with the same key, and entries."""
    def build(spec, raw):
        usable = F.filter(raw, lambda e: has_key_parts(e, spec))
        keys = F.transform(usable, lambda e: child_key(e, spec))
        superseded = F.size(
            F.filter(
                keys,
                lambda k, i: F.exists(F.slice(keys, i + 2, F.greatest(F.size(keys), F.lit(1))), lambda y: y == k),
            )
        )
        return F.struct(
            F.when(raw.isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("lists"),
            F.when(F.size(raw) == 0, F.lit(1)).otherwise(F.lit(0)).alias("empty_lists"),
            F.coalesce(F.size(raw), F.lit(0)).alias("elements"),
            F.coalesce(F.size(raw) - F.size(usable), F.lit(0)).alias("skipped"),
            F.coalesce(superseded, F.lit(0)).alias("superseded"),
        )

    rows = _per_collection(valid, build)
    agg = rows.groupBy("collection").agg(
        *[F.sum(f"v.{n}").cast("bigint").alias(n) for n in ("lists", "empty_lists", "elements", "skipped", "superseded")]
    )
    return agg.withColumn("entries", F.col("elements") - F.col("skipped") - F.col("superseded"))


def unlisted_child_attributes(valid: DataFrame) -> DataFrame:
    """Attributes sent in child elements that keying drops, with element and record counts."""
    parts = []
    for c in CHILDREN:
        listed = F.array(*[F.lit(a) for a in (*c.input_attributes, "customerID")])
        names = F.flatten(
            F.transform(
                F.coalesce(envelope_field(f"message.{c.source}"), F.array()),
                lambda e: F.coalesce(F.map_keys(e), F.array().cast("array<string>")),
            )
        )
        unlisted = F.filter(names, lambda n: ~F.array_contains(listed, n))
        parts.append(F.transform(unlisted, _tagger(c.name)))
    rows = valid.select(
        "topic_partition", "record_offset", F.explode(F.concat(*parts)).alias("_a")
    ).select("topic_partition", "record_offset", "_a.collection", "_a.attribute")
    return rows.groupBy("collection", "attribute").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("topic_partition", "record_offset").alias("records"),
    )


def _tagger(name: str):
    return lambda n: F.struct(F.lit(name).alias("collection"), n.alias("attribute"))


def preference_coverage(table: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per preference category (key part between the first and second ``.``):
    profiles holding it and entries."""
    keys = table.select(spec.key, F.explode(F.map_keys(F.col("preferences"))).alias("k"))
    cat = keys.filter(F.col("k").rlike(r"^[^.]*\.[^.]*\.")).select(
        spec.key, F.regexp_extract("k", r"^[^.]*\.([^.]*)\.", 1).alias("category")
    )
    return cat.groupBy("category").agg(
        F.count_distinct(spec.key).alias("profiles"), F.count(F.lit(1)).alias("entries")
    )


def explode_children(table: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """One row per (key, collection, child key, attribute) of every child map."""
    items = []
    for c in spec.children:
        items.append(
            F.transform(
                F.coalesce(F.map_entries(F.col(c.name)), F.array()),
                _entry_tagger(c.name),
            )
        )
    entries = table.select(spec.key, F.explode(F.concat(*items)).alias("_e"))
    attrs = entries.select(
        spec.key, "_e.collection", "_e.child_key", F.explode(F.col("_e.entry")).alias("attribute", "value")
    )
    return attrs


def _entry_tagger(name: str):
    return lambda e: F.struct(F.lit(name).alias("collection"), e["key"].alias("child_key"), e["value"].alias("entry"))


def child_map_sizes(table: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per key, the number of entries in each child map (null counts 0) and their total."""
    names = {
        "address_details": "addresses",
        "preferences": "preferences",
        "contact_details": "contacts",
        "minor_details": "minors",
        "guardian_details": "guardians",
        "linked_member_details": "linked_members",
    }
    sizes = [F.coalesce(F.size(F.col(c)), F.lit(0)).cast("int").alias(names[c]) for c in spec.child_names]
    out = table.select(spec.key, *sizes)
    total = sum((F.col(names[c]) for c in spec.child_names), F.lit(0))
    return out.withColumn("total", total.cast("int"))


def preferred_entry(entries: Column, flag: str) -> Column:
    """The entry of a keyed map to use: flagged ``Y`` before others, then the newest, then the smallest key."""

    def rank(e: Column) -> Column:
        return F.struct(F.coalesce(e["value"][flag] == "Y", F.lit(False)), e["value"][ENTRY_TIME])

    listed = F.map_entries(entries)
    best = F.filter(listed, lambda e: rank(e).eqNullSafe(F.array_max(F.transform(listed, rank))))
    return F.try_element_at(entries, F.array_min(F.transform(best, lambda e: e["key"])))


LOCATION_FIELDS = ("addressline1", "postal_code", "town", "country")


def contact_sheet(table: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """One flat row per customer with its preferred address and phone number.

    An address's location is a JSON object inside a text; what it lacks, or an
    unreadable text, gives nulls.  Customers without address and phone are left out.
    """
    known = table.filter((F.size("address_details") > 0) | (F.size("contact_details") > 0))
    chosen = known.select(
        spec.key,
        preferred_entry(F.col("address_details"), "pref_address_flag").alias("address"),
        preferred_entry(F.col("contact_details"), "pref_contact_flag").alias("phone"),
    )
    text = F.col("address")["location_details"]
    whole = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    schema = ", ".join(f"{name} string" for name in LOCATION_FIELDS)
    location = F.when(whole, F.from_json(text, schema, {"allowSingleQuotes": "false"}))
    return chosen.withColumn("location", location).select(
        spec.key,
        F.col("address")["city_code"].alias("city_code"),
        *[F.col("location")[name].alias(name) for name in LOCATION_FIELDS],
        *[F.col("phone")[name].alias(name) for name in ("isd_code", "area_code", "contact_no")],
    )
