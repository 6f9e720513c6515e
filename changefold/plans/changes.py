"""Jobs over the topic's messages: parsing, validation, derivation, collapse.

Each job takes a session and the folder holding the input tables and
returns a DataFrame.  Staged rows and rejects go to the working folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.children import (
    ELEMENT_KEY,
    ENTRY_TIME,
    child_key,
    delete_list_elements as delete_elements,
    has_key_parts,
    stamp_list_elements as stamp_elements,
    upsert_list_elements as upsert_elements,
    with_attribute,
)
from changefold.functions.lineage import source_info
from changefold.functions.strings import concat_null_text
from changefold.functions.times import version_millis
from changefold.operators import collapse as C
from changefold.operators.derive import (
    RAW_PREFIX,
    apply_transformations as apply_in_order,
    clean_fields,
    derive_changes as derive_changes_op,
    derive_child_rows,
)
from changefold.operators.envelope import (
    REASON_COL,
    envelope_field,
    read_envelope,
    rejected_records,
    valid_records,
)
from changefold.session import job_dir
from changefold.plans import inputs as I
from changefold.profile import CHILD_BY_NAME, PREFERENCES, PROFILE
from changefold.sources.topic import FEED_KEYS


def parse_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded payload of every topic record, envelope fields as sent."""
    return read_envelope(I.feed(spark, data_dir), FEED_KEYS)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic record: its cleaned customer number and rejection reason
    (null when valid).  Rejected records, with their payload text, are
    written to a quarantine folder under the working folder."""
    validated = I.validated_feed(spark, data_dir)
    quarantine = f"{job_dir(spark, 'message-rejects')}/quarantine"
    rejected_records(validated, FEED_KEYS).write.mode("overwrite").parquet(quarantine)
    return validated.select(*FEED_KEYS, "customer_number", REASON_COL)


def derive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat change row per valid topic record."""
    return I.feed_changes(spark, data_dir)


def _child_rows(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    valid = valid_records(I.validated_feed(spark, data_dir))
    return derive_child_rows(valid, CHILD_BY_NAME[name], FEED_KEYS)


def derive_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed address entries of every valid record, location keys renamed."""
    return _child_rows(spark, data_dir, "address_details")


def derive_preferences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed preference entries of every valid record."""
    return _child_rows(spark, data_dir, "preferences")


def derive_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed phone-contact entries of every valid record."""
    return _child_rows(spark, data_dir, "contact_details")


def derive_minors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed dependant entries of every valid record, signing dates normalised."""
    return _child_rows(spark, data_dir, "minor_details")


def derive_guardians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed guardian entries of every valid record, signing dates normalised."""
    return _child_rows(spark, data_dir, "guardian_details")


def derive_linked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed linked-account entries of every valid record."""
    return _child_rows(spark, data_dir, "linked_member_details")


def collapse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole topic collapsed as one batch: one row per customer."""
    return I.feed_batch(spark, data_dir)


def latest_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, each scalar column's newest non-null value over the whole topic."""
    cols = tuple(c for c in PROFILE.scalars if c != "processing_time")
    changes = I.feed_changes(spark, data_dir, keep=())
    out = C.latest_non_null(changes.filter(F.col("customer_number").isNotNull()), cols)
    return out.select("customer_number", *cols)


def latest_map_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winning child entry per customer, collection and child key, as flat rows."""
    return C.latest_map_entries(I.feed_changes(spark, data_dir, keep=()))


def collapse_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: latest record from the newest message, first record from the earliest."""
    return C.collapse_lineage(I.feed_changes(spark, data_dir, keep=()))


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message source and name of each change row joined by a comma, nulls as ``null``."""
    changes = I.feed_changes(spark, data_dir)
    return changes.select(
        *FEED_KEYS, concat_null_text(F.col("message_source"), F.col("message_name")).alias("source_and_name")
    )


def sent_source_info() -> Column:
    """The source-info map of a parsed record, as sent."""
    return source_info(
        envelope_field("metadata.messageSource"),
        envelope_field("message.recordTimeStamp"),
        envelope_field("message.recordUUID"),
    )


def add_source_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncleaned source-info map of each valid record."""
    valid = valid_records(I.validated_feed(spark, data_dir))
    return valid.select(*FEED_KEYS, sent_source_info().alias("source_info"))


def source_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer, the source-info maps of all its valid records, newest first.

    The list is the output value itself, so it is gathered per customer;
    ``collect_list`` has a partial phase, and the order is applied once.
    """
    valid = valid_records(I.validated_feed(spark, data_dir)).withColumn("info", sent_source_info())
    joined = derive_changes_op(valid, (*FEED_KEYS, "info"))
    item = F.struct("last_updated", "message_uuid", *FEED_KEYS, "info")
    lst = F.collect_list(item)

    def newer_first(a, b):
        keys = ["last_updated", "message_uuid", *FEED_KEYS]
        expr = F.lit(0)
        for k in reversed(keys):
            expr = F.when(a[k].eqNullSafe(b[k]), expr).when(
                a[k].isNull() | (b[k].isNotNull() & (a[k] < b[k])), F.lit(1)
            ).otherwise(F.lit(-1))
        return expr

    ordered = F.array_sort(lst, newer_first)
    return joined.groupBy("customer_number").agg(F.transform(ordered, lambda x: x["info"]).alias("history"))


def stamp_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw preference element of each valid record, stamped with the record's change time."""
    stage = clean_fields(valid_records(I.validated_feed(spark, data_dir)), FEED_KEYS)
    stamped = stamp_elements(F.col(RAW_PREFIX + PREFERENCES.name), F.col("changed_date_time"))
    return stage.select(*FEED_KEYS, F.posexplode(stamped).alias("position", "element")).select(
        *FEED_KEYS, F.col("position").cast("int"), "element"
    )


def _stamped_with_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = clean_fields(valid_records(I.validated_feed(spark, data_dir)), FEED_KEYS)
    stamped = stamp_elements(F.col(RAW_PREFIX + PREFERENCES.name), F.col("changed_date_time"))
    return stage.select(
        *FEED_KEYS, "customer_number", "message_uuid", F.posexplode(stamped).alias("position", "element")
    )


def latest_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer and element key, the newest stamped preference element."""
    rows = _stamped_with_keys(spark, data_dir).filter(has_key_parts(F.col("element"), PREFERENCES))
    rows = rows.withColumn("pk", child_key(F.col("element"), PREFERENCES))
    order = F.struct(F.col("element")[ENTRY_TIME], F.col("message_uuid"), -F.col("position"))
    agg = rows.groupBy("customer_number", "pk").agg(F.max_by(F.struct("message_uuid", "element"), order).alias("_w"))
    return agg.select("customer_number", "pk", F.col("_w.message_uuid").alias("message_uuid"), F.col("_w.element").alias("element"))


def _element_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer in both store and topic: the newest record's raw preference
    list (with ``pk``) and the stored preference entries as a list (with ``pk``)."""
    stage = clean_fields(valid_records(I.validated_feed(spark, data_dir)), ())
    newest = stage.groupBy("customer_number").agg(
        F.max_by(
            F.col(RAW_PREFIX + PREFERENCES.name),
            F.struct(version_millis(F.col("changed_date_time")), F.col("message_uuid")),
        ).alias("raw")
    )

    def with_pk(e):
        pk = F.when(has_key_parts(e, PREFERENCES), child_key(e, PREFERENCES)).otherwise(F.lit(""))
        return with_attribute(F.coalesce(e, F.create_map().cast("map<string,string>")), ELEMENT_KEY, pk)

    incoming = newest.select("customer_number", F.transform("raw", with_pk).alias("incoming"))
    stored = I.store(spark, data_dir).select(
        "customer_number",
        F.transform(
            F.array_sort(F.map_keys("preferences")),
            lambda k: with_attribute(F.col("preferences")[k], ELEMENT_KEY, k),
        ).alias("existing"),
    )
    return incoming.join(stored, "customer_number", "inner")


def upsert_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched customer: the element keys after upserting the newest preference list."""
    lists = _element_lists(spark, data_dir)
    result = upsert_elements(F.col("incoming"), F.col("existing"))
    return lists.select("customer_number", F.transform(result, lambda x: x[ELEMENT_KEY]).alias("pks"))


def delete_list_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per matched customer: stored element keys left after deleting those the newest list names."""
    lists = _element_lists(spark, data_dir)
    result = delete_elements(F.col("incoming"), F.col("existing"))
    return lists.select("customer_number", F.transform(result, lambda x: x[ELEMENT_KEY]).alias("remaining_pks"))


def apply_transformations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change rows with an ordered set of derived columns, each seeing the earlier ones:
    the change day, then the change day's weekday, then a flag for weekend changes."""
    changes = I.feed_changes(spark, data_dir)
    exprs = {
        "change_day": F.to_date(F.col("changed_date_time")),
        "change_weekday": F.dayofweek(F.col("change_day")),
        "weekend_change": F.col("change_weekday").isin(1, 7),
    }
    return apply_in_order(changes, exprs).select(*FEED_KEYS, "customer_number", *exprs)

