"""Action records: classification, validation and the delete decision."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.strings import classify_action, clean_string, strip_controls
from changefold.functions.times import normalize_change_time, parse_change_time, version_millis
from changefold.profile import PROFILE
from changefold.spec import EntitySpec

MISSING_PERSON = "missing_person"
MISSING_TIME = "missing_time"
BAD_ACTION = "bad_action"


def classify_actions(actions: DataFrame) -> DataFrame:
    """Copy the action rows and add ``action_class``: ``IU``, ``D`` or ``X``."""
    return actions.select("person_id", "change_time", "action_id", classify_action(F.col("action_id")).alias("action_class"))


def action_reject_reason() -> F.Column:
    """First rejection reason of an action row, or null when valid."""
    person = strip_controls(F.col("person_id"))
    time = strip_controls(F.col("change_time"))
    return (
        F.when(person.isNull() | (person == F.lit("")), F.lit(MISSING_PERSON))
        .when(time.isNull() | (time == F.lit("")), F.lit(MISSING_TIME))
        .when(~F.coalesce(F.col("action_id").isin("I", "U", "D"), F.lit(False)), F.lit(BAD_ACTION))
    )


def validate_actions(actions: DataFrame) -> DataFrame:
    """Copy the action rows and add ``reject_reason`` (null when valid)."""
    return actions.select("person_id", "change_time", "action_id", action_reject_reason().alias("reject_reason"))


def deleted_persons(actions: DataFrame) -> DataFrame:
    """Persons whose latest valid action is a delete.

    Latest is the greatest parsed change time, an unreadable time lowest; on
    a tie a delete wins.  One partial aggregate per person.
    """
    valid = validate_actions(actions).filter(F.col("reject_reason").isNull())
    rows = valid.select(
        strip_controls(F.col("person_id")).alias("person"),
        classify_action(F.col("action_id")).alias("action_class"),
        parse_change_time(clean_string(F.col("change_time"))).alias("ts"),
    )
    order = F.struct(F.col("ts"), (F.col("action_class") == F.lit("D")).alias("is_delete"))
    latest = rows.groupBy("person").agg(F.max_by("action_class", order).alias("latest_class"))
    return latest.filter(F.col("latest_class") == F.lit("D")).select("person")


def deletion_times(actions: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Per customer, ``deleted_until``: the version of their latest delete with a readable time."""
    valid = validate_actions(actions).filter(F.col("reject_reason").isNull() & (F.col("action_id") == "D"))
    rows = valid.select(
        strip_controls(F.col("person_id")).alias(spec.key),
        version_millis(normalize_change_time(clean_string(F.col("change_time")))).alias("deleted_until"),
    )
    return rows.groupBy(spec.key).agg(F.max("deleted_until").alias("deleted_until")).filter(F.col("deleted_until").isNotNull())


def after_deletion(rows: DataFrame, deletions: DataFrame, spec: EntitySpec = PROFILE) -> DataFrame:
    """Stored or change rows newer than their customer's deletion."""
    known = rows.join(deletions, spec.key, "left")
    return known.filter(F.col("deleted_until").isNull() | (F.col(spec.version) > F.col("deleted_until"))).select(*rows.columns)
