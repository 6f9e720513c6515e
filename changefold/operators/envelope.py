"""Decoding, parsing and validating raw messages.

All steps are narrow projections: no shuffle, one JSON parse per record with
the declared envelope schema (never schema inference).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changefold.functions.strings import clean_string
from changefold.functions.times import is_valid_change_time
from changefold.profile import CORRUPT_RECORD, PROFILE
from changefold.spec import EntitySpec

ENVELOPE_COL = "_envelope"
TEXT_COL = "msg"
PARSED_COL = "parsed"
REASON_COL = "reject_reason"

# Rejection reasons, in the order they are tested.
NULL_PAYLOAD = "null_payload"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
BAD_CHANGE_TIME = "bad_change_time"


def decode_payload(payload: Column) -> Column:
    """Binary payload as UTF-8 text, invalid bytes becoming U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def parse_envelope(df: DataFrame, text: str = TEXT_COL, spec: EntitySpec = PROFILE) -> DataFrame:
    """Parse the JSON text column into ``_envelope`` and flag complete objects.

    ``parsed`` is true when the text is one complete JSON object.  Truncated or
    non-object text sets the corrupt-record field; a field of the wrong type
    sets it too, so only in that rare case a second, schema-free parse tells
    the two apart.
    """
    options = {"columnNameOfCorruptRecord": CORRUPT_RECORD, "allowSingleQuotes": "false"}
    # The parser stops after the first object; in a list with another element, text after it shows.
    alone = F.json_array_length(F.concat(F.lit("["), F.col(text), F.lit(",0]"))) == 2
    env = F.when(alone, F.from_json(F.col(text), spec.envelope, options))
    # The parse is produced by a one-element generator: filters on fields of
    # the envelope then stay above it instead of being pushed below with the
    # whole ``from_json`` call copied into every predicate (one parse per
    # referenced field).
    out = df.select("*", F.explode(F.array(env)).alias(ENVELOPE_COL))
    corrupt = F.col(ENVELOPE_COL)[CORRUPT_RECORD]
    is_object = F.when(
        corrupt.isNull(), F.lit(True)
    ).otherwise(F.from_json(F.col(text), "map<string,string>", {"allowSingleQuotes": "false"}).isNotNull())
    parsed = F.col(ENVELOPE_COL).isNotNull() & is_object
    return out.withColumn(PARSED_COL, F.coalesce(parsed, F.lit(False)))


def envelope_field(path: str) -> Column:
    """A field of the parsed envelope by dotted path."""
    c = F.col(ENVELOPE_COL)
    for part in path.split("."):
        c = c[part]
    return c


def flatten_envelope(df: DataFrame, spec: EntitySpec = PROFILE) -> list[Column]:
    """Raw scalar fields of the envelope under their column names, null when not parsed."""
    return [F.when(F.col(PARSED_COL), envelope_field(path)).alias(name) for name, path in spec.fields]


def read_envelope(df: DataFrame, keep: tuple[str, ...], payload: str = "payload", spec: EntitySpec = PROFILE) -> DataFrame:
    """Decode and parse a payload column and flatten the envelope, uncleaned."""
    parsed = parse_envelope(df.withColumn(TEXT_COL, decode_payload(F.col(payload))), spec=spec)
    return parsed.select(*keep, PARSED_COL, *flatten_envelope(parsed, spec))


def reject_reason(payload: Column, spec: EntitySpec = PROFILE) -> Column:
    """First rejection reason that applies to a parsed record, or null when valid."""
    key = clean_string(envelope_field(dict(spec.fields)[spec.key]))
    change = clean_string(envelope_field("message.createdDateTime"))
    return (
        F.when(payload.isNull() | (F.octet_length(payload) == 0), F.lit(NULL_PAYLOAD))
        .when(~F.col(PARSED_COL), F.lit(MALFORMED_JSON))
        .when(key.isNull() | (key == F.lit("")), F.lit(MISSING_KEY))
        .when(~is_valid_change_time(change), F.lit(BAD_CHANGE_TIME))
    )


def validate_messages(df: DataFrame, payload: str = "payload", spec: EntitySpec = PROFILE) -> DataFrame:
    """Decode, parse and classify every record.

    Adds ``msg`` (decoded text), ``_envelope``, ``parsed``, the cleaned key
    column and ``reject_reason`` (null for a valid record).
    """
    return judge_records(parse_envelope(df.withColumn(TEXT_COL, decode_payload(F.col(payload))), spec=spec), payload, spec)


def judge_records(parsed: DataFrame, payload: str, spec: EntitySpec = PROFILE) -> DataFrame:
    """Add the cleaned key and the rejection reason to parsed records."""
    key = clean_string(envelope_field(dict(spec.fields)[spec.key]))
    return parsed.withColumn(spec.key, F.when(F.col(PARSED_COL), key)).withColumn(
        REASON_COL, reject_reason(F.col(payload), spec)
    )


def validate_newer_messages(df: DataFrame, payload: str = "payload", spec: EntitySpec = PROFILE) -> DataFrame:
    """``validate_messages`` for records that may come from newer producers.

    ``message.customerNumber`` stands in for a blank ``message.customerID``, and
    ``createdDateTime`` may be an ISO local time with up to three digits of fraction.
    """
    message = T.StructType([*spec.envelope["message"].dataType.fields, T.StructField("customerNumber", T.StringType())])
    wider = T.StructType([T.StructField(f.name, message if f.name == "message" else f.dataType) for f in spec.envelope.fields])
    parsed = parse_envelope(df.withColumn(TEXT_COL, decode_payload(F.col(payload))), spec=replace(spec, envelope=wider))
    sent = envelope_field("message")
    own, change = clean_string(sent["customerID"]), clean_string(sent["createdDateTime"])
    iso = r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.(\d{1,3}))?$"
    second = F.try_to_timestamp(F.regexp_extract(change, iso, 1), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    usual = F.concat(F.date_format(second, "ddMMMyyyy HH:mm:ss."), F.rpad(F.regexp_extract(change, iso, 2), 3, "0"))
    mended = sent.withField("customerID", F.when(own.isNull() | (own == ""), sent["customerNumber"]).otherwise(own)).withField(
        "createdDateTime", F.coalesce(usual, sent["createdDateTime"])
    )
    return judge_records(parsed.withColumn(ENVELOPE_COL, F.col(ENVELOPE_COL).withField("message", mended)), payload, spec)


def valid_records(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col(REASON_COL).isNull())


def rejected_records(validated: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Rejected records with their payload text and reason, for the quarantine."""
    return validated.filter(F.col(REASON_COL).isNotNull()).select(*keep, TEXT_COL, REASON_COL)
