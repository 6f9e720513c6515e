"""The customer-profile preset: envelope, child collections and table schema."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import types as T

from changefold.functions.strings import rename_embedded_keys
from changefold.functions.times import normalize_signed_date
from changefold.spec import ChildSpec, EntitySpec

STR = T.StringType()
CHILD_LIST = T.ArrayType(T.MapType(STR, STR))
KEYED_MAP = T.MapType(STR, T.MapType(STR, STR))
LINEAGE = T.ArrayType(T.MapType(STR, STR))

CORRUPT_RECORD = "_corrupt_record"

# JSON message envelope; unknown fields are ignored, missing ones are null.
ENVELOPE = T.StructType(
    [
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField(n, STR)
                    for n in ("messageTime", "messageUUID", "messageSource", "messageName", "messageFormat")
                ]
            ),
        ),
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField(n, STR)
                    for n in ("createdDateTime", "profileCreated", "customerID", "recordUUID", "recordTimeStamp")
                ]
                + [
                    T.StructField(n, CHILD_LIST)
                    for n in (
                        "addressDetails",
                        "preferenceDetails",
                        "profileContactDetails",
                        "minorDetails",
                        "guardianDetails",
                        "linkedMemberDetails",
                    )
                ]
            ),
        ),
        T.StructField(CORRUPT_RECORD, STR),
    ]
)

# Flattened scalar fields: output column <- envelope path.
FIELDS = (
    ("message_time", "metadata.messageTime"),
    ("message_uuid", "metadata.messageUUID"),
    ("message_source", "metadata.messageSource"),
    ("message_name", "metadata.messageName"),
    ("message_format", "metadata.messageFormat"),
    ("created_date_time", "message.profileCreated"),
    ("changed_date_time", "message.createdDateTime"),
    ("customer_number", "message.customerID"),
    ("record_uuid", "message.recordUUID"),
    ("record_timestamp", "message.recordTimeStamp"),
)

# Child collections: output column, message field, key parts, and the kept
# attributes as (output name, input name) pairs.
ADDRESSES = ChildSpec(
    name="address_details",
    source="addressDetails",
    key_parts=("customerID", "addressID"),
    attributes=(
        ("city_code", "cityIATACode"),
        ("pref_address_flag", "preferredIndicator"),
        ("location_id", "locationID"),
        ("location_details", "locationDetails"),
    ),
    transforms={"location_details": rename_embedded_keys},
    created_attribute="addr_created_date",
)
PREFERENCES = ChildSpec(
    name="preferences",
    source="preferenceDetails",
    key_parts=("customerID", "preferenceCategoryCode", "preferenceTypeCode"),
    attributes=(
        ("preference_category_description", "preferenceCategoryDescription"),
        ("category_description", "categoryDescription"),
        ("preference_type_description", "preferenceTypeDescription"),
        ("usage", "usage"),
        ("usage_description", "usageDescription"),
        ("preference_detail", "preference"),
    ),
    created_attribute="preference_created_date",
)
CONTACTS = ChildSpec(
    name="contact_details",
    source="profileContactDetails",
    key_parts=("customerID", "contactType"),
    attributes=(
        ("isd_code", "isdCode"),
        ("contact_no", "contactNumber"),
        ("pref_contact_flag", "preferredContact"),
        ("area_code", "areaCode"),
    ),
    created_attribute="contact_created_date",
)
MINORS = ChildSpec(
    name="minor_details",
    source="minorDetails",
    key_parts=("customerID", "parentCardNumber", "minorCardNumber"),
    attributes=(
        ("active_status", "activeStatus"),
        ("minor_card_number", "minorCardNumber"),
        ("relationship_to_parent", "relation"),
        ("send_care_of_flag", "sendCareOf"),
        ("sign_date", "signedDate"),
        ("parent_card_number", "parentCardNumber"),
        ("primary_flag", "isPrimary"),
        ("minor_customer_number", "minorCustomerID"),
    ),
    transforms={"sign_date": normalize_signed_date},
)
GUARDIANS = ChildSpec(
    name="guardian_details",
    source="guardianDetails",
    key_parts=("customerID", "parentCustomerID", "parentCardNumber", "minorCardNumber"),
    attributes=(
        ("active_status", "activeStatus"),
        ("parent_card_number", "parentCardNumber"),
        ("parent_customer_number", "parentCustomerID"),
        ("initiator", "initiator"),
        ("relationship_to_parent", "relationship"),
        ("send_care_of_flag", "sendCareOf"),
        ("sign_date", "signedDate"),
        ("minor_card_number", "minorCardNumber"),
        ("primary_flag", "isPrimary"),
    ),
    transforms={"sign_date": normalize_signed_date},
)
LINKED_MEMBERS = ChildSpec(
    name="linked_member_details",
    source="linkedMemberDetails",
    key_parts=("customerID", "linkID", "membershipNumber"),
    attributes=(
        ("auto_renew_flag", "autoReview"),
        ("expired_date", "expiredDate"),
        ("link_id", "linkID"),
        ("linked_date", "linkedRate"),
        ("nominee_type", "nomineeType"),
        ("primary_customer_number", "customerID"),
        ("linked_card_number", "membershipNumber"),
        ("relationship", "relationship"),
        ("linked_customer_number", "linkedLMACustomerID"),
    ),
)

CHILDREN = (ADDRESSES, PREFERENCES, CONTACTS, MINORS, GUARDIANS, LINKED_MEMBERS)
CHILD_BY_NAME = {c.name: c for c in CHILDREN}

# Scalar columns merged as "newest non-null value wins", in table order.
SCALARS = (
    "message_time",
    "message_uuid",
    "message_source",
    "message_name",
    "message_format",
    "created_date",
    "created_date_time",
    "changed_date_time",
    "record_uuid",
    "record_timestamp",
    "last_updated",
    "processing_time",
    "created_year",
    "created_month",
)

TABLE_SCHEMA = T.StructType(
    [T.StructField("customer_number", STR)]
    + [
        T.StructField(n, T.LongType() if n == "last_updated" else STR)
        for n in SCALARS
        if n not in ("created_year", "created_month")
    ]
    + [T.StructField(c.name, KEYED_MAP) for c in CHILDREN]
    + [
        T.StructField("source_records", LINEAGE),
        T.StructField("created_year", STR),
        T.StructField("created_month", STR),
    ]
)

# Lineage element keys, in the order they are written.
LINEAGE_KEYS = ("record_uuid", "record_timestamp", "first_record_uuid", "first_record_timestamp", "source")
# Source system named in every lineage record written by this pipeline.
LINEAGE_SOURCE = "crm"

PROFILE = EntitySpec(
    envelope=ENVELOPE,
    fields=FIELDS,
    key="customer_number",
    version="last_updated",
    order=("last_updated", "message_uuid"),
    scalars=SCALARS,
    children=CHILDREN,
    lineage="source_records",
    partition_by=("created_year", "created_month"),
    table_schema=TABLE_SCHEMA,
)


def stored_spec(df, spec: EntitySpec = PROFILE) -> EntitySpec:
    """``spec`` narrowed to the table columns ``df`` has (for writing an older table layout)."""
    present = set(df.columns)
    schema = T.StructType([f for f in spec.table_schema.fields if f.name in present])
    return replace(spec, table_schema=schema)
