"""Profiles without direct personal data, for tests and analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.profile import PROFILE
from changefold.spec import EntitySpec

#: Child attributes that name a customer, a card or a link end like this.
NUMBERS = ("customer_number", "card_number", "link_id")
#: Child attributes that hold what a person could be reached or recognised by.
HIDDEN = ("contact_no", "location_id", "location_details")
#: Columns that lead back to the messages.
TRACES = ("message_uuid", "record_uuid", PROFILE.lineage)


def token(text: Column, secret: str) -> Column:
    """What stands for a text: equal texts have equal tokens, null stays null."""
    return F.sha2(F.concat(F.lit(secret), text), 256)


def masked_copy(profiles: DataFrame, secret: str, spec: EntitySpec = PROFILE) -> DataFrame:
    """``profiles`` with tokens for all numbers, child keys included, so that relations between customers stay."""

    def entry(values: Column) -> Column:
        def masked(name: Column, value: Column) -> Column:
            number = name.endswith(NUMBERS[0]) | name.endswith(NUMBERS[1]) | (name == NUMBERS[2])
            return F.when(number, token(value, secret)).when(~name.isin(*HIDDEN), value)

        return F.transform_values(values, masked)

    def column(name: str) -> Column:
        if name == spec.key:
            return token(F.col(name), secret)
        if name in TRACES:
            return F.lit(None).cast(spec.table_schema[name].dataType)
        if name in spec.child_names:
            keyed = F.transform_keys(name, lambda key, value: token(key, secret))
            return F.transform_values(keyed, lambda key, value: entry(value))
        return F.col(name)

    return profiles.select(*[column(name).alias(name) for name in spec.columns])
