"""String cleaning and small text operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: what the cleaning rules strip from both ends.
# (Spark's plain ``trim`` only removes spaces.)
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))


def strip_controls(c: Column) -> Column:
    """Remove leading and trailing characters U+0000-U+0020."""
    return F.btrim(c, F.lit(CONTROL_AND_SPACE))


def clean_string(c: Column) -> Column:
    """Null or ``""`` gives null; anything else is stripped, so blanks become ``""``."""
    return F.when(c.isNull() | (c == F.lit("")), F.lit(None).cast("string")).otherwise(
        strip_controls(c)
    )


def clean_attribute(c: Column) -> Column:
    """Stripped value, with missing, null or blank giving null (child attributes).

    Few values need stripping: only those whose first or last character sorts before ``!``.
    """
    padded = (c < F.lit("!")) | (F.substring(c, -1, 1) < F.lit("!"))
    return F.when(padded, F.nullif(strip_controls(c), F.lit(""))).otherwise(c)


def is_blank(c: Column) -> Column:
    """True when null or made only of characters U+0000-U+0020."""
    return c.isNull() | (strip_controls(c) == F.lit(""))


def concat_null_text(a: Column, b: Column, sep: str = ",") -> Column:
    """Join two values with ``sep``, writing a null as the text ``null``."""
    return F.concat_ws(sep, F.coalesce(a, F.lit("null")), F.coalesce(b, F.lit("null")))


# Key names inside an address's embedded location JSON that are renamed
# (old name -> new name); values are never touched.
LOCATION_KEY_RENAMES = (
    ("addressLine1", "addressline1"),
    ("addressLine2", "addressline2"),
    ("addressLine3", "addressline3"),
    ("addressType", "address_type"),
    ("postalCode", "postal_code"),
    ("poBox", "pobox"),
)


def rename_embedded_keys(c: Column, renames=LOCATION_KEY_RENAMES) -> Column:
    """Rename quoted JSON key names inside a text column, leaving values alone.

    A key is a quoted name followed by optional white space and a colon; an
    escaped quote never starts one.
    """
    out = c
    for old, new in renames:
        out = F.regexp_replace(out, r'(?<!\\)"' + old + r'"(\s*):', '"' + new + '"$1:')
    return out


def classify_action(c: Column) -> Column:
    """``I`` or ``U`` give ``IU``, ``D`` gives ``D``, anything else ``X``; case-sensitive."""
    return (
        F.when(c.isin("I", "U"), F.lit("IU"))
        .when(c == F.lit("D"), F.lit("D"))
        .otherwise(F.lit("X"))
    )


def nullify_empty(c: Column, kind: str) -> Column:
    """Null for null or zero-length values; ``kind`` is ``string``, ``array`` or ``map``."""
    if kind == "string":
        return F.when(F.length(c) > 0, c)
    return F.when(F.size(c) > 0, c)
