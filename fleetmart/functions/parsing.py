"""Lenient, strict-format parsers built from Spark's own expressions.

Each parser returns NULL for text that does not have the expected form, so a
malformed value never fails a job.  Every check is a JVM-side expression that
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An optionally signed plain decimal number: digits with at most one point.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optionally signed integer.
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A calendar day written yyyy-MM-dd.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# A time of day written yyyy-MM-dd HH:mm:ss.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _maybe_trim(c: Column, trim: bool) -> Column:
    return F.trim(c) if trim else c


def plain_decimal(c: Column | str, *, trim: bool = False) -> Column:
    """Text to double when it is a plain decimal number, else NULL.

    ``NaN``, ``1,234.50``, ``abc`` and empty text give NULL.
    """
    text = _maybe_trim(_col(c), trim)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def plain_integer(c: Column | str, to_type: str = "bigint", *, trim: bool = True) -> Column:
    """Text to an integer type when it is an optionally signed integer.

    ``63.7`` gives NULL rather than 63 or 64; overflow gives NULL.
    """
    text = _maybe_trim(_col(c), trim)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(to_type))


def strict_date(c: Column | str) -> Column:
    """Text to date when it is a valid calendar day written yyyy-MM-dd."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def utc_timestamp(c: Column | str, *, trim: bool = False) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss`` read as a UTC instant, else NULL.

    The offset is appended to the text before parsing, so the result does not
    depend on the session time zone.  Impossible times such as ``25:61:00``
    give NULL.
    """
    text = _maybe_trim(_col(c), trim)
    return F.when(
        text.rlike(ISO_DATETIME),
        F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIMESTAMP_FORMAT + " Z")),
    )


def utc_text(c: Column | str) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone."""
    since_epoch = F.make_dt_interval(secs=F.unix_seconds(_col(c)))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch).cast("string")


def utf8_text(c: Column | str) -> Column:
    """Message bytes to text; invalid UTF-8 is kept for a later validity check."""
    return _col(c).cast("string")


def json_object(text: Column | str, schema: T.StructType) -> Column:
    """An array with the text's JSON object, or with NULL when it is not exactly one object.

    The result is an array of one element, to be exploded: that keeps the parse in one place, where
    Spark would otherwise repeat it for each later filter.  The object is parsed as the first of
    two array elements; text after it shows as a missing or misplaced second one.  All declared
    fields should be variants, as a field of the wrong type could void its neighbours.
    """
    last = T.StructField("_last", T.VariantType())
    both = F.concat(F.lit("["), F.when(F.is_valid_utf8(_col(text)), _col(text)), F.lit(', {"_last": 1}]'))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(both, T.ArrayType(T.StructType([*schema.fields, last])), options)
    return F.transform(
        F.array(parsed),
        lambda found: F.when((F.size(found) == 2) & F.get(found, F.lit(1))["_last"].isNotNull(), F.get(found, F.lit(0))),
    )


def is_json_object(text: Column | str) -> Column:
    """True when the text is valid UTF-8 holding one complete JSON object."""
    return json_object(text, T.StructType())[0].isNotNull()
