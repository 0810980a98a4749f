"""Silver layer: deduplicate, type, filter and enrich the raw sources.

Deduplication runs first, on the raw key, and typing and filtering after it:
a survivor that fails a filter removes its key entirely, and another copy of
the same key never replaces it.  Text columns are kept exactly as delivered
(no trimming or case folding), so ``'WEB'`` and ``'web'`` stay distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetmart.functions.parsing import plain_decimal, plain_integer, strict_date, utc_timestamp
from fleetmart.operators.dedup import ROW_ID, first_per_key, with_row_id
from fleetmart.operators.joins import left_join_spreading_hot_keys
from fleetmart.schemas import SALE_ROWS, TELEMETRY_FIELDS

SALE_COLUMNS = [f.name for f in SALE_ROWS.fields]
CUSTOMER_ORDER = ["segment", "city", "tenure_months"]

# Values given to a known customer that lacks a segment or a city.
DEFAULT_SEGMENT = "Sin segmento"
DEFAULT_CITY = "Sin ciudad"

# Reasons a raw row is set aside, in the order they are checked.
REASON_DUPLICATE = "duplicate"
REASON_NO_CUSTOMER = "no_customer"
REASON_BAD_AMOUNT = "bad_amount"
REASON_NO_TRUCK = "no_truck"


# --------------------------------------------------------------------- sales


def type_sales(rows: DataFrame) -> DataFrame:
    """Parse amount and sale date; other columns keep their raw values."""
    return rows.select(
        F.col("sale_id").try_cast("bigint").alias("sale_id"),
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        F.col("product_id").try_cast("int").alias("product_id"),
        F.col("quantity").try_cast("int").alias("quantity"),
        F.col("unit_price").try_cast("double").alias("unit_price"),
        F.col("discount").try_cast("double").alias("discount"),
        strict_date(F.col("sale_date").cast("string")).alias("sale_date"),
        F.col("channel"),
        F.col("store"),
        F.col("country"),
        _amount(rows).alias("amount"),
    )


def _amount(rows: DataFrame) -> Column:
    """The amount as a double: cast when the column is numeric already, else parsed as plain decimal text; never NaN."""
    if isinstance(rows.schema["amount"].dataType, T.NumericType):
        return F.nanvl(F.col("amount").cast("double"), F.lit(None))
    return plain_decimal(F.col("amount").cast("string"))


def _sale_is_kept(typed: DataFrame) -> Column:
    return typed["customer_id"].isNotNull() & (typed["amount"] > 0)


def sale_survivors(raw: DataFrame) -> DataFrame:
    """One raw row per sale id: the first by the other ten columns, NULLs last."""
    return first_per_key(raw.select(*SALE_COLUMNS), ["sale_id"])


def clean_sales(raw: DataFrame) -> DataFrame:
    """Silver sales: one typed row per sale id with a customer and amount > 0."""
    return kept_sales(sale_survivors(raw))


def kept_sales(survivors: DataFrame) -> DataFrame:
    """The typed sales among raw rows that are already one per sale id."""
    typed = type_sales(survivors)
    return typed.where(_sale_is_kept(typed))


def sales_quarantine(raw: DataFrame) -> DataFrame:
    """Raw sales rows left out of :func:`clean_sales`, each with a reason.

    ``duplicate`` marks a copy that is not its id's survivor (identical copies
    of the survivor included), ``no_customer`` a survivor without a customer,
    ``bad_amount`` a survivor whose amount is not a number above zero.  Each
    raw row is tagged with a row id so that identical copies stay apart
    without collecting any group: the non-survivors are found with an anti
    join on that id, which spreads evenly whatever the key skew.  ``raw``
    should be a table or file read, so that both uses see the same ids.
    """
    tagged = with_row_id(raw.select(*SALE_COLUMNS))
    survivors = first_per_key(tagged, ["sale_id"], order=SALE_COLUMNS[1:], payload=[ROW_ID])
    duplicates = tagged.join(survivors.select(ROW_ID), ROW_ID, "left_anti").withColumn(
        "reason", F.lit(REASON_DUPLICATE)
    )
    amount = _amount(survivors)
    judged = survivors.withColumn(
        "reason",
        F.when(F.col("customer_id").isNull(), F.lit(REASON_NO_CUSTOMER)).when(
            amount.isNull() | ~(amount > 0), F.lit(REASON_BAD_AMOUNT)
        ),
    ).where(F.col("reason").isNotNull())
    columns = SALE_COLUMNS + ["reason"]
    return duplicates.select(*columns).unionByName(judged.select(*columns))


def key_conflicts(raw: DataFrame, key: str) -> DataFrame:
    """Keys delivered more than once with disagreeing content.

    ``copies`` counts the raw rows of a non-NULL key and ``variants`` the
    distinct rows among them (NULL equal to NULL, text byte for byte); keys
    whose copies are all identical are not reported.  Two aggregations, both
    reduced map-side: distinct rows with their copy counts, then per key.
    """
    present = raw.where(F.col(key).isNotNull())
    variants = present.groupBy(*present.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = variants.groupBy(key).agg(
        F.sum("_copies").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("variants") >= 2)


# ----------------------------------------------------------------- customers


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id with default segment and city filled in.

    The survivor sorts first by segment, city and tenure, NULLs last; the
    defaults are applied after choosing it.
    """
    survivors = first_per_key(
        raw.select("customer_id", *CUSTOMER_ORDER), ["customer_id"], order=CUSTOMER_ORDER
    )
    return survivors.select(
        F.col("customer_id").try_cast("bigint").alias("customer_id"),
        F.coalesce(F.col("segment"), F.lit(DEFAULT_SEGMENT)).alias("segment"),
        F.coalesce(F.col("city"), F.lit(DEFAULT_CITY)).alias("city"),
        F.col("tenure_months").try_cast("int").alias("tenure_months"),
    )


def enrich_sales(sales: DataFrame, customers: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Each clean sale with its customer's attributes and calendar year/month.

    A left join: unknown customers keep NULL attributes (the defaults belong
    to known customers only).  Customers holding a large share of the sales
    are spread over several tasks (see :mod:`fleetmart.operators.joins`);
    ``hot_customers`` names them, or they are detected on ``sales``.  No
    broadcast is forced: Spark broadcasts the customers only when their
    measured size is under the broadcast threshold.
    """
    joined = left_join_spreading_hot_keys(sales, customers, "customer_id", hot=hot_customers)
    return joined.select(
        "customer_id",
        "sale_id",
        "product_id",
        "quantity",
        "unit_price",
        "discount",
        "sale_date",
        "channel",
        "store",
        "country",
        "amount",
        "segment",
        "city",
        "tenure_months",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
    )


# ----------------------------------------------------------------- telemetry


def type_telemetry(rows: DataFrame) -> DataFrame:
    """Parse the text fields, ignoring surrounding spaces in numbers and times."""
    return rows.select(
        plain_integer("event_id", "bigint").alias("event_id"),
        F.col("truck_id"),
        F.col("zone"),
        F.col("status"),
        plain_decimal("speed", trim=True).alias("speed"),
        plain_decimal("tons", trim=True).alias("tons"),
        plain_integer("yard_capacity", "int").alias("yard_capacity"),
        utc_timestamp("ts", trim=True).alias("ts"),
    )


def telemetry_survivors(raw: DataFrame) -> DataFrame:
    """One raw event per event id text, first by the other seven fields."""
    return first_per_key(raw.select(*TELEMETRY_FIELDS), ["event_id"])


def clean_telemetry(raw: DataFrame) -> DataFrame:
    """Silver telemetry: one typed row per raw event id text, with a truck."""
    survivors = telemetry_survivors(raw)
    return type_telemetry(survivors.where(F.col("truck_id").isNotNull()))


def telemetry_quarantine(raw: DataFrame) -> DataFrame:
    """Raw telemetry rows left out of :func:`clean_telemetry`, with a reason.

    Malformed numbers or times are not reasons: those rows reach Silver with
    NULL fields.
    """
    tagged = with_row_id(raw.select(*TELEMETRY_FIELDS))
    survivors = first_per_key(
        tagged, ["event_id"], order=TELEMETRY_FIELDS[1:], payload=[ROW_ID]
    )
    duplicates = tagged.join(survivors.select(ROW_ID), ROW_ID, "left_anti").withColumn(
        "reason", F.lit(REASON_DUPLICATE)
    )
    no_truck = survivors.where(F.col("truck_id").isNull()).withColumn(
        "reason", F.lit(REASON_NO_TRUCK)
    )
    columns = TELEMETRY_FIELDS + ["reason"]
    return duplicates.select(*columns).unionByName(no_truck.select(*columns))
