"""Row-level retail rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def net_amount(
    quantity: Column | str = "quantity",
    unit_price: Column | str = "unit_price",
    discount: Column | str = "discount",
) -> Column:
    """quantity × unit_price × (1 − discount), rounded half up to cents.

    Computed in decimals (two-place price, two-place discount) so that a
    half-cent result rounds up exactly; returned as a double.  NULL when a part is missing or
    too large to be a price or a discount.
    """
    price = _col(unit_price).try_cast(DecimalType(16, 2))
    rate = F.lit(1) - _col(discount).try_cast(DecimalType(10, 2))
    return F.round(_col(quantity).cast(DecimalType(10, 0)) * price * rate, 2).cast("double")
