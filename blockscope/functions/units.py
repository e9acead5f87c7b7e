"""Exact unit conversions and integer means on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockscope.schemas import ETH, WEI

#: Wei in one ether, 10^18.
WEI_PER_ETH = Decimal(10) ** 18


def wei_to_eth(wei: Column) -> Column:
    """Wei → ether as ``decimal(38,6)``, rounded half up at the sixth decimal.

    Decimal division in Spark rounds half up, so this is exact for any wei
    amount that fits ``decimal(38,0)``.
    """
    return (wei.cast(WEI) / F.lit(WEI_PER_ETH).cast(WEI)).cast(ETH)


def round_half_up(value: Column, scale: int, precision: int = 38) -> Column:
    """Round a decimal half up to ``scale`` digits and type it ``decimal(precision, scale)``."""
    return F.round(value, scale).cast(f"decimal({precision},{scale})")


def exact_mean(total: Column, count: Column) -> Column:
    """Integer mean ``total / count`` truncated toward zero, exact on decimals and longs.

    ``(s - s % n) / n`` divides exactly, so no rounding step can push the
    result to the next integer. Null when the count is zero.
    """
    s = total.cast(WEI)
    n = count.cast("decimal(20,0)")
    return F.when(count > 0, ((s - s % n) / n).cast(WEI))
