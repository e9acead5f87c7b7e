"""Column functions: time, units and hex decoding, all built from Spark expressions."""

from blockscope.functions.hexcodec import hex_to_decimal, hex_to_long, hex_limbs, is_hex_quantity
from blockscope.functions.time import day_bounds, epoch_to_timestamp, month_start, range_bounds, utc_day, utc_date
from blockscope.functions.units import exact_mean, round_half_up, wei_to_eth

__all__ = [
    "day_bounds", "epoch_to_timestamp", "exact_mean", "hex_limbs", "hex_to_decimal",
    "hex_to_long", "is_hex_quantity", "month_start", "range_bounds", "round_half_up",
    "utc_date", "utc_day", "wei_to_eth",
]
