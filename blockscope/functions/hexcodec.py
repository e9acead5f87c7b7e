"""Exact decoding of ``0x`` hex quantities with Spark expressions.

Node responses and event logs carry quantities as hex text; token amounts are
256-bit. ``conv`` stops at 64 bits, so wider values are folded from 32-bit
pieces into ``decimal(38,0)`` with overflow turning into null rather than an
error; the original text is kept beside the decoded value where it matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blockscope.schemas import WEI

_HEX_QUANTITY = r"^0[xX][0-9a-fA-F]+$"
_TWO_32 = 4294967296
_TO_THE_END = 2 ** 31 - 1


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_hex_quantity(text) -> Column:
    """True when the text is ``0x`` followed by at least one hex digit."""
    return _col(text).rlike(_HEX_QUANTITY)


def _digits(text) -> Column:
    """Lower-case hex digits without the prefix and leading zeros ('' for zero)."""
    return F.regexp_replace(F.lower(F.substring(_col(text), 3, _TO_THE_END)), "^0+", "")


def hex_to_decimal(text) -> Column:
    """Unsigned hex quantity → ``decimal(38,0)``; null when malformed or above 10^38 - 1."""
    t = _col(text)
    digits = _digits(t)
    width = ((F.length(digits) + 7) / 8).cast("int") * 8
    padded = F.lpad(digits, width, "0")
    pieces = F.regexp_extract_all(padded, F.lit("([0-9a-f]{8})"), 1)
    folded = F.aggregate(
        pieces, F.lit(0).cast(WEI),
        lambda acc, piece: F.try_add(F.try_multiply(acc, F.lit(_TWO_32).cast("decimal(10,0)")),
                                     F.conv(piece, 16, 10).cast("decimal(10,0)")).cast(WEI))
    return (F.when(~is_hex_quantity(t), F.lit(None).cast(WEI))
            .when(F.length(digits) == 0, F.lit(0).cast(WEI))
            .when(F.length(digits) > 32, F.lit(None).cast(WEI))
            .otherwise(folded))


def hex_to_long(text) -> Column:
    """Unsigned hex quantity → ``bigint``; null when malformed or above 2^63 - 1."""
    t = _col(text)
    digits = _digits(t)
    return (F.when(~is_hex_quantity(t), F.lit(None).cast("bigint"))
            .when(F.length(digits) == 0, F.lit(0).cast("bigint"))
            .when(F.length(digits) > 16, F.lit(None).cast("bigint"))
            .otherwise(F.conv(digits, 16, 10).cast("decimal(20,0)").try_cast("bigint")))


def hex_limbs(text, limbs: int = 8) -> Column:
    """A hex quantity of up to ``8 * limbs`` digits → array of 32-bit limbs, least significant first.

    Larger quantities give null.

    Lets exact sums of 256-bit amounts run as ``limbs`` ordinary decimal sums;
    the carries are resolved once per group afterwards.
    """
    t = _col(text)
    digits = _digits(t)
    padded = F.lpad(digits, 8 * limbs, "0")
    return F.when(F.length(digits) <= 8 * limbs, F.array(*[
        F.conv(F.substring(padded, 8 * (limbs - 1 - i) + 1, 8), 16, 10).cast("bigint")
        for i in range(limbs)
    ]))
