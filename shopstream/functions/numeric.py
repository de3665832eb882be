"""Arithmetic expressions: order totals and rounded means."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 2**31
_TWO_32 = 2**32


def exact_product(price: Column, quantity: Column) -> Column:
    """price * quantity in 64 bits; two 32-bit factors can never overflow it."""
    return price.cast("long") * quantity.cast("long")


def wrap_int32(value: Column) -> Column:
    """Reduce a 64-bit integer to the signed 32-bit range, as Java int
    arithmetic wraps: ((v + 2^31) mod 2^32) - 2^31 with a non-negative mod."""
    return (F.pmod(value + F.lit(_TWO_31), F.lit(_TWO_32)) - F.lit(_TWO_31)).cast("int")


def round_tenth(mean: Column) -> Column:
    """A mean to one decimal, ties toward +infinity: floor(m * 10 + 0.5) / 10.

    Computed in doubles; ``round`` would move negative ties away from zero and
    ``bround`` would send positive ties to even.
    """
    return F.floor(mean.cast("double") * F.lit(10.0) + F.lit(0.5)) / F.lit(10.0)
