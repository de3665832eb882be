"""Key and value encodings of published records."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_key(text: Column) -> Column:
    """Standard Base64 of the UTF-8 bytes, on one line, with '=' padding.

    Spark's ``base64`` breaks lines after 76 characters; the breaks are removed
    so that long order numbers give a single-line key. Null stays null.
    """
    return F.translate(F.base64(F.encode(text, "UTF-8")), "\r\n", "")


def masked_initial(location: Column) -> Column:
    """First character of the upper-cased location followed by '***'."""
    return F.concat(F.substring(F.upper(location), 1, 1), F.lit("***"))


def long_bytes_be(value: Column) -> Column:
    """A 64-bit integer as 8 big-endian two's-complement bytes."""
    return F.unhex(F.lpad(F.hex(value.cast("long")), 16, "0"))


def int_bytes_be(value: Column) -> Column:
    """A 32-bit integer as 4 big-endian two's-complement bytes: the last
    8 hex digits of its 64-bit form."""
    return F.unhex(F.substring(F.lpad(F.hex(value.cast("int").cast("long")), 16, "0"), 9, 8))
