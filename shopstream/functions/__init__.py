"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from shopstream.functions.encoding import base64_key, int_bytes_be, long_bytes_be, masked_initial
from shopstream.functions.numeric import exact_product, round_tenth, wrap_int32
from shopstream.functions.text import (
    BAD_WORDS,
    GOOD_WORDS,
    glued_token,
    mask_card,
    sentiment_of,
    starts_with_plastic,
    word_tokens,
)

__all__ = [
    "BAD_WORDS",
    "GOOD_WORDS",
    "base64_key",
    "exact_product",
    "glued_token",
    "int_bytes_be",
    "long_bytes_be",
    "mask_card",
    "masked_initial",
    "round_tenth",
    "sentiment_of",
    "starts_with_plastic",
    "word_tokens",
    "wrap_int32",
]
