import pytest
from pyspark.sql import functions as F

from shopstream.functions import (
    base64_key,
    exact_product,
    glued_token,
    int_bytes_be,
    long_bytes_be,
    mask_card,
    masked_initial,
    round_tenth,
    starts_with_plastic,
    word_tokens,
    wrap_int32,
)


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


# Card numbers below are made up for the test.
@pytest.mark.parametrize(
    "card, masked",
    [
        ("1234567890123456", "************3456"),
        ("9012345678901234", "************1234"),
        ("1234-5678-9012-3456", "1234-5678-9012-3456"),
        ("9012 3456 7890 1234", "9012 3456 7890 1234"),
        ("12345678901", "12345678901"),
        ("x123456789012345", "x************345"),
        ("111111111111222222222222", "************222222222222"),
        (" 9012345678901234 ", " ************1234 "),
        ("", ""),
        (None, None),
        # Arabic-Indic digits are not ASCII digits.
        ("١٢٣٤٥٦٧٨٩٠١٢٣٤", "١٢٣٤٥٦٧٨٩٠١٢٣٤"),
        ("ab\n123456789012", "ab\n************"),
    ],
)
def test_mask_card(spark, card, masked):
    assert one(spark, mask_card, card) == masked


@pytest.mark.parametrize(
    "text, words",
    [
        ("Good!", ["good"]),
        ("very good", ["very", "good"]),
        ("good good", ["good"]),
        ("g o o d", ["g", "o", "d"]),
        ("Happy, but sad.", ["happy", "but", "sad"]),
        ("123", []),
        ("good-looking", ["goodlooking"]),
        ("goodé", ["good"]),
        ("good bad", ["goodbad"]),
        ("\tgood\r\nBAD\x0bsad\x0c", ["good", "bad", "sad"]),
        ("", []),
    ],
)
def test_word_tokens(spark, text, words):
    assert one(spark, word_tokens, text) == words


def test_word_tokens_null(spark):
    assert one(spark, word_tokens, None) is None


@pytest.mark.parametrize(
    "text, token",
    [("very good", "verygood"), ("Good!", "good"), ("123", ""), ("g o o d", "good"), (None, None)],
)
def test_glued_token(spark, text, token):
    assert one(spark, glued_token, text) == token


@pytest.mark.parametrize(
    "mean, rounded",
    [(4.25, 4.3), (-1.25, -1.2), (4.333, 4.3), (5.0, 5.0), (4.75, 4.8), (-0.05, 0.0), (2.35, 2.4)],
)
def test_round_tenth(spark, mean, rounded):
    assert one(spark, round_tenth, mean, "v double") == pytest.approx(rounded)


def test_products(spark):
    df = spark.createDataFrame([(50000, 50000), (100, 201), (-3, 7), (2147483647, 2147483647)], "p int, q int")
    out = df.select(
        exact_product(F.col("p"), F.col("q")).alias("exact"),
        wrap_int32(exact_product(F.col("p"), F.col("q"))).alias("wrapped"),
    ).collect()
    assert [(r.exact, r.wrapped) for r in out] == [
        (2500000000, -1794967296),
        (20100, 20100),
        (-21, -21),
        (4611686014132420609, 1),
    ]


def test_base64_key(spark):
    assert one(spark, base64_key, "ORD-1") == "T1JELTE="
    long_key = one(spark, base64_key, "S" * 60)
    assert len(long_key) == 80 and "\n" not in long_key and "\r" not in long_key
    assert one(spark, base64_key, None) is None


def test_bytes(spark):
    assert one(spark, int_bytes_be, 20100, "v int") == bytes.fromhex("00004E84")
    assert one(spark, int_bytes_be, -1, "v int") == bytes.fromhex("FFFFFFFF")
    assert one(spark, long_bytes_be, 7, "v bigint") == bytes.fromhex("0000000000000007")
    assert one(spark, long_bytes_be, -2, "v bigint") == bytes.fromhex("FFFFFFFFFFFFFFFE")


@pytest.mark.parametrize(
    "item, plastic",
    [
        ("Plastic Cup", True),
        ("PLASTIC box", True),
        ("plasticine", True),
        ("Plastic-Free Tote", True),
        (" Plastic Cup", False),
        ("Non-Plastic Bag", False),
        ("Recycled plastic Chair", False),
        ("Plástico Vaso", False),
        ("Ｐlastic", False),
        (None, False),
    ],
)
def test_starts_with_plastic(spark, item, plastic):
    assert one(spark, starts_with_plastic, item) is plastic


def test_masked_initial_and_upper(spark):
    assert one(spark, masked_initial, "cressida") == "C***"
    assert one(spark, F.upper, "straße ﬁ ı") == "STRASSE FI I"
