"""Column expressions against plain-Python versions on generated strings."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopstream.functions import glued_token, mask_card, word_tokens

# Characters chosen to hit the edges: ASCII digits and letters, separators,
# ASCII whitespace, a no-break space, non-ASCII digits and letters.
ALPHABET = "0123456789 -\t\n\x0b\x0c\rabcXYZ ١٢éßﬁı!,."
WS = " \t\n\x0b\x0c\r"


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r.r for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


def python_tokens(text):
    letters = re.sub(f"[^a-zA-Z{re.escape(WS)}]", "", text).lower()
    seen = []
    for word in re.split(f"[{re.escape(WS)}]+", letters):
        if word and word not in seen:
            seen.append(word)
    return seen


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40))
def test_mask_card_matches_python(spark, values):
    want = [re.sub(r"[0-9]{12}", "*" * 12, v, count=1) for v in values]
    assert spark_values(spark, values, mask_card) == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=40))
def test_tokens_match_python(spark, values):
    assert spark_values(spark, values, word_tokens) == [python_tokens(v) for v in values]
    assert spark_values(spark, values, glued_token) == [re.sub("[^a-zA-Z]", "", v).lower() for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZ ßﬁıéü{}\":", max_size=30), min_size=1, max_size=30))
def test_upper_is_full_unicode_mapping(spark, values):
    assert spark_values(spark, values, F.upper) == [v.upper() for v in values]
