"""String expressions: card masking, product routing and feedback tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentiment lexicons of the feedback pipelines, in lower case.
GOOD_WORDS = ("happy", "good", "helpful")
BAD_WORDS = ("angry", "sad", "bad")

# ASCII whitespace as Java's regex class \s knows it: space, tab, line feed,
# vertical tab, form feed and carriage return. No-break spaces are not in it.
_WS = " \\t\\n\\x0B\\f\\r"


def mask_card(card: Column) -> Column:
    """Replace the leftmost run of 12 ASCII digits with 12 asterisks, once.

    A number written with separators, or with fewer than 12 digits in a row,
    has no such run and passes unchanged; null stays null. The lazy prefix
    anchored at the start makes the first run the only match.
    """
    return F.regexp_replace(card, r"(?s)^(.*?)[0-9]{12}", "$1" + "*" * 12)


def mask_separated_card(card: Column) -> Column:
    """As ``mask_card``, also where single spaces or hyphens part the 12 digits; these stay."""
    parts = r"(?s)^(.*?)([0-9](?:[ -]?[0-9]){11})(.*)\z"
    run = F.regexp_replace(F.regexp_extract(card, parts, 2), "[0-9]", "*")
    masked = F.concat(F.regexp_extract(card, parts, 1), run, F.regexp_extract(card, parts, 3))
    return F.when(card.rlike(parts), masked).otherwise(card)


def starts_with_plastic(item: Column) -> Column:
    """True when the name begins with 'plastic' in any ASCII letter case.

    No trimming, and look-alike letters outside ASCII never match; a null name
    gives false, so it takes the non-plastic route.
    """
    return F.coalesce(item.rlike("^[Pp][Ll][Aa][Ss][Tt][Ii][Cc]"), F.lit(False))


def word_tokens(text: Column) -> Column:
    """Distinct lower-case words of a message, in first-seen order.

    Every character other than an ASCII letter or ASCII whitespace is deleted
    (so 'good-looking' becomes one word and digits vanish), the rest is
    lower-cased and split at whitespace runs, and empty tokens are dropped.
    A null message gives null, which explodes to no rows.
    """
    letters = F.lower(F.regexp_replace(text, f"[^a-zA-Z{_WS}]", ""))
    words = F.split(letters, f"[{_WS}]+")
    return F.array_distinct(F.filter(words, lambda w: w != F.lit("")))


def glued_token(text: Column) -> Column:
    """The single token the glued (compatibility) tokenizer makes of a message.

    It deletes every non-letter, whitespace included, before splitting, so a
    message always yields one token: 'very good' gives 'verygood' and '123'
    gives the empty token. A null message gives null.
    """
    return F.lower(F.regexp_replace(text, "[^a-zA-Z]", ""))


def sentiment_of(word: Column) -> Column:
    """'good' or 'bad' for a lexicon word, null for any other word."""
    return (
        F.when(word.isin(*GOOD_WORDS), F.lit("good"))
        .when(word.isin(*BAD_WORDS), F.lit("bad"))
    )
