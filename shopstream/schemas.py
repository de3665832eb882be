"""Fixed schemas of the shop's messages and of the landed-record envelope.

Field names keep the camel case of the wire format, since they are what
producers write and consumers read.
"""

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

#: Columns every landed record carries besides its payload.
ENVELOPE = StructType(
    [
        StructField("record_key", StringType()),
        StructField("record_ts", TimestampType()),
        StructField("record_partition", IntegerType()),
        StructField("record_offset", LongType()),
    ]
)

#: The identity of a landed record: copies share both values.
RECORD_ID = ["record_partition", "record_offset"]

ORDER = StructType(
    [
        StructField("creditCardNumber", StringType()),
        StructField("itemName", StringType()),
        StructField("orderDateTime", TimestampNTZType()),
        StructField("orderLocation", StringType()),
        StructField("orderNumber", StringType()),
        StructField("price", IntegerType()),
        StructField("quantity", IntegerType()),
    ]
)
ORDER_FIELDS = [f.name for f in ORDER.fields]

FEEDBACK = StructType(
    [
        StructField("feedback", StringType()),
        StructField("feedbackDateTime", TimestampNTZType()),
        StructField("location", StringType()),
        StructField("rating", IntegerType()),
    ]
)

VOTE = StructType(
    [
        StructField("customerId", StringType()),
        StructField("itemName", StringType()),
    ]
)

PROMOTION = StructType([StructField("promotionCode", StringType())])
PROMOTION_FIELDS = ["promotionCode"]


def _with_envelope(*payload: StructField) -> StructType:
    return StructType(list(ENVELOPE.fields) + list(payload))


#: Landed tables: envelope plus payload, as stored in Parquet.
ORDER_LOG = _with_envelope(*ORDER.fields)
FEEDBACK_LOG = _with_envelope(*FEEDBACK.fields)
VOTE_LOG = _with_envelope(StructField("vote", VOTE))
ORDER_WIRE = _with_envelope(StructField("value", StringType()))
PROMOTION_WIRE = _with_envelope(StructField("value", StringType()))
PAYMENT_LOG = _with_envelope(
    StructField("orderNumber", StringType()),
    StructField("paymentDateTime", TimestampNTZType()),
    StructField("amount", LongType()),
)
INVENTORY_LOG = _with_envelope(
    StructField("itemName", StringType()),
    StructField("quantity", IntegerType()),
    StructField("movementDateTime", TimestampNTZType()),
)
COLOR_VOTE_LOG = _with_envelope(StructField("username", StringType()), StructField("color", StringType()))
LAYOUT_VOTE_LOG = _with_envelope(StructField("username", StringType()), StructField("layout", StringType()))
MEMBER_LOG = _with_envelope(
    StructField("program", StringType()),
    StructField("username", StringType()),
    StructField("level", StringType()),
)
PURCHASE_LOG = _with_envelope(
    StructField("program", StringType()),
    StructField("username", StringType()),
    StructField("purchaseNumber", StringType()),
    StructField("amount", LongType()),
)

LANDED = {
    "order_log": ORDER_LOG,
    "feedback_log": FEEDBACK_LOG,
    "vote_log": VOTE_LOG,
    "order_wire": ORDER_WIRE,
    "promotion_wire": PROMOTION_WIRE,
    "payment_log": PAYMENT_LOG,
    "inventory_log": INVENTORY_LOG,
    "color_vote_log": COLOR_VOTE_LOG,
    "layout_vote_log": LAYOUT_VOTE_LOG,
    "member_log": MEMBER_LOG,
    "purchase_log": PURCHASE_LOG,
}
