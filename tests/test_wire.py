"""JSON decoding rules; every message here is made up for the test."""

import datetime as dt

import pytest

from shopstream.sources import decode_orders, decode_promotions

VALID = '{"creditCardNumber":"1","itemName":"Cup","orderDateTime":"2026-03-10 09:00:00","orderLocation":"X","orderNumber":"SO-1","price":5,"quantity":2}'


def decode(spark, values, strict=False, kind="order"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_offset long, value string")
    fn = decode_orders if kind == "order" else decode_promotions
    return {r.record_offset: r for r in fn(df, strict=strict).collect()}


def test_order_valid_and_pretty(spark):
    pretty = '{\n "price": 5,\n "quantity": 2,\n "itemName": "Café Ｃup",\n "orderDateTime": "2026-03-10 09:00:00"\n}'
    out = decode(spark, [VALID, pretty])
    assert out[0].decoded and out[0].price == 5 and out[0].orderDateTime == dt.datetime(2026, 3, 10, 9)
    assert out[1].decoded and out[1].itemName == "Café Ｃup" and out[1].creditCardNumber is None


@pytest.mark.parametrize(
    "value",
    [
        '{"price": "5"}',
        '{"price": 5.0}',
        '{"quantity": 3.5}',
        '{"price": 3000000000}',
        '{"orderDateTime": "2026-03-10T09:00:00"}',
        '{"orderDateTime": "2026-03-10 09:00:00.125"}',
        '{"orderDateTime": "2026-02-30 10:00:00"}',
        '{"orderDateTime": "yesterday"}',
        '{"orderDateTime": 5}',
        '{"itemName": {"name": "Cup"}}',
        '{"itemName": ["Cup"]}',
        "{'price': 5}",
        '[{"price": 5}]',
        '{"price": 5',
        "order SO-1",
        '{"price": 5} x',
        "",
        "   ",
    ],
)
def test_order_failures(spark, value):
    assert decode(spark, [value])[0].decoded is False


def test_order_defaults_and_lenient_fields(spark):
    out = decode(spark, ['{"itemName": 12, "orderNumber": true, "price": null, "extra": {"a": 1}}'])[0]
    assert out.decoded and out.itemName == "12" and out.orderNumber == "true"
    assert out.price == 0 and out.quantity == 0


def test_order_strict_unknown_field(spark):
    out = decode(spark, [VALID, VALID[:-1] + ',"giftWrap":true}'], strict=True)
    assert out[0].decoded and out[1].decoded is False


def test_null_value_is_a_deletion(spark):
    assert decode(spark, [None])[0].decoded is None


def test_promotion_rules(spark):
    values = [
        '{"promotionCode":"ab1"}',
        '{"promotionCode":"a","promotionCode":"b"}',
        '{"PromotionCode":"z"}',
        '{"promotionCode":{"a":1}}',
        '{"promotionCode":12}',
        '{}',
        '{"promotionCode":null}',
    ]
    lenient = decode(spark, values, kind="promotion")
    strict = decode(spark, values, strict=True, kind="promotion")
    assert [lenient[i].decoded for i in range(7)] == [True, True, True, False, True, True, True]
    assert [strict[i].decoded for i in range(7)] == [True, True, False, False, True, True, True]
    assert lenient[1].promotionCode == "b" and lenient[2].promotionCode is None
    assert lenient[4].promotionCode == "12"


def test_kafka_shaped_rows(spark):
    """Made-up Kafka-shaped rows map onto the landed envelope."""
    import datetime as dt

    from shopstream.schemas import VOTE
    from shopstream.sources.kafka import kafka_envelope, typed_payload

    raw = spark.createDataFrame(
        [(b"u1", b'{"customerId":"u1","itemName":"A"}', "votes", 3, 17, dt.datetime(2026, 3, 10, 9))],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    rows = typed_payload(kafka_envelope(raw), VOTE, column="vote").collect()
    assert rows[0].record_key == "u1" and rows[0].record_partition == 3 and rows[0].record_offset == 17
    assert rows[0].vote.itemName == "A"


def test_text_after_the_object_and_numbers_as_written(spark):
    """Made-up messages: only one whole object decodes, and a number keeps its text."""
    from shopstream.sources import decode_promotions

    cases = {
        '{"promotionCode":"a"}{"promotionCode":"b"}': None, '{"promotionCode":"a"} junk }': None,
        '{"promotionCode":"a"}] }': None, '{"promotionCode":"a"},"b":{"c":"d"}': None, '{"promotionCode":"a"},{"c":"d"}': None,
        '{"promotionCode":1.50}': "1.50", '{"promotionCode":1.0}': "1.0", '{"promotionCode":1e2}': "1e2",
        '{"promotionCode":' + "1234567890" * 5 + "}": "1234567890" * 5, ' {"promotionCode": -3 , "x": 7}\n': "-3", '{"promotionCode":true}': "true",
    }
    rows = decode_promotions(spark.createDataFrame([(v,) for v in cases], "value string")).collect()
    assert {r.value: r.promotionCode for r in rows} == cases
    assert {r.value for r in rows if r.decoded} == {v for v, code in cases.items() if code}


def test_time_followed_by_a_line_feed_fails(spark):
    from shopstream.sources import decode_orders

    value = '{"price":1,"quantity":1,"orderDateTime":"2026-03-10 09:00:00\\n"}'
    assert decode_orders(spark.createDataFrame([(value,)], "value string")).first().decoded is False


def test_numbers_of_nested_fields_are_not_taken(spark):
    """Numbers in text fields keep their JSON text; unknown fields inside and around change nothing."""
    cases = {
        '{"itemName": 3.10, "x": {"itemName": 7}, "price":1}': "3.10",
        '{"x": [{"itemName": 7}, {"y": {"itemName": [8]}}], "itemName" : 1e3}': "1e3",
        '{"itemName": 1, "itemName": 4.50, "x": "\\"itemName\\": 9"}': "4.50",
        '{"x": "}", "itemName": -0.0}': "-0.0",
        '{"itemName": "7", "x": {"itemName": 8}}': "7",
        '{"x": {"itemName": 8}}': None,
    }
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    assert {r["value"]: r["itemName"] for r in decode_orders(df).collect()} == cases
    promotion = spark.createDataFrame([('{"promotionCode": 2.50, "x": {"promotionCode": 1}}',)], "value string")
    assert decode_promotions(promotion).first()["promotionCode"] == "2.50"
