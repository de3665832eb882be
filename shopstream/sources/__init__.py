"""Reading landed topic records (files or Kafka), batch or streaming, and
decoding wire text."""

from shopstream.sources.landed import read_landed, stream_landed, unique_records
from shopstream.sources.wire import decode_orders, decode_promotions

__all__ = ["decode_orders", "decode_promotions", "read_landed", "stream_landed", "unique_records"]
