"""Analytics over an online shop's event streams, built on Spark DataFrames.

The package masks, routes and flags orders, normalizes promotion codes, counts
sentiment words in customer feedback, keeps running rating averages and
histograms per location, and tallies flash-sale votes that customers may change.
Every operator is a ``DataFrame -> DataFrame`` function made of built-in Spark
expressions, so the same code serves batch tables and Structured Streaming.

Layout:

* ``functions``  column expressions (card mask, tokenizer, rounding, encodings)
* ``sources``    landed tables, record de-duplication, JSON wire decoding
* ``operators``  per-domain transformations (orders, promotions, feedback, ...)
* ``plans``      complete queries over a folder of landed tables
* ``streaming``  restartable streaming jobs, their runner and versioned per-key tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
