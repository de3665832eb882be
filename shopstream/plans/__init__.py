"""Complete queries over a folder of landed tables.

Each public function takes ``(spark, folder)`` and returns a DataFrame; the
``*_SQL`` constants beside them state the same result in plain SQL over views
named after the tables, used to check the Spark plans.
"""
