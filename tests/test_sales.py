import pytest

from shopstream.functions.text import mask_separated_card
from shopstream.plans import sales
from tests.helpers import duckdb_rows, rows


@pytest.mark.parametrize("query, sql", [
    (sales.daily_sales, sales.DAILY_SALES_SQL), (sales.payment_reconciliation, sales.PAYMENT_RECONCILIATION_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_equals_its_sql(spark, request, query, sql, folder):
    path = request.getfixturevalue(folder)
    columns, want = duckdb_rows(path, sql)
    assert rows(query(spark, path).select(*columns).collect()) == want


def test_separated_card_numbers_are_masked(spark):
    """Made-up card numbers."""
    cases = {
        "9012-3456-7890-1234": "****-****-****-1234", "9012 3456 7890 1234": "**** **** **** 1234", "9012345678901234": "************1234",
        "x901234567890123": "x************123", "9012--345678901": "9012--345678901", None: None, "": "",
    }
    df = spark.createDataFrame([(c,) for c in cases], "card string")
    assert {r[0]: r[1] for r in df.select("card", mask_separated_card(df.card)).collect()} == cases
