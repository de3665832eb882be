"""Every query over landed tables that hold no rows returns an empty frame."""

import pytest

from shopstream.plans import catalog
from shopstream.schemas import LANDED
from tests.helpers import write_landed


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in LANDED.items():
        write_landed(spark, [], schema, folder, name)
    write_landed(spark, [], "program string, level string, offer string", folder, "offer_rule")
    return folder


@pytest.mark.parametrize("name", sorted(catalog.QUERIES))
def test_query_on_empty_tables(spark, empty_tables, name):
    result = catalog.QUERIES[name](spark, empty_tables)
    assert result is not None
    assert result.count() == 0
