import os

from shopstream.__main__ import main
from shopstream.plans import catalog


def test_list(capsys):
    assert main(["--list"]) == 0
    assert "vote_tally" in capsys.readouterr().out


def test_run_query(spark, sf001, scratch):
    out = os.path.join(scratch, "tally")
    assert main(["vote_tally", sf001, out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_catalog_functions_take_session_and_folder():
    import inspect

    for fn in catalog.QUERIES.values():
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]
