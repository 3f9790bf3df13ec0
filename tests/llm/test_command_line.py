"""Test running a corpus query by name from the command line."""

from hourmill.llm.__main__ import main
from tests.llm.support import sample_rows
from tests.support import data_dir


def test_cli_writes_full_query_result(spark, tmp_path):
    main(["url_verdicts", data_dir("sf0.01"), f"{tmp_path}/verdicts"])
    assert spark.read.parquet(f"{tmp_path}/verdicts").count() == len(
        sample_rows("pages")
    )
