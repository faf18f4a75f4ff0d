"""Test the corpus jobs CLI using the shared test Spark session."""

from curbflow.llm.__main__ import main
from tests.llm.corpus import read_table_rows


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(["page_articles", small_dir, str(tmp_path / "articles")])
    assert spark.read.parquet(str(tmp_path / "articles")).count() == len(
        read_table_rows(small_dir, "pages")
    )
