from reviewloom.llm.__main__ import main
from reviewloom.llm.queries_sql import URL_VERDICTS_SQL
from tests.helpers import assert_matches_sql, sample_dir


def test_writes_report_to_parquet(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    output_path = str(tmp_path / "verdicts")
    main(["url_verdicts", "--tables", data_dir, "--to", output_path])
    assert_matches_sql(spark.read.parquet(output_path), data_dir, URL_VERDICTS_SQL)
