from tapehouse.llm import __main__ as command_line
from tapehouse.llm import queries
from tests.support import assert_same_rows


def test_writes_report_as_parquet(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["page_texts", tiny_dir, str(tmp_path / "texts")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "texts")), queries.page_texts(spark, tiny_dir)
    )
