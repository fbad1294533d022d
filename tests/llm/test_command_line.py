import pyarrow.parquet as pq

from fieldlake.llm import __main__ as command_line
from tests.llm.corpora import get_sample_folder, read_sample_rows


def test_query_writes_result_and_output_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "get_session", lambda: spark)
    command_line.main(
        ["token_ids", "--source", get_sample_folder(), "--destination", str(tmp_path)]
    )
    assert pq.read_table(tmp_path / "result").num_rows == len(
        read_sample_rows("documents", "doc_id")
    )
    assert list(tmp_path.glob("files/segments/*.dac"))
