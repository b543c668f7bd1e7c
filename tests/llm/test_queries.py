"""Compare the deduplication queries with their reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lotwatch.llm.queries import near_duplicates, repeated_passages
from lotwatch.sqltext import render_sql
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_same_rows


@pytest.fixture
def odd_texts_dir(tmp_path) -> str:
    texts = ["no id", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "One", "one", "É", "é"]
    docs = pa.table({"doc_id": [None, *range(len(texts) - 1)], "text": texts})
    pq.write_table(docs, tmp_path / "documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", [near_duplicates, repeated_passages])
@pytest.mark.parametrize("folder", ["sample_dir", "odd_texts_dir"])
def test_query_matches_reference_sql(spark, request, folder, query):
    data_dir = request.getfixturevalue(folder)
    with duckdb.connect(config={"threads": 4}) as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(render_sql(query.__name__)).to_arrow_table()
    assert_same_rows(query(spark, data_dir), expected)
