"""Compare each corpus query expressible in SQL against its reference SQL on the sample tables."""

import duckdb
import pytest

from rentscope.llm import queries
from rentscope.llm.reference_sql import load_corpus_statements
from rentscope.llm.tables import COLUMNS
from tests.support import assert_rows


@pytest.mark.parametrize("query", load_corpus_statements())
def test_query_matches_reference_sql_on_sample_tables(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        cursor = connection.execute(load_corpus_statements()[query])
        columns = [column[0] for column in cursor.description]
        rows = cursor.fetchall()
    result = getattr(queries, query)(spark, sample_dir)
    assert result.columns == columns
    assert_rows(result, rows)
