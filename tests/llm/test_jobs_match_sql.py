import duckdb
import pytest

from rooftree.llm import queries, queries_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
        (queries.quality_verdicts, queries_sql.QUALITY_VERDICTS),
        (queries.repeated_windows, queries_sql.REPEATED_WINDOWS),
    ],
    ids=["exact_duplicates", "near_duplicates", "quality_verdicts", "repeated_windows"],
)
def test_query_matches_reference_sql(spark, medium_dir, job, sql):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{medium_dir}/documents.parquet'"
    )
    expected = connection.sql(sql)
    result = job(spark, medium_dir)
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())
