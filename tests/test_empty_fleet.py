"""Queries must handle an empty fleet, the normal state right after the work tables are cleared."""

from concurrent.futures import ThreadPoolExecutor

from sunsieve.cli import discover_queries
from tests.support import write_export


def test_every_query_returns_no_rows(spark, tmp_path):
    export_dir = write_export(tmp_path)
    queries = discover_queries()
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda query: query(spark, export_dir).collect(), queries.values()
        )
        assert dict(zip(queries, results)) == {name: [] for name in queries}
