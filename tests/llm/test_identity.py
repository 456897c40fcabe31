"""Tests that rows with duplicate ids are resolved deterministically."""

import pytest

from sunsieve.llm.identity import deduplicate_by_id, resolve_text_conflicts
from tests.llm.corpus import DOCUMENT_SCHEMA, with_clashing_columns
from tests.support import LARGE_FLEET_SETTINGS, create_df, collect_sorted_rows, settings

ROWS = [
    (1, "a", "en", "z"),
    (1, "b", "en", "x"),
    (1, "b", "en", "y"),
    (1, None, "en", "z"),
    (2, None, None, None),
    (2, None, None, None),
    (3, "c", None, None),
    (None, "d", None, None),
]


@pytest.mark.parametrize("order, plan", [(1, {}), (-1, LARGE_FLEET_SETTINGS)])
def test_selects_max_text_per_id_regardless_of_row_order(spark, order, plan):
    docs_df = with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, ROWS[::order]))
    with settings(spark, plan):
        deduplicated_df = deduplicate_by_id(docs_df)
        resolved_df = resolve_text_conflicts(docs_df)
        assert collect_sorted_rows(deduplicated_df, *docs_df.columns[:4]) == [
            ROWS[2],
            ROWS[4],
            ROWS[6],
        ]
        assert collect_sorted_rows(resolved_df, "doc_id", "text") == [(1, "b")] * 4 + [
            (2, None)
        ] * 2 + [(3, "c")]
    assert deduplicated_df.dtypes == resolved_df.dtypes == docs_df.dtypes
