"""Deduplication and conflict resolution for rows that share an id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, max_by, struct

from sunsieve.operators.skew import Lookup, join_lookup
from sunsieve.session import materialize_with_shuffle_cleanup


def _find_duplicate_ids(df: DataFrame, id_column: str) -> Lookup:
    return Lookup(df.groupBy(id_column).count().filter("count > 1").select(id_column))


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Keep the row with the maximum ``content_column`` for each non-null id. Nulls sort lowest.

    Ties are broken by the other columns, so the result does not depend on row order. If there are
    no duplicate ids, only the ids are shuffled.
    """
    df = df.filter(col(id_column).isNotNull())
    duplicate_ids = _find_duplicate_ids(df, id_column)
    if duplicate_ids.rows.isEmpty():
        return df

    def select_max_rows(candidates: DataFrame) -> DataFrame:
        max_row = max_by(
            struct("*"), struct(content_column, struct("*").cast("string"))
        )
        return materialize_with_shuffle_cleanup(
            candidates.groupBy(id_column)
            .agg(max_row.alias("chosen"))
            .select("chosen.*")
        )

    if not duplicate_ids.fits_broadcast:
        return select_max_rows(df)
    unique_rows, duplicates = (
        duplicate_ids.join(df, [id_column], how) for how in ("left_anti", "left_semi")
    )
    return unique_rows.unionByName(select_max_rows(duplicates)).select(
        *(f"`{name}`" for name in df.columns)
    )


def resolve_text_conflicts(docs: DataFrame) -> DataFrame:
    """Set ``text`` to the maximum for its ``doc_id``, keeping all rows with a non-null id."""
    docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = _find_duplicate_ids(docs, "doc_id")
    if duplicate_ids.rows.isEmpty():
        return docs
    duplicates = duplicate_ids.join(
        docs.select("doc_id", "text"), ["doc_id"], "left_semi", "doc_id"
    )
    max_texts = duplicates.groupBy("doc_id").agg(F.max("text").alias("greatest"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    resolved = (
        col("row").withField("text", coalesce("greatest", "row.text")).alias("row")
    )
    return (
        join_lookup(rows, max_texts, ["doc_id"], "left", "doc_id")
        .select(resolved)
        .select("row.*")
    )
