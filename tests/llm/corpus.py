"""Small test corpora and pure Python reference implementations of the operators.

All texts here are synthetic.
"""

import hashlib
import re
from collections.abc import Callable, Iterable
from itertools import combinations
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Names that the operators use for their own columns.
CLASHING_NAMES = (
    "id key size count start end block spans words terms term position row score template salt"
    " statistics dropped_lines removed_spans shard pieces tokens index span system filter copies"
).split()


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CLASHING_NAMES``."""
    return df.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def documents(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a DataFrame from texts by id, adding a duplicate row, a null-id row and clashing columns."""
    rows = [(doc_id, text, None, None) for doc_id, text in texts.items()]
    edge_case_rows = [rows[0], (None, *rows[0][1:])] if rows else []
    return with_clashing_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows + edge_case_rows)
    )


def random_words(rng: Random, n_words: int, vocabulary: int = 100_000) -> list[str]:
    """Generate random alphabetic words from a vocabulary of the given size."""
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    return [
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    ]


def replace_random_words(rng: Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` of them replaced at random."""
    edit_positions = rng.sample(range(len(words)), n_edits)
    return [
        random_words(rng, 1)[0] if i in edit_positions else word
        for i, word in enumerate(words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"\S+", text or "", re.ASCII)


def lower_ascii(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_components(
    ids: Iterable[int], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return (id, degree, minimum id in its connected component) for each id by comparing all pairs."""
    degrees = dict.fromkeys(sorted(ids), 0)
    components = {node: {node} for node in degrees}
    for left, right in combinations(degrees, 2):
        if is_linked(left, right):
            degrees[left] += 1
            degrees[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return [(node, degree, min(components[node])) for node, degree in degrees.items()]


def plan_uses_python(df: DataFrame) -> bool:
    """Return whether the DataFrame's physical plan runs Python code."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|InPandas|InArrow", plan))
