"""Synthetic documents and reference implementations for testing the corpus operators."""

import random
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_dataframe

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  Leading and trailing \n",
    "no\u00a0break\u2003em\x1cfile\x85next\x00nul",
    "Straße İstanbul ÉCOLE école 漢字かな 🙂🙂 e\u0301",
    "same line\nsame line\nsame line\r\n\n \n \n",
    "x" * 5000,
)
# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "doc_key version row key count size words shard bucket leader first block set length "
    "content leaf cell trusted group _ a.b"
).split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words that rarely repeat."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu re sa ti vo ze ba do fé gu hi jo".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "".join(
        s + ("\n" if n % 4 == 3 else " ") for n, s in enumerate(sentences)
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words and collapse whitespace to single spaces."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a multi-partition DataFrame of texts with zero-based IDs, in random order."""
    rows = list(enumerate(texts))
    random.Random(0).shuffle(rows)
    return create_dataframe(spark, DOCS_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add conflicting columns and stale output columns, each filled with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *output_columns)}
    )


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    assert max(Counter(result.columns).values()) == 1
    rows = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [list(row) for row in rows] == [CONFLICTING_COLUMNS]


def collect_by_doc_id(result: DataFrame, *columns: str) -> list:
    """Collect values ordered by ``doc_id``, as tuples if several columns are given."""
    rows = sorted(result.select("doc_id", *columns).collect(), key=lambda row: row[0])
    return [row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows]
