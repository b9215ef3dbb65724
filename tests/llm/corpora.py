"""Small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import table_path
from tests.comparing import create_dataframe

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def create_documents(spark: SparkSession, texts) -> DataFrame:
    """Create a document DataFrame from `(doc_id, text)` pairs, or from plain texts with ids starting at 0."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_dataframe(spark, rows, "doc_id long, text string")


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    """Read a table from `data_dir` as a list of dicts."""
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def collect_by_id(result: DataFrame) -> dict[int, dict]:
    """Collect rows into a dict keyed by `doc_id`, asserting that the ids are unique."""
    rows = result.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def generate_random_words(rng: random.Random, count: int) -> list[str]:
    """Generate random words that are unlikely to repeat."""
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéñ", k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def blank_separated(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alphanumeric(text: str | None) -> list[str]:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def get_ngrams(words: list, n: int) -> list[tuple]:
    """Return all sequences of `n` consecutive words."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
