"""Helpers for building small test corpora. All text is synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Doc = tuple[int | None, str | None]

# Column names the operators use themselves, added to test inputs to catch name collisions.
CONFLICTING_COLUMNS = (
    *(
        "block",
        "bucket",
        "digest",
        "features",
        "held_out",
        "host",
        "ids",
        "kept",
        "key",
    ),
    *(
        "n_words",
        "node",
        "position",
        "quality",
        "row",
        "size",
        "text_hash",
        "votes",
        "a.b",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words interleaved with English function words."""
    rng, words = Random(seed), []
    for n in range(n_words):
        random_word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        word = rng.choice(["the", "of", "and", "to"]) if n % 4 == 0 else random_word
        words.append(word + ".\n" if n % 12 == 11 else word + " ")
    return "".join(words).strip()


def replace_words(text: str, positions: Iterable[int], prefix: str) -> str:
    """Replace the words at ``positions`` with distinct placeholders starting with ``prefix``."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}x{position}"
    return " ".join(words)


def edge_case_documents() -> list[Doc]:
    """Return null, blank, short, non-ASCII, periodic, duplicate and huge rows (IDs from 900)."""
    texts = [
        *(
            None,
            "",
            " \t\r\n\v\f",
            "one",
            "One  TWO\nthree",
            "É é\u00a0É 漢字 😀 a\0b\x1fc\x85",
        ),
        *("a" * 700, "ab " * 400, "x" * 30_000 + " y", generate_text(900, 200_000)),
    ]
    return [
        *enumerate(texts, start=900),
        *[(950, generate_text(950, 60))] * 2,
        (None, generate_text(951, 60)),
    ]


def documents(
    spark: SparkSession, docs: Iterable[Doc], **extra_columns: list
) -> DataFrame:
    """Build a multi-partition DataFrame of ``docs`` with extra and name-conflicting columns."""
    docs = list(docs)
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in docs], pa.int64()),
        "text": pa.array([text for _, text in docs], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    conflicting = {
        name: F.lit("clash")
        for name in CONFLICTING_COLUMNS
        if name not in extra_columns
    }
    return (
        spark.createDataFrame(pa.table(columns)).repartition(3).withColumns(conflicting)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
