"""Small synthetic text corpora for tests."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from ebbwatch.sources.tables import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "no\xa0break\u2003and\u2028other\x85spaces \x1c stay \0 inside",
    "\N{SAXOPHONE} ΟΔΥΣΣΕΥΣ İstanbul STRAẞE e\u0301 \u0301 漢字。",
    "it's they'LL  twice\n\n\n  indented \u00a0  x \u3000 \u3000y, z.,. '.'s",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext |>",
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate a single line of random synthetic words ending in a period."""
    punctuation = [""] * 8 + [",", "."]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) + rng.choice(punctuation)
        for _ in range(n_words)
    )
    return " ".join(words).rstrip(",.") + "."


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``. IDs default to sequential integers starting at 0."""
    pairs = enumerate(texts) if ids is None else zip(ids, texts)
    rows = ({"doc_id": doc_id, "text": text} for doc_id, text in pairs)
    return create_small_df(spark, rows, {"doc_id": "bigint", "text": "string"})


def load_reference_tokenizer(file_name: str) -> Tokenizer:
    """Load a tokenizer from ``TOKENIZER_DIR`` using the ``tokenizers`` library as the reference implementation."""
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], file_name)))
