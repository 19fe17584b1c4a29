"""Small test corpora and helpers. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rooftree.llm.tokenizing import vocabulary_path
from rooftree.runtime import create_local_df
from rooftree.sources.data_folder import get_table_path

# Covers null and blank text, control characters, Unicode, special tokens and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12 34 !!",
    "A\x00B \x1c c\xa0d\u2003e\x85f",
    "it's  they'll\n\n\nwe've   \n x \n",
    "ΣΊΣΥΦΟΣ İstanbul straße e\u0301te\u0301",
    "日本語のテキスト。\u3000全角 😀😀 👩\u200d👩\u200d👧",
    "# <|endoftext|> #<|startoftext|>",
    "a" * 777,
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    "key",
    "row",
    "size",
    "digest",
    "length",
    "rank",
    "data",
    "target",
    "count",
    "ids",
    "score",
    "KEPT",
    "n_words",
    "clean_text",
    "component_id",
    "sequence_id",
    "_lookup_key",
    "_slot",
    "odd.name",
]


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence[Any]],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema string."""
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in `CONFLICTING_COLUMN_NAMES` that is not already in `df`."""
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as a list of dictionaries."""
    return df.toArrow().to_pylist()


def read_sample_table(data_dir: str, table_name: str = "documents") -> pa.Table:
    """Read a sample table as an Arrow table."""
    return pq.read_table(get_table_path(data_dir, table_name))


def read_sample_documents(data_dir: str) -> list[tuple[int, str]]:
    """Return the ID and text of each sample document."""
    return [
        (row["doc_id"], row["text"]) for row in read_sample_table(data_dir).to_pylist()
    ]


def random_sentence(
    seed: Any, num_words: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> str:
    """Generate a sentence of random words."""
    rng = random.Random(str(seed))
    return (
        " ".join(
            "".join(rng.choices(alphabet, k=rng.randint(2, 9)))
            for _ in range(num_words)
        )
        + "."
    )


def apply_random_edits(text: str, seed: Any, num_edits: int) -> str:
    """Randomly replace, insert or delete words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice(
            [[], [f"w{rng.random()}"], [words[index], f"w{rng.random()}"]]
        )
    return " ".join(words)


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Build documents covering `EDGE_CASE_TEXTS`, a very long text, a duplicate row, a duplicate ID and null IDs."""
    duplicate_doc = (100, random_sentence("twice", 90))
    extra_docs = [
        duplicate_doc,
        duplicate_doc,
        (100, random_sentence("same id", 70)),
        (None, random_sentence("no id", 80)),
        (None, None),
        (-5, random_sentence(0, 60_000)),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_docs]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_token_ids(file_name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Encode each full text with the `tokenizers` library and return the token IDs."""
    tokenizer = Tokenizer.from_file(vocabulary_path(file_name))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
