"""Synthetic documents and helpers for the corpus operator tests."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from functools import cache
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shoptrail.llm.tables import SCHEMAS
from shoptrail.llm.tokens import DEFAULT_TOKENIZER

TEXT_SCHEMA = "doc_id bigint, text string"
WORDS = [
    "".join(syllables)
    for syllables in product("ba ke li mo nu pé ra so tü vi wa zo".split(), repeat=3)
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = "node key row digest row_no start end ids n_hit toxic grade held_out content matches hex personal_data rank"


def generate_text(seed: int, n_words: int, vocabulary: Sequence[str] = WORDS) -> str:
    """Generate a text of `n_words` random words, deterministic for a given `seed`."""
    return " ".join(random.Random(seed).choices(vocabulary, k=n_words))


EDGE_CASE_TEXTS = [
    (901, None),
    (902, ""),
    (903, " \n\t "),
    (904, "?!"),
    (905, "one"),
    (906, "Zwölf 😀 naïve words,  two spaces\r\nand 漢字\x00<|endoftext|> it's"),
    (907, "a row that comes twice, word for word"),
    (907, "a row that comes twice, word for word"),
    (908, "one id with a first text"),
    (908, "and the same id with another"),
    (None, "a row that has no id at all"),
    (-5, "x" * 70_000),
    (2**40, generate_text(99, 170_000)),
]


def table(
    spark: SparkSession, rows: Sequence[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a three-partition DataFrame from `rows`. `schema` is a DDL string or a corpus table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, arrow_schema)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in _CONFLICTING_COLUMNS.split()})


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@cache
def token_ids(text: str | None, end_id: int) -> tuple[int, ...]:
    """Return reference token IDs by encoding the full text directly with the tokenizer and appending `end_id`."""
    return (*tokenizer().encode(text or "", add_special_tokens=False).ids, end_id)
