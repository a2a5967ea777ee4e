"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from rankflow.llm.inputs import BYTE_BPE_FILE, get_vocabulary_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLASHING_NAMES = (
    "row",
    "row_key",
    "score",
    "kept",
    "size",
    "id",
    "key",
    "start",
    "ids",
    "part",
    "serial",
    "a.b",
    "x0",
)
SYLLABLES = "ba de ki lo mu na re si to va zen ing ter qua schö é".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "  two  spaces,\ta tab\n\n\nand lines \n",
    "no break   space  wide 　 NUL\x00 it's 'll ▁mark <s> <|endoftext|> \n <|endoftext|>",
    "Ελληνικά и русский, 漢字かな交じり文 🙂🙂 é İ",
    "x" * 3_000 + " " * 200 + "=" * 500,
]


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    text = []
    for position in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        starts_sentence = not position or text[-1][-2] == "."
        text.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choices([" ", ". ", ".\n"], [30, 2, 1])[0]
        )
    return "".join(text).strip()


def table(spark: SparkSession, records: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from the records, adding columns that collide with the operators' internal column names."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record)) for record in records], arrow_schema
    )
    return spark.createDataFrame(arrow_table).select(
        "*", *[F.lit("extra").alias(name) for name in CLASHING_NAMES]
    )


def documents(
    spark: SparkSession, texts: list, doc_ids: list | None = None
) -> DataFrame:
    """Create a single-source documents DataFrame, with sequential IDs from 0 unless ``doc_ids`` is given."""
    records = [
        (i, text, "en", "web", text and len(text) or 0)
        for i, text in zip(doc_ids or range(len(texts)), texts)
    ]
    return table(spark, records, DOCUMENTS_SCHEMA)


def token_ids(text: str | None) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and append the EOS token ID."""
    return [*_tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


@cache
def _tokenizer() -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(BYTE_BPE_FILE))
