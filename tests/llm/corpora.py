"""Builders for small test corpora. All text, including low-quality content and license notices, is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from changewell.llm.tokenizing import vocabulary_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  Leading, and trailing \n",
    "it's \n\n  we'll\r\nI'M  'd  x\t\ty",
    "no\N{NO-BREAK SPACE} break\N{LINE SEPARATOR} \n here\x85 \x1c \N{IDEOGRAPHIC SPACE}  end",
    "é e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT} ΟΔΟΣ İ 漢字。かな \U0001f600 à \0 12345",
    "a <|endoftext|> b<|startoftext|>",
]

# Column names that collide with the operators' own columns, plus some that need escaping.
CLASHING_NAMES = (
    "row size digest document key positions text_hash _text_hash _rank _salt _input_0 words triples ids spans"
    " prediction class shard a.b `quoted`"
).split()


def generate_text(
    num_words: int,
    seed: int,
    syllables: Sequence[str] = "ba de ki lo mu na pe ri so tu".split(),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text`` and any extra string columns."""
    schema = pa.schema(
        {"doc_id": pa.int64(), **dict.fromkeys(["text", *extra_columns], pa.string())}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_numbered_documents_df(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents_df(spark, enumerate(texts))


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def words_in(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def reference_token_ids(
    vocabulary_name: str, texts: Iterable[str | None], eos_token_id: int
) -> list[list[int]]:
    """Encode each text with the ``tokenizers`` library, without chunking, and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(vocabulary_path(vocabulary_name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch_fast(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, eos_token_id] for encoding in encodings]
