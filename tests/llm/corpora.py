"""Small synthetic corpora for the tests."""

from __future__ import annotations

from collections.abc import Hashable, Iterable
from functools import cache
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hireloom.llm.jobs import WORD_VOCABULARY_FILE
from hireloom.llm.tokenizing import vocabulary_path

Rows = list[tuple[int | None, str | None]]

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that the operators use for their intermediate and output columns.
CLASHING_COLUMNS = (
    "bucket component content copy count digest draw gram id ids keep_id kept key _key length "
    "line lines loser lost masked offset rank row salt score size sketch value words a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu".split()


def words(rng: Random, count: int, syllables: list[str] = _SYLLABLES) -> list[str]:
    """Generate random words, nearly all distinct."""
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    """Generate one line of random words."""
    return " ".join(words(Random(seed), count))


EDGE_CASE_ROWS: Rows = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "12 + 34 = 46!"),
    (9005, "Word"),
    (9006, "Ünïcödé İstanbul. ΟΔΟΣ, 日本語のテキスト 🙂 𓀀 é  x\x00y isn't  it\n\nso"),
    (9007, random_text(9007, 30_000)),
    (9008, "z" * 20_000),
    (9009, "the very same row comes twice"),
    (9009, "the very same row comes twice"),
    (None, "this row has no id"),
    (None, None),
    (-5, "a negative id"),
    (2**63 - 1, "the largest id"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents table from tuples of leading column values, plus `CLASHING_COLUMNS`."""
    records = [dict(zip(SCHEMA.names, row, strict=False)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(name))


def reference_token_ids(
    text: str | None, eos_id: int, name: str = WORD_VOCABULARY_FILE
) -> list[int]:
    """Encode the full text with the tokenizers library and append the EOS token id."""
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


def packed(ids: Iterable[int]) -> bytes:
    """Pack ids as little-endian unsigned 32-bit integers."""
    return np.array(ids, "<u4").tobytes()


def checksum(content: bytes) -> str:
    """Return the SHA-256 digest as lowercase hex."""
    return sha256(content).hexdigest()
