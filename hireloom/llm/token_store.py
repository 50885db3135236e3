"""On-disk storage for a tokenized corpus, with one wavelet matrix per shard.

Each shard is a Zstandard-compressed Parquet file with a single row holding its bit planes and
document index. Spark writes the files, so any Spark-supported storage works, and a failed or
retried task leaves no partial shard behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.arrays import each_value, pack_binary_array
from hireloom.llm.corpus import select_id_and_text
from hireloom.llm.runtime import ship_package
from hireloom.llm.tokenizing import ID_TYPE, encode_batches
from hireloom.llm.wavelet import BitPlane, WaveletMatrix
from hireloom.session import get_shuffle_partitions

SHARD_TOKENS = 1 << 22

_SHARD_SCHEMA = "shard long, n_tokens long, doc_ids array<long>, bounds array<long>, planes array<binary>"


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenize the documents and write them to a new directory in ascending ``doc_id`` order.

    Documents are never split: a shard holds at most ``shard_tokens`` tokens, or a single oversized
    document. Null or empty text is stored as just ``end_id``. Rows with a null id sort first, and
    rows with duplicate ids are all stored, ordered by text.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _group_into_shards(
            encode_batches(batches, vocabulary, end_id), shard_tokens
        )
        for shard_id, shard_docs in enumerate(
            groups, start=TaskContext.get().partitionId() << 32
        ):
            yield _build_shard_row(shard_id, shard_docs)

    shards_df = (
        select_id_and_text(docs)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )
    options = {
        "maxRecordsPerFile": "1",
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    shards_df.write.options(**options).parquet(path)
    return TokenStore(spark, path)


@dataclass(frozen=True)
class _Shard:
    """A shard loaded in a task. ``start`` is the total token count of all preceding shards."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix
    row: pa.StructScalar

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to their corpus position, document id and document offset."""
        doc_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return {
            "position": self.start + positions,
            "doc_id": self.doc_ids.take(doc_indices),
            "offset": positions - self.bounds[doc_indices],
        }


class TokenStore:
    """Query interface for a directory of shards. Positions are corpus-wide token offsets."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        ship_package(spark)
        self._shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` position, ``n_tokens`` and ``ids``."""

        def unpack_documents(shard: _Shard) -> dict:
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pack_binary_array(
                    shard.matrix.unpacked().astype(ID_TYPE), shard.bounds
                ),
            }

        return self._ask(
            self._shards,
            unpack_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Count each ``token``'s ``occurrences``, using two rank queries per plane and shard."""
        distinct_tokens = sorted(set(tokens))

        def count_tokens(shard: _Shard) -> dict:
            counts = [shard.matrix.count(token) for token in distinct_tokens]
            return {
                "token": np.array(distinct_tokens, np.int64),
                "found": np.array(counts, np.int64),
            }

        partial_counts_df = self._ask(
            self._shards, count_tokens, "token long, found long"
        )
        return partial_counts_df.groupBy("token").agg(
            F.sum("found").alias("occurrences")
        )

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``position``, ``doc_id`` and document ``offset`` of each token occurrence."""
        return self._ask(
            self._shards,
            lambda shard: shard.locate(shard.matrix.occurrences(token)),
            "position long, doc_id long, offset long",
        )

    def tokens_at(self, positions_df: DataFrame) -> DataFrame:
        """Look up ``doc_id``, ``offset`` and ``token`` for each distinct in-range ``position``."""
        shard_index = self._directory

        @F.arrow_udf("long")
        def get_shard_id(position: pa.Array) -> pa.Array:
            shard_ids, starts = shard_index.value
            return pa.array(
                shard_ids[np.searchsorted(starts, position.to_numpy(), "right") - 1]
            )

        def read_tokens(shard: _Shard) -> dict:
            local_positions = shard.row["wanted"].values.to_numpy() - shard.start
            return {
                **shard.locate(local_positions),
                "token": shard.matrix.access(local_positions),
            }

        position = F.col("position").cast("long")
        requests_df = (
            positions_df.filter(position.between(0, int(shard_index.value[1][-1]) - 1))
            .select(get_shard_id(position).alias("shard"), position.alias("position"))
            .groupBy("shard")
            .agg(F.collect_set("position").alias("wanted"))
        )
        schema = "position long, doc_id long, offset long, token long"
        return self._ask(self._shards.join(requests_df, "shard"), read_tokens, schema)

    @cached_property
    def _directory(self) -> Broadcast:
        """Broadcast index of the sorted shard ids and the shards' boundary positions.

        At 16 bytes per file, this is far smaller than Spark's own file listing for the directory.
        """
        sizes = self._shards.select("shard", "n_tokens").toArrow().sort_by("shard")
        starts = np.concatenate([[0], np.cumsum(sizes["n_tokens"].to_numpy())])
        return self._shards.sparkSession.sparkContext.broadcast(
            (sizes["shard"].to_numpy(), starts)
        )

    def _ask(
        self, shards_df: DataFrame, query_fn: Callable[[_Shard], dict], schema: str
    ) -> DataFrame:
        shard_index = self._directory

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            shard_ids, starts = shard_index.value
            for row in (row for batch in batches for row in batch.to_struct_array()):
                length = row["n_tokens"].as_py()
                planes = [
                    BitPlane(packed, length)
                    for packed in each_value(row["planes"].values)
                ]
                start = starts[np.searchsorted(shard_ids, row["shard"].as_py())]
                bounds = row["bounds"].values.to_numpy()
                shard = _Shard(
                    start, row["doc_ids"].values, bounds, WaveletMatrix(planes), row
                )
                yield pa.record_batch(query_fn(shard))

        return shards_df.mapInArrow(query_shards, schema)


def _group_into_shards(
    batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[list[tuple]]:
    """Group consecutive ``(doc_id, ids)`` pairs into shard-sized lists."""
    shard_docs, size_bytes = [], 0
    for batch in batches:
        for doc_id, ids in zip(
            each_value(batch["doc_id"]), each_value(batch["ids"]), strict=True
        ):
            if shard_docs and size_bytes + len(ids) > shard_tokens * ID_TYPE.itemsize:
                yield shard_docs
                shard_docs, size_bytes = [], 0
            shard_docs.append((doc_id, ids))
            size_bytes += len(ids)
    if shard_docs:
        yield shard_docs


def _build_shard_row(shard_id: int, shard_docs: list[tuple]) -> pa.RecordBatch:
    doc_ids, ids = zip(*shard_docs, strict=True)
    matrix = WaveletMatrix.of(np.frombuffer(b"".join(ids), ID_TYPE))
    return pa.record_batch(
        {
            "shard": [shard_id],
            "n_tokens": [matrix.length],
            "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
            "bounds": [np.cumsum([0, *map(len, ids)]) // ID_TYPE.itemsize],
            "planes": [[plane.packed for plane in matrix.planes]],
        }
    )
