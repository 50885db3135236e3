"""Pack documents into training sequences with the minimum bin slack heuristic.

See Gupta and Ho (1999), and Fleszar and Hindi (2002) for seeding each bin with the longest chunk.
Chunks of equal length are interchangeable, so bins are planned from the length histogram, whose
size depends only on the capacity. This gives one global plan for the corpus, and each chunk's
placement is derived from its rank.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.llm.corpus import unique_column_name
from hireloom.llm.ordering import with_rank
from hireloom.llm.tokenizing import ID_TYPE
from hireloom.operators.frames import select_columns
from hireloom.sources.scratch import materialize

CAPACITY = 4096

_RUN_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def split_into_chunks(tokens_df: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Split tokenized documents into chunks: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``.

    Only documents longer than ``capacity`` produce multiple chunks, and all but the last are full.
    Documents with no tokens produce no chunks.
    """
    num_tokens = (F.octet_length("ids") / ID_TYPE.itemsize).cast("long")
    starts = F.when(
        num_tokens > 0, F.sequence(F.lit(0), num_tokens - 1, F.lit(capacity))
    )
    start = F.col("start")
    return select_columns(
        tokens_df.select("doc_id", "ids", F.posexplode(starts).alias("piece", "start")),
        "doc_id",
        "piece",
        "start",
        length=F.least(num_tokens - start, F.lit(capacity)),
        ids=F.substring(
            "ids", start * ID_TYPE.itemsize + 1, capacity * ID_TYPE.itemsize
        ),
    )


def assign_chunks_to_sequences(
    chunks_df: DataFrame, capacity: int = CAPACITY
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` in it, both zero-based with no gaps.

    Chunks of equal ``length`` are assigned in order of ``doc_id`` and ``piece``. Every row gets its
    own slot, including duplicates and rows with a null id. Existing ``sequence_id`` and ``offset``
    columns are overwritten; all other columns are preserved.
    """
    row_id_col = unique_column_name(chunks_df, "row")
    chunks_df = materialize(
        chunks_df.drop("sequence_id", "offset").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(chunks_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan_pdf = pd.DataFrame(
        _iter_placement_runs(histogram, capacity), columns=_RUN_COLUMNS, dtype="int64"
    )
    plan_df = chunks_df.sparkSession.createDataFrame(pa.table(plan_pdf))

    sort_cols = ("length", "doc_id", "piece", row_id_col)
    rank = F.col("rank")
    placements_df = select_columns(
        with_rank(chunks_df.select(*sort_cols), *sort_cols)
        .join(F.broadcast(plan_df), "length")
        .where((rank >= F.col("first_rank")) & (rank < F.col("end_rank"))),
        row_id_col,
        sequence_id=F.expr("first_sequence + (rank - first_rank) div copies"),
        offset=F.expr("first_offset + (rank - first_rank) % copies * length"),
    )
    return chunks_df.join(placements_df.hint("shuffle_hash"), row_id_col).drop(
        row_id_col
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Aggregate chunks by ``sequence_id`` into concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return select_columns(
        assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts")),
        "sequence_id",
        ids=F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)),
        doc_ids="parts.doc_id",
        offsets="parts.offset",
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each combination of chunk lengths packed into a bin, and how many bins use it.

    A combination remains the best fit until its chunks run out, so all of its bins are allocated at
    once. The number of combinations therefore does not grow with the number of chunks.
    """
    remaining = Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        combination = _find_best_fit_combination(lengths, remaining, capacity - longest)
        remaining[longest] += 1
        combination[longest] += 1
        num_bins = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= num_bins * copies
            if not remaining[length]:
                lengths.remove(length)
        yield combination, num_bins


def _find_best_fit_combination(
    lengths: list[int], remaining: Counter, capacity: int
) -> Counter:
    """Solve subset sum with a bitset, where bit ``n`` is set if some chunk lengths sum to ``n``.

    Longer chunks are tried first, leaving shorter ones for later bins.
    """
    sums, capacity_mask = 1, (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(remaining[length], capacity // length)):
            steps.append((length, sums))
            sums |= (sums << length) & capacity_mask
        if sums >> capacity:
            break
    total = sums.bit_length() - 1
    combination = Counter()
    for length, prev_sums in reversed(steps):
        if not (prev_sums >> total) & 1:
            combination[length] += 1
            total -= length
    return combination


def _iter_placement_runs(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and its placement for each length in each combination."""
    lengths = sorted(histogram)
    next_rank = dict(
        zip(lengths, accumulate(map(histogram.get, lengths), initial=0), strict=False)
    )
    sequence_id = 0
    for combination, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += num_bins * copies
            yield length, first_rank, next_rank[length], copies, sequence_id, offset
            offset += length * copies
        sequence_id += num_bins
