"""Read CSV and TSV files in parallel, with support for line breaks inside quoted fields.

A task that starts mid-file cannot know whether its split starts inside quotes, so it speculatively
groups lines into chunks under both assumptions (Ge et al., "Speculative distributed CSV data
parsing for big data analytics", 2019). The quote parity of the preceding splits then determines
which assumption was correct. Only records that span several chunks, typically one per split, are
shuffled for reassembly.

A quote opens a quoted field only at the start of a field, so the one in ``5" disk`` does not affect
how later fields are parsed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hireloom.errors import UnreadableExportError
from hireloom.functions.columns import coalesce_zero
from hireloom.operators.frames import select_columns
from hireloom.sources.scratch import materialize

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'

# Parse state under one assumption: whether a chunk starts and ends inside quotes, and how many
# records have started in its split so far.
_PARSE_STATE_TYPE = pa.struct(
    {"starts_quoted": pa.bool_(), "ends_quoted": pa.bool_(), "begun": pa.int64()}
)
_CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("file", "split", "piece"), pa.int64()),
        "lines": pa.list_(pa.binary()),
        **dict.fromkeys(("if_outside", "if_inside"), _PARSE_STATE_TYPE),
    }
)


class DelimitedData(NamedTuple):
    """The ``header`` column names and the ``records``, each a raw ``record`` with its ``cells``.

    An unquoted empty field is null, and a quoted one is an empty string. ``cells`` is null if the
    record is invalid UTF-8, has a misplaced or unclosed quote, or has a different number of fields
    than the header.
    """

    header: list[str]
    records: DataFrame


def read_delimited(spark: SparkSession, path: str, separator: str) -> DelimitedData:
    """Read a delimited file, or a folder of files that share the same header line.

    Records end in LF or CRLF, and blank lines are skipped. A gzipped file is decompressed by a
    single task and then parsed in parallel.
    """
    chunks = materialize(_pieces(spark, path, separator))
    header_lines = chunks.where("split = 0 AND piece = 1").withColumn(
        "broken", F.lit(False)
    )
    headers = _parse_records(header_lines, separator).select("cells").distinct().take(2)
    header = headers[0].cells if headers else []
    if len(headers) > 1 or header is None or len(set(header)) < len(header):
        raise UnreadableExportError(
            f"the files of {path} need the same header, of distinct names"
        )
    records = _parse_records(_assemble_records(chunks), separator)
    valid_cells = F.when(F.array_size("cells") == len(header), F.col("cells"))
    return DelimitedData(
        [name or "" for name in header], records.withColumn("cells", valid_cells)
    )


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Group each split's lines into chunks that belong to one record under both assumptions."""
    line = F.col("value")
    unclosed_quote_pattern = rf'\A(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{separator}]*+{separator})*+"{_QUOTED_CONTENT_PATTERN}\z'
    lines = select_columns(
        spark.read.text(path, lineSep="\n"),
        file=F.xxhash64("_metadata.file_path"),
        split="_metadata.file_block_start",
        text=line.cast("binary"),
        opens=line.contains('"') & line.rlike(unclosed_quote_pattern),
        stays_open=~line.contains('"')
        | F.concat(F.lit('"'), line).rlike(unclosed_quote_pattern),
    )

    def group_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_split = None
        for batch in batches:
            chunks = []
            for file, split, text, *quote_transitions in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if (file, split) != current_split:
                    current_split, chunk_number = (file, split), 0
                    states = [
                        {"ends_quoted": quoted, "begun": 0} for quoted in (False, True)
                    ]
                if not chunks or not all(state["ends_quoted"] for state in states):
                    chunk_number, chunk_lines, states = (
                        chunk_number + 1,
                        [],
                        list(map(advance_state, states)),
                    )
                    chunks.append((file, split, chunk_number, chunk_lines, *states))
                chunk_lines.append(text)
                for state in states:
                    state["ends_quoted"] = quote_transitions[state["ends_quoted"]]
            yield pa.RecordBatch.from_struct_array(
                pa.array(chunks, pa.struct(_CHUNK_SCHEMA))
            )

    def advance_state(state: dict) -> dict:
        quoted = state["ends_quoted"]
        records_started = state["begun"]
        return {
            "starts_quoted": quoted,
            "ends_quoted": quoted,
            "begun": records_started + (not quoted),
        }

    chunks_df = lines.mapInArrow(group_lines, from_arrow_schema(_CHUNK_SCHEMA))
    text = F.array_join(F.col("lines").cast("array<string>"), "\n")
    return chunks_df.withColumn("text", text).drop("lines")


def _resolve_split_states(chunks: DataFrame) -> DataFrame:
    """Return whether each split starts ``inside`` quotes, and its record offset within the file.

    If the file ends inside quotes, ``unclosed`` is the number of its last record.
    """
    last_states = F.max_by(F.struct("if_outside", "if_inside"), "piece").alias("last")
    splits = (
        chunks.groupBy("file", "split")
        .agg(last_states)
        .select("file", "split", "last.*")
    )
    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # A split preserves the quote state, flips it, or resets it (same end state from either start).
    ends_quoted_if_outside = F.col("if_outside.ends_quoted")
    ends_quoted_if_inside = F.col("if_inside.ends_quoted")
    flip_count = F.count_if(ends_quoted_if_outside & ~ends_quoted_if_inside).over(
        preceding_window
    )
    reset_offset = F.when(
        ends_quoted_if_outside == ends_quoted_if_inside,
        ends_quoted_if_outside.cast("int") + F.col("flips"),
    )
    parity = (
        coalesce_zero(F.last(reset_offset, ignorenulls=True).over(preceding_window))
        + F.col("flips")
    ) % 2
    resolved_splits = splits.withColumn("flips", flip_count).withColumn(
        "inside", parity == 1
    )
    records_started = _select_parse_state()["begun"]
    ends_quoted = _select_parse_state()["ends_quoted"]
    return select_columns(
        resolved_splits,
        "file",
        "split",
        "inside",
        records_before=coalesce_zero(F.sum(records_started).over(preceding_window)),
        unclosed=F.when(
            F.last(ends_quoted).over(full_window),
            F.sum(records_started).over(full_window),
        ),
    )


def _select_parse_state() -> Column:
    return F.when(F.col("inside"), F.col("if_inside")).otherwise(F.col("if_outside"))


def _assemble_records(chunks: DataFrame) -> DataFrame:
    """Return the ``text`` of each record after the header. Unterminated records stay in chunks."""
    # Safe to broadcast: one small row per split, and the driver already holds the list of splits.
    resolved_chunks = chunks.join(
        F.broadcast(_resolve_split_states(chunks)), ["file", "split"]
    )
    record_number = F.col("records_before") + _select_parse_state()["begun"]
    data_chunks = resolved_chunks.withColumn("number", record_number).where(
        "number > 1"
    )
    is_partial = (
        _select_parse_state()["starts_quoted"] | _select_parse_state()["ends_quoted"]
    )
    is_unterminated = F.col("number").eqNullSafe(F.col("unclosed"))
    sorted_chunks = F.sort_array(F.collect_list(F.struct("split", "piece", "text")))
    reassembled_records = (
        data_chunks.where(is_partial & ~is_unterminated)
        .groupBy("file", "number")
        .agg(F.array_join(sorted_chunks["text"], "\n").alias("text"))
    )
    passthrough_records = select_columns(
        data_chunks.where(~is_partial | is_unterminated), "text", broken=is_unterminated
    )
    return passthrough_records.unionByName(
        select_columns(reassembled_records, "text", broken=F.lit(False))
    )


def _parse_records(records: DataFrame, separator: str) -> DataFrame:
    """Parse each non-blank ``text`` into a ``record`` and its ``cells`` (null if malformed)."""
    raw_bytes = F.col("text").cast("binary")
    trailing_cr_length = F.col("text").endswith("\r").cast("int")
    record = F.make_valid_utf8(
        F.substring(raw_bytes, 1, F.length(raw_bytes) - trailing_cr_length).cast(
            "string"
        )
    )
    field_pattern = (
        rf'\G("{_QUOTED_CONTENT_PATTERN}"|(?!")[^{separator}\r]*+){separator}'
    )
    raw_fields = F.regexp_extract_all(
        F.concat("record", F.lit(separator)), F.lit(field_pattern), 1
    )
    # Use a generator so the regex runs once; Spark would inline a projection at every use.
    tokenized_records = (
        records.where(~F.col("text").isin("", "\r"))
        .withColumn("record", record)
        .withColumn("spelt", F.explode_outer(F.array(raw_fields)))
    )

    def unquote(raw_field: Column) -> Column:
        unescaped = F.replace(
            F.substring(raw_field, 2, F.length(raw_field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(raw_field.startswith('"'), unescaped).when(
            raw_field != "", raw_field
        )

    is_fully_parsed = F.octet_length(
        F.array_join("spelt", separator)
    ) == F.octet_length("record")
    is_well_formed = is_fully_parsed & F.is_valid_utf8("text") & ~F.col("broken")
    return select_columns(
        tokenized_records,
        "record",
        cells=F.when(is_well_formed, F.transform("spelt", unquote)),
    )
