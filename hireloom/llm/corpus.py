"""Document loading and text helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hireloom.functions.columns import ColumnOrName
from hireloom.sources.database import Database


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table from the source directory."""
    return Database(spark, source)["documents"]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Replace invalid UTF-8 bytes with U+FFFD and null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def split_on_whitespace(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    for separator in "\t\n\v\f\r":
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` cleaned by `sanitize_text`."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, based on ``name``, that is not already used in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def uniform(*seeds: ColumnOrName) -> Column:
    """Return a pseudorandom number in (0, 1) that is deterministic across task retries."""
    return (F.shiftrightunsigned(F.xxhash64(*seeds), 12) + 0.5) / 2.0**52


def deduplicate_by_key(docs: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Keep the row whose text sorts first for each key. Each task shuffles at most one per key."""
    row_number_col = unique_column_name(docs, "copy")
    ranked = docs.withColumn(
        row_number_col, F.row_number().over(Window.partitionBy(*keys).orderBy("text"))
    )
    return ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)


def find_duplicate_ids(docs: DataFrame) -> DataFrame:
    """Return the non-null ``doc_id`` values that occur more than once, as an ``id`` column."""
    counts = docs.groupBy(F.col("doc_id").alias("id")).count()
    return counts.filter("count > 1 AND id IS NOT NULL").select("id")


def replace_texts(docs: DataFrame, new_text: Column) -> DataFrame:
    """Replace ``text`` where ``new_text`` is not null, updating ``n_chars`` if it exists."""
    updates = {"text": F.coalesce(new_text, "text")}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, "n_chars")
    return docs.withColumns(updates)
