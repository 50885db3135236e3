"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns, including extra ones. Empty input yields empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.corpus import read_documents
from hireloom.llm.exact_dedup import drop_duplicates
from hireloom.llm.jaccard import drop_near_duplicates
from hireloom.llm.jobs import PACKING_EOS_ID, WORD_VOCABULARY_FILE
from hireloom.llm.language import filter_by_language_confidence, train_language_model
from hireloom.llm.packing import split_into_chunks, assign_chunks_to_sequences
from hireloom.llm.pii.scan import mask_pii, train_tagger
from hireloom.llm.runtime import eager_shuffle_cleanup, limit_arrow_batch_size
from hireloom.llm.tokenizing import tokenize, vocabulary_path
from hireloom.sources.scratch import materialize, materialized


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on ``lang``; drop texts with no letters or no language match."""
    limit_arrow_batch_size(spark)
    return filter_by_language_confidence(docs, train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the largest id, of the texts that differ only in the case of A to Z."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mask_private_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask email addresses, IP addresses, card numbers and phone numbers, keeping every row."""
    limit_arrow_batch_size(spark)
    return mask_pii(docs, train_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    limit_arrow_batch_size(spark)
    chunks = split_into_chunks(
        tokenize(docs, vocabulary_path(WORD_VOCABULARY_FILE), PACKING_EOS_ID)
    )
    return assign_chunks_to_sequences(chunks).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("pii", mask_private_details),
    ("packing", pack_sequences),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    *cleaning_stages, (_, packing_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    with eager_shuffle_cleanup(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir)
