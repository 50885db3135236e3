"""Jobs that run the corpus operators with production settings on a directory of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.llm.byte_pairs import encode_byte_pairs
from hireloom.llm.corpus import select_id_and_text, read_documents, split_on_whitespace
from hireloom.llm.exact_dedup import mark_duplicates
from hireloom.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from hireloom.llm.language import predict_language, train_language_model
from hireloom.llm.line_dedup import dedup_lines
from hireloom.llm.ordering import with_next_text
from hireloom.llm.packing import split_into_chunks, assign_chunks_to_sequences
from hireloom.llm.periodic_runs import find_runs
from hireloom.llm.pii.patterns import PII_KINDS
from hireloom.llm.pii.scan import find_pii, train_tagger
from hireloom.llm.prefix_trie import PrefixTrie, build_trie, with_end_checksums
from hireloom.llm.quality import (
    fit_log_ratios,
    compute_importance_weights,
    resample,
    select_target_documents,
)
from hireloom.llm.sentence_pieces import encode_documents
from hireloom.llm.sketches import compare_texts
from hireloom.llm.token_store import write_token_store
from hireloom.llm.tokenizing import ID_TYPE, tokenize, vocabulary_path
from hireloom.operators.frames import select_columns
from hireloom.sources.database import Database
from hireloom.sources.release import resolve_target

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_EOS_ID = 1
STORE_EOS_ID = 2


def encode_sentence_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Encode each document to SentencePiece ids and report whether they decode back to its text."""
    encoded = encode_documents(
        read_documents(spark, source), vocabulary_path(SENTENCEPIECE_MODEL_FILE)
    )
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("long"))


def detect_pii(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end`` and count the pattern matches.

    ``n_tagged`` counts the spans found by the neural tagger, and ``n_added`` those found only by it.
    """
    docs = read_documents(spark, source)
    detections = select_columns(docs, "doc_id", found=find_pii(train_tagger(docs)))
    pattern_matches = F.filter("found", lambda span: span["by_pattern"])
    return select_columns(
        detections,
        "doc_id",
        **{
            f"n_{kind}": _count_occurrences(pattern_matches["kind"], kind)
            for kind in PII_KINDS
        },
        base_sha256=F.sha2(_format_spans(pattern_matches), 256),
        spans=_format_spans(F.col("found")),
        n_tagged=_count_occurrences(F.col("found.by_tagger"), True),
        n_added=_count_occurrences(F.col("found.by_pattern"), False),
    )


def pack_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's position and checksum."""
    docs = read_documents(spark, source)
    chunks = split_into_chunks(
        tokenize(docs, vocabulary_path(WORD_VOCABULARY_FILE), PACKING_EOS_ID)
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def store_tokens(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write token ids as wavelet-matrix shards, then read back and checksum each document."""
    store = write_token_store(
        read_documents(spark, source),
        resolve_target(spark, target),
        vocabulary_path(WORD_VOCABULARY_FILE),
        STORE_EOS_ID,
    )
    return select_columns(
        store.documents(), "doc_id", "start", "n_tokens", ids_crc32=F.crc32("ids")
    )


def group_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents connected by a word-trigram Jaccard similarity of at least 90%."""
    return cluster_near_duplicates(
        read_documents(spark, source), SimilarityConfig(words=3, percent=90)
    )


def identify_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the labels from training."""
    docs = read_documents(spark, source)
    model = train_language_model(docs.filter(~_is_holdout()))
    predictions = select_columns(
        docs, "doc_id", held_out=_is_holdout(), found=predict_language(model)
    )
    return select_columns(
        predictions,
        "doc_id",
        "held_out",
        lang_pred="found.lang",
        score="found.score",
        family="found.family",
    )


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report, for each document, which of its exact duplicates is retained."""
    return mark_duplicates(read_documents(spark, source)).withColumnRenamed(
        "digest", "text_sha256"
    )


def fingerprint_documents(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprint each document and compare it with the next by id, e.g. for page revisions."""
    paired = with_next_text(select_id_and_text(read_documents(spark, source)))
    return compare_texts(paired, next="next_text").drop("text", "next_text")


def remove_repeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines from each document."""
    return dedup_lines(read_documents(spark, source).select("doc_id", "text"))


def select_by_quality(spark: SparkSession, source: str, *, seed: int = 0) -> DataFrame:
    """Resample the corpus towards documents rated good in ``labels``, and flag the selected rows.

    The sampling fraction is the fraction of labelled documents that are good. A null ``quality``
    counts as unlabelled. With no labels, every non-blank text is selected; if all labels are bad,
    none is.
    """
    tables = Database(spark, source)
    docs = tables["documents"]
    labels = tables["labels"]
    is_good = F.col("quality") == 1
    sample_fraction = labels.agg(
        F.coalesce(F.avg(is_good.cast("int")), F.lit(1.0))
    ).first()[0]
    target = select_target_documents(docs, labels.filter(is_good))
    weights = compute_importance_weights(docs, fit_log_ratios(target, docs))
    return resample(weights, round(sample_fraction * docs.count()), seed)


def find_shared_conversation_prefixes(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct prefix in ``conversations`` with the tokens saved by caching it."""
    return build_trie_report(build_trie(Database(spark, source)["conversations"]))


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's counts and end checksum, keyed by smallest conversation id and depth."""
    count_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    return select_columns(
        with_end_checksums(trie),
        "conv_id",
        "depth",
        "parent_conv_id",
        *count_cols,
        "ends_sha256",
    )


def round_trip_byte_bpe(spark: SparkSession, source: str) -> DataFrame:
    """Encode each document to byte-level BPE ids, decode them, and checksum both results."""
    ranks_path = vocabulary_path(BYTE_BPE_RANKS_FILE)
    return select_columns(
        encode_byte_pairs(read_documents(spark, source), ranks_path, decoded=True),
        "doc_id",
        n_tokens=(F.length("ids") / ID_TYPE.itemsize).cast("long"),
        ids_sha256=F.sha2("ids", 256),
        decoded_sha256=F.sha2("decoded", 256),
    )


def find_periodic_runs(spark: SparkSession, source: str) -> DataFrame:
    """Report the number of periodic runs (repeating spans) in each document, and the longest one."""
    return build_run_report(find_runs(read_documents(spark, source)))


def build_run_report(found: DataFrame) -> DataFrame:
    """Summarise `find_runs`: the first longest run, and checksums of all runs and collapsed text."""
    lengths = F.col("runs.length")
    longest = F.get(
        "runs", (F.array_position(lengths, F.array_max(lengths)) - 1).cast("int")
    )
    fields = ("start", "length", "period")
    lines = F.transform(
        "runs", lambda r: F.format_string("%d,%d,%d\n", *map(r.getField, fields))
    )
    return select_columns(
        found.withColumn("longest", longest),
        "doc_id",
        n_runs=F.array_size("runs").cast("long"),
        **{name: f"longest.{name}" for name in fields},
        exponent_milli=F.expr("1000 * longest.length div longest.period"),
        runs_sha256=F.sha2(F.array_join(lines, ""), 256),
        collapsed_sha256=F.sha2(
            F.array_join(split_on_whitespace("collapsed"), " "), 256
        ),
    )


def _count_occurrences(values: Column, target_value: str | bool) -> Column:
    return F.array_size(F.filter(values, lambda value: value == target_value)).cast(
        "long"
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def _is_holdout() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
