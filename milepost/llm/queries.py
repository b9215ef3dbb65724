"""Jobs that run each corpus operator on a data directory with the `documents`, `labels` and `benchmark` tables."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from milepost.llm.decontamination import find_contamination
from milepost.llm.jaccard_join import group_near_duplicates
from milepost.llm.language_id import fit_language_identifier
from milepost.llm.license_scan import NOTICES, Notice, scan_licenses
from milepost.llm.line_dedup import remove_repeated_lines
from milepost.llm.piece_sampling import sample_segmentations
from milepost.llm.quality_classifier import fit_quality_classifier
from milepost.llm.quality_rules import apply_quality_rules, fit_ngram_model
from milepost.llm.substring_dedup import remove_repeated_substrings
from milepost.llm.surrogates import replace_personal_data
from milepost.sources.tables import read_table

SECRET_SETTING = "spark.milepost.surrogates.secret"

# Phrases that unambiguously identify a license when matched exactly.
BASE_NOTICES = (
    Notice("mit", "under the mit license"),
    Notice("apache-2", "apache license version 2"),
    Notice("cc-by-nc", "cc by nc"),
)

_log = logging.getLogger(__name__)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the quality labels. One fifth of the ids is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in 50-word passages duplicated from an earlier document, and hash the remaining text."""
    text = coalesce("text", lit(""))
    normalised_text = trim(regexp_replace(text, r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " "))
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen content from each text: runs of two or more lines, 50-word lines, or the entire text."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return group_near_duplicates(_read_documents(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the kernel classifier, and flag whether its label was held out."""
    docs = _read_documents(spark, data_dir)
    scored = fit_quality_classifier(docs, training_labels(spark, data_dir)).score(docs)
    return scored.select(
        "doc_id", _is_held_out(5, 0).alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected using the count-based rules and the n-gram model's probability."""
    docs = _read_documents(spark, data_dir)
    return apply_quality_rules(
        docs, fit_ngram_model(docs, training_labels(spark, data_dir))
    ).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "probability"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its license notices, reporting both exact `BASE_NOTICES` matches and all matches."""
    scanned = scan_licenses(_read_documents(spark, data_dir), BASE_NOTICES + NOTICES)
    base_matches = F.filter(
        "matches", lambda match: match["notice"] < len(BASE_NOTICES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["first_word"]).alias("first_word"),
        array_max(base_matches["first_word"]).alias("last_word"),
        _join_sorted_distinct(base_matches["label"]).alias("base_labels"),
        _join_sorted_distinct(col("matches.label")).alias("labels"),
        "score",
        "matches",
    )


def sampled_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text as two distinct random SentencePiece segmentations."""
    return sample_segmentations(_read_documents(spark, data_dir)).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of the documents is held out when training the network."""
    identifier = fit_language_identifier(
        read_table(spark, data_dir, "documents").filter(~_is_held_out(3, 1))
    )
    predictions = identifier.identify(_read_documents(spark, data_dir))
    return predictions.select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "lang_pred", "score"
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates, keyed by the setting `spark.milepost.surrogates.secret`."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        _log.warning(
            "%s is not set: with the trial key, anyone can test guesses of the originals",
            SECRET_SETTING,
        )
    return replace_personal_data(
        _read_documents(spark, data_dir), secret or "trial key"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in ten-word windows shared with benchmark items, and hash the list of matching item ids."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(_join_sorted_distinct(col("item_ids").cast("array<string>")), 256).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _join_sorted_distinct(strings: Column) -> Column:
    return array_join(sort_array(array_distinct(strings)), ",")
