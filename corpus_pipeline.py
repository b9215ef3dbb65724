"""Convert raw documents to token IDs: quality filtering, deduplication, decontamination and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory containing `labels` and `benchmark`.
All stages except the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from milepost.llm.decontamination import find_contamination
from milepost.llm.frames import with_doc_key, settle, with_results
from milepost.llm.jaccard_join import drop_near_duplicates
from milepost.llm.line_dedup import remove_repeated_lines
from milepost.llm.piece_sampling import sample_segmentations
from milepost.llm.quality_classifier import fit_quality_classifier
from milepost.llm.queries import training_labels
from milepost.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty; without labels, all rows are kept."""
    classifier = fit_quality_classifier(docs, training_labels(spark, sf_dir))
    return with_results(
        docs, classifier.score(with_doc_key(docs)).filter("predicted = 1"), {}
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line sequences and update `n_chars`. Drop documents that the removal leaves blank."""
    has_removed_lines = size("removed_lines") > 0
    deduped_df = remove_repeated_lines(with_doc_key(docs)).filter(
        ~has_removed_lines | col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return with_results(docs, deduped_df, {})
    original_length = col(deduped_df.columns[docs.columns.index("n_chars")])
    return with_results(
        docs,
        deduped_df,
        {"n_chars": when(has_removed_lines, length("text")).otherwise(original_length)},
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate group. Documents with no words are not grouped."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item. Documents with null or empty text are kept."""
    flagged_df = find_contamination(
        with_doc_key(docs), read_table(spark, sf_dir, "benchmark")
    )
    return with_results(docs, flagged_df.filter("NOT contaminated"), {})


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with its sampled `segmentations`. Null text produces no segmentations."""
    return sample_segmentations(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", delete_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
