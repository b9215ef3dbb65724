"""Edge-case tests for operators and pipeline stages: nulls, empty or long texts, duplicate rows and name conflicts."""

import hashlib
import random
from functools import partial

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from milepost.llm.decontamination import find_contamination
from milepost.llm.jaccard_join import group_near_duplicates
from milepost.llm.language_id import fit_language_identifier
from milepost.llm.license_scan import scan_licenses
from milepost.llm.line_dedup import remove_repeated_lines
from milepost.llm.piece_sampling import sample_segmentations
from milepost.llm.quality_classifier import fit_quality_classifier
from milepost.llm.quality_rules import apply_quality_rules, fit_ngram_model
from milepost.llm.queries import benchmark_overlap, repeated_substrings
from milepost.llm.substring_dedup import remove_repeated_substrings
from milepost.llm.surrogates import replace_personal_data
from milepost.session import run_concurrently
from milepost.sources.tables import table_path
from tests.comparing import create_dataframe, collect_tuples
from tests.llm.corpora import create_documents, generate_random_words

# Names of the operators' intermediate and output columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc_order",
        "doc_hash",
        "input_0",
        "input_4",
        "result",
        "count",
        "size",
        "label",
        "fold",
        "words",
        "lines",
    ),
    *(
        "position",
        "first",
        "row",
        "edits",
        "repeats",
        "removed",
        "seed",
        "language",
        "a.b `c`",
    ),
    *("n_words", "Score", "predicted", "removed_lines", "contaminated", "component_id"),
)


def labels(docs):
    return create_dataframe(
        docs.sparkSession,
        [(1, 0), (2, 0), (4, 1), (5, 1), (6, None), (None, 1)],
        "doc_id long, quality int",
    )


def create_benchmark(docs):
    return create_dataframe(
        docs.sparkSession,
        [(1, "twice over"), (None, None)],
        "item_id long, text string",
    )


# Each operator paired with a subset of its expected output for a null text.
OPERATORS = {
    "substrings": (
        remove_repeated_substrings,
        {"n_words": 0, "n_removed": 0, "removed_spans": []},
    ),
    "lines": (remove_repeated_lines, {"n_lines": 0, "removed_lines": []}),
    "groups": (group_near_duplicates, {"n_shingles": 0, "component_id": 1}),
    "classifier": (
        lambda docs: fit_quality_classifier(docs, labels(docs)).score(docs),
        {},
    ),
    "rules": (
        lambda docs: apply_quality_rules(
            docs, fit_ngram_model(docs, labels(docs), steps=3)
        ),
        {"kept": False},
    ),
    "licenses": (scan_licenses, {"n_words": 0, "matches": [], "score": 0.0}),
    "pieces": (sample_segmentations, {"segmentations": []}),
    "languages": (
        lambda docs: fit_language_identifier(docs, n_steps=3).identify(docs),
        {"lang_pred": "und"},
    ),
    "surrogates": (
        partial(replace_personal_data, secret="made up"),
        {"replacements": []},
    ),
    "benchmark": (
        lambda docs: find_contamination(docs, create_benchmark(docs)),
        {"n_words": 0, "contaminated": False},
    ),
}


@pytest.fixture(scope="module")
def odd_docs(spark, tmp_path_factory):
    words = generate_random_words(random.Random(0), 120_000)
    long_text = "\n".join(
        " ".join(words[start : start + 3]) for start in range(0, len(words), 3)
    )
    rows = [
        (1, None, None),
        (2, "", "en"),
        (3, " \n\t", "en"),
        (4, "Twice over.", "en"),
        (4, "Twice over.", "en"),
    ]
    rows += [
        (5, "One id,", "de"),
        (5, "two texts.", "de"),
        (None, "No id.", "fr"),
        (None, None, None),
    ]
    rows += [(6, long_text, "en"), (7, long_text + " and more", "en")]
    docs = create_dataframe(
        spark, rows, "doc_id long, text string, lang string"
    ).withColumn("n_chars", lit(None).cast("long"))
    path = str(tmp_path_factory.mktemp("odd") / "documents")
    docs.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    ).write.parquet(path)
    return spark.read.parquet(path)


def run_on_full_and_empty_inputs(spark, transform, docs):
    full_result, empty_result = run_concurrently(
        spark,
        lambda: transform(docs).toArrow(),
        lambda: transform(docs.limit(0)).toArrow(),
    )
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == full_result.column_names
    )
    return full_result


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_all_rows_and_columns(spark, odd_docs, name):
    operator, expected_for_null = OPERATORS[name]
    result = run_on_full_and_empty_inputs(spark, operator, odd_docs)
    assert [name.lower() for name in result.column_names[: len(odd_docs.columns)]] == [
        name.lower() for name in odd_docs.columns
    ]
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    assert all(
        set(result[name].to_pylist()) == {"mine"}
        for name in CONFLICTING_COLUMN_NAMES[:-6]
    )
    rows = result.sort_by("doc_id").to_pylist()
    assert [row["doc_id"] for row in rows] == [1, 2, 3, 4, 4, 5, 5, 6, 7, None, None]
    assert rows[3] == rows[4] and (rows[0]["text"], rows[1]["text"]) == (None, "")
    assert {name: rows[0][name] for name in expected_for_null} == expected_for_null
    null_counts = {
        column: result[column].null_count
        for column in result.column_names[4:]
        if result[column].null_count
    }
    assert null_counts == (
        {"component_id": 2} if operator is group_near_duplicates else {}
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_quality, None),
        (corpus_pipeline.delete_repeated_lines, 11),
        (corpus_pipeline.keep_one_of_each_group, 9),
        (corpus_pipeline.drop_contaminated, 11),
    ],
)
def test_filter_stage_preserves_input_schema(spark, odd_docs, given_data, stage, kept):
    result = run_on_full_and_empty_inputs(
        spark, lambda docs: stage(spark, docs, given_data), odd_docs
    )
    assert [(field.name, field.type) for field in result.schema] == [
        (field.name, field.type) for field in odd_docs.limit(0).toArrow().schema
    ]
    assert all(
        set(result[name].to_pylist()) <= {"mine"} for name in CONFLICTING_COLUMN_NAMES
    )
    assert kept in (None, result.num_rows)


def test_null_text_has_same_digests_as_empty_text(spark, tmp_path):
    docs = create_documents(spark, [None, "", " "])
    empty_digest = hashlib.sha256().hexdigest()
    for name, table in {"documents": docs, "benchmark": create_benchmark(docs)}.items():
        table.write.parquet(table_path(str(tmp_path), name))
    assert (
        collect_tuples(repeated_substrings(spark, str(tmp_path)).select("kept_sha256"))
        == [(empty_digest,)] * 3
    )
    assert (
        collect_tuples(benchmark_overlap(spark, str(tmp_path)).select("items_sha256"))
        == [(empty_digest,)] * 3
    )


def test_long_text_with_few_duplicate_lines_is_split_once(spark, given_data):
    lines = "\n".join(map(str, range(100_000)))
    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, create_documents(spark, [f"{lines}\n7\n8\n9"]), given_data
    )
    assert collect_tuples(deduped_df) == [(0, lines)]


def test_invalid_utf8_does_not_fail_job(spark):
    # The text is deliberately corrupted for the test.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF2062') AS text")
    assert collect_tuples(scan_licenses(docs).select("n_words")) == [(2,)]


def test_missing_text_column_raises_key_error(spark):
    with pytest.raises(KeyError, match="text"):
        scan_licenses(spark.range(1).toDF("doc_id"))
