"""Tests for winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

import corpus_pipeline
from milepost.llm.line_dedup import remove_repeated_lines
from milepost.llm.queries import repeated_lines
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    blank_separated,
    create_documents,
    generate_random_words,
    read_table_rows,
    get_ngrams,
)


def deduplicate_lines_brute_force(rows: list[tuple], min_run: int) -> list[tuple]:
    first_end_by_run, results = {}, []
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n"), set()
        non_blank_lines = [
            (position, line.strip(" \t\r"))
            for position, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        long_lines = [
            (line,) for line in non_blank_lines if len(blank_separated(line[1])) >= 50
        ]
        whole_text = [tuple(non_blank_lines)] if non_blank_lines else []
        for run in get_ngrams(non_blank_lines, min_run) + long_lines + whole_text:
            positions, contents = zip(*run)
            if first_end_by_run.setdefault(contents, (doc_id, positions[-1])) < (
                doc_id,
                positions[0],
            ):
                removed.update(positions)
        deduped_text = "\n".join(
            line for position, line in enumerate(lines) if position not in removed
        )
        results.append(
            (doc_id, deduped_text, len(lines) if text else 0, sorted(removed))
        )
    return results


def get_deduplicated_texts(spark, texts: list[str], **options) -> list[str]:
    result = remove_repeated_lines(create_documents(spark, texts), **options).orderBy(
        "doc_id"
    )
    return [text for _, text, *_ in collect_tuples(result)]


@pytest.mark.parametrize("min_run", [1, 2, 3, 5])
def test_matches_brute_force_on_random_lines(spark, min_run):
    rng = random.Random(min_run)
    lines = ["", " ", *"abcdé"[: 8 - min_run], " a\r", "A"]
    rows = list(
        enumerate("\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80))
    )
    assert_same_rows(
        collect_tuples(remove_repeated_lines(create_documents(spark, rows), min_run)),
        deduplicate_lines_brute_force(rows, min_run),
    )


def test_detects_duplicate_run_when_lines_first_occur_separately(spark):
    texts = [
        "a\n1\nb\n2\nc\n3\nd",
        "a\nb\nc\nd",
        "x\na\nb\n\nc\nd\ny",
        "a\nb",
        "z\nz\nz\nz",
    ]
    assert get_deduplicated_texts(spark, texts) == [*texts[:2], "x\n\ny", "", "z\nz"]
    assert get_deduplicated_texts(spark, texts, min_run=3) == [
        *texts[:2],
        "x\n\ny",
        *texts[3:],
    ]


def test_removes_single_duplicate_line_of_at_least_fifty_words(spark):
    words = generate_random_words(random.Random(0), 99)
    long = "\t".join(words[:50])
    short = "  ".join(words[50:])
    texts = [
        f"a\n{long}\nb\n{short}\nc\n{long}",
        f"d\n {long}\r\ne\n {short} \nf",
        long,
    ]
    assert get_deduplicated_texts(spark, texts) == [
        f"a\n{long}\nb\n{short}\nc",
        f"d\ne\n {short} \nf",
        "",
    ]


def test_removes_duplicate_whole_text_regardless_of_length(spark):
    assert get_deduplicated_texts(spark, ["a", "a", "a\nb", " ", " "]) == [
        "a",
        "",
        "a\nb",
        " ",
        " ",
    ]


@pytest.mark.parametrize("min_run", [1, 2, 3])
def test_matches_brute_force_on_mixed_line_lengths(spark, min_run):
    rng = random.Random(min_run)
    lines = [
        "",
        *(
            " ".join(generate_random_words(rng, count))
            for count in (1, 2, 49, 50, 51) * 3
        ),
    ]
    rows = list(
        enumerate("\n".join(rng.choices(lines, k=rng.randrange(7))) for _ in range(120))
    )
    assert_same_rows(
        collect_tuples(remove_repeated_lines(create_documents(spark, rows), min_run)),
        deduplicate_lines_brute_force(rows, min_run),
    )


def test_pipeline_stage_removes_duplicate_line_pair_and_paragraph(spark, given_data):
    paragraph = " ".join(generate_random_words(random.Random(0), 50))
    texts = [f"a\nb\n{paragraph}", "c\na\nb", f"{paragraph}\nd", paragraph]
    deduped_df = corpus_pipeline.delete_repeated_lines(
        spark, create_documents(spark, texts), given_data
    )
    assert_same_rows(collect_tuples(deduped_df), [(0, texts[0]), (1, "c"), (2, "d")])


def test_preserves_duplicate_rows_and_orders_null_id_last(spark):
    rows = [(None, "a\nb\nc\nd"), (7, "a\nb\nc"), (7, "a\nb\nc")]
    result = remove_repeated_lines(create_documents(spark, rows)).select(
        "doc_id", "text"
    )
    assert_same_rows(collect_tuples(result), [(None, "d"), *rows[1:]])


def test_job_matches_brute_force_on_sample_documents(spark, larger_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(larger_data, "documents")
    ]
    assert_same_rows(
        collect_tuples(repeated_lines(spark, larger_data)),
        deduplicate_lines_brute_force(rows, 2),
    )
