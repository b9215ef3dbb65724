"""Tests that the block-based CSV loader matches a character-by-character reference parser."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from milepost.plans.roads.deliveries import preview_folder, preview_keys
from milepost.schemas import SURVEYS
from milepost.session import temporary_settings
from milepost.sources import csv_folder
from milepost.sources.csv_folder import FILE_REPORT, CsvFolder
from milepost.sources.dialects import CUSTOMER_DIALECT, UTF_8, Dialect
from milepost.sources.lines import Archive, Directory
from milepost.sources.sinks import write_csv
from tests.awkward import archive, write_files
from tests.comparing import assert_same_rows, create_dataframe, collect_tuples


def parse_with_reference_reader(text: str) -> tuple[str, list[list[str]]]:
    """Parse CSV text and return its load status and records, excluding the header."""
    records = []
    cells = [""]
    in_quotes = False
    at_cell_start = True
    line_start = 0
    index = 0
    while index <= len(text):
        char = text[index : index + 1]
        pair = text[index : index + 2]
        step = 2 if pair == ('""' if in_quotes else "\r\n") else 1
        if in_quotes:
            in_quotes = char != '"' or step == 2
            cells[-1] += char if in_quotes else ""
        elif char in ("\n", "") or step == 2:
            if text[line_start:index].strip(" "):
                records.append(cells)
            cells = [""]
            at_cell_start = True
            line_start = index + step
        elif char == ";":
            cells, at_cell_start = [*cells, ""], True
        else:
            in_quotes = at_cell_start and char == '"'
            at_cell_start = False
            cells[-1] += "" if in_quotes else char
        index += step
    if in_quotes:
        return "open_quote", []
    if not records:
        return "no_header", []
    return (
        ("extra_cells", [])
        if max(map(len, records)) > len(records[0])
        else ("loaded", records[1:])
    )


@pytest.fixture(scope="module")
def noise() -> dict[str, bytes]:
    """Generate intentionally malformed CSV files from random tokens for fuzz testing."""
    rng = random.Random(3)
    tokens = [
        '"',
        '"',
        '""',
        ";",
        ";",
        '";"',
        '"a";',
        "\n",
        "\n",
        '"\n"',
        "\r\n",
        *"\r \taé\\\0",
    ]
    headers = ["", "a;b;c\n", "a" + ";" * 20 + "\r\n", "a" + ";" * 20 + "\n"]
    texts = (
        rng.choice(headers) + "".join(rng.choices(tokens, k=rng.randrange(50)))
        for _ in range(1500)
    )
    return {f"{index}.csv": text.encode("latin-1") for index, text in enumerate(texts)}


def assert_matches_reference_reader(folder: CsvFolder, files: dict[str, bytes]) -> None:
    expected = {
        name: parse_with_reference_reader(content.decode(folder.dialect.encoding))
        for name, content in files.items()
    }
    expected_report = [
        (name, status, len(records), len(files[name]))
        for name, (status, records) in expected.items()
    ]
    assert_same_rows(collect_tuples(folder.files.select(*FILE_REPORT)), expected_report)
    actual = {name: [] for name in files}
    for name, _, cells in sorted(
        collect_tuples(folder.records().select("file_name", "position", "cells"))
    ):
        actual[name].append(cells)
    assert actual == {name: records for name, (_, records) in expected.items()}


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_fuzzed_archive_matches_reference_at_any_block_size(
    spark, tmp_path, noise, block_lines
):
    pq.write_table(archive(noise), tmp_path / "noise.parquet")
    source = Archive(spark, str(tmp_path / "noise.parquet"), block_lines=block_lines)
    assert_matches_reference_reader(CsvFolder.scan(source), noise)


def test_fuzzed_directory_matches_reference_without_broadcast(
    spark, tmp_path, noise, monkeypatch
):
    monkeypatch.setattr(csv_folder, "MAX_BROADCAST_ROWS", 0)
    source = Directory(spark, write_files(tmp_path, noise), block_lines=2)
    assert_matches_reference_reader(CsvFolder.scan(source), noise)


def test_fuzzed_utf_8_files_match_reference_with_non_bmp_characters(
    spark, tmp_path, noise
):
    files = {
        name: content.replace(b"\xe9", "😀".encode()) for name, content in noise.items()
    }
    pq.write_table(archive(files), tmp_path / "noise.parquet")
    folder = CsvFolder.open(spark, str(tmp_path / "noise.parquet"), Dialect(";", UTF_8))
    assert_matches_reference_reader(folder, files)


def test_file_with_long_multiline_cell_is_read_across_partitions(spark, tmp_path):
    long_cell = b'"' + b'ab""' * 50_000 + b"\n" + b";\r\n" * 30_000 + b'"'
    files = {"big.csv": b"a;b\n" + b'1;"x\ny"\n' * 5000 + b"2;" + long_cell + b"\n3;z"}
    source = Directory(spark, write_files(tmp_path, files), block_lines=1000)
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        assert source.lines().rdd.getNumPartitions() > 8
        assert_matches_reference_reader(CsvFolder.scan(source), files)


def test_directory_lines_preserve_file_bytes(spark, tmp_path):
    bom = b"\xef\xbb\xbf"
    contents = [
        b"a\r",
        b"a\r\n",
        b"\n",
        b"\n\nb",
        bom,
        bom + b"\n",
        bom + b"a\nb",
        bom + bom + b"\xff\n",
        b"a\n" + bom,
    ]
    files = {
        f"{prefix}{index}.csv": content
        for index, content in enumerate(contents)
        for prefix in ("[*]{,}", "_")
    }
    source = Directory(
        spark, write_files(tmp_path / "in[1]", {**files, "parts.csv/a.csv": b"x"})
    )
    for lines_df in (source.lines(), source.lines(only=source.file_names())):
        actual = {}
        for name, _, line in sorted(
            collect_tuples(lines_df.select("file_name", "position", "line_bytes"))
        ):
            actual[name] = actual.get(name, b"") + line
        assert actual == {**files, "parts.csv/a.csv": b""}


def test_only_multiline_records_of_loaded_files_are_reassembled(
    spark, tmp_path, monkeypatch
):
    unquoted_lines = b"1;2\n" * 3000
    files = {
        "long.csv": b"a;b\n" + unquoted_lines + b'3;"x\ny"\n' + unquoted_lines,
        "stray.csv": b'a;b\n1;"\n' + unquoted_lines + b'";2;3\n',
    }
    captured_dfs = []
    original_stitch = csv_folder.stitch_records
    monkeypatch.setattr(
        csv_folder,
        "stitch_records",
        lambda df, dialect: captured_dfs.append(df) or original_stitch(df, dialect),
    )
    folder = CsvFolder.scan(
        Directory(spark, write_files(tmp_path, files), block_lines=100)
    )
    assert_matches_reference_reader(folder, files)
    # Only one of the 61 blocks in long.csv is rescanned; its lines outside the multiline record collapse to one row.
    assert_same_rows(
        collect_tuples(captured_dfs[0].select("piece")),
        [(None,), (b'3;"x\n',), (b'y"\n',)],
    )


def test_aligns_columns_by_name_and_loads_only_visible_csv_files(spark, tmp_path):
    files = {
        "x y+ç 100%.csv": 'A;b\n São ;"NA"\nna\n'.encode("latin-1"),
        "_resent.csv": b"\xef\xbb\xbfB;;a;c;A\r\n1;skipped;2;3;4\r\n",
        "wide.csv": b"a;b\n1;2\n1;2;\n",
        "empty.csv": b"",
        **dict.fromkeys([".hidden.csv", "sub/y.csv", "x.txt", "z.CSV"], b"a;b\n9;9\n"),
    }
    folder = CsvFolder.open(spark, write_files(tmp_path / "a folder", files))
    assert (folder.csv_files, folder.skipped_files) == (4, 2)
    assert folder.missing_columns(["a", "d", "arquivo_origem"]) == ["d"]
    assert folder.rows().columns == ["b", "a", "c", "arquivo_origem"]
    assert_same_rows(
        collect_tuples(folder.rows(["a", "b", "d", "arquivo_origem"])),
        [
            (" São ", None, None, "x y+ç 100%.csv"),
            ("na", None, None, "x y+ç 100%.csv"),
            ("2", "1", None, "_resent.csv"),
        ],
    )
    assert ("sub/y.csv", "ignored", 0, 8) in collect_tuples(
        folder.files.select(*FILE_REPORT)
    )


def test_empty_folder_warns_and_returns_no_rows(spark, tmp_path, caplog):
    df = CsvFolder.open(spark, str(tmp_path)).rows(["a", "b"])
    assert (df.dtypes, df.count()) == ([("a", "string"), ("b", "string")], 0)
    assert "no loadable CSV file" in caplog.text


def test_headerless_files_use_dialect_header_and_invalid_bytes_are_replaced(
    spark, tmp_path
):
    # The byte 0xFF is intentionally invalid UTF-8 (synthetic test data).
    path = write_files(tmp_path, {"a.csv": b'1,"x,\xff"\n2\n', "empty.csv": b""})
    folder = CsvFolder.open(
        spark, path, replace(CUSTOMER_DIALECT, header=("N", "Text"))
    )
    assert_same_rows(
        collect_tuples(folder.rows(["n", "text"])), [("1", "x,\ufffd"), ("2", None)]
    )


def test_title_lines_above_the_header_can_be_skipped(spark, tmp_path):
    files = {
        "a.csv": b'\n"Field sheet,,,,\n \nJune\nn,text\n1,"x\ny"\n',
        "short.csv": b"Field sheet\n",
    }
    folder = CsvFolder.open(
        spark, write_files(tmp_path, files), replace(CUSTOMER_DIALECT, title_lines=2)
    )
    assert collect_tuples(folder.rows(["n", "text"])) == [("1", "x\ny")]
    assert ("short.csv", "no_header", 0, 12) in collect_tuples(
        folder.files.select(*FILE_REPORT)
    )


def test_preview_reads_more_files_when_first_has_too_few_rows(spark, tmp_path):
    files = {
        "b.csv": b"latitude\n2\n3\n3\nx\n6\n",
        "a.csv": b"latitude;uf\n;\n1;\n",
        "A.csv": b"latitude\n",
    }
    preview_df = preview_keys(
        CsvFolder.open(spark, write_files(tmp_path, files)), SURVEYS
    )
    assert sorted(collect_tuples(preview_df.select("row_no", "latitude"))) == list(
        enumerate([1.0, 2.0, 3.0, 3.0, None], 1)
    )


def test_preview_skips_malformed_file_and_opens_only_required_files(
    spark, tmp_path, monkeypatch
):
    files = {
        "0.csv": b'latitude\n0\n"0',
        **{
            f"{index}.csv": b"latitude\n%d\n%d\n" % (index, index)
            for index in range(1, 10)
        },
    }
    opened_files, original_lines = [], Directory.lines
    monkeypatch.setattr(
        Directory,
        "lines",
        lambda source, only: opened_files.extend(collect_tuples(only))
        or original_lines(source, only),
    )
    preview_df = preview_folder(spark, write_files(tmp_path, files), SURVEYS)
    assert sorted(collect_tuples(preview_df.select("row_no", "latitude"))) == list(
        enumerate([1.0, 1.0, 2.0, 2.0, 3.0], 1)
    )
    assert sorted(opened_files) == [(f"{index}.csv",) for index in range(5)]


def test_write_csv_round_trips_arbitrary_text_with_both_readers(spark, tmp_path):
    rng = random.Random(5)
    tokens = [
        '"',
        ";",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "é",
        "\0",
        "\ufeff",
        "#",
        "\u2028",
        "😀",
        "NA",
        "null",
    ]
    rows = [
        tuple("".join(rng.choices(tokens, k=rng.randrange(4))) for _ in "abc")
        for _ in range(3000)
    ]
    expected = [tuple(cell or None for cell in row) for row in rows]
    written_df = write_csv(
        create_dataframe(spark, rows, "a string, b string, c string"),
        str(tmp_path / "new"),
        "out",
    )
    assert_same_rows(collect_tuples(written_df), expected)
    reloaded = CsvFolder.open(
        spark, str(tmp_path / "new" / "out"), Dialect(";", UTF_8, missing_tokens=())
    )
    assert_same_rows(collect_tuples(reloaded.rows(["a", "b", "c"])), expected)
