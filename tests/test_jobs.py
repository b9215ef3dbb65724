"""End-to-end tests for jobs on real directories, through the Python API and the CLI."""

import csv
import logging
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from milepost import cli
from milepost.cli import main
from milepost.operators.columns import MissingColumnError
from milepost.plans.customers import preparation, preparation_sql
from milepost.plans.customers.analysis import run_customer_analysis
from milepost.plans.roads import deliveries_sql, publishing_sql, quality
from milepost.plans.roads.publishing import enrich_tables, run_enrichment
from milepost.schemas import FEEDS
from milepost.session import temporary_settings
from milepost.sources.storage import SHARED_FOLDER_SETTING, get_shared_folder, stage
from milepost.sources.tables import read_accidents
from tests.awkward import write_files
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_dataframe,
    collect_tuples,
)
from tests.plans import executed_plans

ACCIDENT_FILES = {
    "2022.csv": b"ID;Data Inversa;UF;Latitude;Longitude\n1;2022-06-03;SP;-23,550521;-46,6\n;;;;\n2;x;RJ;;\n",
    "again.csv": b"longitude;latitude;uf;data_inversa;id\n-46,6;-23,550521;SP;2022-06-03;1\n",
    "cut.csv": b'id;uf\n3;"S',
}
SURVEY_FILES = {
    "june.csv": b'UF;Data;Latitude;Longitude;Observacao\nsp;03/06/2022;-23.55052;-46.6;"obra; ""j\xe1""\nfeita"\n',
}


@pytest.fixture
def folders(tmp_path) -> list[str]:
    return [
        write_files(tmp_path / "accidents", ACCIDENT_FILES),
        write_files(tmp_path / "surveys", SURVEY_FILES),
    ]


def read_published_rows(folder: Path, separator: str = ";") -> list[dict]:
    rows = []
    for part_file in folder.glob("*.csv"):
        with part_file.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file, delimiter=separator)
    return sorted(rows, key=lambda row: row["id"])


def extract_archive(archive: Path, folder: Path) -> str:
    files = {}
    for name, _, line in sorted(collect_tuples(pq.read_table(archive))):
        files[name] = files.get(name, b"") + line
    return write_files(folder, files)


def test_enrichment_writes_csv_and_logs_each_step(spark, folders, tmp_path, caplog):
    with caplog.at_level(logging.INFO, "milepost"):
        run = run_enrichment(spark, *folders, str(tmp_path / "new" / "out"), "result")
    matched, unmatched = read_published_rows(tmp_path / "new" / "out" / "result")
    assert len(matched) == 44
    assert {name: value for name, value in matched.items() if value} == {
        "id": "1",
        "data_inversa": "2022-06-03",
        "uf": "SP",
        "latitude": "-23.55052",
        "longitude": "-46.6",
        "uf_dnit": "sp",
        "data": "2022-06-03",
        "arquivo_origem": "june.csv",
        "observacao": 'obra; "já"\nfeita',
    }
    assert {name: value for name, value in unmatched.items() if value} == {
        "id": "2",
        "uf": "RJ",
    }
    assert run.accidents.cleaning == {
        "rows_in": 4,
        "blank_rows": 1,
        "repeated_rows": 1,
        "rows_kept": 2,
    }
    assert (run.joined_rows, run.matched_rows, run.match_rate_pct) == (2, 1, 50.0)
    for message in (
        "loaded 2022.csv: 3 rows",
        "skipped cut.csv: open_quote",
        "no file of the surveys has the columns: rodovia",
        "1 blank and 1 repeated rows removed",
        "1 of 2 rows found a survey: 50.0%",
    ):
        assert message in caplog.text


def test_enrichment_loads_cleaned_input_rows_lazily(spark, folders, tmp_path):
    with executed_plans(spark) as plans:
        run = run_enrichment(spark, *folders, str(tmp_path / "out"))
    # Hot key detection is the only step that samples.
    assert sum(") Sample" in plan for plan in plans) == 1
    accidents_df = run.accidents.rows.selectExpr(
        "id", "string(data_inversa)", "latitude"
    )
    assert_same_rows(
        collect_tuples(accidents_df),
        [("1", "2022-06-03", -23.55052), ("2", None, None)],
    )
    assert collect_tuples(run.surveys.rows.select("uf", "arquivo_origem")) == [
        ("sp", "june.csv")
    ]
    assert run.accidents.rows is run.accidents.rows


def test_rerun_overwrites_only_its_own_output(spark, folders, tmp_path):
    existing_files = {
        "result/part-9.csv": b"id\n9\n",
        "result/_temporary/part": b"",
        "other.csv": b"kept",
    }
    output_dir = Path(write_files(tmp_path / "out", existing_files))
    main(
        [
            "enrich",
            *folders,
            str(output_dir),
            "--name",
            "result",
            "--separator",
            "|",
            "--known-keys-only",
        ]
    )
    assert [row["id"] for row in read_published_rows(output_dir / "result", "|")] == [
        "1",
        "2",
    ]
    assert (output_dir / "other.csv").read_bytes() == b"kept"


@pytest.mark.parametrize("name", ["", ".", "..", "a/b", "accidents"])
def test_rejects_output_name_that_would_overwrite_other_data(
    spark, folders, tmp_path, name
):
    with pytest.raises(ValueError):
        run_enrichment(spark, *folders, str(tmp_path), name)


def test_missing_join_key_column_fails_before_writing(spark, folders, tmp_path):
    missing_key_dir = write_files(
        tmp_path / "keyless", {"a.csv": b"latitude;longitude;dia\n1;2;3\n"}
    )
    with pytest.raises(MissingColumnError, match="the surveys have no column 'data'"):
        run_enrichment(spark, folders[0], missing_key_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_cli_prepare_accepts_input_format_options(spark, tmp_path):
    content = "Field sheet\ndata;latitude;longitude;observacao\n 3.6.22 08:15 ;-23.55052;-46.6;já\n".encode()
    options = [
        "--encoding",
        "UTF-8",
        "--title-lines",
        "1",
        "--date-format",
        "d.M.yy HH:mm",
    ]
    main(
        [
            "prepare",
            write_files(tmp_path / "sheets", {"a.csv": content}),
            str(tmp_path),
            "--kind",
            "surveys",
            *options,
        ]
    )
    prepared_df = spark.read.parquet(str(tmp_path / "prepared_surveys"))
    assert collect_tuples(prepared_df.selectExpr("string(data)", "observacao")) == [
        ("2022-06-03", "já")
    ]


def test_keep_time_option_preserves_and_joins_on_timestamps(spark, tmp_path):
    accidents_csv = b"id;data_inversa;latitude;longitude\n1; 3.6.22 08:00;1;2\n2;2022-06-03T19:00:00;1;2\n3;3/6/2022;1;2\n"
    inputs = {
        "a": accidents_csv,
        "s": b"data;latitude;longitude\n3.6.22 19:00;1;2\n3.6.22 25:00;1;2\n",
    }
    folders = [
        write_files(tmp_path / name, {"file.csv": content})
        for name, content in inputs.items()
    ]
    main(
        [
            "enrich",
            *folders,
            str(tmp_path),
            "--name",
            "out",
            "--date-format",
            "d.M.yy HH:mm",
            "--keep-time",
        ]
    )
    timestamps = [
        (row["data_inversa"][:16], row["data"][:16])
        for row in read_published_rows(tmp_path / "out")
    ]
    assert timestamps == [
        ("2022-06-03T08:00", ""),
        ("2022-06-03T19:00",) * 2,
        ("2022-06-03T00:00", ""),
    ]


def test_enrich_tables_normalizes_columns_cleans_rows_and_joins_on_timestamp(
    spark, caplog
):
    morning = datetime(2022, 6, 3, 8)
    rows = [
        ("x", "1", "3/6/2022 8:00", "1,5", "2"),
        ("y", "1", "3/6/2022 8:00", "1,5", "2"),
        ("z", "2", "3/6/2022", "1.5", "2"),
    ]
    accidents_df = create_dataframe(
        spark,
        rows,
        "`Unnamed: 0` string, ID string, `Data Inversa` string, Latitude string, Longitude string",
    )
    surveys_df = create_dataframe(
        spark,
        [(morning, 1.500001, 2, 7)],
        "Data timestamp_ntz, latitude double, longitude int, `I.C.M.` int",
    )
    result = enrich_tables(accidents_df, surveys_df)
    assert result.rows.columns == [
        "id",
        "data_inversa",
        "latitude",
        "longitude",
        "data",
        "icm",
    ]
    assert sorted(collect_tuples(result.rows)) == [
        ("1", morning, 1.5, 2.0, morning, 7),
        ("2", datetime(2022, 6, 3), 1.5, 2.0, None, None),
    ]
    assert (
        result.match_rate_pct == 50.0
        and "columns not found: uf, rodovia" in caplog.text
    )
    with pytest.raises(
        MissingColumnError, match="the accidents have no column 'latitude'"
    ):
        enrich_tables(accidents_df.drop("Latitude"), surveys_df.drop("Data"))


def test_cli_customers_accepts_single_file(spark, tmp_path):
    write_files(
        tmp_path, {"clientes.csv": b"idade\n30\n40\n", "other.csv": b"idade\n50\n"}
    )
    main(["customers", str(tmp_path / "clientes.csv"), str(tmp_path / "out")])
    segmented_df = spark.read.parquet(str(tmp_path / "out" / "segmented_customers"))
    assert sorted(collect_tuples(segmented_df.select("arquivo_origem", "idade"))) == [
        ("clientes.csv", 30),
        ("clientes.csv", 40),
    ]


def test_folder_reads_use_session_hadoop_configuration(spark, folders, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.deliveries.link./in", tmp_path.as_uri()
    )
    run = run_enrichment(
        spark,
        "viewfs://deliveries/in/accidents",
        "viewfs://deliveries/in/surveys",
        str(tmp_path / "out"),
    )
    assert (run.joined_rows, run.matched_rows) == (2, 1)


def test_all_accidents_are_unmatched_without_surveys(spark, folders, tmp_path):
    run = run_enrichment(
        spark, folders[0], write_files(tmp_path / "none", {}), str(tmp_path / "out")
    )
    assert (run.joined_rows, run.matched_rows, run.match_rate_pct) == (2, 0, 0.0)


def test_directory_and_archive_inputs_produce_same_results(spark, given_data, tmp_path):
    extracted_dirs = [
        extract_archive(
            Path(given_data) / f"{feed.archive}.parquet", tmp_path / feed.name
        )
        for feed in FEEDS
    ]
    run = run_enrichment(spark, *extracted_dirs, str(tmp_path / "out"))
    assert_matches_sql(run.rows, publishing_sql.ENRICHED_ACCIDENT_FILES, given_data)
    main(["inspect", *extracted_dirs, str(tmp_path / "out")])
    for name, sql in {
        "files": deliveries_sql.FILE_STATUSES,
        "run_counts": publishing_sql.RUN_COUNTS,
    }.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / "out" / name)), sql, given_data
        )


def test_customer_analysis_writes_all_tables_and_counts_rejected_values(
    spark, tmp_path
):
    customers_csv = "idade,Usa App Mobile,numero_transacoes_mes\n17,NAO,30\n40,sim,2\nx,talvez,\n".encode()
    input_dir = write_files(tmp_path / "export", {"customers.csv": customers_csv})
    run = run_customer_analysis(spark, input_dir, str(tmp_path / "out"))
    assert {name: count for name, count in run.rejected.items() if count} == {
        "idade": 2,
        "usa_app_mobile": 1,
    }
    assert {path.parent.name for path in (tmp_path / "out").glob("*/_SUCCESS")} == set(
        run.tables
    )
    assert len(run.tables) == 12
    assert collect_tuples(run.tables["migration_candidates"].drop("position")) == [
        ("customers.csv", None, None, 30, 16.0)
    ]


def test_reports_write_their_underlying_tables(spark, awkward_data, tmp_path):
    def read_output(name: str):
        return spark.read.parquet(str(tmp_path / name))

    failures_df = quality.key_parse_failures(spark, awkward_data, str(tmp_path))
    quarantined_df = read_output("quarantined_accidents")
    assert quarantined_df.count() == quarantined_df.drop("problems").distinct().count()
    assert collect_tuples(
        quarantined_df.selectExpr("min(size(problems))", "sum(size(problems))")
    ) == collect_tuples(
        failures_df.filter("source = 'accidents'").selectExpr("1", "sum(row_count)")
    )

    repairs = {
        row[:2]: row[2]
        for row in collect_tuples(
            quality.repair_cell_encoding(spark, awkward_data, str(tmp_path))
        )
    }
    accidents = read_accidents(spark, awkward_data).toArrow().to_pylist()
    expected = [
        tuple(repairs.get((name, value), value) for name, value in row.items())
        for row in accidents
    ]
    assert_same_rows(collect_tuples(read_output("repaired_accidents")), expected)

    preparation.category_spelling_map(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        read_output("standardized_customers"),
        preparation_sql.RELABELLED_CUSTOMERS,
        awkward_data,
    )
    preparation.customer_violation_counts(spark, awkward_data, str(tmp_path))
    assert_matches_sql(
        read_output("validated_customers"),
        preparation_sql.VALID_CUSTOMERS,
        awkward_data,
    )


def test_cli_runs_watch_query_and_list_commands(
    spark, folders, given_data, tmp_path, capsys
):
    main(["watch", folders[1], str(tmp_path / "store")])
    main(["query", "customer_violation_counts", given_data, str(tmp_path)])
    expected_counts = {"store/surveys": 1, "customer_violation_counts": 14}
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in expected_counts
    } == expected_counts
    assert (tmp_path / "validated_customers" / "_SUCCESS").exists()
    main(["list"])
    assert "accident_road_enrichment: The main job" in capsys.readouterr().out


def test_cli_watch_parses_interval(spark, tmp_path, monkeypatch):
    captured_kwargs = {}
    monkeypatch.setattr(
        cli,
        "watch_survey_folder",
        lambda *args, **kwargs: captured_kwargs.update(kwargs),
    )
    main(["watch", str(tmp_path), str(tmp_path / "store"), "--every", "1 minute"])
    assert captured_kwargs == {"every": timedelta(minutes=1)}


def test_temporary_settings_can_exit_in_any_order(spark):
    first, second = (
        temporary_settings(spark, {"milepost.trial": value}) for value in ("one", "two")
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get("milepost.trial") == "two"
    assert spark.conf.get("milepost.trial", None) is None


def test_stage_writes_to_configured_shared_folder(spark, tmp_path):
    settings = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with temporary_settings(spark, settings), temporary_settings(
        spark, {SHARED_FOLDER_SETTING: str(tmp_path)}
    ):
        assert all(str(tmp_path) in file for file in stage(spark.range(3)).inputFiles())


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
