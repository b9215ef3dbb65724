"""Streaming and incremental jobs process each row exactly once, regardless of where they crash."""

import threading
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, timedelta
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from milepost.plans.roads import matching_sql, publishing_sql
from milepost.schemas import ACCIDENTS, SURVEYS
from milepost.session import temporary_settings
from milepost.sources import batch_store
from milepost.sources.batch_store import BatchStore
from milepost.sources.storage import create_marker
from milepost.sources.tables import (
    read_road_tables,
    read_surveys,
    read_table,
    table_path,
)
from milepost.streaming import (
    accidents,
    customers,
    matches,
    merges,
    results_sql,
    survey_folder,
)
from milepost.streaming.backfill import StagingArea
from tests.awkward import (
    MICROSECOND,
    NEW_YEAR,
    build_loaded_table,
    tables,
    write_data_folder,
    write_files,
)
from tests.bulky import N_ROWS, N_SURVEYED, ROW_BYTES, generate_large_join_inputs
from tests.comparing import assert_matches_sql, assert_same_rows, collect_tuples
from tests.plans import rows_read, get_shuffle_write_bytes


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def inject_crash_at_commit(
    patch: pytest.MonkeyPatch, batch_id: int, *, committed: bool
) -> None:
    """Crash after a batch writes its tables, just before or just after its commit marker is created."""

    def create_marker_with_crash(spark, path: str, content: str) -> None:
        should_crash = path.endswith(f"/{batch_id}")
        if committed or not should_crash:
            create_marker(spark, path, content)
        if should_crash:
            raise SimulatedCrash

    patch.setattr(batch_store, "create_marker", create_marker_with_crash)


def deliver_with_crashes(
    spark, data_dir: str, table_name: str, work_dir, start_query
) -> BatchStore:
    """Stream a table in two batches, crashing and restarting after the first commit and before the second."""
    source_table = pq.read_table(table_path(data_dir, table_name))
    input_dir = work_dir / "inbox"
    input_dir.mkdir()
    stream_df = spark.readStream.schema(
        read_table(spark, data_dir, table_name).schema
    ).parquet(str(input_dir))
    for batch_id, chunk in enumerate(
        [
            source_table.slice(0, len(source_table) // 2),
            source_table.slice(len(source_table) // 2),
        ]
    ):
        pq.write_table(chunk, input_dir / f"{batch_id}.parquet")
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            inject_crash_at_commit(patch, batch_id, committed=batch_id == 0)
            start_query(
                stream_df, BatchStore(spark, work_dir / "store")
            ).awaitTermination()
        start_query(stream_df, BatchStore(spark, work_dir / "store")).awaitTermination()
    return BatchStore(spark, work_dir / "store")


def test_enrichment_stream_recovers_from_crashes(spark, awkward_data, tmp_path):
    surveys_df = read_surveys(spark, awkward_data)
    store = deliver_with_crashes(
        spark,
        awkward_data,
        "accidents",
        tmp_path,
        lambda df, store: accidents.start_enrichment(df, surveys_df, store),
    )
    assert_matches_sql(
        store.appended(accidents.ENRICHED_TABLE),
        matching_sql.ENRICHED_ACCIDENTS,
        awkward_data,
    )


def test_enrichment_stream_shuffles_unmatched_rows_once(spark, tmp_path):
    store, (accidents_df, surveys_df) = BatchStore(
        spark, tmp_path
    ), generate_large_join_inputs(spark)
    staging = StagingArea(store, [accidents_df])
    bytes_before = get_shuffle_write_bytes(spark)
    staging.deliver(accidents_df)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        accidents.start_enrichment(
            *staging.streams(), surveys_df, store
        ).awaitTermination()
    counts_df = store.appended(accidents.ENRICHED_TABLE).selectExpr(
        "count(marca)", "count(data)"
    )
    assert collect_tuples(counts_df) == [(N_ROWS, N_SURVEYED)]
    assert (
        1 < (get_shuffle_write_bytes(spark) - bytes_before) / (N_ROWS * ROW_BYTES) < 1.3
    )


def test_enrichment_stream_scans_batch_at_most_four_times_to_store_and_join(
    spark, tmp_path
):
    store, (accidents_df, surveys_df) = BatchStore(
        spark, tmp_path
    ), generate_large_join_inputs(spark)
    staging = StagingArea(store, [accidents_df])
    static_surveys = accidents.StaticSurveys(surveys_df)
    staging.deliver(accidents_df)
    with rows_read(spark) as row_counts:
        accidents.start_enrichment(
            *staging.streams(), static_surveys, store
        ).awaitTermination()
    assert N_ROWS < sum(row_counts) <= 4 * N_ROWS + 2 * N_SURVEYED


def test_enrichment_stream_drops_duplicate_and_blank_rows_and_joins_null_keys(
    spark, tmp_path
):
    first_row = {"id": "1"}
    second_row = {"id": "1", "uf": "", "latitude": "0"}
    batches = [
        spark.createDataFrame(build_loaded_table(ACCIDENTS, rows))
        for rows in ([first_row] * 2, [first_row, {}, second_row])
    ]
    store = BatchStore(spark, tmp_path)
    surveys_df = spark.createDataFrame(build_loaded_table(SURVEYS, [{"icm": "7"}] * 2))
    staging = StagingArea(store, batches[:1])
    static_surveys = accidents.StaticSurveys(surveys_df)
    for batch_df in batches:
        staging.deliver(batch_df)
        accidents.start_enrichment(
            *staging.streams(), static_surveys, store
        ).awaitTermination()
    enriched_df = store.appended(accidents.ENRICHED_TABLE).select("id", "uf", "icm")
    assert_same_rows(collect_tuples(enriched_df), [("1", None, "7"), ("1", "", None)])


def test_daily_counts_stream_recovers_from_crashes(spark, awkward_data, tmp_path):
    store = deliver_with_crashes(
        spark, awkward_data, "accidents", tmp_path, accidents.start_daily_counts
    )
    assert_matches_sql(
        store.current(accidents.DAILY_TABLE), results_sql.DAILY_COUNTS, awkward_data
    )


def test_nps_stream_recovers_from_crashes(spark, awkward_data, tmp_path):
    store = deliver_with_crashes(
        spark, awkward_data, "bank_customers", tmp_path, customers.start_nps
    )
    assert_matches_sql(
        store.current(customers.SCORE_TABLE),
        results_sql.NET_PROMOTER_SCORES,
        awkward_data,
    )


def test_streaming_multi_file_table_matches_single_file_result(
    spark, awkward_data, tmp_path
):
    read_table(spark, awkward_data, "accidents").repartition(7).write.parquet(
        table_path(str(tmp_path), "accidents")
    )
    counts_df = accidents.stream_daily_accident_counts(spark, str(tmp_path))
    assert_matches_sql(counts_df, results_sql.DAILY_COUNTS, awkward_data)


def test_watcher_ingests_each_file_exactly_once(spark, tmp_path):
    def ingest_files(files: dict[str, bytes]) -> BatchStore:
        input_dir = write_files(tmp_path / "inbox", files)
        store = BatchStore(spark, tmp_path / "store")
        survey_folder.watch_survey_folder(input_dir, store)
        return store

    ingest_files({"m.csv": b"uf;icm\nSP;1\nSP;1\n;\n", "cut.csv": b'uf\n"S'})
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        inject_crash_at_commit(patch, 1, committed=False)
        ingest_files({"_a.csv": b"ICM;New;UF\n1;x;SP\n"})
    ingest_files({"empty.csv": b"", "notes.txt": b"uf\nRJ\n"})
    store = ingest_files({})
    surveys_df = store.appended(survey_folder.SURVEY_TABLE).select(
        "uf", "icm", "arquivo_origem"
    )
    assert_same_rows(
        collect_tuples(surveys_df), [("SP", "1", "m.csv"), ("SP", "1", "_a.csv")]
    )
    expected_statuses = {
        "m.csv": "loaded",
        "_a.csv": "loaded",
        "cut.csv": "open_quote",
        "empty.csv": "no_header",
        "notes.txt": "ignored",
    }
    assert_same_rows(
        collect_tuples(
            store.appended(survey_folder.FILE_TABLE).select("file_name", "status")
        ),
        expected_statuses.items(),
    )


def test_running_watcher_ingests_new_files(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"a.csv": b"uf\nSP\n"})
    store = BatchStore(spark, tmp_path / "store")
    stop_event = threading.Event()

    def await_batch(batch_id: int) -> None:
        for _ in range(300):
            if store.last_batch >= batch_id or wait([watcher], 1).done:
                return

    with ThreadPoolExecutor() as pool:
        watcher = pool.submit(
            survey_folder.watch_survey_folder,
            input_dir,
            store,
            every=timedelta(seconds=1),
            stop=stop_event,
        )
        try:
            await_batch(0)
            (tmp_path / "b.csv").write_bytes(b"uf\nRJ\n")
            (tmp_path / "inbox" / "b.csv").hardlink_to(tmp_path / "b.csv")
            await_batch(1)
        finally:
            stop_event.set()
    watcher.result()
    assert_same_rows(
        collect_tuples(store.appended(survey_folder.SURVEY_TABLE).select("uf")),
        [("SP",), ("RJ",)],
    )


def test_match_is_emitted_once_when_both_sides_arrive_despite_crashes(spark, tmp_path):
    max_delay = timedelta(days=90)
    join_key = {
        "latitude": "1",
        "longitude": "2",
        "data": "1/1/2022",
        "data_inversa": "2022-01-01",
    }

    def run_batch(batch_id: int, new_accidents: dict, new_surveys: dict) -> list[tuple]:
        streams = []
        for feed, id_column, arrivals in (
            (ACCIDENTS, "id", new_accidents),
            (SURVEYS, "arquivo_origem", new_surveys),
        ):
            rows = [
                {**join_key, id_column: value, "received_at": NEW_YEAR + delay}
                for value, delay in arrivals.items()
            ]
            input_dir = write_files(tmp_path / feed.name, {})
            pq.write_table(
                build_loaded_table(feed, rows), f"{input_dir}/{batch_id}.parquet"
            )
            streams.append(
                spark.readStream.schema(spark.read.parquet(input_dir).schema).parquet(
                    input_dir
                )
            )
        if batch_id:
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                inject_crash_at_commit(patch, batch_id, committed=batch_id == 1)
                matches.start_matching(
                    *streams, BatchStore(spark, tmp_path / "store")
                ).awaitTermination()
        store = BatchStore(spark, tmp_path / "store")
        matches.start_matching(*streams, store).awaitTermination()
        return sorted(collect_tuples(store.appended(matches.MATCH_TABLE)))

    first_match = (
        "just in time",
        date(2022, 1, 1),
        1.0,
        2.0,
        "s.csv",
        NEW_YEAR + max_delay,
    )
    second_match = (
        "too early",
        date(2022, 1, 1),
        1.0,
        2.0,
        "s.csv",
        NEW_YEAR + 2 * max_delay,
    )
    assert (
        run_batch(0, {"too early": -MICROSECOND, "just in time": timedelta()}, {}) == []
    )
    assert run_batch(1, {}, {"s.csv": max_delay}) == [first_match]
    resent_accidents = {
        "too early": 2 * max_delay,
        "just in time": 2 * max_delay,
        "too late": 2 * max_delay + MICROSECOND,
    }
    assert run_batch(2, resent_accidents, {}) == [first_match, second_match]


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (merges.incremental_enrichment_merge, results_sql.ENRICHED_WITH_ARRIVALS),
        (merges.segment_condition_upsert, results_sql.SEGMENT_CONDITIONS),
    ],
    ids=["enrichment", "segments"],
)
def test_merge_recovers_from_crash(spark, awkward_data, tmp_path, query, sql):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        inject_crash_at_commit(patch, 1, committed=False)
        query(spark, awkward_data, str(tmp_path))
    assert list(BatchStore(spark, next(tmp_path.iterdir())).notes) == ["2021"]
    assert_matches_sql(query(spark, awkward_data, str(tmp_path)), sql, awkward_data)


def test_enrichment_merge_is_idempotent(spark, awkward_data, tmp_path):
    store = BatchStore(spark, tmp_path)
    for _ in range(2):
        merges.merge_enrichment(store, *read_road_tables(spark, awkward_data))
    assert_matches_sql(
        merges.read_enriched(store), results_sql.ENRICHED_WITH_ARRIVALS, awkward_data
    )


def test_uncommitted_batch_is_not_visible_to_readers(spark, tmp_path):
    store = BatchStore(spark, tmp_path)

    def write_batch(batch_id: int, *, commit: bool) -> None:
        with store.batch(batch_id) as batch:
            batch.append("log", spark.range(batch_id, batch_id + 1))
            batch.replace("state", spark.range(batch_id, batch_id + 1))
            if not commit:
                raise SimulatedCrash

    for batch_id in range(4):
        write_batch(batch_id, commit=True)
    with pytest.raises(SimulatedCrash):
        write_batch(4, commit=False)
    with pytest.raises(ValueError, match="cannot follow"):
        write_batch(2, commit=True)
    reader = BatchStore(spark, tmp_path)
    assert sorted(collect_tuples(reader.appended("log"))) == [(0,), (1,), (2,), (3,)]
    assert collect_tuples(reader.current("state")) == [(3,)]


BEFORE_SPRING = dict.fromkeys(
    ["accidents", "road_surveys"],
    pc.field("received_at") < NEW_YEAR + timedelta(days=90),
)
FROM_SPRING = {name: ~condition for name, condition in BEFORE_SPRING.items()}
WITH_ALL_SURVEYS = {**BEFORE_SPRING, "road_surveys": pc.scalar(True)}
FIRST_CUSTOMERS = {"bank_customers": pc.field("cliente_id") < 99}
LAST_FILES = {"survey_files": pc.field("file_name") > "p"}


@pytest.mark.parametrize(
    ("query", "sql", "at_first"),
    [
        (
            merges.incremental_enrichment_merge,
            results_sql.ENRICHED_WITH_ARRIVALS,
            BEFORE_SPRING,
        ),
        (
            merges.incremental_enrichment_merge,
            results_sql.ENRICHED_WITH_ARRIVALS,
            FROM_SPRING,
        ),
        (
            merges.segment_condition_upsert,
            results_sql.SEGMENT_CONDITIONS,
            BEFORE_SPRING,
        ),
        (
            accidents.stream_accident_enrichment,
            matching_sql.ENRICHED_ACCIDENTS,
            WITH_ALL_SURVEYS,
        ),
        (
            accidents.stream_daily_accident_counts,
            results_sql.DAILY_COUNTS,
            BEFORE_SPRING,
        ),
        (
            matches.stream_accident_survey_matches,
            results_sql.TIMELY_MATCHES,
            BEFORE_SPRING,
        ),
        (
            customers.stream_customer_nps,
            results_sql.NET_PROMOTER_SCORES,
            FIRST_CUSTOMERS,
        ),
        (
            survey_folder.stream_survey_folder,
            publishing_sql.PREPARED_SURVEY_FILES,
            LAST_FILES,
        ),
    ],
    ids=[
        "merge",
        "merge_backwards",
        "segments",
        "enrichment",
        "daily_counts",
        "matches",
        "scores",
        "folder",
    ],
)
def test_incremental_run_matches_full_refresh(spark, tmp_path, query, sql, at_first):
    full_tables = tables()
    output_dir = tmp_path / "out"
    initial_tables = {
        name: full_tables[name].filter(condition)
        for name, condition in at_first.items()
    }
    query(spark, write_data_folder(tmp_path, initial_tables), str(output_dir))
    data_dir = write_data_folder(tmp_path, full_tables)
    assert_matches_sql(query(spark, data_dir, str(output_dir)), sql, data_dir)
    last_batch = BatchStore(spark, next(output_dir.iterdir())).last_batch
    query(spark, data_dir, str(output_dir))
    assert BatchStore(spark, next(output_dir.iterdir())).last_batch == last_batch


def test_stream_raises_if_resuming_would_skip_unprocessed_rows(spark, tmp_path):
    all_customers = tables()["bank_customers"]
    customers.stream_customer_nps(
        spark,
        write_data_folder(tmp_path, {"bank_customers": all_customers.slice(9, 1)}),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="has had 1 rows, but 10"):
        customers.stream_customer_nps(
            spark,
            write_data_folder(tmp_path, {"bank_customers": all_customers}),
            str(tmp_path),
        )


def create_daily_road_rows(
    spark, days: list[str], delay: int = 0, name: str = "a"
) -> list:
    """Return accident and survey DataFrames with one row per day, all at the same location."""
    common_fields = {
        "latitude": "1",
        "longitude": "2",
        "id": name,
        "icm": name,
        "received_at": NEW_YEAR + timedelta(days=delay),
    }
    return [
        spark.createDataFrame(
            build_loaded_table(
                feed, [{**common_fields, feed.date: day} for day in days]
            )
        )
        for feed in (ACCIDENTS, SURVEYS)
    ]


def corrupt_partition(store_dir: Path, partition: int) -> None:
    """Corrupt a partition's Parquet files so that any job that reads them fails."""
    files = list(store_dir.rglob(f"part={partition}/*.parquet"))
    assert files
    for file in files:
        file.write_bytes(b"spoilt")


def test_small_merge_prunes_other_month_partitions_despite_outlier_date(
    spark, tmp_path
):
    store = BatchStore(spark, tmp_path)
    merges.merge_enrichment(
        store, *create_daily_road_rows(spark, ["1/1/2021", "1/6/2021", "1/12/2021"])
    )
    corrupt_partition(tmp_path, 202106)
    merges.merge_enrichment(
        store, *create_daily_road_rows(spark, ["1/12/2021", "1/1/0001"], name="b")
    )
    assert merges.read_enriched(store).count() == 1 + 1 + 4 + 1


def test_matching_prunes_other_month_partitions_and_evicts_expired_key_events(
    spark, tmp_path
):
    store = BatchStore(spark, tmp_path)
    staging = StagingArea(store, create_daily_road_rows(spark, []))

    def run_batch(*dfs) -> int:
        staging.deliver(*dfs)
        matches.start_matching(*staging.streams(), store).awaitTermination()
        return store.appended(matches.KEY_EVENT_TABLE, parts=[202112]).count()

    assert run_batch(*create_daily_road_rows(spark, ["1/6/2021", "1/12/2021"])) == 2
    corrupt_partition(tmp_path, 202106)
    assert (
        run_batch(
            *create_daily_road_rows(
                spark, ["1/12/2021", "1/1/0001"], delay=90, name="b"
            )
        )
        == 4
    )
    assert (
        run_batch(*create_daily_road_rows(spark, ["1/12/2021"], delay=400, name="c"))
        == 2
    )
    assert sorted(
        collect_tuples(store.appended(matches.MATCH_TABLE, parts=[202112]).select("id"))
    ) == [("a",), ("b",), ("c",)]


def test_upsert_rewrites_only_partitions_of_updated_roads(spark, tmp_path):
    def upsert(day: str, roads: range) -> set[str]:
        rows = [
            {
                "uf": "SP",
                "rodovia": str(road),
                "km_inicial": "0",
                "km_final": "1",
                "data": day,
            }
            for road in roads
        ]
        merges.upsert_segment_conditions(
            store, spark.createDataFrame(build_loaded_table(SURVEYS, rows))
        )
        return set(store.appended(merges.SEGMENT_TABLE).inputFiles())

    store = BatchStore(spark, tmp_path)
    files_before = upsert("1/1/2021", range(20))
    files_after = upsert("2/1/2021", range(1))
    assert (
        len(files_before) > 10
        and len(files_before - files_after)
        == len(files_after - files_before)
        == len(list(store.unused_folders()))
        == 1
    )
    assert sorted(
        collect_tuples(store.appended(merges.SEGMENT_TABLE).selectExpr("day(data)"))
    ) == [(1,)] * 19 + [(2,)]


def test_partition_files_are_compacted_as_they_accumulate(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_store, "MERGED_PIECES", 2)
    for batch_id in range(998, 1003):
        with BatchStore(spark, tmp_path).batch(batch_id) as batch:
            batch.append(
                "log", spark.range(2 * batch_id, 2 * batch_id + 2), col("id") % 2
            )
    odd_ids_df = BatchStore(spark, tmp_path).appended("log", parts=[1])
    assert len(odd_ids_df.inputFiles()) == 2 and sorted(collect_tuples(odd_ids_df)) == [
        (row_id,) for row_id in range(1997, 2006, 2)
    ]
    assert spark.read.parquet(str(tmp_path / "log")).count() == 10
