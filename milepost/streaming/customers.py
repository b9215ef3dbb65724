"""Update the Net Promoter Score as customer records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from milepost.plans.customers.preparation import validate
from milepost.plans.customers.satisfaction import (
    SCORE,
    detractors,
    net_promoter_score,
    promoters,
)
from milepost.schemas import CUSTOMER_ID
from milepost.sources.batch_store import BatchStore
from milepost.sources.tables import read_customers
from milepost.streaming.backfill import open_batch_store, replay_as_streams
from milepost.streaming.runner import CATCH_UP_CONFIG, StreamConfig, start_stream

SCORE_TABLE = "net_promoter_scores"
GROUP = ("tipo_conta", "usa_app_mobile")


def start_nps(
    customers: DataFrame, store: BatchStore, pace: StreamConfig = CATCH_UP_CONFIG
) -> StreamingQuery:
    """Maintain the `net_promoter_scores` table, grouped by account type and app use, from a stream of raw records."""
    scores_df = (
        validate(customers.select(*GROUP, SCORE))
        .groupBy(*GROUP)
        .agg(
            count("*").alias("customers"),
            promoters().alias("promoters"),
            (count(SCORE) - promoters() - detractors()).alias("passives"),
            detractors().alias("detractors"),
            net_promoter_score().alias("nps"),
        )
    )
    # One state partition is enough: there are at most twelve groups, and tasks pre-aggregate before the shuffle.
    pace = StreamConfig(pace.every, pace.state_partitions or 1)
    return start_stream(
        scores_df,
        store,
        lambda batch_df, batch: batch.replace(SCORE_TABLE, batch_df),
        "complete",
        pace,
    )


def stream_customer_nps(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay all stored customer records as a stream and return the Net Promoter Scores."""
    store = open_batch_store(spark, output, "score_stream")
    customers = read_customers(spark, data_dir).select(CUSTOMER_ID, *GROUP, SCORE)
    replay_as_streams(
        store,
        [customers],
        lambda stream_df: start_nps(stream_df, store),
        order=CUSTOMER_ID,
    )
    return store.current(SCORE_TABLE)
