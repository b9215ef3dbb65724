"""Rows large enough to dominate a job's shuffle bytes, so that the metric shows how many times they are shuffled."""

from base64 import b64encode
from random import Random

from pyspark.sql import DataFrame, SparkSession

from milepost.schemas import ACCIDENTS, SURVEYS
from tests.awkward import build_loaded_table

N_ROWS, N_SURVEYED, ROW_BYTES = 500, 50, 16_000


def generate_large_join_inputs(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Generate accidents with unique locations and an incompressible random `marca`, plus surveys for 10% of them."""
    rng = Random(1)
    dates = {ACCIDENTS.date: "1/6/2021", SURVEYS.date: "2021-06-01"}
    keys = [
        {**dates, "latitude": str(index), "longitude": "2"} for index in range(N_ROWS)
    ]
    rows = [
        {**key, "marca": b64encode(rng.randbytes(ROW_BYTES * 3 // 4)).decode()}
        for key in keys
    ]
    return (
        spark.createDataFrame(build_loaded_table(ACCIDENTS, rows)),
        spark.createDataFrame(build_loaded_table(SURVEYS, keys[:N_SURVEYED])),
    )
