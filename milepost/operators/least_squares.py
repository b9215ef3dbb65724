"""Ordinary least squares using a tall-skinny QR factorisation (TSQR), computed partition by partition.

MLlib solves the normal equations, which square the condition number: one record with huge values in two
columns can corrupt every coefficient. The triangular factor is just as compact and is numerically stable.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from milepost.operators.cleaning import drop_incomplete_rows
from milepost.sources.storage import checkpoint_with_metrics

# Number of per-partition factors that one task merges.
_FAN_IN = 256
# Relative singular value cutoff below which predictors are treated as exactly collinear.
_COLLINEARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LeastSquaresFit:
    """A fit with `coefficients` for `intercept` and each predictor. If the solution is not unique, any may be used."""

    rows: int
    coefficients: dict[str, float | None]
    r_squared: float | None


def fit_least_squares(
    rows: DataFrame, target: str, predictors: Mapping[str, Column]
) -> LeastSquaresFit:
    """Regress `target` on the predictors, with an intercept, ignoring rows with missing values."""
    columns = {**predictors, target: col(target)}
    training_df, metrics = checkpoint_with_metrics(
        drop_incomplete_rows(
            rows.select(
                *(value.cast("double").alias(name) for name, value in columns.items())
            )
        ),
        _rows=count("*"),
        **{name: F.min(name) for name in columns},
    )
    if not metrics["_rows"]:
        return LeastSquaresFit(0, dict.fromkeys(["intercept", *predictors]), None)

    # Subtract each column's minimum so that constant columns are exactly zero and large offsets lose no precision.
    shifted = [(col(name) - metrics[name]).alias(name) for name in columns]
    factor = _triangular_factor(
        training_df.select(lit(1.0).alias("intercept"), *shifted)
    )
    design, response = factor[:, :-1], factor[:, -1]
    norms = np.linalg.norm(design, axis=0)
    norms[norms == 0] = 1
    solution = (
        np.linalg.lstsq(design / norms, response, rcond=_COLLINEARITY_TOLERANCE)[0]
        / norms
    )

    slopes = dict(zip(predictors, solution[1:].tolist()))
    intercept = (
        float(solution[0])
        + metrics[target]
        - sum(slope * metrics[name] for name, slope in slopes.items())
    )
    ss_residual = np.sum((design @ solution - response) ** 2)
    ss_total = np.sum(response[1:] ** 2)
    r_squared = float(1 - ss_residual / ss_total) if ss_total else None
    return LeastSquaresFit(
        metrics["_rows"], {"intercept": intercept, **slopes}, r_squared
    )


def _triangular_factor(matrix: DataFrame) -> np.ndarray:
    """Compute R of the QR factorisation by tree reduction. Factorising stacked R factors gives R for all their rows."""
    factors = matrix.mapInArrow(_factorise, matrix.schema)
    n_partitions = matrix.rdd.getNumPartitions()
    while n_partitions > _FAN_IN:
        n_partitions = n_partitions // _FAN_IN + 1
        factors = factors.repartition(n_partitions).mapInArrow(
            _factorise, matrix.schema
        )
    (factor,) = _factorise(factors.toArrow().to_batches())
    return np.column_stack(factor.columns)


def _factorise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    acc, schema = [], None
    for batch in batches:
        acc = [
            np.linalg.qr(np.vstack([*acc, np.column_stack(batch.columns)]), mode="r")
        ]
        schema = batch.schema
    for factor in acc:
        yield pa.record_batch(list(factor.T), schema=schema)
