"""Discover named queries: public functions whose first parameters are `spark` and `data_dir`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milepost.plans.customers import (
    analysis,
    engagement,
    preparation,
    satisfaction,
    scoring,
    segmentation,
)
from milepost.plans.roads import (
    accidents,
    cleaning,
    coverage,
    deliveries,
    matching,
    proximity,
    publishing,
    quality,
    warehouse,
)
from milepost.streaming import accidents as accident_streams
from milepost.streaming import customers as customer_streams
from milepost.streaming import matches, merges, survey_folder

_MODULES = (
    *(
        publishing,
        deliveries,
        cleaning,
        matching,
        quality,
        accidents,
        proximity,
        coverage,
        warehouse,
    ),
    *(preparation, segmentation, satisfaction, engagement, scoring, analysis),
    *(survey_folder, accident_streams, matches, customer_streams, merges),
)
_SIGNATURES = (["spark", "data_dir"], ["spark", "data_dir", "output"])


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and _is_query(member)
    }


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters) in _SIGNATURES
        and signature.return_annotation is DataFrame
    )
