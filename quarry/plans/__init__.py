"""The named jobs, each a function ``(spark, root) -> DataFrame`` over the tables under ``root``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job by name, for the command-line runner."""
    from quarry.plans import (
        arriving_points,
        basket_jobs,
        clustering_jobs,
        customer_jobs,
        inputs,
        later_ratings,
        open_events,
        recommender_jobs,
        road_reports,
        stream_jobs,
    )

    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    modules = (inputs, road_reports, open_events, basket_jobs, customer_jobs, clustering_jobs, recommender_jobs, later_ratings, stream_jobs, arriving_points)
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
