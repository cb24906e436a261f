"""Registry of batch queries and streaming jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plugbook.history import queries as history
from plugbook.models import queries as models
from plugbook.plans import queries as plans
from plugbook.quality import queries as quality
from plugbook.reports import queries as reports
from plugbook.streaming.changes import (
    CityCounts,
    CurrentRegistrations,
    DailyChanges,
    FeedArchive,
)
from plugbook.streaming.ingest import CsvIngest
from plugbook.streaming.job import StreamJob
from plugbook.streaming.reports import PostalLeaders, TopVehicles, YearlyCounts

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (reports, quality, history, models, plans)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "csv_ingest": CsvIngest,
    "feed_archive": FeedArchive,
    "current_registrations": CurrentRegistrations,
    "city_counts": CityCounts,
    "daily_changes": DailyChanges,
    "top_vehicles": TopVehicles,
    "postal_leaders": PostalLeaders,
    "yearly_counts": YearlyCounts,
}
