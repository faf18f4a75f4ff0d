"""Registry of jobs and optional streams, looked up by name from the CLI and schedulers."""

import inspect
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame

from curbflow.sinks.stores import Stores
from curbflow.sources.feeds import DRIVERS, RIDES
from curbflow.streaming.demand import RecentDemand, ZonePrices
from curbflow.streaming.fleet import (
    ActiveDrivers,
    DriverSessions,
    DriverState,
    SilenceAlerts,
)
from curbflow.streaming.ingest import Archiver, RideDedup
from curbflow.streaming.matching import RideOffers
from curbflow.streaming.pricing import FinalPrices, PriceAlerts
from curbflow.streaming.runner import Stream

Job = Callable[..., DataFrame]

_JOB_MODULES_BY_PACKAGE = {
    "curbflow.streaming": (
        "service",
        "handover",
        "ingest",
        "pricing",
        "demand",
        "fleet",
        "matching",
    ),
    "curbflow.plans": (
        "dashboard",
        "quality",
        "loads",
        "pricing",
        "zones",
        "fleet",
        "dispatch",
        "learning",
    ),
}

# Streams that can run alongside the service's four core streams.
OPTIONAL_STREAMS: dict[str, Callable[[Stores], Stream]] = {
    "ride_archive": partial(Archiver, feed=RIDES),
    "driver_archive": partial(Archiver, feed=DRIVERS),
    "unique_rides": RideDedup,
    "final_prices": FinalPrices,
    "price_alerts": PriceAlerts,
    "zone_prices": ZonePrices,
    "recent_zone_demand": RecentDemand,
    "driver_state": DriverState,
    "driver_sessions": DriverSessions,
    "silence_alerts": SilenceAlerts,
    "active_drivers": ActiveDrivers,
    "ride_offers": RideOffers,
}


def jobs() -> dict[str, Job]:
    """Discover jobs: public functions in the job modules whose first parameters are ``spark`` and ``data_dir``."""
    modules = (
        import_module(f"{package}.{name}")
        for package, names in _JOB_MODULES_BY_PACKAGE.items()
        for name in names
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and _is_job(function)
    }


def writes_output(job: Job) -> bool:
    """Return whether a job writes tables, as indicated by an ``out_dir`` parameter."""
    return "out_dir" in inspect.signature(job).parameters


def _is_job(function: Callable) -> bool:
    parameters = list(inspect.signature(function).parameters)
    return not function.__name__.startswith("_") and parameters[:2] == [
        "spark",
        "data_dir",
    ]
