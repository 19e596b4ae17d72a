"""Job registry. A job is any public function in the listed modules that takes a ``spark`` parameter."""

import inspect
from collections.abc import Callable

from tallyard.plans.adhoc import analyses, extract
from tallyard.plans.alerts import drill_down, forecast, monitoring, outages
from tallyard.plans.callcentre import causes, durations, efficiency
from tallyard.plans.catalogue import cleaning, prediction, sales, success
from tallyard.plans.experiments import (
    behaviour,
    design,
    feed,
    messenger,
    outcomes,
    shop,
    validity,
)
from tallyard.plans.marketing import acquisition, buyers, early_value, payback
from tallyard.plans.product import (
    adoption,
    audience,
    churn,
    engagement,
    releases,
    retention,
)
from tallyard.plans.quality import audits, erasure, payments, preparation
from tallyard.plans.reporting import catch_up, loads, reports, snapshots
from tallyard.streaming import (
    alerts,
    experiments,
    ingest,
    lateness,
    likes,
    profiles,
    silence,
    windows,
)

JOB_AREAS = {
    "Experiments": (design, validity, outcomes, feed, shop, behaviour, messenger),
    "Product metrics": (audience, engagement, retention, adoption, churn, releases),
    "Marketing": (acquisition, payback, early_value, buyers),
    "Games catalogue": (cleaning, sales, success, prediction),
    "Call centres": (efficiency, causes, durations),
    "Data quality": (audits, preparation, payments, erasure),
    "Loads and reports": (loads, catch_up, reports, snapshots),
    "Alerts": (monitoring, drill_down, outages, forecast),
    "Ad hoc SQL": (analyses, extract),
    "Streaming": (
        ingest,
        windows,
        likes,
        alerts,
        lateness,
        silence,
        profiles,
        experiments,
    ),
}


def get_area_jobs(area: str) -> dict[str, Callable]:
    """Return the jobs in the given area, keyed by name."""
    return {
        name: func
        for module in JOB_AREAS[area]
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(func).parameters
    }


def get_all_jobs() -> dict[str, Callable]:
    """Return all jobs, keyed by name."""
    return {
        name: job for area in JOB_AREAS for name, job in get_area_jobs(area).items()
    }
