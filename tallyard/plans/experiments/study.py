"""Shared inputs for the experiment jobs."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyard.functions.metrics import IS_PAID, LIKES, VIEWS
from tallyard.functions.numbers import money_sum
from tallyard.functions.time import EPOCH, Period
from tallyard.operators import enrolment
from tallyard.operators.effects import compute_unit_counts, compute_unit_metrics
from tallyard.session import materialize
from tallyard.sources.warehouse import Warehouse

BY_EXPERIMENT = ("experiment",)

_log = logging.getLogger(__name__)


def control_arm() -> Column:
    """Return the column that holds the name of each experiment's control arm."""
    return col("control_arm")


def get_running_period(experiments: DataFrame) -> Period:
    """Return the period from the earliest start to the latest end, or an empty one if there are no experiments."""
    start, end = experiments.agg(F.min("starts_at"), F.max("ends_at")).first()
    if start is None:
        _log.warning("no experiment matches, so the result will be empty")
        return Period(EPOCH, EPOCH)
    return Period(start, max(start, end))


class Study:
    """A set of experiments with their members and events, analysed together in a single query plan.

    Event logs are read only for the period in which the selected experiments ran.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        condition: Column | None = None,
        verify: bool = False,
    ) -> None:
        self.warehouse = Warehouse(spark, data_dir, verify)
        all_experiments = self.warehouse.table("experiments")
        self.experiments = (
            all_experiments if condition is None else all_experiments.filter(condition)
        )

    @classmethod
    def of_surface(cls, spark: SparkSession, data_dir: str, surface: str) -> Study:
        """Create a study of all experiments on one surface, ``feed`` or ``shop``."""
        return cls(spark, data_dir, col("surface") == surface)

    @classmethod
    def of_experiment(
        cls, spark: SparkSession, data_dir: str, experiment: str
    ) -> Study:
        """Create a study of a single experiment, verifying its inputs because the readout will be published."""
        return cls(spark, data_dir, col("experiment") == experiment, verify=True)

    @cached_property
    def period(self) -> Period:
        """The period in which the experiments ran."""
        return get_running_period(self.experiments)

    @cached_property
    def enrolments(self) -> DataFrame:
        """All assigned users with their exclusion flags."""
        return enrolment.enrolments(
            self.warehouse.table("assignments"), self.experiments
        )

    @cached_property
    def members(self) -> DataFrame:
        """The users included in the analysis, materialized so their size is known when joining to an event log."""
        return materialize(enrolment.members(self.enrolments))

    def log(self, table_name: str) -> DataFrame:
        """Read a raw event log, filtered to the study period."""
        return self.warehouse.table(table_name, self.period)

    def by_user(self, table_name: str, *columns: str) -> DataFrame:
        """Read event log columns for the study period, to join with the members. Bucketed tables are not shuffled."""
        return self.warehouse.by_user(table_name, *columns, period=self.period)

    def orders(self) -> DataFrame:
        """Return the raw purchases with positive revenue."""
        return self.log("purchases").filter(IS_PAID)

    def feed_totals(self) -> DataFrame:
        """Return the members with their ``views`` and ``likes``."""
        actions = self.by_user(
            "feed_actions", "event_id", "user_id", "ts", "action_type"
        )
        return compute_unit_counts(
            self.members, actions, {"views": VIEWS, "likes": LIKES}
        )

    def viewers(self) -> DataFrame:
        """Return the members who have at least one view, with their ``views``, ``likes`` and ``ctr``."""
        return (
            self.feed_totals()
            .filter(col("views") > 0)
            .withColumn("ctr", col("likes") / col("views"))
        )

    def order_totals(self) -> DataFrame:
        """Return the members with their ``orders`` and ``revenue``."""
        return compute_unit_metrics(
            self.members,
            self.orders(),
            {"orders": count("*"), "revenue": money_sum("revenue")},
        )
