"""The effect of messenger adoption on new users' feed retention."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, datediff, expr, when

from tallyard.functions.columns import alias_columns
from tallyard.functions.metrics import IS_VIEW, DistinctCount
from tallyard.functions.time import DAY, Period, day_of, period_start
from tallyard.operators.controls import match_nearest_neighbours
from tallyard.operators.counting import count_distinct_ids
from tallyard.operators.engagement import union_logs
from tallyard.operators.joins import enrich
from tallyard.operators.reshape import union_all
from tallyard.plans.defaults import MATURE_SIGN_UP_PERIOD
from tallyard.session import materialize
from tallyard.sources.sinks import OutputDirectory
from tallyard.sources.warehouse import Warehouse

# Inclusive ranges of account age, in calendar days since sign-up.
EARLY_AGES, RETAINED_AGES = (0, 6), (14, 27)


def messenger_adoption_effect(
    spark: SparkSession,
    data_dir: str,
    sign_ups: Period = MATURE_SIGN_UP_PERIOD,
    match_on: Sequence[str] = ("os", "traffic_source"),
    by: str = "traffic_source",
    target: str | None = None,
) -> DataFrame:
    """Estimate the effect of sending a message in the first week on new users' feed retention.

    ``raw_difference`` overstates the effect because it is confounded by overall engagement. For ``effect``, each adopter
    is matched to the nearest non-adopters by first-week views with the same sign-up week and ``match_on`` attributes.
    Unobserved confounders can still bias it. Writes ``result``, each adopter's ``matches``, and the ``balance`` of early views.
    """
    warehouse = Warehouse(spark, data_dir, verify=True)
    output = OutputDirectory(spark, target, "messenger_adoption_effect")
    viewers = materialize(
        _get_new_viewers(warehouse, sign_ups, list(dict.fromkeys([by, *match_on])))
    )
    matches = output.write(
        "matches",
        match_nearest_neighbours(
            viewers, "adopted", "early_views", "retained", ["week", *match_on]
        ),
    )
    grouped_users = union_all([matches, viewers.filter("NOT adopted")]).groupBy(by)
    is_adopter = col("adopted")
    is_control = ~col("adopted")
    is_matched = col("matches") > 0

    def avg_if(col_name: str, condition: Column) -> Column:
        return avg(when(condition, col(col_name).cast("double")))

    balance_metrics = {
        "adopters_before": avg_if("early_views", is_adopter),
        "controls_before": avg_if("early_views", is_control),
        "adopters_after": avg_if("early_views", is_matched),
        "controls_after": avg("match_score"),
    }
    output.write("balance", grouped_users.agg(*alias_columns(balance_metrics)))
    result_metrics = {
        "adopters": count_if(is_adopter),
        "controls": count_if(is_control),
        "matched": count_if(is_matched),
        "raw_difference": avg_if("retained", is_adopter)
        - avg_if("retained", is_control),
        "adopter_retention": avg_if("retained", is_matched),
        "match_retention": avg("match_outcome"),
        "effect": avg_if("retained", is_matched) - avg("match_outcome"),
    }
    return output.write(
        "result",
        grouped_users.agg(*alias_columns(result_metrics)).filter("adopters > 0"),
    )


def _get_new_viewers(
    warehouse: Warehouse, sign_ups: Period, attributes: Sequence[str]
) -> DataFrame:
    """Return users who signed up in the period and have ``early_views``, with ``adopted`` and ``retained`` flags."""
    users = materialize(
        warehouse.table("app_users").filter(sign_ups.contains("signed_up_at"))
    )
    observation_period = Period(
        sign_ups.first_day, sign_ups.last_day + (RETAINED_AGES[1] + 1) * DAY
    )
    events = union_logs(*warehouse.logs(observation_period)).select(
        "row_id", "user_id", "is_message", "action_type", "ts"
    )
    enriched_events = enrich(
        events, users.select("user_id", "signed_up_at"), ["user_id"], "inner"
    )
    age_days = datediff(day_of("ts"), day_of("signed_up_at"))
    is_message = col("is_message")
    event_kind = (
        when(expr(IS_VIEW) & age_days.between(*EARLY_AGES), "early_views")
        .when(is_message & age_days.between(*EARLY_AGES), "adopted")
        .when(~is_message & age_days.between(*RETAINED_AGES), "retained")
    )
    # Only views need a count. Other kinds get a constant ID, so each user's rows are deduplicated before the shuffle.
    dedup_id = when(col("kind") == "early_views", col("row_id")).otherwise(0)
    classified_events = (
        enriched_events.withColumn("kind", event_kind)
        .dropna(subset="kind")
        .withColumn("id", dedup_id)
    )
    counts = {
        name: DistinctCount("id", f"kind = '{name}'")
        for name in ("early_views", "adopted", "retained")
    }
    viewers = users.join(
        count_distinct_ids(classified_events, ["user_id"], counts).filter(
            "early_views > 0"
        ),
        "user_id",
    )
    week = period_start("signed_up_at", "week").alias("week")
    flags = alias_columns({name: col(name) > 0 for name in ("adopted", "retained")})
    return viewers.select("user_id", week, *attributes, "early_views", *flags)
