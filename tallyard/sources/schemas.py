"""Schemas and deduplication keys of the raw tables."""

from dataclasses import dataclass

# Streaming writers sub-partition each day by this column. Jobs that read the table ignore it.
SPAN = "span"


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema and deduplication key. Rows with equal ``identity`` columns are duplicates."""

    schema: str
    identity: tuple[str, ...] = ()


TABLES = {
    "app_users": TableSpec(
        "user_id bigint, signed_up_at timestamp_ntz, gender string, age int, country string, city string, "
        "os string, traffic_source string",
        ("user_id",),
    ),
    "feed_actions": TableSpec(
        "event_id bigint, user_id bigint, post_id bigint, action_type string, ts timestamp_ntz, "
        "received_at timestamp_ntz",
        ("event_id",),
    ),
    "message_actions": TableSpec(
        "message_id bigint, user_id bigint, receiver_id bigint, ts timestamp_ntz, received_at timestamp_ntz",
        ("message_id",),
    ),
    "experiments": TableSpec(
        "experiment string, surface string, starts_at timestamp_ntz, ends_at timestamp_ntz, "
        "control_arm string, planned_arms array<struct<arm: string, weight: int>>, hypothesis string",
        ("experiment",),
    ),
    "assignments": TableSpec(
        "user_id bigint, experiment string, arm string, assigned_at timestamp_ntz"
    ),
    "group_experiments": TableSpec(
        "experiment string, starts_at timestamp_ntz, ends_at timestamp_ntz, control_arm string, hypothesis string",
        ("experiment",),
    ),
    "group_assignments": TableSpec(
        "user_id bigint, experiment string, group_id bigint, arm string, assigned_at timestamp_ntz"
    ),
    "visits": TableSpec(
        "visit_id bigint, user_id bigint, ts timestamp_ntz, ended_at timestamp_ntz, channel string, "
        "device string, landing_url string",
        ("visit_id",),
    ),
    "shop_events": TableSpec(
        "event_id bigint, user_id bigint, event_name string, ts timestamp_ntz, props string",
        ("event_id",),
    ),
    "purchases": TableSpec(
        "order_id bigint, user_id bigint, ts timestamp_ntz, revenue decimal(18,2)",
        ("order_id",),
    ),
    "ad_costs": TableSpec(
        "campaign_id bigint, spend_date date, channel string, spend decimal(18,2)",
        ("campaign_id", "spend_date"),
    ),
    "game_titles": TableSpec(
        "title_id bigint, title string, platform string, genre string, age_rating string, "
        "release_year string, critic_score string, user_score string",
        ("title_id",),
    ),
    "game_sales": TableSpec(
        "title_id bigint, sales_year int, market string, amount decimal(18,2)"
    ),
    "call_log": TableSpec(
        "call_id bigint, centre_id bigint, agent_id bigint, ts timestamp_ntz, direction string, "
        "is_missed boolean, wait_s int, talk_s int",
        ("call_id",),
    ),
    "customer": TableSpec(
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
        ("c_custkey",),
    ),
    "orders": TableSpec(
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string",
        ("o_orderkey",),
    ),
    "lineitem": TableSpec(
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "part": TableSpec(
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, p_retailprice double",
        ("p_partkey",),
    ),
    "supplier": TableSpec(
        "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
        ("s_suppkey",),
    ),
    "nation": TableSpec(
        "n_nationkey int, n_name string, n_regionkey int", ("n_nationkey",)
    ),
    "region": TableSpec("r_regionkey int, r_name string", ("r_regionkey",)),
}
