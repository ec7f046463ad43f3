"""Customer identity resolution: group orders that are transitively linked by shared names and phone numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.numbers import TOTAL_TYPE, zero_if_null
from tillwright.operators.graph import connected_components
from tillwright.operators.orders import customer_key
from tillwright.operators.skew import salted_join
from tillwright.sources.scratch import materialize


def customer_identities(orders: DataFrame) -> DataFrame:
    """Map each order to a customer ID (the customer's lowest order ID), with their order count and total sales.

    Graph nodes are names rather than orders, so a reseller's orders collapse into one node. Names that
    share a phone number are each linked to the lowest of those names rather than pairwise.
    """
    name_key = F.when(
        F.col("customer_name") != "",
        F.concat(F.lit("name:"), customer_key("customer_name")),
    )
    phone_key = F.when(
        F.col("customer_phone").rlike("[^0]"),
        F.concat(F.lit("phone:"), "customer_phone"),
    )
    node_id = F.coalesce(name_key, phone_key, F.concat(F.lit("order:"), "order_id"))
    keyed_orders = materialize(
        orders.select(
            "order_id", "total_amount", node_id.alias("node"), phone_key.alias("phone")
        )
    )

    phone_nodes = keyed_orders.select("order_id", "phone", "node").dropna()
    node_ranges = phone_nodes.groupBy("phone").agg(
        F.min("node").alias("other"), F.max("node").alias("highest")
    )
    shared_phones = node_ranges.filter(F.col("other") != F.col("highest"))
    edges = salted_join(
        phone_nodes, shared_phones, "phone", spread_by="order_id"
    ).select("node", "other")

    joined = salted_join(
        keyed_orders,
        connected_components(edges),
        "node",
        spread_by="order_id",
        how="left",
    )
    order_components = materialize(
        joined.select(
            "order_id", "total_amount", F.coalesce("root", "node").alias("root")
        )
    )
    customers = order_components.groupBy("root").agg(
        F.min("order_id").alias("customer_id"),
        F.count("*").alias("customer_orders"),
        zero_if_null(F.sum("total_amount")).cast(TOTAL_TYPE).alias("customer_sales"),
    )
    return salted_join(
        order_components.drop("total_amount"), customers, "root", spread_by="order_id"
    ).drop("root")
