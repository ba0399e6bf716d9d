"""Connected-component reports: linked customer accounts and staffing zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.arithmetic import sum_or_zero
from tiffin.functions.text import normalised_email
from tiffin.operators.components import connected_components
from tiffin.operators.joins import skew_safe_join
from tiffin.operators.proximity import cluster_points
from tiffin.sources.scratch import materialize

NEIGHBOUR_METRES = 500


def linked_customer_accounts(history: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by a shared e-mail address.

    `group_id` is the group's smallest customer id. Each account gets an edge only to the smallest
    id that has used the address, so a widely shared address adds just one edge per account.
    """
    customer_emails = materialize(
        history.select("customer_id", "email_address")
        .distinct()
        .select("customer_id", normalised_email("email_address").alias("address"))
    )
    non_null_emails = customer_emails.filter(F.col("address").isNotNull())
    shared_emails = (
        non_null_emails.groupBy("address")
        .agg(
            F.min("customer_id").alias("target"), F.max("customer_id").alias("largest")
        )
        .filter(F.col("target") < F.col("largest"))
    )
    edges = skew_safe_join(non_null_emails, shared_emails, ["address"]).selectExpr(
        "customer_id AS source", "target"
    )

    components = connected_components(edges).toDF("customer_id", "component")
    groups = components.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        customer_emails.select("customer_id")
        .distinct()
        .join(skew_safe_join(components, groups, ["component"]), "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def delivery_zones(
    restaurants: DataFrame, deliveries: DataFrame, metres: float = NEIGHBOUR_METRES
) -> DataFrame:
    """Cluster restaurants into staffing zones by transitively linking those within `metres`.

    Returns one row per restaurant with valid coordinates; (0, 0) is treated as missing. `zone_id`
    is the zone's smallest restaurant id. Each row includes the zone's delivery count and distinct
    employee count.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    geocoded_restaurants = restaurants.filter(
        latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )
    cluster_assignments = materialize(
        cluster_points(geocoded_restaurants, "restaurant_id", metres)
    )

    delivery_counts = deliveries.groupBy("restaurant_id", "delivery_emp_id").count()
    zone_workload = (
        skew_safe_join(
            delivery_counts, cluster_assignments, ["restaurant_id"], like=deliveries
        )
        .groupBy("cluster")
        .agg(
            sum_or_zero("count").alias("zone_deliveries"),
            F.count_distinct("delivery_emp_id").alias("zone_employees"),
        )
    )
    zones = (
        cluster_assignments.groupBy("cluster")
        .agg(
            F.min("restaurant_id").alias("zone_id"),
            F.count("*").alias("zone_restaurants"),
        )
        .join(zone_workload, "cluster", "left")
        .fillna(0, subset=["zone_deliveries", "zone_employees"])
    )
    return skew_safe_join(cluster_assignments, zones, ["cluster"]).drop("cluster")
