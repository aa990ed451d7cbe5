"""Households: accounts that share devices, directly or through others.

Viewing is credited to every active subscriber of a device, so the accounts of
one household show the same behaviour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.components import connected_components


def shared_device_households(device_refs: DataFrame, active_ids: DataFrame) -> DataFrame:
    """One row per account seen on a device: its household and the household's accounts, devices and subscribers.

    Accounts of one device belong together, and so do accounts linked by a chain of devices.  ``household_id`` is the
    smallest user id in byte order.  Each account of a device is linked to the device's smallest user id only, so a device
    with thousands of accounts gives thousands of links, not millions.
    """
    seen = device_refs.select("user_id", "uuid").distinct()
    first = seen.groupBy("uuid").agg(F.min("user_id").alias("first"))
    links = seen.join(first, "uuid").select(F.col("user_id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links).select(F.col("node"), F.col("component"))

    def household(accounts: DataFrame, account: str) -> DataFrame:
        """``accounts`` with their household; an account that shares no device is one of its own."""
        joined = accounts.join(found, F.col(account) == F.col("node"), "left")
        return joined.withColumn("household_id", F.coalesce("component", account)).drop("node", "component")

    members = household(seen.select("user_id").distinct(), "user_id")
    subscribed = active_ids.select(F.col("user_id").alias("_subscriber"))
    counts = members.join(subscribed, F.col("user_id") == F.col("_subscriber"), "left").groupBy("household_id").agg(
        F.count("*").alias("members"), F.count("_subscriber").alias("subscribers")
    )
    # All accounts of a device are in one household, so each device counts once without a distinct count.
    devices = household(first, "first").groupBy("household_id").agg(F.count("*").alias("devices"))
    return members.join(counts, "household_id").join(devices, "household_id").select(
        "user_id", "household_id", "members", "devices", "subscribers"
    )
