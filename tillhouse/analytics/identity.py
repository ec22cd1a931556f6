"""Identity resolution: cluster customer accounts that belong to the same person or household."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from tillhouse.functions.columns import or_default
from tillhouse.operators.components import connected_components
from tillhouse.storage.scratch import materialize
from tillhouse.storage.tables import read_tables
from tillhouse.warehouse.schema import DIM_CUSTOMERS


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Assign each account to a cluster of accounts linked transitively by email or phone number.

    To avoid a pairwise self-join, each shared contact is represented by its lowest customer id (its hub), and an
    account with two hubs forms an edge between them. A placeholder phone number shared by millions of accounts is
    therefore a single graph node.
    """
    account_hubs = materialize(_map_accounts_to_hubs(customers))
    components = connected_components(account_hubs.select("a", "b")).toDF(
        "a", "component"
    )
    with_components = account_hubs.join(components, "a", "left")
    members = materialize(
        with_components.select(
            "customer_id", "created_at", coalesce("component", "a").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("customer_id").alias("least_id"),
        count("*").alias("accounts"),
        F.min("created_at").alias("earliest"),
    )
    clustered = members.drop("created_at").join(materialize(clusters), "component")
    return customers.join(clustered, "customer_id", "left").select(
        "customer_id",
        coalesce("least_id", "customer_id").alias("cluster_id"),
        or_default("accounts", 1).alias("cluster_size"),
        coalesce("earliest", "created_at").alias("first_created_at"),
    )


def _map_accounts_to_hubs(customers: DataFrame) -> DataFrame:
    """Map each account with a shared contact to its hubs ``a`` and ``b``, which may be equal."""
    contacts = customers.unpivot(
        ["customer_id", "created_at"], ["email", "phone"], "kind", "contact"
    )
    contacts = contacts.where("contact <> ''")
    hubs = contacts.groupBy("kind", "contact").agg(
        F.min("customer_id").alias("hub"), count("*").alias("accounts")
    )
    # Materialize the hubs: Spark only splits a skewed join if there is no aggregation between it and its shuffles.
    return (
        contacts.join(materialize(hubs.where("accounts > 1")), ["kind", "contact"])
        .groupBy("customer_id", "created_at")
        .agg(F.min("hub").alias("a"), F.max("hub").alias("b"))
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer accounts that share an email or phone number, directly or transitively.

    Returns one row per account, including unlinked ones. ``cluster_id`` is the lowest customer id in the cluster.
    """
    return resolve_identities(*read_tables(spark, data_dir, DIM_CUSTOMERS))
