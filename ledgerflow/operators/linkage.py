"""Record linkage: connected groups of rows that share an identifying key.

Rows are linked through shared keys (an id, a normalised email, the digits
of a phone).  Every row is linked to the smallest row with the same key, and
the connected groups of those links are found by alternating star steps.
Links are written to the shared folder every round to keep the lineage short;
the loop ends when no link changes, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import digits_only, strip_space
from ledgerflow.session import stored

MIN_PHONE_DIGITS = 7


def customer_link_keys(df: DataFrame, node: str = "row_seq") -> DataFrame:
    """(node, key) pairs: the customer id, the trimmed lower-case email, the phone digits (7 or more)."""
    email = F.lower(strip_space(F.col("email")))
    phone = digits_only(F.col("phone"))
    keys = F.array(
        F.concat(F.lit("id:"), F.col("customer_id").cast("string")),
        F.when(email != "", F.concat(F.lit("email:"), email)),
        F.when(F.length(phone) >= MIN_PHONE_DIGITS, F.concat(F.lit("phone:"), phone)),
    )
    return df.select(F.col(node).alias("node"), F.explode(keys).alias("key")).where(F.col("key").isNotNull())


def linked_groups(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (src, dst), component the smallest node reachable.

    Large-star and small-star steps alternate until nothing changes.  A large
    star points the larger neighbours of a node at its smallest neighbour, a
    small star does the same for the smaller ones, so a chain shortens by a
    constant factor each time and the number of rounds grows with the
    logarithm of its length.  Every step is one partially aggregated minimum
    per node and one join; a hub's edges are never gathered in one task.
    """
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")
    )
    pairs = stored(pairs.distinct(), "links")
    before = None
    while True:
        mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if mark == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
            )
        before = mark
        both = pairs.unionByName(pairs.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("root"))
        large = both.join(smallest, "hi").where(F.col("lo") > F.col("hi")).select(F.col("lo").alias("hi"), F.col("root").alias("lo")).distinct()
        smallest = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(smallest, "hi").select(
            F.explode(F.array(F.struct("hi", F.col("root").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("e")
        )
        pairs = stored(small.select("e.*").where(F.col("hi") != F.col("lo")).distinct(), "links")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node of its group.

    ``nodes`` has one column ``node``; ``edges`` has (node, key): nodes that
    share a key belong together.  A node without keys is its own component.
    """
    edges = edges.select("node", "key")
    hubs = edges.groupBy("key").agg(F.min("node").alias("dst"))
    groups = linked_groups(edges.join(hubs, "key").select(F.col("node").alias("src"), "dst"))
    return nodes.select("node").distinct().join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def customer_duplicate_clusters(customers: DataFrame, node: str = "row_seq") -> DataFrame:
    """(row_seq, cluster_id): rows transitively sharing an id, email or phone; cluster = smallest row_seq."""
    components = connected_components(customers.select(F.col(node).alias("node")), customer_link_keys(customers, node))
    return components.select(F.col("node").alias(node), F.col("component").alias("cluster_id"))
