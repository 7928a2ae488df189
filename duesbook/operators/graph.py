"""Connected components, and accounts linked through shared contact details.

Accounts and link keys form a bipartite graph (account -- email/phone/name key),
so a key shared by k accounts costs k edges, never k*k pairs.  Components are found
by alternating star contractions: each node hands its larger neighbours (then its
smaller ones) to the smallest node it knows.  The number of rounds grows with the
logarithm of the longest chain, so no limit on rounds is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.functions.text import fold, strip_white
from duesbook.workspace import materialize


def account_links(users: DataFrame) -> DataFrame:
    """(id, key) edges: normalized email, phone digits and folded username."""
    email = F.lower(strip_white(F.col("email")))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    edges = users.select(
        "id",
        F.explode(F.array(
            F.when(email.isNotNull() & (email != ""), F.concat(F.lit("e:"), email)),
            F.when(phone.isNotNull() & (phone != ""), F.concat(F.lit("p:"), phone)),
        )).alias("key"))
    edges = edges.filter(F.col("key").isNotNull())
    # Usernames are linked under the folding collation; grouping by the collated
    # value gives one key per equivalence class.
    names = (users.select("id", fold(F.col("username")).alias("k"))
             .groupBy("k").agg(F.min("id").alias("rep"))
             .join(users.select("id", fold(F.col("username")).alias("k")), "k")
             .select("id", F.concat(F.lit("u:"), F.col("rep").cast("string")).alias("key")))
    return edges.unionByName(names).distinct()


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label) from (a, b) links, label being the smallest node reachable.

    Nodes that are the smallest of their component have no row; null ends are ignored.
    """
    def oriented(a, b):
        return F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")

    edges = materialize(links.where("a is not null and b is not null and a != b")
                        .select(*oriented(F.col("a"), F.col("b"))).distinct())
    while not _is_stars(edges):
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        edges = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct())
        least = edges.groupBy("hi").agg(F.min("lo").alias("m"))
        edges = materialize(
            edges.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(least.select("hi", F.col("m").alias("lo"))).distinct())
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("label"))


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node points to one smaller node, which itself points nowhere."""
    ends = edges.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("lo").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, group_id) with group_id the smallest id reachable through shared keys."""
    edges = materialize(edges)
    first = edges.groupBy("key").agg(F.min("id").alias("b"))
    labels = component_labels(edges.join(first, "key").select(F.col("id").alias("a"), "b"))
    return (edges.select("id").distinct().join(labels.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("label", "id").alias("group_id")))


def duplicate_account_groups(users: DataFrame) -> DataFrame:
    """Accounts in groups of two or more, with the group's smallest id and size."""
    comp = connected_components(account_links(users))
    sizes = comp.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes.filter("group_size >= 2"), "group_id")
            .select(F.col("id").alias("user_id"), "group_id", "group_size"))
