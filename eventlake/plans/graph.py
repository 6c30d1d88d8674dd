"""Connected components of the payment graph, labelled by their smallest account id.

Components are found by contracting the graph:

1. every account picks its smallest neighbour, which joins accounts into trees
   of two or more; where two accounts pick each other, the smaller is the root;
2. accounts follow their picks to the root of their tree, doubling the distance
   each step, so a tree of any depth takes about log(depth) steps;
3. links are moved to the roots, and those inside one tree or now equal fall away.

Each round leaves at most half of the accounts that still have links, so rounds
are few and the links are read whole only in the first of them.  The rounds'
roots are then looked up from the last round back to the first.  Every round is
written to the shared scratch folder, so a lost executor recomputes one round,
not all of them.  A root that holds a large share of all links is split across
tasks by adaptive skew-join handling rather than read whole by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.parsing import bigint_of
from eventlake.sources.storage import stored


def payment_links(payments: DataFrame) -> DataFrame:
    """(a, b) account pairs of payments where both sides are integer account ids; a = b for self-payments."""
    return (
        payments.select(bigint_of("data_from").alias("a"), bigint_of("data_to").alias("b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
        .distinct()
    )


def tree_roots(links: DataFrame) -> DataFrame:
    """(id, root) of every linked account: the root of the tree made by each account's pick of a neighbour."""
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    picks = stored(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root")), "picks")
    other = picks.select(F.col("id").alias("_id"), F.col("root").alias("_next"))
    mutual = (F.col("_next") == F.col("id")) & (F.col("id") < F.col("root"))
    roots = stored(picks.join(other, F.col("root") == F.col("_id")).select("id", F.when(mutual, F.col("id")).otherwise(F.col("root")).alias("root")), "roots")
    while True:
        other = roots.select(F.col("id").alias("_id"), F.col("root").alias("_next"))
        further = roots.join(other, F.col("root") == F.col("_id")).select("id", F.col("_next").alias("root"), (F.col("_next") != F.col("root")).alias("moved"))
        further = stored(further, "roots")
        roots = further.select("id", "root")
        if further.where("moved").isEmpty():
            return roots


def connected_components(links: DataFrame) -> DataFrame:
    """(account_id, component): each node labelled with the smallest id reachable from it."""
    links = stored(links.select("a", "b"), "links")
    # One row for both directions of a link; an account linked only with itself has no part in the rounds.
    left = stored(links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    rounds = []
    while not left.isEmpty():
        roots = tree_roots(left)
        rounds.append(roots)
        of_a, of_b = (roots.select(F.col("id").alias(c), F.col("root").alias(f"_{c}")) for c in ("a", "b"))
        moved = left.join(of_a, "a").join(of_b, "b").where("_a != _b")
        left = stored(moved.select(F.least("_a", "_b").alias("a"), F.greatest("_a", "_b").alias("b")).distinct(), "links")
    alone = links.where("a = b").select(F.col("a").alias("id"), F.col("a").alias("root"))
    if not rounds:
        return alone.distinct().select(F.col("id").alias("account_id"), F.col("root").alias("component"))
    found = rounds.pop()
    while rounds:
        last = found.select(F.col("id").alias("_id"), F.col("root").alias("_last"))
        found = rounds.pop().join(last, F.col("root") == F.col("_id"), "left").select("id", F.coalesce("_last", "root").alias("root"))
    found = stored(found, "roots")
    least = found.groupBy("root").agg(F.min("id").alias("component"))
    linked = found.join(least, "root").select(F.col("id").alias("account_id"), "component")
    alone = alone.distinct().join(found.select("id"), "id", "left_anti")
    return linked.unionByName(alone.select(F.col("id").alias("account_id"), F.col("root").alias("component")))
