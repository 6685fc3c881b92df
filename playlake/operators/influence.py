"""The standing of accounts in the follower network.

Influence spreads along follows: an account passes most of its own on in equal parts to those
it follows. Accounts that follow nobody pass theirs to everyone alike, which changes all values
by the same factor. So the values are found without that part and scaled to a sum of 1 at the end.

Most accounts have no followers, and their value is known from the start. What they pass on is
added up once, and only follows between followed accounts take part in the repeated step.

All joins are shuffled. A network of some million accounts is small enough in its files to be
broadcast, but then every step would send it through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.session import cut_lineage

DAMPING = 0.85
TOLERANCE = 0.0005


def account_influence(db: dict[str, DataFrame], damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``followers`` and ``influence`` of every account. Repeated follows count once; those of
    oneself or of missing accounts don't count.

    Every value starts at 1 and only grows. Once no value grows by more than ``tolerance``
    in a step, none is further than about that share from its limit, large or small. The number
    of steps grows with the logarithm of the largest value.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and less than 1")
    accounts = db["users"].select(F.col("id").alias("user_id")).distinct()
    known = lambda side: accounts.select(F.col("user_id").alias(side)).hint("merge")
    follows = cut_lineage(db["follows"].where("follower_id <> followed_id").select("follower_id", "followed_id").distinct()
                          .join(known("follower_id"), "follower_id", "left_semi")
                          .join(known("followed_id"), "followed_id", "left_semi"), "follows")
    followers = follows.groupBy(F.col("followed_id").alias("user_id")).agg(F.count("*").alias("followers"))
    shares = follows.groupBy("follower_id").agg((F.lit(damping) / F.count("*")).alias("share"))
    weighted = cut_lineage(
        follows.join(shares.hint("merge"), "follower_id").join(
            followers.select(F.col("user_id").alias("follower_id"), F.lit(True).alias("followed")).hint("merge"), "follower_id", "left"), "weighted-follows")
    inner = weighted.where("followed").select("follower_id", "followed_id", "share")
    from_others = F.coalesce(F.sum(F.when(F.col("followed").isNull(), F.col("share"))), F.lit(0.0))
    state = cut_lineage(weighted.groupBy(F.col("followed_id").alias("user_id")).agg((1 + from_others).alias("fixed"))
                        .withColumn("value", F.col("fixed")), "influence")
    growth = None
    while growth is None or growth > tolerance:
        passed = inner.join(state.select(F.col("user_id").alias("follower_id"), "value").hint("merge"), "follower_id").select(
            F.col("followed_id").alias("user_id"), F.lit(0.0).alias("fixed"), F.lit(0.0).alias("before"), (F.col("value") * F.col("share")).alias("value"))
        own = state.select("user_id", "fixed", F.col("value").alias("before"), F.col("fixed").alias("value"))
        state = cut_lineage(own.unionByName(passed).groupBy("user_id").agg(
            F.sum("fixed").alias("fixed"), F.sum("before").alias("before"), F.sum("value").alias("value")), "influence")
        growth = state.agg(F.max(F.col("value") - F.col("before"))).first()[0] or 0.0
    values = accounts.join(state.select("user_id", "value").hint("merge"), "user_id", "left").join(followers.hint("merge"), "user_id", "left").select(
        "user_id", F.coalesce("followers", F.lit(0)).alias("followers"), F.coalesce("value", F.lit(1.0)).alias("value"))
    values = cut_lineage(values, "influence")
    return values.select("user_id", "followers", (F.col("value") / values.select(F.sum("value")).scalar()).alias("influence"))
