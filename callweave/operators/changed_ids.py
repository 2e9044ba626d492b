"""Subscribers who change their number, recognised by the people they keep in touch with.

A number that vanishes and one that appears later are the same person's if they share most of
their contacts.  Comparing every old number with every new one is out of the question, and so is
comparing all that share a contact: everyone calls the care line.  But of two sets that overlap by
half, some element must be among the rarest contacts of both.  So each number is looked up only
by its rarest contacts, just enough of them that no match can be missed.  Pairs found this way are
counted in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callweave.operators import cores, network

LEAST_SIMILARITY = 0.5
LEAST_SHARED = 3


def lifetimes(pairs: DataFrame) -> DataFrame:
    """``id, first_month, last_month`` in which an id calls or is called."""
    return (pairs.select("month", F.explode(F.array("lo", "hi")).alias("id")).groupBy("id")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month")))


def mutual_contacts(pairs: DataFrame) -> DataFrame:
    """``id, other`` of ids that called each other, in whatever months."""
    ever = (pairs.groupBy("lo", "hi").agg(F.sum("n_lo_hi").alias("there"), F.sum("n_hi_lo").alias("back"))
            .where("there > 0 AND back > 0"))
    return cores.both_ways(ever, [])


def changed_ids(calls: DataFrame, least_similarity: float = LEAST_SIMILARITY,
                least_shared: int = LEAST_SHARED) -> DataFrame:
    """``old_id, new_id, last_month, first_month, shared_contacts, similarity``.

    ``old_id`` is last seen before ``new_id`` is first seen.  They share ``least_shared`` contacts
    or more, and these are at least the share ``least_similarity`` of all distinct contacts of both.
    ``calls`` has ``month, src, dst``.
    """
    pairs = network.unordered_pair_counts(calls).checkpoint()
    lives = lifetimes(pairs).checkpoint()
    ends = lives.agg(F.min("first_month").alias("begin"), F.max("last_month").alias("end"))
    # Who is there from the first month to the last is neither old nor new.
    moved = (lives.crossJoin(F.broadcast(ends))  # one row
             .where("first_month > begin OR last_month < end").drop("begin", "end"))
    contacts = mutual_contacts(pairs).checkpoint()
    sizes = contacts.groupBy("id").agg(F.count(F.lit(1)).alias("contacts")).where(
        F.col("contacts") >= least_shared)
    people = moved.join(sizes, "id").checkpoint()
    known = contacts.join(people.hint("rebalance"), "id").checkpoint()

    # A set of n matches sets that share at least s * n with it, so one of its n - ceil(s * n) + 1
    # rarest contacts is shared, and is as rare for the other.
    rarity = known.groupBy("other").agg(F.count(F.lit(1)).alias("times")).hint("rebalance")
    rarest_first = Window.partitionBy("id").orderBy("times", "other")
    looked_up = F.col("contacts") - F.ceil(F.col("contacts") * least_similarity) + 1
    keys = (known.join(rarity, "other").withColumn("place", F.row_number().over(rarest_first))
            .where(F.col("place") <= looked_up).drop("place", "times").checkpoint())
    role = lambda rows, name: rows.select(*[F.col(c).alias(c if c == "other" else f"{name}_{c}")
                                            for c in rows.columns])
    old, new = role(keys, "old"), role(keys, "new")
    size = lambda pick: pick("old_contacts", "new_contacts")
    candidates = (old.join(new.hint("rebalance"), "other").where("old_last_month < new_first_month")
                  .where(size(F.least) >= least_similarity * size(F.greatest)).drop("other").distinct())

    theirs = known.select(F.col("id").alias("new_id"), "other").hint("rebalance")
    shared = (candidates.join(known.select(F.col("id").alias("old_id"), "other"), "old_id")
              .join(theirs, ["new_id", "other"])
              .groupBy("old_id", "new_id", F.col("old_last_month").alias("last_month"),
                       F.col("new_first_month").alias("first_month"), "old_contacts", "new_contacts")
              .agg(F.count(F.lit(1)).alias("shared_contacts")))
    together = F.col("old_contacts") + F.col("new_contacts") - F.col("shared_contacts")
    return (shared.withColumn("similarity", F.col("shared_contacts") / together)
            .where((F.col("shared_contacts") >= least_shared)
                   & (F.col("shared_contacts") >= least_similarity * together))
            .drop("old_contacts", "new_contacts"))
