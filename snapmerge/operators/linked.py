"""Groups of records that are linked through shared references, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmerge.workspace import checkpoint_root


def linked_groups(ties: DataFrame, member: str, via: str) -> DataFrame:
    """``member``, ``group_id`` (the group's smallest member) and ``group_size`` of every non-NULL member.

    Members tied to the same ``via`` value are linked, and any chain of links makes one group. A NULL ``via`` ties
    nothing. In each round every member that has a smaller neighbour moves into it, chains of moves are followed to
    their ends, and the moved members' links pass to where they went. At least the largest of any linked members
    moves, so links vanish quickly; each step is checkpointed, and nothing is gathered in one place.
    """
    checkpoint_root(ties.sparkSession)
    known = ties.where(F.col(member).isNotNull()).select(F.col(member).alias("node"), F.col(via).alias("via"))
    hubs = known.where("via is not null").groupBy("via").agg(F.min("node").alias("hub"))
    links = known.join(hubs, "via").select(F.col("node").alias("a"), F.col("hub").alias("b")).where("a <> b").distinct().checkpoint()
    groups = known.select("node", F.col("node").alias("group_id")).distinct().checkpoint()
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = _followed(both.groupBy("a").agg(F.min("b").alias("to")).where("to < a"))
        links = _moved(_moved(links, moves, "a"), moves, "b").where("a <> b").distinct().checkpoint()
        groups = _moved(groups, moves, "group_id").checkpoint()
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias(member), "group_id", "group_size")


def _followed(moves: DataFrame) -> DataFrame:
    """Moves ``a`` -> ``to`` with every chain followed to its end; each pass doubles the distance."""
    while True:
        onwards = moves.select(F.col("a").alias("to"), F.col("to").alias("onwards"))
        moves = moves.join(onwards, "to", "left").select("a", F.coalesce("onwards", "to").alias("to"), F.col("onwards").isNotNull().alias("went_on")).checkpoint()
        if moves.where("went_on").isEmpty():
            return moves.select("a", "to")
        moves = moves.select("a", "to")


def _moved(rows: DataFrame, moves: DataFrame, column: str) -> DataFrame:
    """``rows`` with the values of ``column`` replaced by where they moved."""
    found = rows.join(moves.toDF("__from", "__to"), F.col(column) == F.col("__from"), "left")
    return found.withColumn(column, F.coalesce("__to", column)).drop("__from", "__to")
