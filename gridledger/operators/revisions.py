"""Revision detection: values that changed between consecutive snapshots.

Every line of the earlier snapshot is paired with every line of the later
one that has the same (period, respondent, timezone, type) - text compared
exactly, a null timezone matching a null timezone - and pairs whose values
differ are revisions.  Keys present on one side only are additions or
removals, not revisions.  Repeated lines multiply, so a key repeated twice on
both sides with different values gives four revisions.

The lines are shuffled once, by observation.  All snapshots of an observation then lie side by side,
so counting repeated lines, finding the snapshot before and pairing the values happen where they are,
without a join and in one sort order.  Repeated lines count as one value with a multiplicity; the
requested number of output rows is produced only at the end, by a generator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.operators.observations import CONFIRMED_DEMAND
from gridledger.schemas import OBSERVATION_KEY

COPIES = 65_536  # rows made from one array


# Operators differ most, so sorting compares them first.
SORTED_KEY = sorted(OBSERVATION_KEY, key=lambda name: name != "respondent")


def add_lines(rows: DataFrame) -> DataFrame:
    """One row for each value that a snapshot gives for an observation, with the sum of its ``lines``.

    The rows are sorted and passed through; a hash table would hold nearly as many entries as there are lines.
    """
    by_value = Window.partitionBy(*SORTED_KEY, "snapshot_date").orderBy("value")
    equal = by_value.rangeBetween(Window.currentRow, Window.currentRow)
    return (rows.withColumn("_first", F.row_number().over(by_value) == F.rank().over(by_value))
            .withColumn("lines", F.sum("lines").over(equal))
            .where("_first").drop("_first"))


def single_lines(rows: DataFrame) -> DataFrame:
    """Every line by itself, in the ``line_counts`` layout."""
    return rows.select("snapshot_date", *OBSERVATION_KEY, "value", F.lit(1).cast("long").alias("lines"))


def line_counts(rows: DataFrame) -> DataFrame:
    """Distinct (snapshot_date, key, value) lines with how often each occurs.

    Counts combine: the counts of parts of a snapshot add up to the whole's.
    """
    return add_lines(single_lines(rows))


def snapshot_pairs(snapshot_dates: DataFrame) -> DataFrame:
    """``revision_date, previous_date`` for every snapshot date with an earlier one.

    The input holds one row per snapshot date (a few hundred per year), so
    the single ordered window over it is small by construction.
    """
    ordered = Window.orderBy("snapshot_date")
    return (snapshot_dates.select("snapshot_date").distinct()
            .withColumn("previous_date", F.lag("snapshot_date").over(ordered))
            .where(F.col("previous_date").isNotNull())
            .select(F.col("snapshot_date").alias("revision_date"), "previous_date"))


def changed_pairs(snapshots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Distinct changed value pairs with their multiplicity.

    ``pairs`` maps each ``revision_date`` to its ``previous_date``; it has one
    row per snapshot date and is broadcast.  Returns ``revision_date``, the
    observation key, ``value_old``, ``value_new`` and ``pairs`` (lines on the
    old side times lines on the new side).
    """
    return changed_pairs_of_counts(single_lines(snapshots), pairs)


def changed_pairs_of_counts(counts: DataFrame, pairs: DataFrame) -> DataFrame:
    """:func:`changed_pairs` from counted lines (``line_counts`` layout), also of parts of snapshots.

    Everything after the one repartitioning keeps to its partitions and to one sort order, so each task sorts
    its lines once and then only passes through them.  A window holds one row per snapshot of an observation,
    with an entry for each different value that the snapshot gives for it.
    """
    together = counts.repartition(*OBSERVATION_KEY)
    by_date = Window.partitionBy(*SORTED_KEY).orderBy("snapshot_date")
    by_value = Window.partitionBy(*SORTED_KEY, "snapshot_date").orderBy("value")
    whole = by_value.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    values = (add_lines(together)
              .withColumn("_place", F.row_number().over(by_value))
              .withColumn("_new", F.collect_list(F.struct("value", "lines")).over(whole))
              .where("_place = 1")
              .select("snapshot_date", *OBSERVATION_KEY, "_new"))
    consecutive = (values.withColumn("_date", F.lag("snapshot_date").over(by_date))
                   .withColumn("_old", F.lag("_new").over(by_date))
                   .join(F.broadcast(pairs), (F.col("snapshot_date") == F.col("revision_date"))
                         & (F.col("_date") == F.col("previous_date"))))
    return (consecutive.select("revision_date", *OBSERVATION_KEY, "_old", F.explode("_new").alias("new"))
            .select("revision_date", *OBSERVATION_KEY, "new", F.explode("_old").alias("old"))
            .where(F.col("old.value") != F.col("new.value"))
            .select("revision_date", *OBSERVATION_KEY, F.col("old.value").alias("value_old"),
                    F.col("new.value").alias("value_new"), (F.col("old.lines") * F.col("new.lines")).alias("pairs")))


def expand_pairs(changed: DataFrame) -> DataFrame:
    """One row per revision pair, in the published revision-log layout.

    Copies are made in blocks, so that no row ever holds an array as long as a large multiplicity.
    """
    left = F.col("pairs") - F.col("_block") * COPIES
    return (changed.withColumn("_block", F.explode(F.sequence(F.lit(0), F.floor((F.col("pairs") - 1) / COPIES))))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.least(left, F.lit(COPIES)).cast("int"))))
            .select("revision_date", *OBSERVATION_KEY, "value_old", "value_new"))


def revisions_between(snapshots: DataFrame, pairs: DataFrame) -> DataFrame:
    """Revision log rows for every ``(revision_date, previous_date)`` pair."""
    return expand_pairs(changed_pairs(snapshots, pairs))


def revision_counts(changed: DataFrame) -> DataFrame:
    """Per operator: revision count, confirmed-demand count, total absolute change, last date.

    Works on the compact changed pairs, weighting by multiplicity, so no
    revision row is ever materialised.
    """
    weight = F.col("pairs")
    return (changed.groupBy("respondent")
            .agg(F.sum(weight).alias("revisions"),
                 F.sum(F.when(F.col("type") == CONFIRMED_DEMAND, weight).otherwise(F.lit(0))).alias("confirmed_revisions"),
                 F.sum(F.abs(F.col("value_new") - F.col("value_old")) * weight).alias("abs_change"),
                 F.max("revision_date").alias("last_revision_date")))


def revision_lags(changed: DataFrame) -> DataFrame:
    """How far back revisions reach: per lag in days (revision date minus period),
    the number of revisions, how many were confirmed demand, and their total
    absolute change.  Weighted by multiplicity on the compact changed pairs.
    """
    weight = F.col("pairs")
    return (changed.withColumn("lag_days", F.datediff("revision_date", "period"))
            .groupBy("lag_days")
            .agg(F.sum(weight).alias("revisions"),
                 F.sum(F.when(F.col("type") == CONFIRMED_DEMAND, weight).otherwise(F.lit(0))).alias(
                     "confirmed_revisions"),
                 F.sum(F.abs(F.col("value_new") - F.col("value_old")) * weight).alias("abs_change")))
