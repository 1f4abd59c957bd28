"""Numbers for the rows of distributed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.llm.texts import settled

ROW_BITS = 33  # Spark's increasing ids hold the partition above these bits and the row's place below them


def numbered(frame: DataFrame, name: str) -> DataFrame:
    """The frame's rows with their place in it, counted from 0 without gaps, as the column ``name``.

    A frame that was sorted over ranges is numbered in that order.  Its rows are settled first, so the
    numbers stay the same however often they are read.  Only one count for each partition is broadcast.
    """
    marked = settled(frame).withColumn(name, F.monotonically_increasing_id())
    part = F.shiftright(F.col(name), ROW_BITS)
    sizes = marked.groupBy(part.alias("part_number")).agg(F.count("*").alias("part_rows"))
    earlier = Window.orderBy("part_number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part_number", F.coalesce(F.sum("part_rows").over(earlier), F.lit(0)).alias("part_start"))
    place = F.col("part_start") + F.col(name).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return marked.join(F.broadcast(starts), part == F.col("part_number")).select(
        *[column for column in frame.columns], place.alias(name))
