"""Steps shared by the corpus operators."""

import time

from pyspark.sql import functions as F

from gridledger.llm.texts import settled


def test_settled_rows_leave_nothing_shuffled(spark):
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = set(blocks.getAllBlocks().mkString(" ").split())
    rows = settled(spark.range(1000).repartition(8, "id").groupBy((F.col("id") % 7).alias("rest")).count())

    def shuffled():
        return [block for block in set(blocks.getAllBlocks().mkString(" ").split()) - before if block.startswith("shuffle_")]

    end = time.time() + 10  # files are deleted in the background
    while shuffled() and time.time() < end:
        time.sleep(0.1)
    assert not shuffled()
    assert {row.rest: row["count"] for row in rows.collect()} == {k: len(range(k, 1000, 7)) for k in range(7)}
