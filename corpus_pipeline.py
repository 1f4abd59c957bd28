"""From raw documents to token ids for training: filter, deduplicate, decontaminate, encode.

Each stage takes and returns the documents table with all of its columns (the last one returns token
ids).  ``run`` writes every stage's result to the shared folder and reads it back, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.bpe import BpeCodec
from gridledger.llm.contamination import without_passages
from gridledger.llm.passages import without_repeats
from gridledger.llm.quality import ACCEPTED, fit_quality, quality_score
from gridledger.llm.simhash import similar_groups
from gridledger.llm.texts import ship_package
from gridledger.session import new_run_dir
from gridledger.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the labelled ones, rejects.

    Null and empty texts are judged like any other.  Without a single labelled document nothing can be
    learned, and every document would be dropped, so this is an error.
    """
    ship_package(spark)
    weights = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    if not weights.any() and not docs.isEmpty():
        raise ValueError(f"{tables_dir}: no labelled documents to learn their quality from")
    score = quality_score(spark, weights)
    return docs.filter(score(F.col("text")) >= ACCEPTED)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with close SimHash fingerprints keep the one with the smallest doc_id.

    All texts without words form one group.  Rows without a doc_id stay.
    """
    ship_package(spark)
    copies = similar_groups(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    return docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; texts without any stay exactly as they are.

    A document that consists of such passages keeps its row, with an empty text.
    """
    ship_package(spark)
    name = "passages"
    while name in docs.columns:
        name += "_"
    result = without_repeats(docs, result=name)
    found = result[name]
    changed = {"text": F.when(found["n_removed"] > 0, found["kept"]).otherwise(result["text"])}
    if "n_chars" in docs.columns:
        length = F.length(found["kept"]).cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(found["n_removed"] > 0, length).otherwise(result["n_chars"])
    return result.select(*[changed.get(column, result[column]).alias(column) for column in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    ship_package(spark)
    return without_passages(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    ship_package(spark)
    return docs.select("doc_id", BpeCodec(spark).encode(F.col("text")).alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_contaminated),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the token ids."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
