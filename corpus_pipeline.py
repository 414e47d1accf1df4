"""Prepare a document corpus for training: filter, deduplicate, decontaminate, mix and shard.

``run`` applies the stages to the ``documents`` table of a folder.  Each stage
takes all that the one before kept, and its result is written before the next
one reads it, so a failure repeats one stage at most.  All stages but the last
return the columns of ``documents``; the last adds ``shard`` and ``slot``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontamination import contaminated, find_passages
from starledger.llm.jobs import SHARDS, SOURCE_WEIGHTS, table, word_count
from starledger.llm.mixing import mix_sources
from starledger.llm.near_duplicates import link_components
from starledger.llm.sharding import assign_shards
from starledger.llm.weak_labels import THRESHOLD, score_documents
from starledger.llm.workspace import Workspace


def set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Documents whose other columns have neutral names, which no stage overwrites, and the columns that restore them."""
    names = [c if c in ("doc_id", "text", "source") else f"_column_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(name).alias(c) for name, c in zip(names, docs.columns)]


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality model takes for bad, null and empty ones among them."""
    docs, columns = set_aside(docs)
    return score_documents(docs, "text").filter(F.col("quality") >= THRESHOLD).select(columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; repeated rows count as copies."""
    docs, columns = set_aside(docs)
    row = docs.withColumn("_row", F.struct(F.col("doc_id"), F.xxhash64("text").alias("text")))
    groups = link_components(row, "_row", "text")
    first = groups.filter(F.col("_row") == F.col("component_id")).select("_row").distinct()
    return row.join(first, "_row", "left_semi").dropDuplicates(["_row"]).select(columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents with a twentieth or more of their words in benchmark passages."""
    docs, columns = set_aside(docs)
    found = find_passages(docs, "text", table(spark, folder, "benchmark"), "item_id", "text")
    return found.filter(~contaminated()).select(columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    docs, columns = set_aside(docs)
    mixed = mix_sources(docs, "source", word_count(F.col("text")), SOURCE_WEIGHTS)
    return mixed.filter("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select(columns)


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Spread the documents evenly over shards."""
    return assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    space, docs = Workspace(spark, "corpus"), table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = space.save(name.replace(" ", "-"), stage(spark, docs, folder))
    return docs
