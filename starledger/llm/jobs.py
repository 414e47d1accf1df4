"""Corpus jobs over a folder of Parquet tables, each taking (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.decontamination import contaminated, find_passages
from starledger.llm.fill_middle import fill_in_middle, restore
from starledger.llm.hard_negatives import mine_hard_negatives
from starledger.llm.importance import judge_documents
from starledger.llm.languages import identify_languages, learn_languages
from starledger.llm.mixing import mix_sources
from starledger.llm.near_duplicates import link_components
from starledger.llm.sharding import assign_shards
from starledger.llm.top_vectors import top_matches
from starledger.llm.toxicity import learn_toxicity, score_toxicity
from starledger.llm.vectors import scaled_vector
from starledger.llm.warc import read_archives, resolve_pages, write_archives
from starledger.llm.weak_labels import THRESHOLD, score_documents
from starledger.llm.workspace import Workspace

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SHARDS = 40
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
SOURCE_WEIGHTS = [3, 1, 2]
#: Embeddings are compared as whole numbers of 1/256.
VECTOR_SCALE = 256


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fold(key: str, folds: int) -> Column:
    """A number from 0 to folds - 1 that splits rows into training and held-out ones by their id."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document on a ring of 40 shards, with its stored size."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(documents, "doc_id", SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    documents = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    mixed = mix_sources(documents, "source", F.col("words"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    found = find_passages(table(spark, folder, "documents"), "text", table(spark, folder, "benchmark"),
                          "item_id", "text", keep=["doc_id"])
    names = F.array_sort(F.array_distinct(F.filter(
        F.transform("matches", lambda m: m["item_id"].cast("string")), lambda i: i.isNotNull())))
    return found.select("doc_id", "n_words", "n_hit", F.size(names).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: five-word n-grams, similarity of 0.75 or more."""
    return link_components(table(spark, folder, "documents"), "doc_id", "text")


def select_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document, and whether it reads like documents labelled as good."""
    good = table(spark, folder, "labels").filter("quality = 1 and toxic = 0")
    judged = judge_documents(table(spark, folder, "documents"), good, "doc_id", "text")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "score")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is good, by a model trained on the votes of simple labellers."""
    scored = score_documents(table(spark, folder, "documents").select("doc_id", "text"), "text")
    return scored.select("doc_id", F.col("quality").alias("score"), (F.col("quality") >= THRESHOLD).alias("kept"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    held_out = fold("doc_id", 3) == 1
    documents = table(spark, folder, "documents")
    model = learn_languages(documents.filter(~held_out), "text", "lang")
    found = identify_languages(documents.select("doc_id", held_out.alias("held_out"), "text"), F.col("text"), model)
    return found.select("doc_id", "held_out", F.col("language").alias("lang_pred"),
                        F.col("language_share").alias("score"), "spans")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    held_out = fold("doc_id", 5) == 0
    documents = table(spark, folder, "documents")
    model = learn_toxicity(documents, table(spark, folder, "labels").filter(~held_out), "doc_id", "text", "toxic", "lang")
    scored = score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), F.col("text"), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under the shared folder and list them as read back from the archives."""
    pages, path = table(spark, folder, "pages"), Workspace(spark, "archives").folder("pages")
    write_archives(pages, path, "page_id", "url", "html", ARCHIVE_DATE)
    return resolve_pages(read_archives(spark, path), pages.schema["page_id"].dataType.simpleString())


def rearrange_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged for learning to fill in its middle, as digests of the result and of the text restored from it."""
    arranged = fill_in_middle(table(spark, folder, "documents").select("doc_id", "text"), F.col("doc_id"), F.col("text"))
    return arranged.select(
        "doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"), F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def embedding_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings as whole numbers; null where a component is missing or not finite."""
    return table(spark, folder, "embeddings").select("vec_id", "label", scaled_vector(F.col("embedding"), VECTOR_SCALE).alias("vector"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding."""
    vectors = embedding_vectors(spark, folder)
    return top_matches(vectors.filter("vec_id % 50 = 0"), vectors, "vec_id", "vector", 5)


def mine_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; a seventh of the labels are moved on by one, as wrong labels to mine against."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = embedding_vectors(spark, folder).withColumn("label", moved)
    return mine_hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors, "vec_id", "label", "vector")
