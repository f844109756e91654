"""From raw documents to training sequences: filter, deduplicate, pseudonymise and pack.

``run(spark, folder)`` applies STAGES to ``folder/documents.parquet`` in turn. Every
stage takes what its predecessor kept and is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm import quality_neighbours, toxicity
from loomstar.session import stored
from loomstar.llm.labelled import learnt, with_score
from loomstar.llm.near_duplicates import Matching, near_duplicates
from loomstar.llm.packing import packed_documents
from loomstar.llm.pseudonyms import pseudonymised
from loomstar.llm.queries import pseudonym_key, tokenizer_file

LEAST_QUALITY = 0.3
MOST_TOXIC = 0.5


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    most = {1: quality_neighbours.MOST_GOOD, 0: quality_neighbours.MOST_BAD}
    model, kinds = learnt(docs, spark.read.parquet(f"{folder}/labels.parquet"), "quality", most, quality_neighbours.fit)
    if kinds < 2:  # nothing to tell good from bad by
        return docs
    return with_score(docs, model.scores, "__score").where(F.col("__score") >= LEAST_QUALITY).select(*docs.columns)


def not_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    most = {1: toxicity.MOST_TOXIC, 0: toxicity.MOST_CLEAN}
    model, kinds = learnt(docs, spark.read.parquet(f"{folder}/labels.parquet"), "toxic", most, toxicity.fit)
    if kinds < 2:
        return docs
    return with_score(docs, model.scores, "__score").where(F.col("__score") < MOST_TOXIC).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id.

    Rows that share an id belong to one document: they stay or go together, and of those
    that repeat the same text one stays. Rows without an id are documents of their own;
    in this stage they have ids counted down from the greatest, so copies with an id stay first.
    """
    last = F.lit((1 << 63) - 1)
    unnamed = docs.where("doc_id is null").withColumn("__id", last - F.monotonically_increasing_id())
    named = docs.where("doc_id is not null").withColumn("__id", F.col("doc_id").cast("long"))
    named = named.unionByName(stored(unnamed, "documents_without_id"))
    compared = named.select(F.col("__id").alias("doc_id"), "text")
    found = near_duplicates(compared, Matching(words=5, percent=80))
    found = found.groupBy("doc_id").agg(F.min("kept").alias("kept"), F.count("*").alias("n_rows"))
    marked = stored(found.where("not kept or n_rows > 1").withColumnRenamed("doc_id", "__id"), "copies")
    repeated = named.join(marked.where("kept"), "__id", "left_semi").dropDuplicates(["__id", "text"])
    return named.join(marked, "__id", "left_anti").unionByName(repeated).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with pseudonyms for personal numbers, dates and addresses."""
    return pseudonymised(docs, pseudonym_key(spark)).select(*docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return packed_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
