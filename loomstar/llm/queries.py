"""One function per job, taking ``(spark, folder)``; ``folder`` holds ``<table>.parquet`` files.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomstar.llm.line_quality import quality_rules
from loomstar.llm.near_duplicates import Matching, near_duplicates
from loomstar.llm.packing import packed_documents
from loomstar.llm.pseudonyms import pseudonymised
from loomstar.llm.quality_neighbours import quality_scores
from loomstar.llm.sharding import in_shards
from loomstar.llm.similar_embeddings import similar_embeddings
from loomstar.llm.token_lengths import context_totals, length_histogram
from loomstar.llm.token_trees import round_trip_digests
from loomstar.llm.toxicity import toxicity_scores
from loomstar.llm.whitening import whitened_embeddings

# Anyone who knows the key can link pseudonyms back: set your own with this Spark setting.
KEY_SETTING, EXAMPLE_KEY = "spark.loomstar.pseudonymKey", "example key"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_SETTING, EXAMPLE_KEY)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    documents = _table(spark, folder, "documents")
    return context_totals(length_histogram(documents, tokenizer_file("byte_bpe_50k.tiktoken")))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors of equal label with a cosine of at least 0.98, and the groups they form."""
    return similar_embeddings(_table(spark, folder, "embeddings"), cosine=0.98)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return pseudonymised(_table(spark, folder, "documents"), pseudonym_key(spark))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip_digests(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The documents as pieces of training sequences of at most 2048 tokens."""
    return packed_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85% of their three-word shingles, directly or through others."""
    return near_duplicates(_table(spark, folder, "documents"), Matching(words=3, percent=85))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, share of content lines and verdict for every document."""
    return quality_rules(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by its nearest labelled neighbours."""
    return quality_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in 40 shards of nearly equal bytes, with a checksum of every text."""
    checksum = F.crc32(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")).alias("text_crc32")
    dealt = in_shards(_table(spark, folder, "documents"), 40, checksum)
    law, grown = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return dealt.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their eight strongest components, each of unit variance."""
    whitened = whitened_embeddings(_table(spark, folder, "embeddings"), most=8)
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))  # NULL beyond 64 bits
