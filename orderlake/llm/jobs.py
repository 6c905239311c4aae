"""The subpackage's operators applied to a folder of tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    archives,
    collision_search,
    disclosure,
    filter_audit,
    importance,
    jaccard_join,
    language_id,
    packing,
    piece_codec,
    pivot_search,
    repeated_passages,
    url_filter,
)
from orderlake.llm.batches import bound_batches
from orderlake.sources.tables import read_table

URL_RULES = (
    url_filter.Rule("net", "/", url_filter.BLOCK),
    url_filter.Rule("example.net", "/en/", url_filter.ALLOW),
    url_filter.Rule("example.com", "/de/", url_filter.BLOCK),
    url_filter.Rule("org", "/fr/", url_filter.ALLOW),
)


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_documents(spark: SparkSession, tables_dir: str, *others: str) -> DataFrame:
    """Ids and texts of all documents, and any ``others`` of their columns."""
    bound_batches(spark)
    return read_table(spark, tables_dir, "documents").select("doc_id", "text", *others)


def find_disclosures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that reveal it."""
    return disclosure.report_disclosures(read_documents(spark, tables_dir))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return language_id.identify_languages(read_documents(spark, tables_dir, "lang"))


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for the URL of every page."""
    return url_filter.filter_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, decoded again to check them."""
    with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return piece_codec.encode_documents(read_documents(spark, tables_dir), model)


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens."""
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    return packing.pack_documents(read_documents(spark, tables_dir), tokenizer_json, end_id=2)


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document weighed by its likeness to good, harmless text, and half of them selected."""
    labels = read_table(spark, tables_dir, "labels")
    good = labels.filter((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0))
    return importance.resample(read_documents(spark, tables_dir), good.select("doc_id"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of one in a hundred, by Euclidean distance."""
    return collision_search.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products for one vector in fifty."""
    return pivot_search.highest_products(read_table(spark, tables_dir, "embeddings"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.similar_documents(read_documents(spark, tables_dir))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when passages of 400 bytes that occur elsewhere are removed."""
    return repeated_passages.report_repeats(read_documents(spark, tables_dir))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from the documents of each language, in every order."""
    return filter_audit.audit_filters(read_documents(spark, tables_dir, "lang"), read_table(spark, tables_dir, "labels"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive, as the archives' index lists it."""
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "archive", "offset", "length"]
    bound_batches(spark)
    return archives.archive_pages(read_table(spark, tables_dir, "pages")).select(*columns)
