"""From raw documents to packed training sequences, one written stage after the other.

Every stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before it kept. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import disclosure, jaccard_join, language_id, packing, repeated_passages
from orderlake.llm.batches import bound_batches
from orderlake.llm.jobs import tokenizer_file
from orderlake.llm.staging import one_row_per_document, staged
from orderlake.sources.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter and those whose language is a guess (less than even odds).

    If no document names its language there is none to learn, and only those without a letter are dropped.
    Rows that share a ``doc_id`` become one here, so that no later stage takes a document for its own copy.
    """
    bound_batches(spark)
    docs = one_row_per_document(docs)
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language = model.predict(F.col("text"))
    return docs.filter((language["lang"] != language_id.UNDETERMINED) & (language["score"] >= 0.5))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents linked by a similarity of 0.8 on five-word shingles, keep the one with the smallest id."""
    docs = one_row_per_document(docs)
    groups = jaccard_join.similar_documents(docs, length=5, percent=80)
    kept = staged(groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id"), "kept-documents")
    return docs.join(kept, "doc_id", "left_semi")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out passages of over 50 words that occur elsewhere; drop documents that are nothing else."""
    return _recount(repeated_passages.remove_long_repeats(docs, more_than=50).filter(F.length(F.trim("text")) > 0))


def sanitise_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal identifiers, and the terms that would give them away."""
    return _recount(disclosure.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in sequences of at most 4096, one row per piece of a document.

    Workers remember fewer words than packing alone would let them, to leave the executors' memory to the
    stages before.
    """
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        return packing.pack_documents(docs, file.read(), end_id=2, with_ids=True, known_chunks=100_000)


STAGES = [
    ("language identification", keep_known_languages),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("personal data", sanitise_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
