"""From raw documents to packed training sequences.

Each stage works on all that the one before kept. A stage is a function of the session, the
documents and the folder of source tables; all but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from flowload.llm import exact, packing, passages, quality, simhash
from flowload.llm.tables import stored
from flowload.session import read_table


def keep_content(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the repetition limits and are mostly content, not boilerplate."""
    model = quality.fit(docs, read_table(spark, source_dir, "labels"))
    return quality.with_quality(docs, model, name="_quality").where("_quality.kept").drop("_quality")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document for each distinct text, the one with the largest identifier."""
    return exact.drop_copies(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest identifier.

    Documents without identifier cannot be chosen between, and stay.
    """
    groups = simhash.near_duplicates(docs, shingle=3, max_bits=3)
    staying = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_staying"))
    return docs.join(staying, docs.doc_id == F.col("_staying"), "left_semi").unionByName(docs.where("doc_id IS NULL"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents without passages that an earlier one has; ``n_chars`` follows the new text."""
    return (passages.drop_repeated_passages(docs, spans="_removed").drop("_removed")
            .withColumn("n_chars", F.char_length("text").cast("long")))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("quality rules", keep_content),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is stored and read again."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
