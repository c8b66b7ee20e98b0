"""From raw documents to packed training sequences: recognised languages, one of each near-duplicate, no repeated
passages, sources mixed by weight, packed with little left over.

Every stage is a function of (spark, docs, sf_dir) and works on all that the
stage before it kept; all but the last return the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from daybatch.llm import language, mixing, packing, repeats, simhash
from daybatch.llm.shared import saved
from daybatch.sources.tables import load

#: Fewest bytes of a repeated passage; more than 50 ordinary words take up more.
PASSAGE = 256


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the learned languages; those that fit none, such as texts without letters, go."""
    return language.in_known_languages(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in at most two bits; documents without a doc_id stay."""
    return simhash.one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that occur again in any of them; a text may become empty."""
    return repeats.without_repeated_passages(docs, PASSAGE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix takes them; the one that a source's budget cuts is shortened."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their ids, and their places in sequences of 4096 ids."""
    return packing.packed_documents(docs, with_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("repeated-passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, each stage's result written and read again."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs
