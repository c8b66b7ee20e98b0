"""Mixing sources to target weights: how many words to take of every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch.llm.shared import WORD, running_total, saved
from daybatch.sources.tables import load


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD + "+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3) -> DataFrame:
    """(source, source_size, target): how many words the mix takes of each source.

    The mix is as large as all sources together. The sources, by code point
    and null last, have the given weights in turn. A source gives at most
    ``epochs`` times its size; what is above goes to the others by weight.

    With the share of one unit of weight as the level, the sources that are
    full at that level are those with the least size for their weight. So one
    pass in this order finds the level: it rises with every full source and
    would fall with the next one.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source"))
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    used = epochs * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = (F.sum("source_size").over(everything) - used) / open_weight
    return (
        weighed.withColumn("level", level)
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source",
            "source_size",
            F.least(epochs * F.col("source_size").cast("double"), F.col("weight") * F.col("level")).alias("target"),
        )
    )


def mix(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = 17) -> DataFrame:
    """Add source_size, target and taken to rows with doc_id, source and size.

    Each source's documents are ordered by a hash of seed and doc_id and taken
    whole as often as the target holds them all; the rest of the target is cut
    from the front of the order, at the exact word. ``taken`` counts words,
    repeats included, and is never above ``epochs`` times the size.

    A null source is a source of its own, a null doc_id is ordered like any
    other, equal rows are separate documents, and no rows give no rows.
    """
    targets = source_targets(sizes, weights, epochs).withColumnRenamed("source", "_source")
    ordered = running_total(
        sizes.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id")), ["source"], "_key", ["doc_id", "size"], F.col("size"), "_before"
    )
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.col("_budget") - F.col("_whole") * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_before")))
    return (
        ordered.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_budget", budget)
        .withColumn("_whole", whole)
        .withColumn("taken", (F.col("_whole") * F.col("size") + part).cast("long"))
        .select(*sizes.columns, "source_size", "target", "taken")
    )


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), epochs: int = 3, seed: int = 17) -> DataFrame:
    """The mix itself: each document's row as often as it is taken.

    The one document of a source that the budget cuts is given with its first
    words up to the cut, white space and line breaks included. Documents without words
    weigh nothing and stay once. Rows equal in doc_id, source and size are taken
    alike. Columns are those of ``documents``; n_chars,
    if there is one, follows the text.
    """
    columns = documents.columns
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    taken = (
        mix(sizes, weights, epochs, seed)
        .groupBy("doc_id", "source", "size")
        .agg(F.max("taken").alias("_taken"))
        .select(F.col("doc_id").alias("_doc_id"), F.col("source").alias("_source"), F.col("size").alias("_size"), "_taken")
        .withColumn("_whole", F.when(F.col("_size") == 0, 1).otherwise(F.floor(F.col("_taken") / F.greatest("_size", F.lit(1)))))
        .withColumn("_cut", F.col("_taken") - F.col("_whole") * F.col("_size"))
        .filter("_whole > 0 or _cut > 0")
    )
    same = (
        F.col("doc_id").eqNullSafe(F.col("_doc_id"))
        & F.col("source").eqNullSafe(F.col("_source"))
        & (word_count(F.col("text")) == F.col("_size"))
    )
    copies = F.concat(
        F.array_repeat(F.lit(-1).cast("long"), F.col("_whole").cast("int")),
        F.when(F.col("_cut") > 0, F.array("_cut")).otherwise(F.array().cast("array<long>")),
    )
    # Split after every word, so that the white space before a word stays with it.
    words = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("_words") < 0, F.col("text")).otherwise(F.array_join(F.slice(words, F.lit(1), F.col("_words").cast("int")), ""))
    out = documents.join(taken, same).withColumn("_words", F.explode(copies)).withColumn("text", text)
    if "n_chars" in columns:
        n_chars = F.when(F.col("_words") < 0, F.col("n_chars")).otherwise(F.length("text"))
        out = out.withColumn("n_chars", n_chars.cast(documents.schema["n_chars"].dataType))
    return out.select(columns)


def mixed_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words to take of each of the documents when their sources are mixed by weight."""
    documents = load(spark, sf_dir, "documents")
    sizes = saved(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mix(sizes).select("doc_id", "size", "source_size", "target", "taken")
