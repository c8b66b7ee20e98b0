"""Document fingerprints by one-permutation MinHash: how alike two texts are from 128 bytes each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybatch.llm.shared import shingle_hashes, words

#: Bins of a fingerprint, a power of two, and the bits kept of each bin's smallest hash.
BINS, BITS = 128, 8


def with_fingerprint(rows: DataFrame, text: str, name: str, shingle: int = 5) -> DataFrame:
    """Add the fingerprint of the column ``text`` as an array of ``BINS`` numbers below 2 ** ``BITS``.

    Every word shingle is hashed once. The upper bits of the hash name its
    bin, and a bin keeps its smallest hash. An empty bin takes the value of a
    filled one: each bin has its own random order of all bins, the same for
    every text, and the first filled bin in it gives. So two texts that fill
    the same bins borrow from the same ones, independently for each bin.

    A text of fewer words is one shingle. Null, empty and blank texts have no
    shingle and an empty array.
    """
    shift = 64 - (BINS.bit_length() - 1)

    def bin_of(value: Column) -> Column:
        return F.shiftright(value, shift)

    def kept(value: Column) -> Column:
        return value.bitwiseAND(F.lit((1 << BITS) - 1)).cast("short")

    least, bins = F.col("_least"), F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
    first = F.filter(
        F.col("_hashes"), lambda v, i: (i == 0) | (bin_of(v) != bin_of(F.get(F.col("_hashes"), i - 1)))
    )
    filled = F.transform(least, lambda v: F.struct(bin_of(v).alias("bin"), kept(v).alias("value")))

    def lent(empty: Column) -> Column:
        offers = F.transform(least, lambda v: F.struct(F.xxhash64(empty, bin_of(v)).alias("turn"), kept(v).alias("value")))
        return F.struct(empty.alias("bin"), F.array_min(offers)["value"].alias("value"))

    borrowed = F.transform(F.array_except(bins, F.transform(least, bin_of)), lent)
    return (
        rows.withColumn("_words", F.transform(words(F.col(text)), lambda w: F.xxhash64(w)))
        .withColumn("_hashes", shingle_hashes(F.col("_words"), shingle))
        .withColumn("_hashes", F.sort_array("_hashes"))
        .withColumn("_least", first)
        .withColumn("_bins", F.when(F.size("_least") == BINS, filled).when(F.size("_least") > 0, F.sort_array(F.concat(filled, borrowed))))
        .withColumn(name, F.coalesce(F.transform("_bins", lambda b: b["value"]), F.array().cast("array<short>")))
        .select(*rows.columns, name)
    )


def packed(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal, ``BITS`` bits a bin; empty for a text without words."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), BITS // 4, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of the shingles of two texts that they have in common, from 0 to 1.

    Kept bits also agree by chance, once in 2 ** ``BITS`` bins, which is taken
    off. Two texts without words are alike, one without is unlike any other.
    """
    equal = F.size(F.filter(F.zip_with(one, other, lambda a, b: a == b), lambda same: same)) / F.lit(float(BINS))
    chance = 0.5**BITS
    return (
        F.when((F.size(one) == 0) & (F.size(other) == 0), 1.0)
        .when((F.size(one) == 0) | (F.size(other) == 0), 0.0)
        .otherwise(F.greatest(F.lit(0.0), (equal - chance) / (1 - chance)))
    )
