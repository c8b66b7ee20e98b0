"""Quality rules: repeated words and lines, and how far a text's make-up is from that of the known languages."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch.llm.shared import saved, shingle_hashes, words
from daybatch.sources.tables import load

#: A language's common words are its most frequent ones until they cover this share of its texts; a rarer one than RARE isn't common.
COVERED, RARE = 0.35, 1e-4
#: Fewest words of a text whose characters, and whose common words, say anything.
ENOUGH_FOR_CHARACTERS, ENOUGH_FOR_WORDS = 20, 60
#: Largest Jensen-Shannon distance (0 to 1) of characters from a language.
FAR_CHARACTERS = 0.27
#: How much nearer than a text without common words a text must be, as a share of what is usual for its length.
FAR_WORDS = 0.4
#: With half the usual share of common words a short text can still be far by chance; it is near up to so many times the distance without any.
BY_CHANCE = 1.1
#: Own texts of like length that say what is usual, and from which part of the distance without common words on they are no nearer.
ENOUGH_TEXTS, NO_NEARER = 5, 0.95
#: Classes of length, two for each doubling from ENOUGH_FOR_WORDS on.
LENGTHS = 32
#: Classes of characters: everything else outside white space is the last one.
CLASSES = {"lower": r"\P{Ll}+", "upper": r"\P{Lu}+", "digit": r"\P{Nd}+", "mark": r"[^.,;:!?'\"()\-]+"}


def measured(documents: DataFrame, width: int = 5) -> DataFrame:
    """Add what the rules go by: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, characters and lower_words.

    ``characters`` counts the characters of words by class, ``lower_words``
    lists the text's words in lower case.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_class = [F.length(F.regexp_replace(text, others, "")).cast("long") for others in CLASSES.values()]
    hashed = (
        documents.withColumn("_words", words(F.col("text")))
        .withColumn("_lines", lines)
        .withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_windows", F.when(F.size("_hashes") >= width, shingle_hashes(F.col("_hashes"), width)))
    )
    # Most texts repeat no window; only the others are looked at place by place.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    at = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    around = hashed.withColumn("_places", F.when(repeats, F.sort_array(at)))
    places = F.col("_places")
    twice = F.filter(
        places,
        lambda p, i: F.coalesce(p["hash"] == F.get(places, i - 1)["hash"], F.lit(False))
        | F.coalesce(p["hash"] == F.get(places, i + 1)["hash"], F.lit(False)),
    )
    found = around.withColumn("_twice", F.sort_array(F.transform(twice, lambda p: p["at"])))
    # Each repeated window adds its words up to where the next one begins.
    added = F.transform(
        "_twice", lambda p, i: F.least(F.lit(width), F.coalesce(F.get(F.col("_twice"), i + 1) - p, F.lit(width)))
    )
    return (
        found.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(added, F.lit(0), lambda n, a: n + a), F.lit(0)).cast("long"))
        .withColumn("characters", F.array(*by_class))
        .withColumn("lower_words", F.transform("_words", F.lower))
        .drop("_words", "_lines", "_hashes", "_windows", "_places", "_twice")
    )


def common_words(documents: DataFrame) -> dict[str, dict[str, float]]:
    """For each lang its most frequent words that together cover COVERED of all its words, with their shares."""
    own = documents.filter("lang is not null").select("lang", words(F.lower("text")).alias("words"))
    totals = own.groupBy("lang").agg(F.sum(F.size("words")).alias("total"))
    counts = own.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count()
    shares = counts.join(F.broadcast(totals), "lang").select("lang", "word", (F.col("count") / F.col("total")).alias("share"))
    before = Window.partitionBy("lang").orderBy(F.desc("share"), "word").rowsBetween(Window.unboundedPreceding, -1)
    # At most 1 / RARE words of a language reach the window.
    covered = shares.filter(F.col("share") >= RARE).withColumn("before", F.coalesce(F.sum("share").over(before), F.lit(0.0)))
    found: dict[str, dict[str, float]] = {}
    for r in covered.filter(F.col("before") < COVERED).collect():
        found.setdefault(r.lang, {})[r.word] = r.share
    return found


def _part(share: Column, other: Column) -> Column:
    """What one class adds to the Jensen-Shannon divergence of two histograms, in bits."""
    middle = (share + other) / 2

    def against(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / middle)).otherwise(0.0)

    return (against(share) + against(other)) / 2


def _distance(pairs: Column) -> Column:
    """Jensen-Shannon distance from 0 to 1 of two histograms, given as an array of their shares."""
    divergence = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + _part(p["own"], p["other"]))
    return F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), divergence)))


def _pair(own: Column, other: Column) -> Column:
    return F.struct(own.alias("own"), other.alias("other"))


def _word_distances(runs: DataFrame, common: dict[str, dict[str, float]]) -> DataFrame:
    """(_row, _by_words, _common): the longer texts' distances from each language's word shares, and their shares of its common words.

    All words that aren't common in a language are one more class of its
    histogram. A common word that the text lacks adds half its share, so only
    the words that the text has are looked up.
    """
    spark = runs.sparkSession
    vocabulary = sorted({w for shares in common.values() for w in shares})
    table = spark.createDataFrame(
        [(w, [shares.get(w, 0.0) for shares in common.values()]) for w in vocabulary], "word string, shares array<double>"
    )
    long = runs.filter(F.col("n_words") >= ENOUGH_FOR_WORDS)
    each = long.select("_row", "n_words", F.explode_outer("_counts").alias("_count")).select(
        "_row", F.col("_count.word").alias("word"), (F.col("_count.count") / F.col("n_words")).alias("own")
    )
    sums = []
    for i in range(len(common)):
        share = F.col("shares")[i]
        sums.append(F.sum(F.when(share > 0, F.col("own")).otherwise(0.0)).alias(f"own{i}"))
        sums.append(F.sum(F.when(share > 0, _part(F.col("own"), share) - share / 2).otherwise(0.0)).alias(f"met{i}"))
    distances = []
    for i, shares in enumerate(common.values()):
        covered = sum(shares.values())
        rest = _part(F.greatest(F.lit(0.0), 1 - F.col(f"own{i}")), F.lit(max(0.0, 1 - covered)))
        distances.append(F.sqrt(F.greatest(F.lit(0.0), F.least(F.lit(1.0), covered / 2 + F.col(f"met{i}") + rest))))
    return each.join(F.broadcast(table), "word", "left").groupBy("_row").agg(*sums).select(
        "_row", F.array(*distances).alias("_by_words"), F.array(*[F.col(f"own{i}") for i in range(len(common))]).alias("_common")
    )


def _without_common(shares: dict[str, float]) -> float:
    """The distance from a language of a text that has none of its common words."""
    covered = sum(shares.values())
    rest = max(0.0, 1 - covered)
    return math.sqrt((covered + math.log2(2 / (1 + rest)) + (rest * math.log2(2 * rest / (1 + rest)) if rest else 0.0)) / 2)


def _usual(rows: DataFrame, common: dict[str, dict[str, float]]) -> dict[str, list[float]]:
    """For each language and class of length the median distance of its own texts, as a part of that without common words.

    With too few such texts it is that of shorter ones, which are never as
    near, then the largest of the other languages, then 1.
    """
    own = F.get("_by_words", F.array_position(F.array(*map(F.lit, common)), F.col("lang")).cast("int") - 1)
    medians = (
        rows.filter("lang is not null and _by_words is not null")
        .groupBy("lang", "_length")
        .agg(F.percentile_approx(own, 0.5, 1000).alias("distance"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= ENOUGH_TEXTS)
        .collect()
    )
    seen = {(r.lang, r._length): r.distance / _without_common(common[r.lang]) for r in medians if r.lang in common}
    found = {}
    for lang in common:
        found[lang] = []
        for length in range(LENGTHS):
            shorter = [seen[lang, k] for k in range(length, -1, -1) if (lang, k) in seen]
            others = [part for (_, k), part in seen.items() if k == length]
            found[lang].append(min(1.0, shorter[0] if shorter else max(others, default=1.0)))
    return found


def judged(documents: DataFrame) -> DataFrame:
    """Add the counts, base_failed, the distances from the nearest language, and kept.

    The languages' histograms of common words and of character classes are
    those of all ``documents`` with a lang. A text is kept if it has at least
    10 words, at most a fifth of them in repeated windows, and is near one
    language in both histograms. How near its words must be follows from that
    language's own texts of like length. Where those are no nearer than a text
    without common words, as in a language written without spaces, words can't
    tell, and the language speaks only for texts that have its lang or none. A
    text of fewer words than a histogram needs isn't judged by it; without any
    language only the counts decide.

    Null, empty and blank texts have no words and fail.
    """
    common = common_words(documents)
    vocabulary = sorted({w for shares in common.values() for w in shares})
    known = F.filter("lower_words", lambda w: w.isin(vocabulary)) if vocabulary else F.array().cast("array<string>")
    counted = measured(documents).withColumn("_known", F.sort_array(known)).drop("lower_words")
    ends = F.filter(
        F.transform(
            "_known",
            lambda w, i: F.when(F.coalesce(F.get(F.col("_known"), i + 1) != w, F.lit(True)), F.struct(w.alias("word"), (i + 1).alias("end"))),
        ),
        F.isnotnull,
    )
    each = F.transform(
        "_ends", lambda e, i: F.struct(e["word"].alias("word"), (e["end"] - F.coalesce(F.get(F.col("_ends"), i - 1)["end"], F.lit(0))).alias("count"))
    )
    ended = counted.withColumn("_ends", ends).withColumn("_row", F.monotonically_increasing_id())
    runs = saved(ended.drop("_known", *({"text"} & set(documents.columns))), "text-measures").withColumn("_counts", each)

    sizes = [F.col("characters")[i] for i in range(len(CLASSES))]
    rest = F.greatest(F.lit(0), F.col("word_chars") - sum(sizes))
    makeup = [F.sum(c).alias(f"c{i}") for i, c in enumerate([*sizes, rest])]
    languages = runs.filter("lang is not null").groupBy("lang").agg(F.sum("word_chars").alias("all"), *makeup).filter("all > 0").collect()
    by_characters = {
        r.lang: _distance(F.array(*[_pair(c / F.col("word_chars"), F.lit(r[f"c{i}"] / r["all"])) for i, c in enumerate([*sizes, rest])]))
        for r in languages
    }
    # A language of which no word is common has no histogram of words.
    common = {r.lang: common.get(r.lang, {}) for r in languages}
    length = F.least(F.lit(LENGTHS - 1), F.floor(2 * F.log2(F.col("n_words") / ENOUGH_FOR_WORDS))).cast("int")
    rows = runs.drop("_ends", "_counts").withColumn("_length", F.when(F.col("n_words") >= ENOUGH_FOR_WORDS, length))
    near = F.lit(not languages)
    if languages:
        distances = saved(_word_distances(runs, common), "word-distances")
        rows = rows.join(distances, "_row", "left")
        usual = _usual(rows, common)
        rows = rows.withColumn("_by_characters", F.when(F.col("n_words") >= ENOUGH_FOR_CHARACTERS, F.array(*by_characters.values())))
        for i, (lang, shares) in enumerate(common.items()):
            limits = [_without_common(shares) * (1 - FAR_WORDS * (1 - part)) if part < NO_NEARER else None for part in usual[lang]]
            limit = F.get(F.array(*[F.lit(x).cast("double") for x in limits]), F.col("_length"))
            own = F.coalesce(F.col("lang"), F.lit(lang)) == lang
            by_chance = (F.col("_common")[i] >= sum(shares.values()) / 2) & (F.col("_by_words")[i] <= BY_CHANCE * _without_common(shares))
            by_words = F.col("_length").isNull() | F.coalesce((F.col("_by_words")[i] <= limit) | (limit.isNotNull() & by_chance), own)
            by_makeup = (F.col("n_words") < ENOUGH_FOR_CHARACTERS) | (F.col("_by_characters")[i] <= FAR_CHARACTERS)
            near = near | (by_words & by_makeup)
    else:
        rows = rows.withColumns({"_by_words": F.array().cast("array<double>"), "_by_characters": F.array().cast("array<double>")})
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (
        rows.withColumn("character_distance", F.array_min("_by_characters"))
        .withColumn("word_distance", F.array_min("_by_words"))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~base_failed & near)
        .drop("_row", "_length", "_by_words", "_common", "_by_characters", "characters")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality rules' counts and verdict for every document."""
    return judged(load(spark, sf_dir, "documents").select("doc_id", "text", "lang")).drop("lang")
