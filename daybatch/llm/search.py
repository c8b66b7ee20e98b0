"""Ranked lexical search: the documents that score highest for each query, found exactly with ball trees.

A document's score for a query is an inner product: the weights of the query's
terms times how much of the document each term makes up. Each task keeps its
documents' vectors in ball trees. No document in a ball scores higher than the
ball's centre and radius allow, so balls that can't reach the best ten so far
are passed over, and only what is left is scored, in whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybatch.llm.shared import saved
from daybatch.sources.tables import load

#: Documents of a tree and, at most, of a leaf.
TREE, LEAF = 8192, 64
#: Characters of the queries that are searched for together, which bounds the number of terms.
BLOCK = 1 << 16

# Terms are runs of ASCII letters and digits and all characters beyond ASCII; only A-Z are lower-cased.
_TERMS = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERMS).split()


def vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n, terms, counts): each document's number of terms, and those of the vocabulary that it has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.get
        for batch in batches:
            sizes, found, counts, ends = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                words = terms(text)
                own = np.fromiter((i for i in map(number, words) if i is not None), np.int32)
                distinct, times = np.unique(own, return_counts=True)
                sizes.append(len(words))
                found.append(distinct)
                counts.append(times)
                ends.append(ends[-1] + len(distinct))
            if sizes:
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(x).astype(np.int32)) for x in (found, counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")


@dataclass
class Rows:
    """Sparse vectors: row i has values[starts[i]:starts[i + 1]] in the columns of the same places."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, order: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[order]
        starts = np.concatenate(([0], np.cumsum(sizes)))
        at = np.arange(starts[-1]) + np.repeat(self.starts[:-1][order] - starts[:-1], sizes)
        return Rows(starts, self.columns[at], self.values[at])

    def sums(self, each: np.ndarray) -> np.ndarray:
        """One number a value, summed by row. Every row has a value."""
        return np.add.reduceat(each, self.starts[:-1])


@dataclass
class Tree:
    """A complete binary tree of balls: the children of ball b are 2b + 1 and 2b + 2, and its leaves are the last ones."""

    order: np.ndarray
    edges: np.ndarray
    centres: np.ndarray
    radii: np.ndarray


def ball_tree(rows: Rows, width: int, leaf: int = LEAF) -> Tree:
    """Halve the rows again and again by how near they are to the one that lies farthest out."""
    count = len(rows.starts) - 1
    depth = max(0, math.ceil(math.log2(count / leaf)))
    of_value = np.repeat(np.arange(count), np.diff(rows.starts))
    squares = rows.sums(rows.values**2)
    ball = np.zeros(count, np.int64)
    order = np.arange(count)
    centres, radii = [], []
    for level in range(depth + 1):
        balls = 1 << level
        sizes = np.bincount(ball, minlength=balls)
        place = ball[of_value] * width + rows.columns
        centre = np.bincount(place, rows.values, balls * width).reshape(balls, width) / np.maximum(sizes, 1)[:, None]
        apart = squares - 2 * rows.sums(rows.values * centre.ravel()[place]) + (centre**2).sum(axis=1)[ball]
        # Rounding may make a distance too small by a share of the lengths that it is the difference of.
        apart = np.sqrt(np.maximum(apart, 0) + 1e-9 * (squares + 1))
        radius = np.zeros(balls)
        np.maximum.at(radius, ball, apart)
        centres.append(centre)
        radii.append(radius)
        if level < depth:
            farthest = np.lexsort((apart, ball))[np.cumsum(sizes) - 1]
            far = rows.take(farthest)
            pole = np.zeros((balls, width))
            pole[np.repeat(np.arange(balls), np.diff(far.starts)), far.columns] = far.values
            order = np.lexsort((rows.sums(rows.values * pole.ravel()[place]), ball))
            rank = np.arange(count) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            ball[order] = 2 * ball[order] + (2 * rank >= np.repeat(sizes, sizes))
    order = np.argsort(ball, kind="stable")
    edges = np.concatenate(([0], np.cumsum(np.bincount(ball, minlength=1 << depth))))
    return Tree(order, edges, np.concatenate(centres), np.concatenate(radii))


class Best:
    """The highest scores of one query so far, equal ones by lower doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.least = 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate((self.scores, scores[good])), np.concatenate((self.ids, ids[good]))
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]
            if len(first) == self.k:
                self.least = int(self.scores[-1])


def search_tree(rows: Rows, ids: np.ndarray, weights: np.ndarray, scale: np.ndarray, best: list[Best]) -> int:
    """Add a tree's documents to the best of each query; returns how many leaves were scored.

    ``weights`` has a row of whole numbers for each query. Distances are taken
    with each term's values times ``scale``, and the queries' divided by it,
    which leaves the products as they are. The balls' bounds are rounded up.
    """
    scaled = Rows(rows.starts, rows.columns, rows.values * scale[rows.columns])
    tree = ball_tree(scaled, len(scale))
    rows, ids = rows.take(tree.order), ids[tree.order]
    queries = weights / scale
    lengths = np.sqrt((queries**2).sum(axis=1))
    reach = np.sqrt((tree.centres**2).sum(axis=1)) + tree.radii
    bounds = tree.centres @ queries.T + np.outer(tree.radii, lengths) + 1e-9 * np.outer(reach, lengths) + 1
    leaves, scored = len(tree.edges) - 1, 0
    for q, (own, bound) in enumerate(zip(best, bounds.T.tolist())):
        open_balls = [(-bound[0], 0)]
        while open_balls and -open_balls[0][0] >= own.least:
            ball = heapq.heappop(open_balls)[1]
            leaf = ball - leaves + 1
            if leaf < 0:
                for child in (2 * ball + 1, 2 * ball + 2):
                    if bound[child] >= own.least:
                        heapq.heappush(open_balls, (-bound[child], child))
            elif tree.edges[leaf] < tree.edges[leaf + 1]:
                first, last = tree.edges[leaf], tree.edges[leaf + 1]
                starts = rows.starts[first:last]
                part = slice(starts[0], rows.starts[last])
                own.add(np.add.reduceat(rows.values[part] * weights[q][rows.columns[part]], starts - starts[0]), ids[first:last])
                scored += 1
    return scored


def _search_block(documents: DataFrame, queries: list[tuple[int, str]], k: int) -> DataFrame:
    wanted = [Counter(terms(text)) for _, text in queries]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    found = saved(vectors(documents, vocabulary), "term-counts")
    having, total = found.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    spread = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the vocabulary
    worth = np.array([math.floor(1000 * math.log((2 * having + 2) / (2 * spread.get(i, 0) + 1))) for i in range(len(vocabulary))], np.int64)
    weights = np.zeros((len(queries), len(vocabulary)), np.int64)
    for q, own in enumerate(wanted):
        for term, times in own.items():
            weights[q, vocabulary[term]] = times * worth[vocabulary[term]]
    scale = np.maximum(worth, 1).astype(float)
    item_ids = np.array([i for i, _ in queries], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]

        def add(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held).combine_chunks()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy()
            tf = table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
            length = 25 + 75 * table["n"].to_numpy() * having // total
            values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, sizes))
            rows = Rows(np.concatenate(([0], np.cumsum(sizes))), table["terms"].combine_chunks().flatten().to_numpy().astype(np.int64), values)
            search_tree(rows, table["doc_id"].to_numpy(), weights, scale, best)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                held.append(batch.slice(at, TREE))
                if sum(b.num_rows for b in held) >= TREE:
                    add(held)
                    held = []
        if held:
            add(held)
        sizes = [len(b.ids) for b in best]
        made = [np.repeat(item_ids, sizes), np.concatenate([b.ids for b in best]), np.concatenate([b.scores for b in best])]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, made)), ["item_id", "doc_id", "score"])

    return found.filter("doc_id is not null and size(terms) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest score above 0 for each item's text.

    A term weighs more the fewer documents have it, and counts for less in a
    long document. Equal scores are ranked by doc_id. A null text has no terms.
    Rows of ``items`` that are equal in id and text are one item, and
    one without an id isn't searched for. Documents without a doc_id count in the
    statistics but can't be named. Repeated documents are ranked each.

    The items are searched for in blocks of bounded text, each of which reads
    the documents once.
    """
    spark = documents.sparkSession
    items = items.select(F.col("item_id").cast("long"), "text").filter("item_id is not null and text is not null").distinct()
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for block in range(blocks):
        own = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        if any(terms(r.text) for r in own):
            found = found.union(_search_block(documents, [(r.item_id, r.text) for r in own], k))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))
