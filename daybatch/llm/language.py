"""Language identification by the nearest of several n-gram centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybatch.sources.tables import load

#: Places of an n-gram vector.
PLACES = 4096
#: Labelled documents of a language that its centroids are fitted on, at about this many.
SAMPLE = 300
#: Centroids of a language.
CENTROIDS = 3
#: Share of the usual cosine of texts of like length below which a text is rejected.
NEARNESS = 0.5
#: Fewest n-grams of a text that can be rejected for its cosine; of fewer, too much is chance.
ENOUGH = 64
UNKNOWN = "und"

#: Lower-case bytes with every ASCII byte but the letters as a space.
_LETTERS = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def ngrams(text: str | None) -> np.ndarray:
    """How often the text's byte trigrams fall on each place; white space, digits and marks are word ends."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(_LETTERS).split()
    if not words:
        return np.zeros(PLACES, np.int64)
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    codes = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(20), minlength=PLACES)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def length_class(counts: np.ndarray) -> np.ndarray:
    """Texts with like numbers of n-grams, by doubling, as few n-grams are never as near as many."""
    return np.minimum(np.log2(counts.sum(axis=1) + 1), 15).astype(int)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, the centroids with their languages, and the least cosine by length class."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.weights)

    def classify(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred, score (the cosine) and rejected of each text, a few hundred at a time."""
        parts = [self._classify(texts.iloc[at : at + 256]) for at in range(0, len(texts), 256)]
        return pd.concat(parts, ignore_index=True) if parts else self._classify(texts)

    def _classify(self, texts: pd.Series) -> pd.DataFrame:
        known = np.array([has_letter(t) and bool(self.languages) for t in texts], bool)
        counts = np.array([ngrams(t) for t in texts]).reshape(len(texts), PLACES)
        if known.any():
            cosines = self.vectors(counts) @ self.centroids.T
            near, best = cosines.max(axis=1), cosines.argmax(axis=1)
        else:
            near, best = np.zeros(len(texts)), np.zeros(len(texts), int)
        score = np.where(known, near.clip(0, 1), 0.0)
        names = np.where(known, np.array([*self.languages, UNKNOWN], object)[best], UNKNOWN)
        rejected = ~known | (score < self.least[length_class(counts)])
        return pd.DataFrame({"lang_pred": names, "score": score.astype(float), "rejected": rejected})


def cluster(vectors: np.ndarray, clusters: int, steps: int = 12) -> np.ndarray:
    """Unit centroids by spherical k-means, begun with vectors that are far from each other."""
    chosen = [_unit(vectors.mean(axis=0, keepdims=True))[0]]
    for _ in range(clusters - 1):
        chosen.append(vectors[(vectors @ np.array(chosen).T).max(axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(steps):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.array([vectors[nearest == c].mean(axis=0) if (nearest == c).any() else centroids[c] for c in range(len(centroids))])
        centroids = _unit(centroids)
    return centroids


def fit(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CENTROIDS) -> LanguageModel:
    """Learn from rows with doc_id, text and lang; those without a lang or a letter don't count.

    The document frequencies come from all rows. The centroids come from about
    ``sample`` documents of each language, chosen by a hash of doc_id, and each
    language is clustered by a task of its own.
    """
    labelled = labelled.select("doc_id", "text", "lang").filter("lang is not null and text is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, rows = np.zeros(PLACES, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found += ngrams(text) > 0
            rows += len(batch)
        yield pd.DataFrame({"place": np.arange(-1, PLACES), "documents": np.concatenate(([rows], found))})

    totals = (
        labelled.select("text")
        .mapInPandas(frequencies, "place int, documents long")
        .groupBy("place")
        .agg(F.sum("documents").alias("documents"))
        .toPandas()
        .set_index("place")["documents"]
        .reindex(range(-1, PLACES), fill_value=0)
        .to_numpy()
    )
    weights = (np.log((1 + totals[0]) / (1 + totals[1:])) + 1).astype(np.float32)

    def centroids(batch: pd.DataFrame) -> pd.DataFrame:
        counts = np.array([ngrams(t) for t in batch["text"]])
        counts = counts[counts.any(axis=1)]
        if not len(counts):
            return pd.DataFrame(columns=["lang", "centroid", "cosines"])
        vectors = _unit(np.log1p(counts) * weights)
        found = cluster(vectors, min(clusters, len(vectors)))
        nearest = (vectors @ found.T).max(axis=1)
        sizes = length_class(counts)
        usual = np.array([np.median(nearest[sizes == c]) if (sizes == c).sum() > 4 else np.nan for c in range(16)])
        return pd.DataFrame(
            {
                "lang": batch["lang"].iloc[0],
                "centroid": [c.astype(np.float32).tobytes() for c in found],
                "cosines": usual.astype(np.float32).tobytes(),
            }
        )

    shares = labelled.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    rows = (
        labelled.join(F.broadcast(shares), "lang")  # one row for each language; only the sample is shuffled
        .filter(chance < F.col("share"))
        .groupBy("lang")
        .applyInPandas(centroids, "lang string, centroid binary, cosines binary")
        .toPandas()
        .sort_values(["lang", "centroid"])
    )
    usual = np.array([np.frombuffer(c, np.float32) for c in rows["cosines"]]).reshape(-1, 16)
    least = np.zeros(16)
    for c in range(int(np.log2(ENOUGH)), 16):
        seen = usual[~np.isnan(usual[:, c]), c]
        least[c] = NEARNESS * seen.min() if len(seen) else least[c - 1]  # without a sample, as for shorter texts
    table = np.array([np.frombuffer(c, np.float32) for c in rows["centroid"]]).reshape(-1, PLACES)
    return LanguageModel(weights, rows["lang"].tolist(), table, least)


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred, score and rejected to documents, judged by their whole texts alone.

    A text without a letter, null and empty ones included, is ``und``, has
    score 0 and is rejected. So is one that is too far from every centroid for
    its length, such as a word repeated throughout; it still names the nearest
    language. Without a labelled document everything is ``und``.
    """
    classify = F.pandas_udf(model.classify, "lang_pred string, score double, rejected boolean")
    return documents.withColumn("_language", classify("text")).select(*documents.columns, "_language.*")


def held_out(documents: DataFrame) -> DataFrame:
    """Add held_out: a third of the documents, by a checksum of doc_id, that no model may learn from."""
    return documents.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))


def in_known_languages(documents: DataFrame) -> DataFrame:
    """The documents whose language is recognised, learned from those of them that have a lang."""
    model = fit(held_out(documents).filter("not held_out"))
    return identify(documents, model).filter("not rejected").select(documents.columns)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    documents = held_out(load(spark, sf_dir, "documents"))
    model = fit(documents.filter("not held_out"))
    return identify(documents.select("doc_id", "text", "held_out"), model).drop("text")
