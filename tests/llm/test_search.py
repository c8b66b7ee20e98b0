import math
import random
import re
from collections import Counter

import numpy as np

from daybatch.llm import search
from tests.llm.support import documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, k=10):
    """Every document scored for every item."""
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    having, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    spread = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            score = 0
            for t in plain_terms(text):
                if c[t]:
                    m = 100 - 75 + 75 * sum(c.values()) * having // total
                    score += math.floor(1000 * math.log((2 * having + 2) / (2 * spread[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_every_match_is_found(spark):
    rnd = random.Random(13)
    words = [f"w{round(rnd.paretovariate(0.7))}" for _ in range(400)] + ["Été", "Don't", "x_y", "A1"]
    texts = [None, "", "!?", "été w1"] + ["w1 w2 w3"] * 30
    texts += [" ".join(rnd.choices(words, k=rnd.choice([1, 5, 30, 200]))) for _ in range(600)]
    docs = list(zip([None, *rnd.sample(range(10**12), len(texts) - 1)], texts))
    asked = [(1, "W1 w2 w1!"), (2, None), (3, "nothing here"), (4, ""), (5, "Été don't X")]
    asked += [(i, " ".join(rnd.choices(words, k=20))) for i in range(6, 30)] + [(40, texts[300])]
    items = spark.createDataFrame([*asked, asked[0], (None, "w1")], "item_id long, text string")
    given = documents(spark, texts, ids=[i for i, _ in docs]).repartition(3)
    got = sorted(tuple(r) for r in search.search(given, items).collect())
    assert got == plain_search(docs, asked)
    assert search.search(documents(spark, []), items).count() == 0
    assert search.search(given, items.limit(0)).count() == 0


def test_balls_hold_their_rows_and_spare_work():
    rnd = np.random.default_rng(3)
    width, count = 60, 3000
    dense = np.zeros((count, width), np.int64)
    for group in range(30):  # thirty tight groups
        columns = rnd.choice(width, 12, replace=False)
        dense[group * 100 : group * 100 + 100][:, columns] = rnd.integers(400_000, 410_000, (100, 12))
    at = dense.nonzero()
    rows = search.Rows(np.concatenate(([0], np.cumsum((dense > 0).sum(axis=1)))), at[1], dense[at])
    tree = search.ball_tree(search.Rows(rows.starts, rows.columns, rows.values.astype(float)), width)
    leaves = len(tree.edges) - 1
    for leaf in range(leaves):
        inside = dense[tree.order[tree.edges[leaf] : tree.edges[leaf + 1]]]
        assert (np.linalg.norm(inside - tree.centres[leaves - 1 + leaf], axis=1) <= tree.radii[leaves - 1 + leaf]).all()
    weights = np.zeros((20, width), np.int64)
    for q in range(20):
        weights[q, at[1][rows.starts[q * 150] : rows.starts[q * 150 + 1]]] = 3000
    best = [search.Best(10) for _ in weights]
    scored = search.search_tree(rows, np.arange(count), weights, np.ones(width), best)
    assert scored < 20 * leaves * 2 / 3
    for own, scores in zip(best, weights @ dense.T):
        want = sorted((-s, i) for i, s in enumerate(scores.tolist()))[:10]
        assert list(zip((-own.scores).tolist(), own.ids.tolist())) == want
