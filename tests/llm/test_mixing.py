from collections import defaultdict

import pytest

from daybatch.llm import mixing
from tests.llm.support import documents


def plain_targets(sizes, weights=(1, 2, 3), epochs=3):
    """Share the whole by weight again and again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(epochs * sizes[s] for s in full)
        unit = left / (sum(weight[s] for s in order if s not in full) or 1)
        above = {s for s in order if s not in full and weight[s] * unit > epochs * sizes[s]}
        if not above:
            return {s: epochs * sizes[s] if s in full else weight[s] * unit for s in order}
        full |= above


SOURCES = ["a", "b", None, "é", "Z", "", "tiny", "none"]


def table(spark):
    texts, sources = [], []
    for i in range(400):
        source = "a" if i % 3 else SOURCES[i // 3 % 6]
        texts.append(" ".join(["w"] * (i * 37 % 91)))
        sources.append(source)
    return documents(spark, texts + ["one", None, None], sources=sources + ["tiny", "none", "none"])


def test_targets_and_taken(spark):
    docs = table(spark)
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    rows = mixing.mix(sized).join(docs.select("doc_id", "source", "text"), "doc_id").collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len((r.text or "").split())
        assert 0 <= r.taken <= 3 * r.size
    sources = {r.doc_id: r.source for r in docs.collect()}
    for r in rows:
        s = sources[r.doc_id]
        sizes[s] += r.size
        taken[s] += r.taken
        target[s] = r.target
    want = plain_targets(sizes)
    assert len(rows) == 403
    assert target == {s: pytest.approx(t) for s, t in want.items()}
    assert taken == {s: round(target[s]) for s in target}
    again = {r.doc_id: r.taken for r in mixing.mix(sized.repartition(7)).collect()}
    assert again == {r.doc_id: r.taken for r in rows}


def test_mixed_documents_hold_the_words_taken(spark):
    docs = table(spark)
    sized = docs.select("doc_id", "source", mixing.word_count(docs.text).alias("size"))
    taken = {r.doc_id: r.taken for r in mixing.mix(sized).collect() if r.taken}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got, empty = defaultdict(int), 0
    for r in mixed.collect():
        words = len((r.text or "").split())
        assert r.n_chars == (None if r.text is None else len(r.text))
        empty += not words
        got[r.doc_id] += words
    assert {i: n for i, n in got.items() if n} == taken
    assert empty == docs.filter(mixing.word_count(docs.text) == 0).count()


def test_empty_and_wordless_tables(spark):
    assert mixing.mixed_documents(documents(spark, [])).count() == 0
    assert mixing.mixed_documents(documents(spark, [None, "", " "], ids=[None, None, 2])).count() == 3
