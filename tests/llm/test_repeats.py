import random

import numpy as np
import pyarrow as pa
import pytest

from daybatch.llm import repeats
from tests.llm.support import documents


def plain_spans(texts, size):
    """Removed runs of each text, by counting every run of ``size`` bytes."""
    seen = {}
    for t in texts:
        for i in range(len(t) - size + 1):
            seen[t[i : i + size]] = seen.get(t[i : i + size], 0) + 1
    out = []
    for t in texts:
        gone = [False] * (len(t) + 1)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        edges = [i for i in range(len(t) + 1) if gone[i] != (i > 0 and gone[i - 1])]
        out.append(list(zip(edges[::2], edges[1::2])))
    return out


def corpus(seed):
    rnd = random.Random(seed)
    letters = "abcdefghé世 "
    passages = ["".join(rnd.choices(letters, k=rnd.randrange(10, 120))) for _ in range(6)]
    texts = [None, "", "é", "ab" * 60, "a" * 90]
    for _ in range(60):
        parts = ["".join(rnd.choices(letters, k=rnd.randrange(0, 80)))]
        for _ in range(rnd.randrange(4)):
            p = rnd.choice(passages)
            cut = rnd.randrange(len(p))
            parts += [p[cut:] if rnd.random() < 0.3 else p, "".join(rnd.choices(letters, k=rnd.randrange(30)))]
        texts.append("".join(parts))
    return texts + texts[10:14] * 3


@pytest.mark.parametrize("size", [20, 41])
def test_spans_equal_counting_every_run(spark, size):
    texts = corpus(size)
    ids = [None if i == 7 else min(i, 70) for i in range(len(texts))]
    rows = repeats.without_repeats(documents(spark, texts, ids=ids).repartition(5), size).collect()
    plain = [(t or "").encode() for t in texts]
    want = sorted((str(i), t, spans) for i, t, spans in zip(ids, plain, plain_spans(plain, size)))
    got = sorted((str(r.doc_id), (r.text or "").encode(), [tuple(s) for s in r.spans]) for r in rows)
    assert got == want
    for r in rows:
        data = (r.text or "").encode()
        for a, b in reversed(r.spans):
            data = data[:a] + data[b:]
        assert bytes(r.kept) == data


def test_stretches_hold_every_run_once():
    data = bytes(range(256)) * 2
    for size in (1, 20, 63, 600):
        found = [
            (at + i, bytes(part[i : i + size]))
            for at, part in repeats.stretches(data, size, 64 if size < 64 else 1000)
            for i in range(len(part) - size + 1)
        ]
        assert found == [(i, data[i : i + size]) for i in range(len(data) - size + 1)]


def test_texts_stay_valid(spark):
    same = "世界" * 3 + "".join(chr(0x4E00 + i * 7 % 900) for i in range(40))
    table = documents(spark, ["一" + same + "x", "丁" + same + "y", "short", None])
    rows = {r.doc_id: r for r in repeats.without_repeated_passages(table, 60).collect()}
    assert [rows[i].text for i in range(4)] == ["一x", "丁y", "short", None]
    assert rows[0].n_chars == 2
    assert repeats.without_repeated_passages(documents(spark, []), 60).count() == 0


def test_multikey_order():
    rnd = np.random.default_rng(3)
    keys = [rnd.integers(0, 5, 300), rnd.integers(0, 4, 300), rnd.integers(0, 3, 300)]
    order, begins = repeats.multikey_order(keys)
    rows = list(zip(*[k[order].tolist() for k in keys]))
    assert rows == sorted(rows)
    for depth, new in enumerate(begins):
        assert new.tolist() == [i == 0 or rows[i][: depth + 1] != rows[i - 1][: depth + 1] for i in range(300)]


def test_batches_are_cut_by_the_size_of_their_texts():
    texts = [None, "", *["é" * 200] * 20, "x" * 5000, None, "y"]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts)})
    parts = [b.column("text").to_pylist() for b in repeats.in_parts(iter([batch, batch.slice(0, 0)]), 1000)]
    assert [t for p in parts for t in p] == texts
    assert len(parts) > 5 and all(sum(len((t or "").encode()) for t in p[1:]) <= 1000 for p in parts)
