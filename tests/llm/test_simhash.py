import random

import xxhash

from daybatch.llm import simhash
from daybatch.llm.components import connected_components
from tests.llm.support import documents


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))


def plain_groups(prints, distance=2):
    """Smallest id reachable over close fingerprints, by comparing all pairs."""
    low = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if low[j] < low[i] and (a ^ b).bit_count() <= distance:
                    low[i], changed = low[j], True
    return low


def test_fingerprint_equals_plain_definition():
    texts = [None, "", " \n", "One", "one two", "a b c", "A b C\x1cd e", "É é É é", "x " * 500 + "y"]
    texts += [" ".join(random.Random(i).choices("abcdefgh", k=i)) for i in range(1, 60)]
    for t in texts:
        assert simhash.simhash(t) % (1 << 64) == plain_simhash(t), t


def test_groups_equal_all_pairs(spark):
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", "one", "one", "one two", "  "]
    for _ in range(12):
        base = rnd.choices(words, k=400)
        for _ in range(6):
            copy = list(base)
            for _ in range(rnd.randrange(3)):
                copy[rnd.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    got = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    assert len(got) == len(texts)
    assert {i: r.bits % (1 << 64) for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == plain_groups(prints)


def test_links_equal_all_pairs_in_a_dense_group(spark):
    rnd = random.Random(5)
    centre = rnd.getrandbits(63)
    bits = {centre}
    for _ in range(150):
        other = rnd.choice(sorted(bits))
        for _ in range(rnd.randrange(1, 5)):
            other ^= 1 << rnd.randrange(63)
        bits.add(other)
    bits |= {-(1 << 63), -(1 << 63) + 1, 0}
    table = spark.createDataFrame([(b,) for b in bits], "bits long")
    near = {(a, b): (a % (1 << 64) ^ b % (1 << 64)).bit_count() for a in bits for b in bits if a < b}
    for distance in (0, 1, 2, 3):
        links = simhash.close_fingerprints(table.union(table), distance)
        assert sorted(map(tuple, links.collect())) == sorted(pair for pair, n in near.items() if n <= distance)
    got = {r.node: r.component for r in connected_components(simhash.close_fingerprints(table)).collect()}
    assert {b: got.get(b, b) for b in bits} == plain_groups({b: b % (1 << 64) for b in bits})


def test_the_index_is_never_broadcast(spark, monkeypatch):
    plans = []

    def kept(rows, name):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(simhash, "saved", kept)
    kept(simhash.close_fingerprints(spark.range(9).withColumnRenamed("id", "bits")), "links")
    assert len(plans) == 2
    for plan in plans:
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    texts = ["a b c d", "a b c d", "something else here now", "a b c d", None, "q"]
    ids = [5, 3, 7, 3, None, 9]
    table = documents(spark, texts, ids=ids)
    kept = simhash.one_of_each(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == sorted(
        [(3, "a b c d"), (7, "something else here now"), (-1, None), (9, "q")]
    )


def test_empty_tables(spark):
    table = documents(spark, [])
    assert simhash.near_duplicates(table).count() == 0
    assert simhash.one_of_each(table).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200), (None, 3)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    got = {r.node: r.component for r in found}
    assert len(found) == len(got)
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_different_texts_with_one_doc_id_both_stay(spark):
    texts = ["a b c d e f g", "t u v w x y z", "t u v w x y z", "k l m n o p q"]
    rows = simhash.one_of_each(documents(spark, texts, ids=[5, 5, 5, 7])).collect()
    assert sorted((r.doc_id, r.text) for r in rows) == [(5, texts[0]), (5, texts[1]), (7, texts[3])]
