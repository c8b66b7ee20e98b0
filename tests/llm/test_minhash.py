import random
import statistics

from pyspark.sql import functions as F

from daybatch.llm import minhash
from tests.llm.support import documents


def shingles(text):
    words = (text or "").encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_likeness_estimates_the_common_share(spark):
    rnd = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    errors, pairs = [], []
    for n in (6, 20, 60, 200, 600, 2000):
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            for _ in range(4):
                one = rnd.choices(words, k=n)
                other = one[: int(n * share)] + rnd.choices(words, k=n - int(n * share))
                pairs.append((" ".join(one), " ".join(other)))
    table = spark.createDataFrame(pairs, "one string, other string")
    table = table.withColumn("n", F.monotonically_increasing_id())
    marked = minhash.with_fingerprint(minhash.with_fingerprint(table, "one", "a"), "other", "b")
    for r in marked.select("*", minhash.likeness(F.col("a"), F.col("b")).alias("near")).orderBy("n").collect():
        assert len(r.a) == len(r.b) == minhash.BINS
        a, b = shingles(r.one), shingles(r.other)
        errors.append(r.near - len(a & b) / len(a | b))
        if a == b:
            assert r.near == 1
    assert len(errors) == 120
    assert abs(statistics.mean(errors)) < 0.015
    assert statistics.pstdev(errors) < 0.05
    # pairs are in order of length; the few shingles of the shortest leave more to chance
    assert max(map(abs, errors[40:])) < 0.2


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "one", "one two", "a b c d e"]
    marked = minhash.with_fingerprint(documents(spark, texts), "text", "print")
    prints = {r.doc_id: r.hex for r in marked.select("doc_id", minhash.packed(F.col("print")).alias("hex")).collect()}
    assert prints[0] == prints[1] == prints[2] == ""
    assert prints[3] == prints[4] != prints[5]
    assert {len(prints[i]) for i in range(3, 7)} == {minhash.BINS * minhash.BITS // 4}
    none = F.array().cast("array<short>")
    near = marked.filter("doc_id in (0, 3)").select("doc_id", minhash.likeness(F.col("print"), none).alias("near"))
    assert {r.doc_id: r.near for r in near.collect()} == {0: 1.0, 3: 0.0}
    assert minhash.with_fingerprint(documents(spark, []), "text", "print").count() == 0
