import math
import random
import re
from collections import Counter

from daybatch.llm import quality
from tests.llm.support import documents

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    found = WORDS.findall(text or "")
    windows = Counter(tuple(found[i : i + 5]) for i in range(len(found) - 4))
    repeated = {j for i in range(len(found) - 4) if windows[tuple(found[i : i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if WORDS.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(found), sum(map(len, found)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_definition(spark):
    rnd = random.Random(9)
    texts = [None, "", " \n\t", "a", "a b c d", "a " * 40, "x y z\r\nx y z\r\nx y z\n", "# é世\x1c<|>\xa0b $", "\n".join(["l m"] * 30)]
    texts += [rnd.choice([" ", "\n", " \t "]).join(rnd.choices("abc&é", k=rnd.randrange(60))) for _ in range(150)]
    rows = quality.judged(documents(spark, texts)).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: plain_counts(t) for i, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.kept and r.base_failed)


def plain_distance(p, q):
    keys = set(p) | set(q)
    middle = {k: (p.get(k, 0) + q.get(k, 0)) / 2 for k in keys}
    return math.sqrt(sum(x * math.log2(x / middle[k]) / 2 for d in (p, q) for k, x in d.items() if x))


def test_texts_unlike_every_language_go(spark):
    rnd = random.Random(10)
    # Made-up words; a text without the common ones and one full of marks are unlike the others.
    common, rare = ["the", "of", "and", "to"], ["".join(rnd.choices("abcdefghij", k=8)) for _ in range(400)]
    texts = [" ".join(rnd.choices(common + [rare[rnd.randrange(400)] for _ in range(6)], k=1) [0] for _ in range(150)) for _ in range(60)]
    odd = [" ".join(rnd.choices(rare, k=150)), " ".join(w + "&&&&" for w in texts[0].split()), "&&&& " * 12]
    table = documents(spark, texts + odd, ["en"] * 60 + [None] * 3)
    rows = {r.doc_id: r for r in quality.judged(table).collect()}
    assert all(rows[i].kept for i in range(60))
    assert not rows[60].kept and rows[60].word_distance > quality.FAR_WORDS
    assert not rows[61].kept and rows[61].character_distance > quality.FAR_CHARACTERS
    shares = quality.common_words(table)["en"]
    assert set(common) == set(shares)
    own = Counter(texts[3].split())
    p = {w: own[w] / 150 for w in common} | {"": sum(n for w, n in own.items() if w not in common) / 150}
    assert math.isclose(rows[3].word_distance, plain_distance(p, shares | {"": 1 - sum(shares.values())}), abs_tol=1e-9)


def test_without_a_language_the_counts_decide(spark):
    rows = quality.judged(documents(spark, ["a b c d e f g h i j k l", "a b"], [None, None])).collect()
    assert {r.doc_id: r.kept for r in rows} == {0: True, 1: False}
    assert quality.judged(documents(spark, [])).count() == 0


def test_few_common_words_are_not_enough_beside_a_language_without_spaces(spark):
    rnd = random.Random(11)
    # Made-up texts: a language with long common words, one that hardly repeats a word, and random letters.
    common = ["because", "together", "themselves", "of", "the", "and"]

    def letters(alphabet):
        return "".join(rnd.choices(alphabet, k=8))

    def text(share, alphabet="abcdefghij", size=150):
        return " ".join(rnd.choice(common) if rnd.random() < share else letters(alphabet) for _ in range(size))

    plain, unspaced = [text(0.4) for _ in range(60)], [text(0, "世界人口水火山川") for _ in range(30)]
    junk = [text(0), *[" ".join([*rnd.choices(common, k=5), *[letters("abcdefghij") for _ in range(145)]]) for _ in range(9)]]
    table = documents(spark, plain + unspaced + junk, ["en"] * 60 + ["xx"] * 30 + ["en"] * 5 + [None] * 5)
    kept = {r.doc_id: r.kept for r in quality.judged(table).collect()}
    assert [kept[i] for i in range(100)] == [True] * 90 + [False] * 10
    assert {"because", "together", "themselves"} & set(quality.common_words(table)["en"])
