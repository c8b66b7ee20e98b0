import base64
import hashlib
import random
import struct

import pytest
import tiktoken

from daybatch.llm import bytepairs
from daybatch.llm.tokens import tokenizer_file
from pyspark.sql import functions as F
from tests.llm.support import documents

NAMES = ["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"]
ODD = ["", " ", "  ", "a  b", " a \n b\n\nc", "\n \nfoo", "x   ", "don't we'll 12 345  !!", "\u3000x\u3000 y", "<|endoftext|>"]
ODD += ["e\u0301 \u65e5\u672c\u8a9e\u30c6 \U0001f642\U0001f642 x", "a" * 400, "=" * 90, "a \x1c b\x1fc", "the cat\tsat"]


def texts(n=1500):
    rnd = random.Random(11)
    return ODD + ["".join(rnd.choices("abth' \n\t.,1\u00e9\u65e5\u00a0  ll", k=rnd.randrange(60))) for _ in range(n)]


@pytest.mark.parametrize("name", NAMES)
def test_ids_equal_the_librarys(name):
    path = tokenizer_file(name)
    pairs = bytepairs.BytePairs(path)
    plain = tiktoken.Encoding("plain", pat_str=bytepairs.SPLIT, mergeable_ranks=bytepairs.read_ranks(path), special_tokens={})
    given = texts()
    got = pairs.encode(given)
    for text, ids in zip(given, got):
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == plain.encode_ordinary(text), repr(text)
    assert pairs.decode(got) == [t.encode() for t in given]


def test_lowest_rank_then_leftmost_pair_merges_first(tmp_path):
    tokens = [b"a", b"b", b"c", b"bc", b"ab", b"aa", b"abc"]  # "abc" is no merge of "a" and "bc" that comes before "aa"
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    pairs = bytepairs.BytePairs(str(path))
    got = [list(struct.unpack(f"<{len(x) // 4}I", x)) for x in pairs.encode(["abca", "aaa", "aaaa", "abab", "abc"])]
    assert got == [[6, 0], [5, 0], [5, 5], [4, 4], [6]]


def test_columns_keep_every_row(spark):
    path = tokenizer_file(NAMES[0])
    given = [None, *texts(50), "x", "x"]
    rows = documents(spark, given).withColumn("ids", bytepairs.encoded(F.col("text"), path))
    rows = rows.withColumn("back", bytepairs.decoded(F.col("ids"), path)).collect()
    assert sorted((r.doc_id, hashlib.sha256(r.back).hexdigest()) for r in rows) == [
        (i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in enumerate(given)
    ]
    assert documents(spark, []).select(bytepairs.encoded(F.col("text"), path)).count() == 0


def test_words_are_contracted_in_groups(monkeypatch):
    pairs, one = (bytepairs.BytePairs(tokenizer_file(NAMES[0])) for _ in range(2))
    want = pairs.encode(texts())
    groups = []
    monkeypatch.setattr(bytepairs, "LETTERS", 500)
    monkeypatch.setattr(one, "_contract", lambda words, contract=one._contract: groups.append(sum(map(len, words))) or contract(words))
    assert one.encode(texts()) == want
    assert len(groups) > 5 and max(groups) < 1000
