import random
import struct

import pytest
from tokenizers import Tokenizer

from daybatch.llm import tokenfile
from daybatch.llm.tokens import SPACED_WORDS, Encoder, library_encode, tokenizer_file
from tests.llm.support import documents

NAME = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    rnd = random.Random(8)
    texts = [None, "", "<|endoftext|> x", "é\n\n  z "] + [" ".join(rnd.choices(["an", "old", "tree,"], k=rnd.randrange(200))) for _ in range(300)]
    ids = [None, 7, 7, -3] + rnd.sample(range(10, 10_000), 300)
    path = f"{tmp_path_factory.mktemp('ids')}/set"
    tokenfile.write_ids(documents(spark, texts, ids=ids).repartition(5), path, tokenizer_file(NAME))
    plain = Tokenizer.from_file(tokenizer_file(NAME))
    plain.encode_special_tokens = True
    return path, [(i, plain.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in zip(ids, texts)]


def test_round_trip(spark, written):
    path, want = written
    rows = tokenfile.read_ids(spark, path).collect()
    got = [(r.doc_id, list(struct.unpack(f"<{len(r.ids) // 4}I", r.ids))) for r in rows]
    assert sorted(got, key=str) == sorted(want, key=str)
    at = 0
    in_order = sorted(rows, key=lambda r: r.start)
    for r in in_order:
        assert r.start == at
        at += len(r.ids) // 4
    named = [r.doc_id for r in in_order if r.doc_id is not None]
    assert named == sorted(named) and in_order[0].doc_id is None


def test_single_documents_are_read_alone(spark, written):
    path, want = written
    some = [want[20][0], want[90][0], 5]
    everything = {r.doc_id: r for r in tokenfile.read_ids(spark, path).collect()}
    rows = tokenfile.read_ids(spark, path, some).collect()
    assert sorted(rows) == sorted(everything[i] for i in some[:2])


def test_other_dictionary_is_refused():
    block = tokenfile.pack_block([(1, 0, b"")], b"0" * 32)
    with pytest.raises(ValueError):
        list(tokenfile.read_block(block, b"another"))


def test_dictionaries_of_few_or_even_samples():
    import zstandard

    for samples in ([], [b""], [b"\1\0\0\0"] * 80, [bytes([i]) * 400 for i in range(90)]):
        words = zstandard.ZstdCompressionDict(tokenfile.train(samples))
        frame = zstandard.ZstdCompressor(dict_data=words).compress(b"abc")
        assert zstandard.ZstdDecompressor(dict_data=words).decompress(frame) == b"abc"


def test_empty_table(spark, tmp_path):
    tokenfile.write_ids(documents(spark, []), f"{tmp_path}/set", tokenizer_file(NAME))
    assert tokenfile.read_ids(spark, f"{tmp_path}/set").count() == 0


def test_long_documents_are_learned_from(spark, tmp_path):
    rnd = random.Random(13)
    texts = [" ".join(rnd.choices(["an", "old", "tree,", "by", "the", "river"], k=4000)) for _ in range(60)]
    assert min(map(len, texts)) > 4 * tokenfile.SAMPLE_IDS
    tokenfile.write_ids(documents(spark, texts), f"{tmp_path}/set", tokenizer_file(NAME))
    assert len(spark.read.parquet(f"{tmp_path}/set/dictionary").first()[0]) > 1000
    assert tokenfile.read_ids(spark, f"{tmp_path}/set").count() == 60


def test_long_words_are_not_remembered_beyond_the_limit():
    encode = Encoder(library_encode(tokenizer_file(NAME)), SPACED_WORDS, limit=10_000)
    encode(["a few words"])
    assert len(encode.known.words) == 3
    encode(["x1" * 10_000])
    assert not len(encode.known.words)


def test_new_words_reach_the_library_together(monkeypatch):
    import tokenizers

    given, from_file = [], tokenizers.Tokenizer.from_file

    class Counted:
        """A tokenizer that notes how many strings it is given."""

        def __init__(self, path):
            self.own = from_file(path)

        def __getattr__(self, name):
            return getattr(self.own, name)

        def encode_batch_fast(self, texts, **options):
            given.append(len(texts))
            return self.own.encode_batch_fast(texts, **options)

    path = tokenizer_file(NAME)
    text = " ".join(f"{a}{b}é{c}{d}" for a in "bdfg" for b in "aeiou" for c in "lmnr" for d in "aeiou") + " don't x2 (5) á.b 你好,x  \n y"
    want = from_file(path).encode(text, add_special_tokens=False).ids
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Files", (), {"from_file": Counted}))
    assert Encoder(library_encode(path), SPACED_WORDS)([text]) == [struct.pack(f"<{len(want)}I", *want)] and sum(given) < 12
