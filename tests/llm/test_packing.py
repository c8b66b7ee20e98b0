import random
import zlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

from daybatch.llm import packing
from daybatch.llm.tokens import SPACED_WORDS, WORDS, Encoder, encoder, library_encode, tokenizer_file
from tests.llm.support import documents

ODD = [
    "",
    "a",
    " a",
    "a  b\n\n c\t",
    "it's 'tis I'LL we've",
    "a\x1cb !\x1c! \x85x y z",
    "Ünï é ́x ΑΣ ΑΣ. İ 你好 12345 👩‍👩‍👧",
    "<|endoftext|> <|startoftext|>x",
    "trailing   ",
    "\n \n  x  　 y",
]


@pytest.mark.parametrize("name, pattern", [("word_bpe_49k.json", WORDS), ("byte_bpe_50k.json", SPACED_WORDS)])
def test_ids_equal_whole_text_encoding(name, pattern):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = True
    rnd = random.Random(2)
    letters = list("ab'sé \n\t\r.!1\x1c ́Σ") + ["'ll", "  ", " the"]
    texts = ODD + ["".join(rnd.choices(letters, k=rnd.randrange(1, 60))) for _ in range(1500)]
    for encode in (Encoder(library_encode(tokenizer_file(name)), pattern), Encoder(library_encode(tokenizer_file(name)), pattern, limit=3)):
        for t, ids in [*zip(texts, encode(texts)), *[(t, encode([t])[0]) for t in texts]]:
            want = plain.encode(t, add_special_tokens=False).ids
            assert ids == b"".join(i.to_bytes(4, "little") for i in want), repr(t)
    assert encode([None, ""]) == [b"", b""]


def check_plan(counts, capacity):
    """Every piece has one place, and sequences are filled without gaps; returns their number."""
    seen, filled = defaultdict(list), defaultdict(list)
    for length, first, each, sequences, sequence, offset in packing.best_two_fit(counts, capacity):
        seen[length] += range(first, first + each * sequences)
        for s in range(sequence, sequence + sequences):
            filled[s] += [(offset + i * length, length) for i in range(each)]
    assert {length: sorted(n) for length, n in seen.items()} == {n: list(range(c)) for n, c in counts.items() if c}
    for places in filled.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(filled)


def test_plans_are_whole_and_tight():
    rnd = random.Random(4)
    for capacity in (1, 5, 64, 512):
        for _ in range(30):
            counts = Counter(rnd.randrange(1, capacity + 1) for _ in range(rnd.randrange(1, 900)))
            least = -(-sum(n * c for n, c in counts.items()) // capacity)
            over = sum(c for n, c in counts.items() if 2 * n > capacity)
            assert check_plan(counts, capacity) <= max(least, over) * 1.03 + 2
    assert packing.best_two_fit({}, 8) == []


def test_two_smaller_pieces_replace_one():
    # 6 and 3 leave a gap of 1; 2 and 2 fill it
    assert check_plan({6: 1, 3: 1, 2: 2}, 10) == 2
    assert {p[0] for p in packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10) if p[4] == 0} == {6, 2}


def test_documents_are_packed_whole(spark):
    rnd = random.Random(6)
    texts = [None, "", "word"] + ODD + [" ".join(rnd.choices(["an", "old", "tree"], k=rnd.randrange(300))) for _ in range(80)]
    ids = [None, 4, 4] + list(range(10, 10 + len(texts) - 3))
    tokenizer = tokenizer_file("word_bpe_49k.json")
    rows = packing.packed_documents(documents(spark, texts, ids=ids), tokenizer, 1, 64).collect()
    encode = encoder(tokenizer, WORDS)
    want = Counter()
    for i, t in zip(ids, texts):
        own = encode([t])[0] + b"\1\0\0\0"
        for n, at in enumerate(range(0, len(own), 256)):
            part = own[at : at + 256]
            want[(i, n, at // 4, len(part) // 4, zlib.crc32(part))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    filled = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 64
    assert packing.packed_documents(documents(spark, [])).count() == 0


def test_sequences_can_be_put_together_from_their_ids(spark):
    texts = ["one two three"] * 5 + ["a much longer text " * 30, None]
    rows = packing.packed_documents(documents(spark, texts, ids=[1] * 5 + [2, 3]), capacity=32, with_ids=True).collect()
    sequences = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert len(sequences[r.sequence_id]) == 4 * r.offset and zlib.crc32(r.ids) == r.ids_crc32
        sequences[r.sequence_id] += r.ids
    whole = encoder(tokenizer_file("word_bpe_49k.json"), WORDS)(texts)
    assert sum(map(len, sequences.values())) == sum(len(ids) + 4 for ids in whole)


def test_ids_leave_a_task_in_parts():
    class Task:
        """Stands for a table: gives the function that its tasks run."""

        def select(self, *columns):
            return self

        def mapInPandas(self, function, schema):
            return function

    texts = ["one two three " * 30_000, None, "four"] * 8
    run = packing.pieces(Task(), tokenizer_file("word_bpe_49k.json"), with_ids=True)
    frames = list(run(iter([pd.DataFrame({"doc_id": range(len(texts)), "text": texts})])))
    assert len(frames) > 2 and all(f["ids"].map(len).sum() < 8_000_000 for f in frames)
    whole = pd.concat(frames)
    assert whole.groupby("doc_id")["length"].sum().tolist() == [90_001, 1, 2] * 8


def test_many_new_words_are_one_text_to_the_library(monkeypatch):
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

    path = tokenizer_file("word_bpe_49k.json")
    text = " ".join(f"{a}{b}{c}{d}" for a in "bdfg" for b in "aeiou" for c in "lmnr" for d in "aeiou") + " don't x2"
    want = Encoder(library_encode(path), WORDS)([text])
    monkeypatch.setattr(tokenizers, "Tokenizer", type("Files", (), {"from_file": Counted}))
    assert Encoder(library_encode(path), WORDS)([text]) == want and sum(given) < 10
