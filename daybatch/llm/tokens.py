"""Token ids of whole texts with a public tokenizer file: each distinct word is encoded once, then looked up.

Words and ids are Arrow arrays throughout. A word costs a few bytes more than
its text there, and no Python object, so many can be remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as the tokenizers' patterns know it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Runs that no token of a tokenizer crosses: of those that drop white space, and of those that join a space to the next word.
WORDS = rf"[^{SPACE}]+"
SPACED_WORDS = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"

#: Characters of the texts that are handed on at once.
TOGETHER = 1 << 20
#: Characters of the texts whose words are looked up at once.
LOOKED_UP = 4 << 20
#: Bytes of words and ids that are remembered.
REMEMBERED = 64 << 20
#: What a run can end with that every pattern splits from a letter or digit before it.
MARKS = ".,;:!?&$%#*"
MARKED = rf"(?s)^(?P<word>.*[\pL\pN])(?P<marks>[{MARKS}]+)$"
_WHITE = pa.array(["", *re.findall(f"[{SPACE}]", "".join(map(chr, range(0x3001))))])


def tokenizer_file(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def grouped(items: Iterable, size: int = TOGETHER) -> Iterator[list]:
    """The items in lists of about ``size`` characters or bytes, so that many are worked on at once in bounded memory."""
    group, held = [], 0
    for item in items:
        group.append(item)
        held += len(item)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def byte_strings(data: np.ndarray | pa.Buffer, ends: np.ndarray) -> pa.BinaryArray:
    """``data`` cut at the byte positions ``ends``, the first of which is where it begins."""
    return pa.BinaryArray.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])


def joined(parts: pa.BinaryArray, ends: np.ndarray) -> pa.BinaryArray:
    """Neighbouring byte strings as one; ``ends`` counts the parts before each, from 0 to all of them."""
    if not len(parts):
        return pa.array([b""] * (len(ends) - 1), pa.binary())
    _, offsets, data = parts.buffers()
    own = np.frombuffer(offsets, np.int32)[parts.offset : parts.offset + len(parts) + 1]
    return byte_strings(data or b"", own[ends])


def ends_of(lists: Iterable) -> np.ndarray:
    """The number of items before each list, and that of all."""
    return np.cumsum([0, *map(len, lists)])


class Remembered:
    """Looks up the ids of words; ``encode`` makes those of new ones, each distinct word once.

    Once words and ids take up more than ``limit`` bytes all are forgotten,
    which bounds the memory and changes no result.
    """

    def __init__(self, encode: Callable[[pa.StringArray], pa.BinaryArray], limit: int = REMEMBERED):
        self.encode, self.limit = encode, limit
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def __call__(self, words: pa.StringArray) -> pa.BinaryArray:
        """The ids of each word, in order."""
        coded = words.dictionary_encode()
        # The remembered words are looked for among these, not these among them: a table of the many would cost more than passing over them.
        met = pc.index_in(self.words, value_set=coded.dictionary)
        place = np.full(len(coded.dictionary), -1)
        place[met.drop_null().to_numpy()] = np.flatnonzero(met.is_valid())
        unknown = place < 0
        if unknown.any():
            new = coded.dictionary.filter(pa.array(unknown))
            place[unknown] = len(self.words) + np.arange(len(new))
            self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self.encode(new)])
        found = self.ids.take(pa.array(place).take(coded.indices))
        if self.words.nbytes + self.ids.nbytes > self.limit:
            self._forget()
        return found


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    ``encode`` gives the ids of distinct short strings. No token crosses the
    runs that ``pattern`` finds, ``WORDS`` or ``SPACED_WORDS``, so these are
    what it gets. Most texts can be cut at their spaces, which is faster than a
    search for the pattern: where a space goes with the next word, only one
    before more white space belongs to another run than its right neighbour.
    """

    def __init__(self, encode: Callable[[pa.StringArray], pa.BinaryArray], pattern: str, limit: int = REMEMBERED):
        self.spaced = pattern == SPACED_WORDS
        self.runs = re.compile(pattern).findall
        self.known = Remembered(encode, limit)

    def __call__(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        return list(self.each(texts))

    def each(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of one text after the other, so that not all need to be held."""
        for group in grouped((t if isinstance(t, str) else "" for t in texts), LOOKED_UP):
            for ids in self._encoded(group):
                yield ids.as_py()

    def _encoded(self, texts: list[str]) -> pa.BinaryArray:
        if not self.spaced:
            cut = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
            return joined(self.known(cut.values), cut.offsets.to_numpy())
        cut = pc.split_pattern(pa.array(texts, pa.string()), " ")
        ends = cut.offsets.to_numpy()
        first = np.zeros(ends[-1], bool)
        first[ends[:-1]] = True
        # a piece that is empty or begins with white space follows a space that isn't its own
        apart = pc.is_in(pc.utf8_slice_codeunits(cut.values, 0, 1), value_set=_WHITE).to_numpy(zero_copy_only=False) & ~first
        whole = np.add.reduceat(apart, ends[:-1], dtype=np.int64) == 0
        if not whole.all():
            out = np.empty(len(texts), object)
            out[whole] = self._encoded([texts[i] for i in np.flatnonzero(whole)]).to_pylist() if whole.any() else []
            runs = [self.runs(texts[i]) for i in np.flatnonzero(~whole)]
            out[~whole] = joined(self.known(pa.array(chain.from_iterable(runs), pa.string())), ends_of(runs)).to_pylist()
            return pa.array(out, pa.binary())
        before = pa.array(["", " "]).take(pa.array((~first).astype(np.int8)))
        return joined(self.known(pc.binary_join_element_wise(before, cut.values, "")), ends)


def library_encode(path: str) -> Callable[[pa.StringArray], pa.BinaryArray]:
    """Encodes strings with a file of the tokenizers library. Special tokens' names in them are ordinary text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True

    vocabulary = tokenizer.get_vocab()
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    last = np.zeros(tokenizer.get_vocab_size(), bool)
    last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
    # A byte-level token is written with one character a byte.
    bytewise = isinstance(tokenizer.pre_tokenizer, ByteLevel) and tokenizer.normalizer is None
    size = np.zeros(len(last), np.int64)
    size[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def together(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray] | None:
        """All ids in a row and the number of each word's, from one text of all the words; None if they can't be told apart."""
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "" if bytewise else "\n").to_pylist()
        ids = np.array(tokenizer.encode_batch_fast(text, add_special_tokens=False)[0].ids, "<u4")
        if not bytewise:
            ends = np.flatnonzero(last[ids]) + 1  # if there are as many marked ends as words, each word has one
            return (ids, np.diff(ends, prepend=0)) if len(ends) == len(words) else None
        reached = np.cumsum(size[ids])
        wanted = np.cumsum(pc.binary_length(words).to_numpy())
        ends = np.searchsorted(reached, wanted)
        return (ids, np.diff(ends + 1, prepend=0)) if ends[-1] < len(ids) and (reached[ends] == wanted).all() else None

    def encode_some(words: pa.StringArray, joined: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of each word's."""
        if joined and (made := together(words)):
            return made
        made = [e.ids for e in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(made), "<u4"), np.array([len(ids) for ids in made])

    def apart(words: pa.StringArray) -> pa.BooleanArray:
        """Which words are sure to be split from each other in one text, where they take half the time."""
        if bytewise:  # a space before a word always begins a new token
            return pc.and_not(pc.starts_with(words, " "), pc.is_in(pc.utf8_slice_codeunits(words, 1, 2), value_set=_WHITE))
        return pc.and_(pc.match_substring_regex(words, r"^\pL+$"), bool(suffix))

    def encode(words: pa.StringArray) -> pa.BinaryArray:
        sure = apart(words).to_numpy(zero_copy_only=False)
        order = np.argsort(~sure, kind="stable")
        count = int(sure.sum())
        cuts = {*range(0, len(words), 10_000), count, len(words)}
        made = [encode_some(words.take(pa.array(order[a:b])), a < count) for a, b in pairwise(sorted(cuts))]
        ids, sizes = map(np.concatenate, zip(*made))
        return byte_strings(ids, 4 * np.cumsum([0, *sizes])).take(pa.array(np.argsort(order)))

    known = Remembered(encode)

    def without_marks(runs: pa.StringArray) -> pa.BinaryArray:
        marked = pc.not_equal(runs, pc.ascii_rtrim(runs, MARKS))
        some = runs.filter(marked)
        parts = pc.extract_regex(some, MARKED)
        word = pc.replace_with_mask(runs, marked, pc.coalesce(pc.struct_field(parts, "word"), some))
        marks = pc.replace_with_mask(pa.repeat("", len(runs)), marked, pc.fill_null(pc.struct_field(parts, "marks"), ""))
        return pc.binary_join_element_wise(known(word), known(marks), b"")

    return without_marks


@lru_cache(maxsize=2)
def encoder(path: str, pattern: str) -> Encoder:
    """The worker's encoder for a file of the tokenizers library, kept between tasks."""
    return Encoder(library_encode(path), pattern)
