"""Encode texts with a stored byte-pair vocabulary, and decode the ids again.

The vocabulary is a JSON file of the tokenizers library for lower-cased words with word-end
marks: split words, turn their bytes into printable characters, merge adjacent pairs by rank.
The merges of a word run on a segment tree over the ranks of its adjacent pairs. The root
names the leftmost pair of lowest rank, and each merge updates a few leaves, so that very
long words take n log n steps. The trees of many words are worked on side by side.

A null text is an empty one: no ids, and an empty text after decoding. Decoding joins the
tokens of the ids with one space, as the library does for a vocabulary without a decoder.
"""

import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Different runs of characters whose ids a worker remembers; when full, it forgets them all.
REMEMBERED_WORDS = 500_000
SPACE = r"\t-\r \x85\xa0  -     　"
SEPARATORS = set("\x1c\x1d\x1e\x1f")
NEVER = 1 << 62
#: Leaves of the segment trees that are worked on together, and characters that are split at once.
TREE_CELLS, BLOCK_CHARACTERS = 1 << 19, 3_000_000


def printable_bytes() -> list[str]:
    """The character that stands for each byte: itself if it prints, else the next free one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    free = iter(range(256, 512))
    return [chr(b if b in prints else next(free)) for b in range(256)]


def merge_words(symbols: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> np.ndarray:
    """Merge each row's leftmost adjacent pair of lowest rank until no pair in it has a rank.

    A row holds one word's symbols, then -1. `pairs` has the sorted keys of all mergeable pairs,
    `ranks` their ranks and `merged` the new symbol by rank. Every row has its own segment tree,
    and all rows take each step together. A leaf holds a pair's rank and place, so the root is
    the lowest rank and, among equals, the leftmost place. Merged symbols leave a -1 behind.
    """
    rows, width = symbols.shape
    tree = np.full((rows, 2 * width), NEVER)
    # `after` and `before` link the symbols that are left; place `width` stands for the end.
    after = np.tile(np.arange(1, width + 2), (rows, 1))
    before = np.tile(np.arange(-1, width), (rows, 1))

    def leaf(left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        return np.where((right >= 0) & (left >= 0) & (pairs[at] == key), ranks[at] << 32 | place, NEVER)

    tree[:, width:-1] = leaf(symbols[:, :-1], symbols[:, 1:], np.arange(width - 1))
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2
    row = np.arange(rows)
    while len(row := row[tree[row, 1] < NEVER]):
        root = tree[row, 1]
        place = root & 0xFFFFFFFF
        new = merged[root >> 32]
        gone = after[row, place]
        right = after[row, gone]
        symbols[row, place], symbols[row, gone] = new, -1
        after[row, place], before[row, right] = right, place
        left = before[row, place]
        beyond = np.where(right < lengths[row], symbols[row, np.minimum(right, width - 1)], -1)
        ahead = np.where(left >= 0, symbols[row, left], -1)
        # Without a symbol on the left, the leaf at `place` is simply written once more.
        first = leaf(new, beyond, place)
        nodes = [width + gone, width + place, width + np.where(left >= 0, left, place)]
        tree[row, nodes[0]], tree[row, nodes[1]] = NEVER, first
        tree[row, nodes[2]] = np.where(left >= 0, leaf(ahead, new, left), first)
        for _ in range(width.bit_length() - 1):
            for k in range(3):
                nodes[k] = nodes[k] >> 1
                tree[row, nodes[k]] = np.minimum(tree[row, 2 * nodes[k]], tree[row, 2 * nodes[k] + 1])
    return symbols


class Vocabulary:
    """One vocabulary file, ready to encode and decode."""

    def __init__(self, spec: str):
        given = json.loads(spec)
        model = given["model"]
        self.ids: dict[str, int] = dict(model["vocab"])
        self.special = {t["content"]: t["id"] for t in given["added_tokens"]}
        names = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        self.tokens = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.large_string())
        end, names = model["end_of_word_suffix"] or "", printable_bytes()
        self.letter = np.array([self.ids[x] for x in names], np.int64)
        self.last_letter = np.array([self.ids[x + end] for x in names], np.int64)
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges], np.int64)
        self.merged = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.pairs = keys[self.ranks]
        self.words = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+").findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.gaps = regex.compile(rf"[^{SPACE}]+").findall
        #: Ids of runs between white space, or of special tokens, as four bytes each.
        self.runs: dict[str | int, bytes] = {}

    def word_ids(self, words: list[str]) -> list[bytes]:
        """Each word's ids as four bytes each, worked out together for words of about the same length."""
        out = [b""] * len(words)
        data = [w.encode() for w in words]
        lengths = np.array([len(d) for d in data])
        widths = np.array([1 << max(1, n - 1).bit_length() for n in lengths.tolist()])
        for width in np.unique(widths).tolist():
            alike = np.flatnonzero(widths == width)
            for some in np.array_split(alike, -(-len(alike) * width // TREE_CELLS)):
                n = lengths[some]
                filled = np.arange(width) < n[:, None]
                symbols = np.full(filled.shape, -1, np.int64)
                letters = np.frombuffer(b"".join([data[i] for i in some]), np.uint8)
                symbols[filled] = self.letter[letters]
                symbols[np.arange(len(some)), n - 1] = self.last_letter[letters[np.cumsum(n) - 1]]
                symbols = merge_words(symbols, n, self.pairs, self.ranks, self.merged)
                ids = symbols[symbols >= 0].astype("<i4").tobytes()
                ends = (4 * np.cumsum((symbols >= 0).sum(axis=1))).tolist()
                for i, a, b in zip(some.tolist(), [0, *ends], ends, strict=False):
                    out[i] = ids[a:b]
        return out

    def split(self, text: str) -> list:
        """The text's runs without white space, lower-cased; special tokens stand as their ids."""
        out = []
        for part in self.specials.split(text) if self.specials and "<|" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
                continue
            if not part.isascii():
                # Letters are lowered one by one, so a sigma at a word's end is like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ")
            # Python also splits at four control characters that are no white space here.
            out += self.gaps(part.lower()) if SEPARATORS & set(part) else part.lower().split()
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; strings of the special tokens in it become those tokens."""
        split, runs = [self.split(text) for text in texts], self.runs
        new = {r for text in split for r in text if r not in runs}
        if len(runs) + len(new) > REMEMBERED_WORDS:
            runs.clear()
            new = {r for text in split for r in text}
        runs.update((r, r.to_bytes(4, "little")) for r in new if r.__class__ is int)
        new = [r for r in new if r.__class__ is str]
        # A run of letters is one word; only others need to be cut.
        whole = [r for r in new if r.isalpha()]
        runs.update(zip(whole, self.word_ids(whole), strict=True))
        cut = {r: self.words(r) for r in new if not r.isalpha()}
        parts = list({w for found in cut.values() for w in found})
        known = dict(zip(parts, self.word_ids(parts), strict=True)).__getitem__
        runs.update((r, b"".join(map(known, found))) for r, found in cut.items())
        return [np.frombuffer(b"".join(map(runs.__getitem__, text)), "<i4") for text in split]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids: its tokens, joined by one space."""
        tokens = self.tokens.take(ids.flatten())
        lengths = np.r_[0, pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)]
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum(lengths), pa.int32()), tokens), pa.scalar(" ", pa.large_string()))
        return pc.if_else(ids.is_valid(), joined, None)


def blocks(texts: pa.Array, characters: int) -> Iterator[list[str]]:
    """The texts in lists of about so many characters, so that memory doesn't follow the batch."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= characters:
            yield block
            block, size = [], 0
    yield block


@lru_cache(maxsize=2)
def vocabulary(spec: str) -> Vocabulary:
    """Built once in each Python worker."""
    return Vocabulary(spec)


def encoded(text: Column, spec: str) -> Column:
    """The ids of the column's texts, as array<int>. `spec` is the content of the vocabulary file."""

    @F.arrow_udf("array<int>")
    def ids_of(texts: pa.Array) -> pa.Array:
        found = [ids for block in blocks(texts, BLOCK_CHARACTERS) for ids in vocabulary(spec).encode(block)]
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, np.array([], "<i4")])))

    return ids_of(text)


def decoded(ids: Column, spec: str) -> Column:
    """The texts that the column's ids stand for; null for null."""

    @F.arrow_udf("string")
    def text_of(lists: pa.Array) -> pa.Array:
        return vocabulary(spec).decode(lists).cast(pa.string())

    return text_of(ids)
