"""Byte-pair tokens of whole texts, and texts from tokens.

A vocabulary file of the public JSON format (byte-level byte-pair encoding)
says how to split texts and which pairs merge.  Each word keeps a segment tree
over the ranks of its neighbouring pairs: the root names the leftmost pair of
lowest rank, and a merge updates three leaves.  So a word of any length costs
little more than its length.  Words repeat, so each Python worker remembers the
tokens of short ones, and new words of many texts merge side by side.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from decanter.session import ship_package

# Words as the vocabulary was learned: English endings, letters, digits, other signs, white space.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?{letters}+| ?{digits}+| ?{signs}+|\s+(?!\S)|\s+"
# Letters and digits that Unicode gained after version 16; the public tokenizers take them for signs.
NEW_LETTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128
    1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEW = "[" + "".join("-".join(chr(int(end, 16)) for end in ends.split("-")) for ends in NEW_LETTERS.split()) + "]"

REMEMBERED_WORDS = 150_000
REMEMBERED_CHARS = 40
BLOCK_CHARS = 500_000
BLOCK_CELLS = 100_000
LONG_BYTES = 256


class Merges:
    """The pairs that merge, in order of rank, as ids of both parts and of the result."""

    def __init__(self, pairs: list[tuple[int, int, int]]):
        left, right, self.result = np.array(pairs, dtype=np.int64).reshape(-1, 3).T
        self.base = max(x.max(initial=0) for x in (left, right, self.result)) + 2
        codes = self._code(left, right)
        order = np.argsort(codes)
        self.codes, self.ranks = np.append(codes[order], -1), np.append(order, -1)
        self.rank_of = {(a, b): rank for rank, (a, b, _) in enumerate(pairs)}

    def _code(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1) * self.base + right + 1  # -1 stands for no symbol, and no pair has one

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; those that never merge come after all others."""
        codes = self._code(left, right)
        places = np.searchsorted(self.codes[:-1], codes)
        return np.where(self.codes[places] == codes, self.ranks[places], len(self.result))


def merge_pairs(words: np.ndarray, merges: Merges) -> np.ndarray:
    """In each column merge the leftmost pair of lowest rank until none is left.

    Columns hold a word's symbols from the top, and -1 below and wherever a
    symbol was merged into an earlier one.
    """
    size, count = words.shape
    symbols = np.vstack([words, np.full((1, count), -1)])  # the last row stands for what lies beyond either end
    after, before = (np.repeat(np.arange(size + 1)[:, None] + step, count, axis=1) for step in (1, -1))
    # The leaf of a pair orders it by rank, then by place; inner nodes hold the least of their leaves.
    levels = (size + 1).bit_length()
    first, none = (1 << levels) + 1, len(merges.result) * size
    tree = np.full((2 << levels, count), none)
    tree[first:first + size - 1] = merges.rank(words[:-1], words[1:]) * size + np.arange(size - 1)[:, None]
    for level in range(levels - 1, -1, -1):
        below = tree[2 << level:4 << level]
        tree[1 << level:2 << level] = np.minimum(below[::2], below[1::2])

    live = np.arange(count)
    while True:
        live = live[tree[1, live] < none]
        if not len(live):
            return symbols[:size]
        rank, left = np.divmod(tree[1, live], size)
        right, leading = after[left, live], before[left, live]
        following = after[right, live]
        symbols[left, live], symbols[right, live] = merges.result[rank], -1
        after[left, live], before[following, live] = following, left
        starts, ends = np.stack([leading, left]), np.stack([left, following])
        keys = merges.rank(symbols[starts, live], symbols[ends, live]) * size + np.maximum(starts, 0)
        nodes = first + np.vstack([starts, right])
        tree[nodes, live] = np.minimum(np.vstack([keys, np.full(len(live), none)]), none)
        for _ in range(levels):
            nodes //= 2
            tree[nodes, live] = np.minimum(tree[2 * nodes, live], tree[2 * nodes + 1, live])


def merge_long(word: list[int], merges: Merges) -> list[int]:
    """The same for one word, whose merges each wait for the one before; the tree's nodes are plain numbers."""
    size, none = len(word), len(merges.result) * len(word)
    symbols, after, before = [*word, -1], list(range(1, size + 2)), list(range(-1, size))

    def key(i: int) -> int:
        rank = merges.rank_of.get((symbols[i], symbols[after[i]]))
        return none if rank is None else rank * size + i

    width = 1 << size.bit_length()
    tree = [none] * width + [key(i) for i in range(size)] + [none] * (width - size)
    for i in range(width - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    while tree[1] < none:
        rank, left = divmod(tree[1], size)
        right = after[left]
        symbols[left], symbols[right] = int(merges.result[rank]), -1
        after[left], before[after[right]] = after[right], left
        for i in {right, left, max(before[left], 0)}:
            node = width + i
            tree[node] = key(i) if symbols[i] >= 0 else none
            while node > 1:
                node //= 2
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return [s for s in symbols if s >= 0]


class BytePairs(dict):
    """Vocabulary of one file; as a dictionary, the remembered words' tokens as 32-bit little-endian bytes."""

    def __init__(self, file: str):
        super().__init__()
        self.file = file
        read = json.loads(file)
        model, marks = read["model"], read["added_tokens"]
        split = read["pre_tokenizer"] or {}
        if (model["type"], split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != ("BPE", "ByteLevel", False, True) \
                or read["normalizer"] or model["ignore_merges"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in marks):
            raise ValueError("only plain byte-level byte-pair vocabularies are supported")
        # Bytes without a visible Latin-1 character are written as characters from 256 on.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ids = model["vocab"]
        self.first = np.array([ids[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])])
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.merges = Merges([(ids[a], ids[b], ids[a + b]) for a, b in pairs])
        self.marks = {t["content"]: t["id"] for t in marks}
        self.marked = {t: i.to_bytes(4, "little") for t, i in self.marks.items()}
        self.update(self.marked)
        self.spelled = {i: bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
                        for token, i in (ids | self.marks).items()}
        self.split_marks = regex.compile("|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True))) or r"(?!)")
        self.words = regex.compile(WORD.format(letters=r"\p{L}", digits=r"\p{N}", signs=r"[^\s\p{L}\p{N}]"))
        self.new_letter = regex.compile(_NEW)
        self.careful_words = regex.compile(WORD.format(
            letters=rf"[\p{{L}}--{_NEW}]", digits=rf"[\p{{N}}--{_NEW}]", signs=rf"(?:[^\s\p{{L}}\p{{N}}]|{_NEW})"), regex.V1)

    def __reduce__(self):
        return BytePairs, (self.file,)

    def _split(self, text: str, words: regex.Pattern) -> list[str]:
        """Words of a text; special tokens spelled out in it are words of their own."""
        found, at = [], 0
        for mark in self.split_marks.finditer(text):
            found += [*words.findall(text[at:mark.start()]), mark[0]]
            at = mark.end()
        return found + words.findall(text[at:]) if at else words.findall(text)

    def _learn(self, words: list[str]) -> None:
        """Remember the tokens of words, merging those of like length together."""
        spelled = sorted(((w.encode(), w) for w in words), key=lambda x: len(x[0]))
        while spelled and len(spelled[-1][0]) > LONG_BYTES:
            long, word = spelled.pop()
            self[word] = np.array(merge_long(self.first[list(long)].tolist(), self.merges), dtype="<i4").tobytes()
        at = 0
        while at < len(spelled):
            size = 1 << (len(spelled[at][0]) - 1).bit_length()
            block = [x for x in spelled[at:at + max(1, BLOCK_CELLS // size)] if len(x[0]) <= size]
            at += len(block)
            lengths = np.array([len(w) for w, _ in block])
            symbols = np.full((len(block), size), -1)
            symbols[np.arange(size) < lengths[:, None]] = self.first[np.frombuffer(b"".join(w for w, _ in block), dtype=np.uint8)]
            merged = merge_pairs(symbols.T, self.merges).T
            tokens = merged[merged >= 0].astype("<i4").tobytes()
            ends = 4 * np.cumsum((merged >= 0).sum(1))
            self.update((w, tokens[start:end]) for (_, w), start, end in zip(block, [0, *ends.tolist()], ends.tolist()))

    def _encode_block(self, texts: list[str]) -> list[bytes]:
        words = [self._split(t, self.words) for t in texts]
        every = set().union(*words)
        new = every - self.keys()
        if any(self.new_letter.search(w) for w in new if not w.isascii()):
            words = [self._split(t, self.careful_words) for t in texts]
            every = set().union(*words)
            new = every - self.keys()
        self._learn(list(new))
        found = [b"".join(map(self.__getitem__, w)) for w in words]
        for word in new:
            if len(word) > REMEMBERED_CHARS or not word.isascii() and self.new_letter.search(word):
                del self[word]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.update(self.marked)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Tokens of each text as 32-bit little-endian bytes; special tokens spelled out in it become those tokens."""
        found, block, size = [], [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARS:
                found += self._encode_block(block)
                block, size = [], 0
        return found + self._encode_block(block)


def spell(tokens: list[int], spelled: dict[int, bytes]) -> str:
    """The text that tokens spell; unknown ones are left out, and broken UTF-8 becomes replacement signs."""
    return b"".join(map(spelled.get, tokens, repeat(b""))).decode("utf-8", "replace")


def read_vocabulary(path: str) -> BytePairs:
    """Read a vocabulary file from the driver's file system; executors get its content from there."""
    with open(path, encoding="utf-8") as file:
        return BytePairs(file.read())


def encode_texts(docs: DataFrame, vocabulary: BytePairs, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Add the token ids of every whole text as ``array<int>``; null and empty texts have none.

    An input column of that name is replaced, all others stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = shared.value.encode([t or "" for t in texts.to_pylist()])
            ends = np.cumsum([0, *(len(r) // 4 for r in rows)], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(rows), dtype="<i4")))

    return docs.withColumn(tokens, encode(F.col(f"`{text}`")))


def decode_tokens(docs: DataFrame, vocabulary: BytePairs, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """Add the text that each row's token ids spell, special tokens included.

    No tokens give an empty text and null ones null; unknown and null ids are
    left out.  An input column of that name is replaced, all others stay.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary.spelled)

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array([spell(r.as_py(), shared.value) if r.is_valid else None for r in rows], pa.string())

    return docs.withColumn(text, decode(F.col(f"`{tokens}`")))


def add_token_digest(docs: DataFrame, tokens: str = "tokens", digest: str = "tokens_sha256") -> DataFrame:
    """Add the lower-case hex SHA-256 of each row's token ids as little-endian unsigned 32-bit integers; null for null."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("binary")
    def as_bytes(rows: pa.Array) -> pa.Array:
        return pa.array([r.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes() if r.is_valid else None for r in rows], pa.binary())

    return docs.withColumn(digest, F.sha2(as_bytes(F.col(f"`{tokens}`")), 256))
