"""Byte-pair encoding and decoding of text columns with a segment tree.

A word is encoded by repeatedly merging its leftmost adjacent pair of lowest
rank. A segment tree over the ranks of a word's adjacent pairs keeps that pair
at its root: each merge changes three leaves and their ancestors only, and
encoding ends when the root holds no rank. All words of a batch that occur for
the first time go through their trees together, one NumPy step per merge.

Reads tokenizer files in the JSON format of the ``tokenizers`` library that
describe a byte-level BPE with an end-of-word suffix, and gives the same ids.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from geoweave.llm.text import kept_fields, pieces

NO_PAIR = np.iinfo(np.int64).max
CACHED_CHUNKS = 400_000
SPACES = regex.compile(r"\s+")
CONTROLS = regex.compile("[\x1c-\x1f]")


def byte_characters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code
    points from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(256 + hidden.index(b)) if b in set(hidden) else chr(b) for b in range(256)]


class WordEncoder:
    """Vocabulary, merge ranks and a bounded cache of encoded words."""

    def __init__(self, spec: str):
        spec = json.loads(spec)
        model = spec["model"]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or spec["decoder"]:
            raise ValueError("only BPE files with an end-of-word suffix and no decoder are supported")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = {i: t for t, i in (vocab | special).items()}
        self.width = max(names) + 1
        tokens = [(names.get(i, "") + " ").encode() for i in range(self.width)]
        self.token_sizes = np.array([len(t) for t in tokens])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.final = np.array([vocab[c + suffix] for c in chars], np.int64)
        left, right = ([vocab[m[k]] for m in model["merges"]] for k in (0, 1))
        keys = np.array(left, np.int64) * self.width + np.array(right, np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in model["merges"]], np.int64)
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        self.special = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.special_ids = special
        self.forget()

    def forget(self) -> None:
        self.rows = {t: k for k, t in enumerate(self.special_ids)}
        self.flat = np.array(list(self.special_ids.values()), np.uint32)
        self.ends = np.arange(1, len(self.flat) + 1)

    def chunks(self, text: str) -> list[str]:
        """Special tokens and normalized stretches without white space, in order."""
        if self.special is None or "<" not in text:
            return split_spaces(normalize(text))
        out = []
        for k, part in enumerate(self.special.split(text)):
            out += [part] if k % 2 else split_spaces(normalize(part))
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the end of each text in them."""
        chunks = [self.chunks(t) for t in texts]
        if len(self.rows) > CACHED_CHUNKS:
            self.forget()
        self.learn(set().union(*chunks) - self.rows.keys())
        ends = np.cumsum([len(c) for c in chunks])
        rows = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(chunks)), np.int64, int(ends[-1]))
        sizes = np.diff(self.ends, prepend=0)[rows]
        ids = gather(self.flat, self.ends[rows] - sizes, sizes)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[ends]

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """UTF-8 bytes of the tokens of each text joined with spaces, and the end of each text in them."""
        sizes = self.token_sizes[ids]
        sizes[ends[np.diff(ends, prepend=0) > 0] - 1] -= 1         # no space behind a text's last token
        return gather(self.token_bytes, self.token_starts[ids], sizes), np.concatenate([[0], np.cumsum(sizes)])[ends]

    def learn(self, chunks: set[str]) -> None:
        """Encode stretches that are not cached yet, through their distinct words."""
        words_of = {c: self.word.findall(c) for c in chunks}
        by_size: dict[int, list[str]] = {}
        for w in set().union(*words_of.values()):
            by_size.setdefault(max(0, len(w.encode()) - 1).bit_length(), []).append(w)
        ids: dict[str, np.ndarray] = {}
        for bits, group in by_size.items():
            step = max(1, (1 << 18) >> bits)              # bounds the trees held at once
            for k in range(0, len(group), step):
                part = group[k:k + step]
                found, ends = self._encode(part, 1 << bits)
                data, ends = found.tobytes(), (ends * 4).tolist()
                ids.update(zip(part, (data[a:b] for a, b in zip([0, *ends], ends))))
        new = [b"".join(map(ids.__getitem__, w)) for w in words_of.values()]
        self.rows.update(zip(words_of, range(len(self.ends), len(self.ends) + len(new))))
        last = self.ends[-1] if len(self.ends) else 0
        self.ends = np.concatenate([self.ends, last + np.cumsum([len(n) // 4 for n in new], dtype=np.int64)])
        self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(new), np.uint32)])

    def pair_keys(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
        """Leaf values: rank of the pair, then its position, so that the least is leftmost among equals."""
        key = left * self.width + right
        k = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[k] == key) & (right >= 0), self.ranks[k] * size + at, NO_PAIR)

    def _encode(self, words: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of at most ``size`` bytes each, merged through one segment tree per word."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        rows = np.repeat(np.arange(len(raw)), lengths)
        cols = np.arange(len(rows)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = np.full((len(raw), size + 1), -1, np.int64)   # one column more, for "no neighbour"
        symbols[rows, cols] = np.where(cols == lengths[rows] - 1, self.final[data], self.inner[data])
        after = np.tile(np.arange(1, size + 2), (len(raw), 1))
        before = np.tile(np.arange(-1, size), (len(raw), 1))
        tree = np.full((len(raw), 2 * size), NO_PAIR, np.int64)
        at = np.arange(size)
        tree[:, size:] = self.pair_keys(symbols[:, :-1], symbols[:, 1:], at, size)
        for k in range(size - 1, 0, -1):
            np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1], out=tree[:, k])
        open_ = np.flatnonzero(tree[:, 1] != NO_PAIR) if size > 1 else np.zeros(0, np.int64)
        while len(open_):
            w, root = open_, tree[open_, 1]
            left = root % size
            right = after[w, left]
            follower = after[w, right]
            symbols[w, left] = self.merged[root // size]
            symbols[w, right] = -1
            after[w, left] = follower
            before[w, np.minimum(follower, size)] = left
            previous = before[w, left]
            self._set(tree, w, right, np.full(len(w), NO_PAIR), size)
            self._set(tree, w, left, self.pair_keys(symbols[w, left], symbols[w, np.minimum(follower, size)],
                                                    left, size), size)
            has = previous >= 0
            v, p = w[has], previous[has]
            self._set(tree, v, p, self.pair_keys(symbols[v, p], symbols[v, left[has]], p, size), size)
            open_ = w[tree[w, 1] != NO_PAIR]
        kept = symbols >= 0
        return symbols[kept].astype(np.uint32), np.cumsum(kept.sum(1))

    @staticmethod
    def _set(tree: np.ndarray, w: np.ndarray, leaf: np.ndarray, value: np.ndarray, size: int) -> None:
        """Write one leaf of each tree and renew its ancestors."""
        node = leaf + size
        tree[w, node] = value
        while size > 1:
            node, size = node >> 1, size >> 1
            tree[w, node] = np.minimum(tree[w, 2 * node], tree[w, 2 * node + 1])


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the stretches flat[start:start + size]."""
    before = np.cumsum(sizes) - sizes
    return flat[np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)]


def split_spaces(text: str) -> list[str]:
    """Split at white space; the separator controls U+001C to U+001F, which ``str.split`` also drops, stay."""
    return SPACES.split(text) if CONTROLS.search(text) else text.split()


def normalize(text: str) -> str:
    """Canonical composition and lower case, character by character (a final sigma is not special)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def strings(kind: pa.DataType, data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Arrow column over the bytes of all its rows end to end."""
    wide = pa.large_binary() if kind == pa.binary() else pa.large_string()
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    return pa.Array.from_buffers(wide, len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(kind)


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def read_spec(path: str | None) -> str:
    """A tokenizer file's text; a bare file name is looked up in ``TOKENIZER_DIR``."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), path), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids",
                 decoded: str | None = None) -> DataFrame:
    """Replace the text column by its token ids, and by the text decoded from them if asked.

    ``ids`` is binary, each id a little-endian unsigned 32-bit integer
    (``numpy.frombuffer(ids, "<u4")``). ``decoded`` joins the tokens of the ids
    with spaces, as the file format defines when it names no decoder. Strings
    of special tokens in a text become those tokens. A null text encodes as an
    empty one: no ids, an empty decoded text. All other columns, whatever their
    names, and all rows are kept; a column named as an output is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer))
    outputs = [ids] + [decoded] * (decoded is not None)
    kept = kept_fields(docs, text, *outputs)
    kinds = [T.BinaryType(), T.StringType()]
    schema = T.StructType(kept + [T.StructField(n, kind) for n, kind in zip(outputs, kinds)])
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for piece in pieces(batch, text):
                found, ends = encoder.encode([t or "" for t in piece.column(text).to_pylist()])
                out = [strings(pa.binary(), found.view(np.uint8), ends * 4)]
                if decoded is not None:
                    out.append(strings(pa.string(), *encoder.decode(found, ends)))
                yield pa.RecordBatch.from_arrays([*(piece.column(n) for n in names), *out], [*names, *outputs])

    return docs.select(*names, text).mapInArrow(run, schema)
