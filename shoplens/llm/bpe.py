"""Byte-level BPE encoding and decoding with segment trees over adjacent pair ranks.

Each pre-token (a word, number or run of signs) starts as its bytes. The leaves of its tree
hold the rank of every adjacent pair, and the root yields the leftmost pair of the lowest
rank. Merging that pair changes three leaves, each repaired in logarithmic time, until no
mergeable pair remains. Short pre-tokens are merged many at a time, one tree per row of a
numpy array; long ones each have a tree of their own.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.arrow import add_columns

# White space in the sense of the pattern below. Control characters U+001C to U+001F are signs there.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The splitting pattern of byte-level BPE as published with GPT-2, its white space written out.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

NO_PAIR = np.iinfo(np.int32).max
# Longest pre-token, in bytes, that shares an array with others.
SHARED_BYTES = 64
# Merged pre-tokens remembered by one Python worker; beyond it the memory starts anew.
MEMO_SIZE = 250_000
# Text encoded at once: its pre-tokens and their numbers take about thirty times this.
ENCODED_BYTES = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, to that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(shifted)}


class BytePairEncoder:
    """The vocabulary and merges of one byte-level tokenizer file (``.json``)."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.token_bytes |= {i: token.encode() for token, i in self.special.items()}
        self.pieces = [self.token_bytes.get(i, b"") for i in range(max(self.token_bytes) + 1)]
        self.byte_ids = np.array([vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.width = max(self.token_bytes) + 2
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.pre_token = regex.compile(PRE_TOKEN)
        self.split_special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        ) if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.starts, self.lengths = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of ``text``; a special token is one piece."""
        if self.split_special is None or not any(token in text for token in self.special):
            return self.pre_token.findall(text)
        out: list[str] = []
        for piece in self.split_special.split(text):
            out.extend([piece] if piece in self.special else self.pre_token.findall(piece))
        return out

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of token ids, or NO_PAIR."""
        keys = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_PAIR)

    def merge_shared(self, words: list[bytes], leaves: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, end to end, and their number for words of at most ``leaves`` bytes; ``leaves`` is a power of two."""
        n = len(words)
        raw = np.frombuffer(b"".join(w.ljust(leaves, b"\0") for w in words), np.uint8).reshape(n, leaves)
        sizes = np.fromiter(map(len, words), np.int64, n)
        # One column more at the end is the "no neighbour" of both directions.
        ids = np.full((n, leaves + 1), -1, np.int32)
        ids[:, :leaves] = np.where(np.arange(leaves) < sizes[:, None], self.byte_ids[raw], -1)
        after = np.tile(np.arange(1, leaves + 2, dtype=np.int32), (n, 1))
        before = np.tile(np.arange(-1, leaves, dtype=np.int32), (n, 1))
        after[:, leaves] = before[:, 0] = leaves
        tree = np.full((n, 2 * leaves), NO_PAIR, np.int32)

        def leaf(left_ids: np.ndarray, right_ids: np.ndarray, at: np.ndarray) -> np.ndarray:
            rank = self.ranks(left_ids, right_ids)
            return np.where(rank == NO_PAIR, NO_PAIR, rank * leaves + at)

        tree[:, leaves:] = leaf(ids[:, :leaves], ids[:, 1:], np.arange(leaves))
        for node in range(leaves - 1, 0, -1):
            tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
        rows = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while rows.size:
            rank, left = np.divmod(tree[rows, 1], leaves)
            right = after[rows, left]
            beyond = after[rows, right]
            ids[rows, left] = merged = self.merged[rank]
            ids[rows, right] = -1
            after[rows, left] = beyond
            before[rows, beyond] = left
            prior = before[rows, left]
            has_prior = prior != leaves
            changes = [
                (rows, right, np.full(len(rows), NO_PAIR)),
                (rows, left, leaf(merged, ids[rows, beyond], left)),
                (rows[has_prior], prior[has_prior],
                 leaf(ids[rows, prior], merged, prior)[has_prior]),
            ]
            for row, at, value in changes:
                node = at + leaves
                tree[row, node] = value
                while node.size and node[0] > 1:
                    node = node >> 1
                    tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            rows = rows[tree[rows, 1] != NO_PAIR]
        used = ids[:, :leaves] >= 0
        return ids[:, :leaves][used], used.sum(1)

    def merge_long(self, word: bytes) -> np.ndarray:
        """Token ids of one word of any length."""
        n = len(word)
        leaves = 1 << max(1, (n - 1).bit_length())
        start = self.byte_ids[np.frombuffer(word, np.uint8)]
        rank = self.ranks(start[:-1], start[1:])
        # Lists index faster than arrays where one value changes at a time.
        none = 1 << 62
        low = np.full(leaves, none)
        low[: n - 1] = np.where(rank == NO_PAIR, none, rank.astype(np.int64) * leaves + np.arange(n - 1))
        levels = [low]
        while len(levels[-1]) > 1:
            levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
        tree = [none, *np.concatenate(levels[::-1]).tolist()]
        ids, after, before = start.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
        pair_rank, merged = self.pair_table(), self.merged.tolist()

        def put(at: int, value: int) -> None:
            node = at + leaves
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def pair(left: int, right: int) -> int:
            found = pair_rank.get(ids[left] * self.width + ids[right])
            return none if found is None else found * leaves + left

        while tree[1] != none:
            found, left = divmod(tree[1], leaves)
            right = after[left]
            beyond = after[right]
            ids[left], ids[right] = merged[found], -1
            after[left] = beyond
            put(right, none)
            if beyond < n:
                before[beyond] = left
            put(left, pair(left, beyond) if beyond < n else none)
            if before[left] >= 0:
                put(before[left], pair(before[left], left))
        out = np.array(ids)
        return out[out >= 0]

    def pair_table(self) -> dict[int, int]:
        if not hasattr(self, "_pairs"):
            self._pairs = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        return self._pairs

    def merge(self, words: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pre-tokens in a new order, the number of tokens of each, and all ids end to end."""
        by_leaves: dict[int, list[str]] = {}
        order: list[str] = []
        sizes: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        for word in words:
            size = len(word) if word.isascii() else len(word.encode())
            if word in self.special or size > SHARED_BYTES:
                found = np.array([self.special[word]]) if word in self.special else self.merge_long(word.encode())
                order.append(word)
                sizes.append(np.array([len(found)]))
                ids.append(found)
            else:
                by_leaves.setdefault(1 << max(1, (size - 1).bit_length()), []).append(word)
        for leaves, alike in by_leaves.items():
            # So many rows at a time that the arrays stay near the processor.
            step = max(1, (1 << 16) // leaves)
            for start in range(0, len(alike), step):
                part = alike[start : start + step]
                found, lengths = self.merge_shared([word.encode() for word in part], leaves)
                order.extend(part)
                sizes.append(lengths)
                ids.append(found)
        none = np.zeros(0, np.int64)
        return order, np.concatenate([none, *sizes]), np.concatenate([none, *ids])

    def learn(self, pieces: list[list[str]]) -> None:
        """Merge the pre-tokens that this worker has not met yet and remember them."""
        if len(self.memo) > MEMO_SIZE:
            self._forget()
        new = list(set(chain.from_iterable(pieces)).difference(self.memo))
        if new:
            new, lengths, made = self.merge(new)
            self.memo.update(zip(new, range(len(self.memo), len(self.memo) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, made.astype(np.int32)])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of ``texts`` end to end, and the offsets of each text in them."""
        pieces = [self.split(text) for text in texts]
        self.learn(pieces)
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        words = np.fromiter(map(self.memo.__getitem__, chain.from_iterable(pieces)), np.int64, counts.sum())
        lengths = self.lengths[words]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(self.starts[words] - (ends - lengths), lengths) + np.arange(total)]
        return ids, np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""
        known = ids[(ids >= 0) & (ids < len(self.pieces))]
        return b"".join(map(self.pieces.__getitem__, known.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> BytePairEncoder:
    """One encoder per tokenizer file and Python worker."""
    return BytePairEncoder(path)


def tokenizer_path(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """``path``, or the file ``name`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_encode(df: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids``, the ids of each whole text.

    A special token's string inside a text is that special token. A null or empty text has
    no ids. Rows are independent, so repeated rows give repeated results, an empty table
    gives an empty one, and other columns pass through; one called ``token_ids`` is replaced.
    ``path`` is a byte-level tokenizer file that every executor can open.
    """
    file = tokenizer_path(path)

    def compute(column: pa.Array) -> list[pa.Array]:
        ids, offsets = load_encoder(file).encode([t or "" for t in column.to_pylist()])
        return [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]

    return add_columns(df, text, T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType()))]), compute, ENCODED_BYTES)


def bpe_decode(df: DataFrame, path: str | None = None, ids: str = "token_ids") -> DataFrame:
    """``df`` with ``decoded``, the text of each list of token ids; special tokens are kept.

    Null and empty lists give an empty text, null ids and ids outside the vocabulary give
    nothing, and a column already called ``decoded`` is replaced.
    """
    file = tokenizer_path(path)
    df = df.select([df[name] for name in df.columns if name.lower() != "decoded"])
    schema = T.StructType([*df.schema.fields, T.StructField("decoded", T.StringType())])

    def run(batches):
        encoder = load_encoder(file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column(ids)
                flat = lists.flatten().fill_null(-1).to_numpy()
                ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
                texts = [encoder.decode(row) for row in np.split(flat, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"]
                )

    return df.mapInArrow(run, schema)
