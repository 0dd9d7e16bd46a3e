"""Token counts of whole texts, merging only what the vocabulary does not hold as one token."""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shoplens.llm.arrow import add_columns
from shoplens.llm.bpe import MEMO_SIZE, BytePairEncoder, load_encoder, tokenizer_path


def whole_tokens(encoder: BytePairEncoder) -> set[str]:
    """The vocabulary strings proven to encode alone as one token.

    A string is in the set only if it is valid text, splits into a single pre-token and
    merges to exactly its own id. Vocabulary files hold others, such as half characters.
    """
    texts = {}
    for i, raw in encoder.token_bytes.items():
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            continue
        if encoder.split(text) == [text]:
            texts[text] = i
    order, sizes, ids = encoder.merge(list(texts))
    first = ids[np.cumsum(sizes) - sizes].tolist()
    return {text for text, size, i in zip(order, sizes.tolist(), first) if size == 1 and i == texts[text]}


class TokenCounter:
    """Counts tokens of texts; remembers the counts of merged pre-tokens."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder
        self.whole = dict.fromkeys(whole_tokens(encoder), 1)
        self.known = dict(self.whole)

    def count(self, texts: list[str]) -> list[int]:
        pieces = [self.encoder.split(text) for text in texts]
        if len(self.known) > len(self.whole) + MEMO_SIZE:
            self.known = dict(self.whole)
        rest = list(set(chain.from_iterable(pieces)).difference(self.known))
        order, sizes, _ = self.encoder.merge(rest)
        self.known.update(zip(order, sizes.tolist()))
        return [sum(map(self.known.__getitem__, words)) for words in pieces]


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    """One counter per tokenizer file and Python worker."""
    return TokenCounter(load_encoder(path))


def count_tokens(df: DataFrame, path: str | None = None, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, the number of tokens of each whole text.

    A special token's string inside a text counts as that one token. Null and empty texts
    have no tokens. Other columns pass through; one called ``n_tokens`` is replaced.
    ``path`` is a byte-level tokenizer file that every executor can open.
    """
    file = tokenizer_path(path)

    def compute(column: pa.Array) -> list[pa.Array]:
        counts = load_counter(file).count([t or "" for t in column.to_pylist()])
        return [pa.array(np.array(counts, np.int64))]

    return add_columns(df, text, T.StructType([T.StructField("n_tokens", T.LongType())]), compute)
