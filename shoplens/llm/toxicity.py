"""Toxicity scores from a small convolutional text classifier trained in numpy.

Each word is the sum of embeddings found by hashing the word and its first letters, so
unseen compounds of a known stem still score. Filters of several widths slide over the
words, their largest response in a text is kept, and a logistic layer turns these into a
probability. A threshold for each language, told from the function words of the text alone,
then shifts the probability so that 0.5 is the decision everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.arrow import add_columns, text_buffer
from shoplens.llm.stopwords import STOP_WORDS
from shoplens.llm.words import SPREAD, eight_bytes, first_bytes, word_hashes, word_spans
from shoplens.operators.common import checkpointed

BUCKETS = 1 << 17
PREFIXES = (3, 4, 5, 6, 8)
WIDTHS = (1, 2, 3)
EMBEDDING, FILTERS = 8, 8
PAD = max(WIDTHS) - 1
LANGUAGES = sorted(STOP_WORDS)


def word_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of each word, and each row's offsets into the words.

    Every row is followed by blank words (bucket 0 throughout), so that no filter reaches
    from one text into the next; a text without words is blank words alone.
    """
    data, offsets = text_buffer(pc.utf8_lower(column.fill_null("")))
    starts, ends, rows = word_spans(data, offsets)
    hashes = [word_hashes(data, starts, ends)]
    view, size = eight_bytes(data)[starts], ends - starts
    for k in PREFIXES:
        prefix = first_bytes(view, np.minimum(size, k))
        hashes.append((prefix + np.uint64(k)) * SPREAD[1])
    room = np.arange(len(rows)) * (PAD + 1)
    out = np.zeros((len(starts) + int(room[-1]), len(hashes)), np.int32)
    at = np.arange(len(starts)) + np.repeat(room[:-1], np.diff(rows))
    for k, value in enumerate(hashes):
        out[at, k] = 1 + (value >> np.uint64(40)).astype(np.int64) % (BUCKETS - 1)
    return out, rows + room


def language_votes() -> np.ndarray:
    """For each bucket the language, counted from 1, whose function word alone falls there."""
    table = np.zeros(BUCKETS, np.int8)
    for k, name in enumerate(LANGUAGES, 1):
        buckets = word_buckets(pa.array([" ".join(STOP_WORDS[name])]))[0][:, 0]
        table[buckets] = np.where(np.isin(table[buckets], (0, k)), k, -1)
    table[table < 0] = 0
    table[0] = 0
    return table


def guess_languages(buckets: np.ndarray, rows: np.ndarray, votes: np.ndarray) -> np.ndarray:
    """The language with most function words in each text, counted from 1; 0 if there is none."""
    found = votes[buckets[:, 0]]
    at = np.flatnonzero(found)
    row = np.searchsorted(rows, at, side="right") - 1
    counts = np.bincount(row * (len(LANGUAGES) + 1) + found[at], minlength=(len(rows) - 1) * (len(LANGUAGES) + 1))
    counts = counts.reshape(-1, len(LANGUAGES) + 1)
    return counts.argmax(1)


@dataclass
class ToxicityModel:
    """Weights of the classifier and the decision threshold, in log-odds, for each language."""

    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(LANGUAGES) + 1))

    def responses(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The word vectors, and each filter's response at each word."""
        words = self.embedding.take(buckets[:, 0], axis=0)
        for k in range(1, buckets.shape[1]):
            words += self.embedding.take(buckets[:, k], axis=0)
        out = np.zeros((len(words), len(WIDTHS) * FILTERS), np.float32)
        for k, (width, filters) in enumerate(zip(WIDTHS, self.filters)):
            for o in range(width):
                out[: len(words) - o, k * FILTERS : (k + 1) * FILTERS] += words[o:] @ filters[o]
        return words, out + self.bias

    def log_odds(self, buckets: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Uncalibrated log-odds of each text."""
        if len(rows) < 2:
            return np.zeros(0)
        responses = self.responses(buckets)[1]
        # The blank words after a text take part as its first blank word only.
        cuts = np.stack([rows[:-1], rows[1:] - PAD], 1).ravel()
        pooled = np.maximum.reduceat(responses, cuts[:-1] if cuts[-1] >= len(responses) else cuts, axis=0)[::2]
        return np.maximum(pooled, 0) @ self.weights + self.offset

    def scores(self, column: pa.Array, votes: np.ndarray) -> np.ndarray:
        """Calibrated scores between 0 and 1."""
        buckets, rows = word_buckets(column)
        shifted = self.log_odds(buckets, rows) - self.thresholds[guess_languages(buckets, rows, votes)]
        return np.where(np.diff(rows) > PAD + 1, 1 / (1 + np.exp(-np.clip(shifted, -30, 30))), 0.0)


def train(texts: list[str], toxic: np.ndarray, weights: np.ndarray, steps: int = 1000, seed: int = 7) -> ToxicityModel:
    """Fit the classifier on three quarters of the texts and the thresholds on the rest.

    ``weights`` are the rows of the corpus that each text stands for; they count when the
    thresholds are chosen.
    """
    rng = np.random.default_rng(seed)
    # Some texts at a time keep the temporary arrays of the hashing small.
    parts = [word_buckets(pa.array(texts[k : k + 200], pa.string())) for k in range(0, len(texts), 200)]
    buckets = np.concatenate([part for part, _ in parts])
    rows = np.cumsum(np.concatenate([[0], *(np.diff(part) for _, part in parts)]))
    model = ToxicityModel(
        rng.normal(0, 0.1, (BUCKETS, EMBEDDING)).astype(np.float32),
        [rng.normal(0, 0.4, (w, EMBEDDING, FILTERS)).astype(np.float32) for w in WIDTHS],
        np.zeros(len(WIDTHS) * FILTERS, np.float32),
        rng.normal(0, 0.2, len(WIDTHS) * FILTERS).astype(np.float32),
        0.0,
    )
    model.embedding[0] = 0
    order = rng.permutation(len(texts))
    held, learn = order[: len(texts) // 4], order[len(texts) // 4 :]
    learned = [model.embedding, *model.filters, model.bias, model.weights]
    square = [np.full(p.shape, 1e-6, np.float32) for p in learned]
    offset_square = 1e-6
    for _ in range(steps):
        batch = rng.choice(learn, min(32, len(learn)), replace=False)
        ids = np.concatenate([buckets[rows[d] : rows[d + 1]] for d in batch])
        # Half of the words are known by their first letters alone, so that stems are learned.
        ids[rng.random(len(ids)) < 0.5, 0] = 0
        ends = np.cumsum([rows[d + 1] - rows[d] for d in batch])
        words, responses = model.responses(ids)
        begins = np.concatenate([[0], ends[:-1]])
        top = np.stack([b + responses[b : e - PAD].argmax(0) for b, e in zip(begins, ends)])
        columns = np.arange(responses.shape[1])
        pooled = np.maximum(responses[top, columns], 0)
        p = 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.offset, -30, 30)))
        error = ((p - toxic[batch]) / len(batch)).astype(np.float32)
        back = error[:, None] * model.weights * (pooled > 0)
        grads = [np.zeros_like(f) for f in model.filters]
        hit, change = [], []
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for o in range(width):
                at = top[:, own] + o
                grads[k][o] = np.einsum("bfe,bf->ef", words[at], back[:, own])
                hit.append(at.ravel())
                change.append((back[:, own, None] * model.filters[k][o].T).reshape(-1, EMBEDDING))
        touched, place = np.unique(ids[np.concatenate(hit)], return_inverse=True)
        spread = np.zeros((len(touched), EMBEDDING), np.float32)
        change_rows = np.concatenate(change)
        for k in range(ids.shape[1]):
            np.add.at(spread, place.reshape(-1, ids.shape[1])[:, k], change_rows)
        spread[touched == 0] = 0
        # Steps shrink with the squared gradients that a weight has seen.
        square[0][touched] += spread**2
        model.embedding[touched] -= 0.05 * spread / np.sqrt(square[0][touched])
        for part, seen, grad in zip(learned[1:], square[1:], [*grads, back.sum(0), error @ pooled]):
            seen += grad**2
            part -= 0.05 * grad / np.sqrt(seen)
        offset_square += float(error.sum()) ** 2
        model.offset -= 0.05 * float(error.sum()) / offset_square**0.5
    odds = np.concatenate([
        model.log_odds(buckets[rows[d] : rows[d + 1]], np.array([0, rows[d + 1] - rows[d]])) for d in held
    ]) if len(held) else np.zeros(0)
    language = guess_languages(buckets, rows, language_votes())[held]
    overall = best_threshold(odds, toxic[held], weights[held], 0.0)
    for k in range(len(LANGUAGES) + 1):
        own = language == k
        few = min(np.sum(toxic[held][own] == 1), np.sum(toxic[held][own] == 0)) < 10
        model.thresholds[k] = overall if few else best_threshold(
            odds[own], toxic[held][own], weights[held][own], overall
        )
    return model


def best_threshold(odds: np.ndarray, toxic: np.ndarray, weights: np.ndarray, default: float) -> float:
    """The log-odds that divide the labels with the fewest weighted errors, amid the gap there."""
    if not len(odds):
        return default
    order = np.argsort(odds)
    odds, toxic, weights = odds[order], toxic[order], weights[order]
    missed = np.concatenate([[0], np.cumsum(weights * (toxic == 1))])
    alarms = np.concatenate([np.cumsum((weights * (toxic == 0))[::-1])[::-1], [0]])
    edges = np.concatenate([[odds[0] - 1], odds, [odds[-1] + 1]])
    errors = missed + alarms
    best = np.flatnonzero(errors <= errors.min() + 1e-9)
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 2500, longest: int = 100_000
) -> ToxicityModel | None:
    """Train on at most about ``per_class`` labelled documents of either class.

    The training rows are those whose crc32 of the id as text is no multiple of 5, so the
    others remain to judge the model. Of them, a share set by each class's count is drawn by
    a hash of the id, among texts of at most ``longest`` characters. Both bounds limit what
    reaches the driver. Returns None when a class has no row: nothing can be learned then.
    """
    # One label per document: a repeated key neither repeats rows nor depends on their order.
    marks = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # Ids are drawn first, so that only the drawn texts travel.
    known = (
        docs.where((F.crc32(F.col("doc_id").cast("string")) % 5 != 0) & (F.length("text") <= longest))
        .select("doc_id").join(marks, "doc_id")
    )
    known = checkpointed(known)
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.when(F.col("toxic") == 1, per_class / counts[1]).otherwise(per_class / counts[0])
    drawn_ids = F.broadcast(known.where(draw < share).distinct())
    rows = docs.where(F.length("text") <= longest).select("doc_id", "text").join(drawn_ids, "doc_id")
    rows = rows.select("text", "toxic", F.xxhash64("doc_id").alias("place")).toArrow()
    rows = rows.sort_by("place")
    toxic = rows["toxic"].to_numpy().astype(np.int64)
    drawn = np.bincount(toxic, minlength=2)
    if not drawn.all():
        return None
    return train(rows["text"].to_pylist(), toxic, np.array([counts[0] / drawn[0], counts[1] / drawn[1]])[toxic])


def score_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text") -> DataFrame:
    """``df`` with ``score``, between 0 and 1 and higher for toxic texts; 0.5 is the decision.

    The score depends on the whole text alone. Null texts and texts without
    words score 0, equal texts score equally, and without a model every score is 0. Other columns
    pass through; one called ``score`` is replaced.
    """
    if model is None:
        return df.withColumn("score", F.lit(0.0))
    shared = df.sparkSession.sparkContext.broadcast((model, language_votes()))

    def compute(column: pa.Array) -> list[pa.Array]:
        model, votes = shared.value
        return [pa.array(model.scores(column, votes).astype(np.float64))]

    return add_columns(df, text, T.StructType([T.StructField("score", T.DoubleType())]), compute, 1 << 20)
