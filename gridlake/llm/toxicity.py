"""Toxicity scores by a chain of linear classifiers over the words of a text.

The categories are predicted one after the other, and each model also sees the
probabilities of the categories before it. For training, these come from models that have
not seen the document (out of fold), as they do when new documents are scored. Each model
is a logistic regression on the presence of the words that tell its category best.

Models are fitted on at most ``MOST_LABELLED`` labelled documents, chosen by hash, which
bounds what the driver holds; every document is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import binary_column, share_package, text_slices
from gridlake.llm.jaccard_join import SLICE_BYTES, word_hashes

MOST_LABELLED = 20_000
BITS = 18
WORDS_USED = 256
FOLDS = 3
CHAIN = ("quality", "toxic")
# ASCII bytes other than letters part words; A-Z are lower-cased.
_LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def word_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word numbers (``BITS`` bits) of each text, text after text, and the bounds of the texts."""
    words, first = word_hashes(texts, _LETTERS)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    keys = np.unique((text << np.uint64(BITS)) | (words & np.uint64((1 << BITS) - 1)))
    return (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BITS))


@dataclass
class LinearModel:
    """Weights by word number, then one per earlier category, then the constant."""

    words: np.ndarray
    more: np.ndarray
    constant: float

    def predict(self, words: np.ndarray, bounds: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0.0], np.cumsum(self.words[words])])
        return 1 / (1 + np.exp(-(sums[bounds[1:]] - sums[bounds[:-1]] + earlier @ self.more + self.constant)))


def fit(words: np.ndarray, bounds: np.ndarray, earlier: np.ndarray, label: np.ndarray, rows: np.ndarray) -> LinearModel:
    """Ridge logistic regression on ``rows`` (mask), over the words whose presence depends most on the label."""
    owner = np.repeat(np.arange(len(label)), np.diff(bounds))
    used = rows[owner]
    positive = np.bincount(words[used & label[owner]], minlength=1 << BITS)
    present = np.bincount(words[used], minlength=1 << BITS)
    share = label[rows].mean() if rows.any() else 0.0
    surprise = np.abs(positive - share * present) / np.sqrt(share * (1 - share) * present + 1)
    chosen = np.argsort(-surprise, kind="stable")[:WORDS_USED]
    place = np.full(1 << BITS, -1)
    place[chosen] = np.arange(WORDS_USED)
    at = place[words]
    design = np.zeros((len(label), WORDS_USED + earlier.shape[1] + 1))
    design[owner[at >= 0], at[at >= 0]] = 1
    design[:, WORDS_USED:-1] = earlier
    design[:, -1] = 1
    x, y = design[rows], label[rows].astype(float)
    ridge = np.full(x.shape[1], 1.0)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    by_word = np.zeros(1 << BITS)
    by_word[chosen] = weights[:WORDS_USED]
    return LinearModel(by_word, weights[WORDS_USED:-1], float(weights[-1]))


def fit_chain(words: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> list[LinearModel]:
    """One model per column of ``labels``, in order."""
    n = len(bounds) - 1
    earlier, models = np.zeros((n, 0)), []
    for label in labels.T.astype(bool):
        models.append(fit(words, bounds, earlier, label, np.ones(n, bool)))
        unseen = np.zeros(n)
        for fold in range(FOLDS):
            held_out = np.arange(n) % FOLDS == fold
            unseen[held_out] = fit(words, bounds, earlier, label, ~held_out).predict(words, bounds, earlier)[held_out]
        earlier = np.column_stack([earlier, unseen])
    return models


def train(docs: DataFrame, labels: DataFrame, chain: tuple[str, ...] = CHAIN) -> list[LinearModel]:
    """Fit the chain on labelled documents; rows with a missing label are left out."""
    share_package(docs.sparkSession)
    usable = labels.dropna(subset=["doc_id", *chain]).select("doc_id", *chain).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)

    def features(batches):
        for table in text_slices(batches, "text", SLICE_BYTES):
            words, bounds = word_sets(table["text"].combine_chunks())
            yield from table.drop(["text"]).append_column("words", binary_column(words.astype("<i4"), bounds)).to_batches()

    # MOST_LABELLED rows of a few numbers at most: small enough to send to every task.
    labelled = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select(
        "doc_id", F.array(*[F.col(c).cast("double") for c in chain]).alias("labels"), "text")
    rows = sorted((r.doc_id, r.labels, r.words) for r in labelled.mapInArrow(
        features, "doc_id long, labels array<double>, words binary").collect())
    sets = [np.frombuffer(r[2], "<i4").astype(np.int64) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return fit_chain(np.concatenate([np.zeros(0, np.int64), *sets]), bounds, np.array([r[1] for r in rows]).reshape(-1, len(chain)))


def score(docs: DataFrame, models: list[LinearModel], chain: tuple[str, ...] = CHAIN) -> DataFrame:
    """``doc_id`` and the probability of each category of the chain, for every document (null text: as empty)."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        for table in text_slices(batches, "text", SLICE_BYTES):
            words, bounds = word_sets(table["text"].combine_chunks())
            found = np.zeros((len(bounds) - 1, 0))
            for model in shared.value:
                found = np.column_stack([found, model.predict(words, bounds, found)])
            out = table.select(["doc_id"])
            for name, column in zip(chain, found.T):
                out = out.append_column(name, pa.array(column))
            yield from out.to_batches()

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, " + ", ".join(f"{c} double" for c in chain))
