"""Text quality learned from trusted good documents and unlabelled ones.

Bad examples are scarce and biased, so none are used. A small network minimises the
non-negative unbiased risk (Kiryo et al., 2017): with prior p, the share of good text among the
unlabelled, the loss of calling unlabelled text bad, less p times that of calling trusted text
bad, estimates the loss on bad text. Training stops following that estimate where it falls
below zero, which is where it would start to overfit.

Labels may hold another share of good text than the corpus. Its own share is estimated as by Garg
et al. (2021): bad text scores low, so above a high enough cut the corpus is as dense as the trusted
text, times that share. The scores of all documents give the estimate and the cut-off.
"""

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

#: ASCII characters whose share of a text is a feature: marks, digits and the two letter cases.
MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\n "
#: Most documents of each kind, trusted and unlabelled, that a model is fitted on.
SAMPLE = 6000
#: Scores are counted in so many bins for each unit of log odds.
BINS = 100
#: Doubt about the estimated share at which it counts as much as the labels' own.
DOUBT = 0.1


def features(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text, whatever its length and language; zeros for none."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.zeros(len(MARKS) + 10, np.float32)
    counts = np.bincount(raw, minlength=256)
    words = text.split()
    lines = text.split("\n")
    n, w = len(raw), max(len(words), 1)
    distinct = len(set(words))
    shares = [*counts[list(MARKS)] / n, counts[48:58].sum() / n, counts[65:91].sum() / n, counts[97:123].sum() / n, counts[:32].sum() / n]
    repeated = sum(map(str.__eq__, words, words[1:])) / w
    forms = [distinct / w, np.log(distinct + 1) / np.log(w + 2), repeated, len(set(lines)) / len(lines), n / w / 20, np.log(n) / 10]
    return np.array(shares + forms, np.float32)


@dataclass(frozen=True)
class QualityModel:
    """A network with one hidden layer over scaled features."""

    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        x = np.clip((x - self.mean) / self.spread, -8, 8)
        return np.clip(np.maximum(x @ w1 + b1, 0) @ w2 + b2, -30, 30)

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.log_odds(x)))

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.floor(self.log_odds(x) * BINS).astype(np.int64)

    def cut_at(self, log_odds: float) -> "QualityModel":
        """The same model with ``log_odds`` scored 0.5."""
        return replace(self, layers=(*self.layers[:3], self.layers[3] - log_odds))


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, hidden: int = 24, seed: int = 1) -> QualityModel:
    """Minimises the non-negative risk with logistic loss by Adam."""
    rng = np.random.default_rng(seed)
    mean, spread = unlabelled.mean(0), unlabelled.std(0) + 1e-3
    p, u = (np.clip((x - mean) / spread, -8, 8).astype(np.float64) for x in (trusted, unlabelled))
    n = p.shape[1]
    layers = [rng.normal(0, (2 / n) ** 0.5, (n, hidden)), np.zeros(hidden), rng.normal(0, (1 / hidden) ** 0.5, hidden), np.zeros(1)]
    first, second = [np.zeros_like(a) for a in layers], [np.zeros_like(a) for a in layers]
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    def forward(x):
        inner = np.maximum(x @ layers[0] + layers[1], 0)
        return inner, inner @ layers[2] + layers[3]

    for step in range(1, steps + 1):
        a, b = p[rng.integers(0, len(p), 256)], u[rng.integers(0, len(u), 512)]
        x = np.concatenate([a, b])
        inner, z = forward(x)
        on, n_a, n_b = sigmoid(z), len(a), len(b)
        bad = np.logaddexp(0, z[n_a:]).mean() - prior * np.logaddexp(0, z[:n_a]).mean()
        slope = np.concatenate([-prior * on[:n_a] / n_a, on[n_a:] / n_b])
        if bad >= 0:
            slope[:n_a] += prior * (on[:n_a] - 1) / n_a
        else:
            slope = -slope
        back = np.outer(slope, layers[2]) * (inner > 0)
        for k, g in enumerate((x.T @ back, back.sum(0), inner.T @ slope, slope.sum(keepdims=True))):
            g = g + 1e-4 * layers[k]
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.999 * second[k] + 0.001 * g * g
            layers[k] = layers[k] - 0.005 * (first[k] / (1 - 0.9**step)) / ((second[k] / (1 - 0.999**step)) ** 0.5 + 1e-8)
    return QualityModel(mean, spread, tuple(layers))


def share_and_cut(bins: np.ndarray, trusted: np.ndarray, every: np.ndarray, expected: float) -> tuple[float, float]:
    """The share of good text among all documents, and the log odds that part good from bad with the
    fewest errors. ``trusted`` and ``every`` count documents by score bin, in ascending order.

    Few documents say little. The share is therefore drawn towards ``expected`` as far as chance may have
    moved it, and of the cuts that differ by no more than one trusted document the lowest is taken.
    """
    good, passed = (np.cumsum(counts[::-1]) / counts.sum() for counts in (trusted, every))
    chance = sum((np.log(40) / 2 / counts.sum()) ** 0.5 for counts in (trusted, every))
    best = np.argmin((passed + chance) / np.maximum(good, 1e-12))
    doubt = float(chance / good[best]) ** 2
    weight = doubt / (doubt + DOUBT**2)
    share = (1 - weight) * min(1.0, float(passed[best] / good[best])) + weight * expected
    # Good text rejected, share * (1 - good), and bad text kept, passed - share * good.
    errors = passed - 2 * share * good
    cut = int(np.flatnonzero(errors <= errors.min() + 1 / trusted.sum())[-1])
    down = bins[::-1]
    return share, float(down[cut] + (down[cut + 1] + 1 if cut + 1 < len(down) else down[cut])) / 2 / BINS


@F.pandas_udf(ArrayType(FloatType()))
def _features(text: pd.Series) -> pd.Series:
    return pd.Series([features(one) for one in text], dtype=object)


def sampled_features(docs: DataFrame, ids: DataFrame, sample: int) -> np.ndarray:
    """Features of at most ``sample`` of the documents that ``ids`` names, always the same ones."""
    chosen = ids.select("doc_id").filter(F.col("doc_id").isNotNull()).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(_features("text").alias("x")).toPandas()
    return np.stack(rows["x"].to_numpy()) if len(rows) else np.zeros((0, len(features(""))), np.float32)


def counts_by_score(docs: DataFrame, good: DataFrame, model: QualityModel) -> tuple[np.ndarray, ...]:
    """Score bins in ascending order, and how many documents of ``good`` and of all lie in each."""

    @F.pandas_udf("bigint")
    def bins(texts: pd.Series) -> pd.Series:
        return pd.Series(model.bins(np.stack([features(one) for one in texts])) if len(texts) else [], dtype="int64")

    named = good.select("doc_id").distinct().withColumn("good", F.lit(1))
    scored = docs.select("doc_id", bins("text").alias("bin")).join(named, "doc_id", "left")
    counts = scored.groupBy("bin").agg(F.count("good").alias("good"), F.count("*").alias("every")).toPandas().sort_values("bin")
    return tuple(counts[name].to_numpy() for name in ("bin", "good", "every"))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """A model from ``labels`` (doc_id, quality) over ``docs`` (doc_id, text); None if no document has
    quality 1.

    The network is fitted on at most ``sample`` trusted documents (quality 1) and as many of all
    documents, chosen by a hash of their ids. The share of quality 1 among the labels starts the
    estimate of the prior, and counts where documents are too few to tell. The cut-off comes from the scores of all documents, held against those of
    the half of the trusted ones that the network hasn't seen.
    """
    known = labels.filter(F.col("quality").isNotNull())
    labelled = known.agg(F.avg(F.col("quality").cast("double"))).first()[0]
    if not labelled:
        return None
    good = known.filter("quality = 1")
    seen, unseen = (good.filter(F.pmod(F.xxhash64("doc_id"), F.lit(2)) == half) for half in (0, 1))
    trusted, held = (sampled_features(docs, own, sample) for own in (seen, unseen))
    if not len(trusted) or not len(held):  # too few to part
        trusted = held = np.concatenate([trusted, held])
        unseen = good
    if not len(trusted):
        return None
    unlabelled = sampled_features(docs, docs, sample)
    first = fit(trusted, unlabelled, labelled)
    found = [first.bins(x) for x in (held, unlabelled)]
    bins = np.unique(np.concatenate(found))
    prior, _ = share_and_cut(bins, *(np.bincount(np.searchsorted(bins, own), minlength=len(bins)) for own in found), expected=labelled)
    model = fit(trusted, unlabelled, prior)
    return model.cut_at(share_and_cut(*counts_by_score(docs, unseen, model), expected=labelled)[1])


def quality(text: Column, model: QualityModel | None) -> Column:
    """The model's score of each text, from 0 (bad) to 1. Null and empty texts have a score too; with no
    model all texts score 1, so that nothing is rejected unlearned."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([features(one) for one in texts])))

    return score(text)
