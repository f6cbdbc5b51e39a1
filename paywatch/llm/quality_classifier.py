"""Score text quality with naive Bayes support vectors.

A text is the set of its n-grams: runs of three bytes, and runs of words that repeat earlier
words at a constant distance, which loops and pasted lines have. The log-count ratio of an
n-gram says how much more often good texts hold it than bad ones. Texts become unit vectors of
these ratios, and dual coordinate descent fits a linear model with hinge loss to them. Documents
kept back from the fit turn margins into probabilities.

Everything is learned from SAMPLE labelled documents of each class at most, chosen by hash, so that
a rare class is not lost among the other; the probabilities are then corrected to the classes'
shares among all labelled documents. Only ids are sorted and joined to choose them. Their texts
stay where they are read, and 16 kB for each text at most go to the driver. A null text is an empty
one and is scored like any other. Without two labelled documents of each class nothing is learned:
every text scores one half, and none is rejected.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of each class that the model learns from; a smaller class is used whole.
SAMPLE = 8_000
FEATURES = 1 << 17
#: The first features: for each length, whether some run of repeated words is that long, then shares of words in runs.
RUNS, SHARES = (2, 4, 8, 16, 32), (0.05, 0.1, 0.2, 0.4, 0.8)
SMOOTHING, COST, EPOCHS = 1.0, 4.0, 12


def ngrams(text: str) -> np.ndarray:
    """The sorted ids of the different n-grams of a text."""
    data = (text or "").encode()
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    threes = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(2654435761) >> np.uint32(15) if len(b) > 2 else b[:0]
    last: dict[bytes, int] = {}
    gaps = []
    for i, w in enumerate(data.split()):
        gaps.append(i - last.get(w, i))
        last[w] = i
    g = np.array(gaps)
    ends = np.flatnonzero(np.r_[g[1:] != g[:-1], True]) if len(g) else g
    runs = np.diff(np.r_[-1, ends])[g[ends] > 0] if len(g) else g
    longest, share = runs.max(initial=0), runs[runs >= RUNS[0]].sum() / max(1, len(g))
    marks = [i for i, n in enumerate(RUNS) if longest >= n] + [len(RUNS) + i for i, s in enumerate(SHARES) if share >= s]
    return np.unique(np.r_[np.array(marks, np.int64), np.maximum(threes, len(RUNS) + len(SHARES))]).astype(np.int32)


def packed_ids(ids: np.ndarray) -> bytes:
    """Sorted ids in few bytes: one by one, or, if there are many, as one bit for each feature."""
    if ids.nbytes < FEATURES // 8:
        return ids.tobytes()
    held = np.zeros(FEATURES, bool)
    held[ids] = True
    return np.packbits(held).tobytes()


def unpacked_ids(data: bytes) -> np.ndarray:
    if len(data) < FEATURES // 8:
        return np.frombuffer(data, np.int32)
    return np.flatnonzero(np.unpackbits(np.frombuffer(data, np.uint8)))


def packed_ngrams(text: Column) -> Column:
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([packed_ids(ngrams(t)) for t in texts])

    return packed(text)


def fit_hinge(rows: list[bytes], good: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Weights of a linear model with hinge loss, by dual coordinate descent; the last one is the constant."""
    weights, alpha = np.zeros(len(ratios) + 1), np.zeros(len(rows))
    lengths = [max(1e-9, float(np.linalg.norm(ratios[unpacked_ids(x)]))) for x in rows]
    order, sign = np.random.default_rng(1), np.where(good, 1.0, -1.0)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            x, y = unpacked_ids(rows[i]), sign[i]
            v = ratios[x] / lengths[i]
            slope = y * (weights[x] @ v + weights[-1]) - 1
            new = min(max(alpha[i] - slope / 2, 0.0), COST)  # a unit vector and the constant: squared length 2
            if step := (new - alpha[i]) * y:
                weights[x] += step * v
                weights[-1] += step
                alpha[i] = new
    return weights


def fit_probability(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by damped Newton steps."""
    x, beta = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta = beta + 0.5 * np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (aim - p))
    return float(beta[0]), float(beta[1])


class QualityModel:
    def __init__(self, ratios: np.ndarray, weights: np.ndarray, slope: float, offset: float, learned: bool = True):
        self.learned = learned
        self.ratios, self.slope, self.offset = ratios.astype(np.float32), slope, offset
        self.weights, self.constant = weights[:-1].astype(np.float32), float(weights[-1])

    def margin(self, found: np.ndarray) -> float:
        r = self.ratios[found]
        return float(self.weights[found] @ r) / max(1e-9, float(np.linalg.norm(r))) + self.constant

    def score(self, text: Column) -> Column:
        """The probability that the column's text is good."""
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            margins = np.array([self.margin(ngrams(t)) for t in texts])
            return pd.Series(1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -30, 30))))

        return scored(text)

    def accepts(self, score: Column, least: float) -> Column:
        """Whether a text of this score counts as good; every text does if nothing was learned."""
        return score >= least if self.learned else F.lit(True)


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit to the documents that `labels` (doc_id, quality: 1 good, 0 bad) covers; other labels are left out.

    Of labels that share an id the lower one counts, and of documents that share an id only one.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    known = known.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn("u", F.xxhash64("doc_id")).checkpoint()
    sizes = {r.quality: r.n for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    chosen = known.where("quality = 0").orderBy("u", "doc_id").limit(sample).union(known.where("quality = 1").orderBy("u", "doc_id").limit(sample))
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # 2 * sample ids at most
        .select("doc_id", "quality", "u", packed_ngrams("text").alias("found"))
        .groupBy("doc_id", "quality", "u").agg(F.min("found").alias("found")).collect()
    )
    rows.sort(key=lambda r: (r.u, r.quality))
    good, texts = np.array([r.quality == 1 for r in rows], bool), [r.found for r in rows]
    held = np.full((2, FEATURES), SMOOTHING)
    for is_good, text in zip(good, texts, strict=True):
        held[int(is_good), unpacked_ids(text)] += 1
    held /= held.sum(axis=1, keepdims=True)
    ratios = np.log(held[1] / held[0])
    back = np.where(good, np.cumsum(good), np.cumsum(~good)) % 5 == 1  # a fifth of each class, and at least one text
    if len({*good[back]}) < 2 or len({*good[~back]}) < 2:
        return QualityModel(ratios, np.zeros(FEATURES + 1), 0.0, 0.0, learned=False)
    weights = fit_hinge([t for t, b in zip(texts, back, strict=True) if not b], good[~back], ratios)
    model = QualityModel(ratios, weights, 1.0, 0.0)
    model.slope, model.offset = fit_probability(np.array([model.margin(unpacked_ids(t)) for t, b in zip(texts, back, strict=True) if b]), good[back])
    # The odds of the texts kept back become those of all labelled texts.
    model.offset += float(np.log(sizes[1] / sizes[0]) - np.log(good[back].sum() / (~good[back]).sum()))
    return model
