"""Score texts with a hidden Markov language model, next to a plain word-frequency model.

The words of all training texts are counted. Frequent words are symbols of their own; all other
words of one ending share a symbol, and within it a word's share follows its count, with room
for unseen words. So every word has a probability, whatever the size of the vocabulary. States
learn which symbols go together, by Baum-Welch. The first model gives each state its own random
part of the corpus-wide word counts, and passes over a few whole texts tell the states apart; this is
only where training starts, and none of it stays in the counts. Each pass then computes the expected
counts of all training texts, whole, with the model of the pass before, and Spark adds them up. The
forward recursion, scaled at each token, then gives the exact probability of a whole text. Texts are
turned into symbols once; training and scoring read those.

A null or empty text is the end token alone. Without training texts every word is unseen.
"""

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paywatch.llm.frames import keyed, kept_table

END = b""  # no word is empty
#: Words whose counts the workers know, words with a symbol of their own, and symbols for the others.
FREQUENT, OWN, SHARED = 200_000, 8_192, 256
STATES, PASSES = 6, 4
#: Passes over so many texts come first, to tell the states apart.
FIRST_TEXTS, FIRST_PASSES, FEW = 1_000, 20, 4
#: Tokens of the texts that take their training steps together; a longer text is worked on alone.
TOGETHER = 500_000
#: So many groups are formed at a time, from texts sorted by length: a step costs the same for one text and for many.
GROUPS = 8
SMOOTHING, PRIOR = 0.1, 200.0
#: Different words that a worker counts before it hands them on.
COUNTED = 500_000


def tokens(text: str) -> list[bytes]:
    """The words, A-Z in lower case, and the end token."""
    return [*text.encode().lower().split(), END]


def ending(word: bytes) -> int:
    """The shared symbol for words that have none of their own."""
    return OWN + zlib.crc32(word[-3:]) % SHARED


def word_counts(docs: DataFrame) -> DataFrame:
    """word, symbol (the shared one of its ending) and n for all tokens of the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(held: Counter) -> pd.DataFrame:
            return pd.DataFrame({"word": [w.decode() for w in held], "n": list(held.values())})

        held: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                held.update(tokens(text))
                if len(held) > COUNTED:
                    yield counted(held)
                    held = Counter()
        if held:
            yield counted(held)

    last = F.substring(F.col("word").cast("binary"), -3, 3)
    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).select(
        "word", (F.crc32(last) % SHARED + OWN).cast("int").alias("symbol"), "n")


class Model:
    """Start, step and emission probabilities over symbols."""

    def __init__(self, counts: np.ndarray, shares: np.ndarray):
        """`counts` has a row per symbol, then one per state (steps from it), then one for starts; a column per state."""
        n = len(shares)
        self.counts, self.shares = counts, shares
        self.emit = (counts[:n] + PRIOR * shares[:, None]) / (counts[:n].sum(axis=0) + PRIOR)
        steps, start = counts[n:-1] + 1.0 + 50.0 * np.eye(STATES), counts[-1] + 1.0
        self.step, self.start = steps / steps.sum(axis=1, keepdims=True), start / start.sum()

    def expected_counts(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected counts in the form of `counts`, by the forward-backward recursion; all texts take each step together."""
        n = len(self.shares)
        total = np.zeros_like(self.counts)
        _, symbols, steps = in_steps(texts)
        seen = self.emit.take(symbols, axis=0)
        ahead, scale, ones = np.empty_like(seen), np.empty((len(symbols), 1)), np.ones((STATES, 1))
        now = np.tile(self.start, (len(texts), 1))
        for a, b, m in steps:
            here = np.multiply(now[:m] @ self.step if a else now, seen[a:b], out=ahead[a:b])
            here /= np.matmul(here, ones, out=scale[a:b])
            now = here
        seen /= scale
        back, turned, pairs = np.ones((len(texts), STATES)), np.ascontiguousarray(self.step.T), np.zeros_like(self.step)
        for (before, _, _), (a, b, m) in zip(steps[-2::-1], steps[:0:-1], strict=True):
            seen[a:b] *= back[:m]
            pairs += ahead[before:before + m].T @ seen[a:b]
            ahead[a:b] *= back[:m]
            np.matmul(seen[a:b], turned, out=back[:m])
        ahead[:len(texts)] *= back
        total[n:-1], total[-1] = self.step * pairs, ahead[:len(texts)].sum(axis=0)
        for k in range(STATES):
            total[:n, k] = np.bincount(symbols, ahead[:, k], n)
        return total

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of the exact probability of each symbol sequence; all texts take each step together."""
        order, symbols, steps = in_steps(texts)
        result, now, ones = np.zeros(len(texts)), np.tile(self.start, (len(texts), 1)), np.ones((STATES, 1))
        for a, b, m in steps:
            now = (now[:m] @ self.step if a else now) * self.emit.take(symbols[a:b], axis=0)
            scale = now @ ones
            now /= scale
            result[:m] += np.log10(scale[:, 0])
        out = np.empty(len(texts))
        out[order] = result
        return out


def in_steps(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """The texts' order, longest first; their symbols, those of one step side by side; and each step's begin, end and size."""
    order = np.argsort([-len(t) for t in texts], kind="stable")
    sizes = np.array([len(texts[i]) for i in order])
    going = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # how many texts have a step t
    ends = np.cumsum(going)
    begins = ends - going
    symbols = np.empty(ends[-1], np.int64)
    for i, k in enumerate(order.tolist()):
        symbols[begins[:sizes[i]] + i] = texts[k]
    return order, symbols, list(zip(begins.tolist(), ends.tolist(), going.tolist(), strict=True))


class Vocabulary:
    """The frequent words with their counts, and the total of each shared symbol."""

    def __init__(self, counts: DataFrame):
        """`counts` has word, symbol and n. At most FREQUENT words and SHARED totals reach the driver.

        Words are frequent from a count on that few enough of them reach; the counts' logarithms
        tell it, so no task sorts words for the driver.
        """
        level = F.floor(16 * F.log2("n"))
        least = None
        room = FREQUENT
        for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).orderBy(F.desc("level")).collect():
            room -= r.words
            if room < 0:
                break
            least = r.level
        top = sorted(counts.where(F.lit(False) if least is None else level >= least).select("word", "symbol", "n").collect(), key=lambda r: (-r.n, r.word))
        self.place = {r.word.encode(): i for i, r in enumerate(top)}
        self.n = np.array([r.n for r in top], float)
        self.symbol = np.array([i if i < OWN else r.symbol for i, r in enumerate(top)], np.int64)
        sums = counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()
        self.tokens, self.words = sum(r.n for r in sums), sum(r.words for r in sums)
        shared = np.full(OWN + SHARED, SMOOTHING)  # each has room for one unseen word
        for r in sums:
            shared[r.symbol] += r.n + SMOOTHING * r.words
        for r in top[:OWN]:
            shared[r.symbol] -= r.n + SMOOTHING
        self.shared = np.maximum(shared, SMOOTHING)
        weights = self.shared.copy()
        weights[:OWN] = 0
        weights[:min(OWN, len(top))] = self.n[:OWN] + SMOOTHING
        self.shares = weights / weights.sum()

    def places(self, words: list[bytes]) -> np.ndarray:
        """Each word's place among the frequent ones, or -1."""
        return np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))

    def symbols(self, words: list[bytes], places: np.ndarray) -> np.ndarray:
        found = self.symbol[places] if len(self.symbol) else np.zeros(len(places), np.int64)
        rare = np.flatnonzero(places < 0)
        found[rare] = [ending(words[i]) for i in rare.tolist()]
        return found


def first_model(vocabulary: Vocabulary) -> Model:
    """Each state has a random part of every symbol's count in the corpus."""
    parts = np.random.default_rng(3).dirichlet(np.full(STATES, 0.5), len(vocabulary.shares))
    counts = max(1, vocabulary.tokens) * vocabulary.shares[:, None] * parts
    return Model(np.r_[counts, np.zeros((STATES + 1, STATES))], vocabulary.shares)


def together(texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Groups of texts of similar length with TOGETHER tokens at most, or one text."""
    def groups(held: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
        group, size = [], 0
        for t in sorted(held, key=len, reverse=True):
            if group and size + len(t) > TOGETHER:
                yield group
                group, size = [], 0
            group.append(t)
            size += len(t)
        if group:
            yield group

    held, size = [], 0
    for t in texts:
        held.append(t)
        size += len(t)
        if size > GROUPS * TOGETHER:
            yield from groups(held)
            held, size = [], 0
    yield from groups(held)


def expected(batches: Iterator[pd.DataFrame], model: Model) -> np.ndarray:
    """The expected counts of one task's sequences."""
    held = np.zeros_like(model.counts)
    for group in together(t for rows in batches for t in rows["symbols"]):
        held += model.expected_counts(group)
    return held


def next_model_of_few(sequences: DataFrame, model: Model) -> Model:
    """As `next_model`, for sequences in FEW partitions at most: their counts are added up without a shuffle."""
    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame({"counts": [expected(batches, model).tobytes()]})

    parts = sequences.mapInPandas(expect, "counts binary").collect()
    return Model(sum(np.frombuffer(p.counts).reshape(model.counts.shape) for p in parts), model.shares)


def next_model(sequences: DataFrame, model: Model) -> Model:
    """One pass of Baum-Welch: the expected counts of all sequences under `model`."""
    columns = [f"state_{k}" for k in range(STATES)]

    def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = expected(batches, model)
        used = np.flatnonzero(held.any(axis=1))
        yield pd.DataFrame(held[used], columns=columns).assign(row=used)

    sums = (
        sequences.select("symbols").mapInPandas(expect, ", ".join(f"{c} double" for c in columns) + ", row int")
        .groupBy("row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas()
    )
    total = np.zeros_like(model.counts)
    total[sums["row"]] = sums[columns].to_numpy()
    return Model(total, model.shares)


def train(sequences: DataFrame, vocabulary: Vocabulary) -> Model:
    """Baum-Welch over `symbols`, the texts of `encoded`: every pass counts all of them anew."""
    first = sequences.select("row_key").orderBy("row_key").limit(FIRST_TEXTS).distinct()
    some = sequences.join(F.broadcast(first), "row_key").dropDuplicates(["row_key"]).select("symbols").coalesce(FEW).checkpoint()
    model = first_model(vocabulary)
    for _ in range(FIRST_PASSES if not some.isEmpty() else 0):
        model = next_model_of_few(some, model)
    for _ in range(PASSES):
        model = next_model(sequences, model)
    return model


def encoded(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The symbols of each text, and what the words add to both scores whatever the states are.

    `rows` has row_key, text and learns, which is passed on.
    """
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs = np.log10(vocabulary.n + SMOOTHING)
        for rows in (batch[i:i + 1000] for batch in batches for i in range(0, len(batch), 1000)):
            out = []
            for key, text, learns in zip(rows["row_key"], rows["text"], rows["learns"], strict=True):
                words = tokens(text)
                places = vocabulary.places(words)
                symbols = vocabulary.symbols(words, places)
                known = places[places >= 0]
                rare = [words[i].decode() for i in np.flatnonzero(places < 0).tolist()]
                # Words that share a symbol take their part of it: their count against its total.
                within = logs[known[known >= OWN]].sum() - np.log10(vocabulary.shared[symbols[symbols >= OWN]]).sum()
                out.append((key, learns, symbols.astype(np.int32), len(words), len(known), logs[known].sum(), within, rare))
            if out:
                yield pd.DataFrame(out, columns=["row_key", "learns", "symbols", "n_tokens", "n_frequent", "counted", "within", "rare"])

    return rows.select("row_key", "text", "learns").mapInPandas(
        encode, "row_key long, learns boolean, symbols array<int>, n_tokens long, n_frequent long, counted double, within double, rare array<string>")


def score_texts(docs: DataFrame, learns: Column | None = None) -> DataFrame:
    """One row per row of `docs`: row_key, doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Both scores are log10 probabilities: of the word-frequency model and of the hidden Markov model.
    Both learn from the rows for which `learns` holds, by default from all.
    """
    learns = F.lit(True) if learns is None else F.coalesce(learns, F.lit(False))
    counts = kept_table(word_counts(keyed(docs.where(learns))))
    vocabulary = Vocabulary(counts)
    texts = kept_table(encoded(keyed(docs, learns.alias("learns")), vocabulary))
    model = train(texts.where("learns"), vocabulary)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.drop(columns="symbols").assign(within=rows["within"] + model.log_likelihoods(list(rows["symbols"])))

    # Rows that repeat share a key; their sums over rare words are taken once.
    scored = texts.select("row_key", "symbols", "n_tokens", "n_frequent", "counted", "within").mapInPandas(
        score, "row_key long, n_tokens long, n_frequent long, counted double, within double")
    rare = (
        texts.select("row_key", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
        .groupBy("row_key").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rarely"))
    )
    once = scored.groupBy("row_key").agg(F.count("*").alias("copies"), *(
        F.first(c).alias(c) for c in ("n_tokens", "n_frequent", "counted", "within")))
    whole = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.words + 1)))
    rarely = F.coalesce("rarely", F.lit(0.0)) / F.col("copies")
    return keyed(docs).select("row_key", "doc_id").join(once.join(rare, "row_key", "left"), "row_key").select(
        "row_key", "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) / F.col("copies")).cast("long").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + rarely - F.col("n_tokens") * whole).alias("base_score"), (F.col("within") + rarely).alias("score"))
