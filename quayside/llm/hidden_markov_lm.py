"""Scoring texts with a hidden Markov language model trained on the corpus.

**Model.** Latent states follow each other and emit symbols. The ``SYMBOLS`` most
frequent words are symbols of their own, and so is every word that occurs ``OFTEN``
times, so the model grows with the corpus until it has ``MOST_SYMBOLS``. All other
words fall into ``CLASSES`` symbols by their ending, and within its class a word has
its smoothed share of the class's training tokens. So every word of the corpus counts.

**Training** is Baum-Welch over all training texts. Each task runs the scaled
forward and backward recursions and emits expected counts; Spark adds them up.
The recursions hold ``BLOCK`` steps at a time, however long a text is.

**Scoring** runs the forward recursion over whole texts, which gives the exact
likelihood. Counts of the ``LOOKUP_WORDS`` most frequent words are sent to the
tasks; those of all others are joined.

Beside the model's score stands that of single word frequencies. A text is its
words, A-Z lower-cased, and then one end token, so null and empty texts have
one token. Repeated rows get equal scores. A text without an id is one to learn
from. Without any training text all words are unknown.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.texts import byte_column, read_documents, written

STATES = 8
ROUNDS = 5
SYMBOLS = 8_192
OFTEN = 500
#: With the classes, what fits in 16 bits.
MOST_SYMBOLS = 65_000
CLASSES = 256
LOOKUP_WORDS = 200_000
END = b""
#: Texts that one recursion handles side by side.
SIDE_BY_SIDE = 512
#: Forward steps that are held at a time.
BLOCK = 50_000


def tokens_of(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def class_of(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % CLASSES


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, class, count)`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in byte_column(batch, "text"):
                counts.update(tokens_of(text))
                if len(counts) > 500_000:
                    yield _count_rows(counts)
                    counts = Counter()
        yield _count_rows(counts)

    rows = docs.select("text").mapInArrow(run, "word binary, class int, count long")
    return rows.groupBy("word", "class").agg(F.sum("count").alias("count"))


def _count_rows(counts: Counter) -> pa.RecordBatch:
    columns = [pa.array(list(counts), pa.binary()), pa.array(map(class_of, counts), pa.int32()), pa.array(counts.values(), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, names=["word", "class", "count"])


class Lookup:
    """Symbols and counts of the most frequent words, and the classes' training tokens."""

    def __init__(self, counts: DataFrame, symbols: int = SYMBOLS, words: int = LOOKUP_WORDS):
        frequent = counts.orderBy(F.desc("count"), "word").limit(words).toArrow()
        self.tokens, self.words = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
        found = frequent["word"].to_pylist()
        self.place = {w: i for i, w in enumerate(found)}
        self.count = frequent["count"].to_numpy().astype(np.float64)
        self.symbols = min(max(symbols, int((self.count >= OFTEN).sum())), MOST_SYMBOLS, len(found))
        classes = np.array(frequent["class"].to_pylist(), np.int64) + self.symbols
        self.symbol = np.where(np.arange(len(found)) < self.symbols, np.arange(len(found)), classes)
        self.class_tokens, self.class_words = np.zeros(CLASSES), np.zeros(CLASSES)
        for kind, tokens, size in counts.groupBy("class").agg(F.sum("count"), F.count("*")).collect():
            self.class_tokens[kind], self.class_words[kind] = tokens, size
        own = slice(0, self.symbols)
        np.subtract.at(self.class_tokens, classes[own] - self.symbols, self.count[own])
        np.subtract.at(self.class_words, classes[own] - self.symbols, 1)

    def frequencies(self) -> np.ndarray:
        """Smoothed share of each symbol."""
        share = np.concatenate([self.count[: self.symbols], self.class_tokens]) + 0.5
        return share / share.sum()


_ENCODED = "held_out boolean, n_tokens long, n_known long, log_counts double, log_counts_in_class double, symbols binary, others array<binary>"


def encode(docs: DataFrame, lookup: Lookup) -> DataFrame:
    """Each text as symbols, with what the lookup knows of its words' counts and the words it lacks."""
    shared = docs.sparkSession.sparkContext.broadcast(lookup)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        look = shared.value
        logs = np.append(np.log10(look.count + 0.5), 0.0)  # the last is that of a missing word
        symbol = np.append(look.symbol, 0)
        for batch in batches:
            rows = []
            for text in byte_column(batch, "text"):
                words = tokens_of(text)
                places = np.fromiter((look.place.get(w, -1) for w in words), np.int64, len(words))
                missing = np.flatnonzero(places < 0)
                others = [words[i] for i in missing.tolist()]
                codes = symbol[places]
                codes[missing] = [look.symbols + class_of(w) for w in others]
                known = logs[places]
                rows.append((len(words), len(words) - len(others), known.sum(), known[codes >= look.symbols].sum(), codes.astype("<u2").tobytes(), others))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary())]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            names = ["doc_id", *[part.split()[0] for part in _ENCODED.split(", ")]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), *columns], names=names)

    return docs.select("doc_id", "held_out", "text").mapInArrow(run, f"doc_id {kind}, {_ENCODED}")


class HiddenMarkovModel:
    """Start, transition and emission probabilities, the last by symbol and state."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
        self.start, self.move, self.emit = start, move, emit

    @classmethod
    def first(cls, frequencies: np.ndarray, states: int = STATES) -> "HiddenMarkovModel":
        """States that seldom change, each with word frequencies a little of its own."""
        emit = frequencies[:, None] * np.exp(0.5 * np.random.default_rng(0).standard_normal((len(frequencies), states)))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    def _run(self, symbols: np.ndarray, active: np.ndarray, first: int, now: np.ndarray | None) -> tuple[list, list]:
        """The scaled forward steps of one block and their scales; ``now`` is the step before it."""
        steps, scales, ones = [], [], np.ones(len(self.start))
        for t in range(first, min(first + BLOCK, len(active))):
            m = active[t]
            now = (self.start if now is None else now[:m] @ self.move) * self.emit.take(symbols[t, :m], 0)
            scale = now @ ones
            now /= scale[:, None]
            steps.append(now)
            scales.append(scale)
        return steps, scales

    def forward(self, texts: list[np.ndarray]) -> np.ndarray:
        """Each text's log10 likelihood, texts being longest first."""
        symbols, active = _columns(texts)
        logs, now = np.zeros(len(texts)), None
        for first in range(0, len(active), BLOCK):
            steps, scales = self._run(symbols, active, first, now)
            now = steps[-1]
            for scale in scales:
                logs[: len(scale)] += np.log10(scale)
        return logs

    def expected(self, texts: list[np.ndarray], start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        """Add the texts' expected counts to ``start``, ``move`` and ``emit``.

        Of long texts only the step before each block is kept, and the block is run again on the way back.
        """
        symbols, active = _columns(texts)
        before, now, block = [], None, None
        for first in range(0, len(active), BLOCK):
            before.append((first, now))
            block = self._run(symbols, active, first, now)
            now = block[0][-1]
        back, following, moves = np.ones((0, len(self.start))), None, np.zeros_like(self.move)
        while before:
            first, now = before.pop()
            steps, scales = block or self._run(symbols, active, first, now)
            block, weights = None, [None] * len(steps)
            for i in range(len(steps) - 1, -1, -1):
                m = len(steps[i])
                if len(back):
                    ahead = back * self.emit.take(symbols[first + i + 1, : len(back)], 0) / following[:, None]
                    moves += steps[i][: len(back)].T @ ahead
                    back = ahead @ self.move.T
                back = np.concatenate([back, np.ones((m - len(back), len(self.start)))]) if m > len(back) else back
                weights[i], following = steps[i] * back, scales[i]
            flat = np.concatenate([symbols[first + i, : len(w)] for i, w in enumerate(weights)])
            weight = np.concatenate(weights)
            for state in range(len(self.start)):
                emit[:, state] += np.bincount(flat, weight[:, state], len(emit))
        start += weights[0].sum(0)
        move += moves * self.move


def _columns(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols side by side, and how many texts reach each place."""
    lengths = np.array([len(t) for t in texts])
    symbols = np.zeros((lengths[0], len(texts)), np.intp)
    for i, text in enumerate(texts):
        symbols[: len(text), i] = text
    return symbols, np.searchsorted(-lengths, -np.arange(lengths[0]), "left")


def _side_by_side(texts: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Texts of similar length together, longest first, and few of them where they are long."""
    texts = sorted(texts, key=len, reverse=True)
    while texts:
        size = max(1, min(SIDE_BY_SIDE, 1_000_000 // len(texts[0])))
        yield texts[:size]
        texts = texts[size:]


def train(encoded: DataFrame, lookup: Lookup, states: int = STATES, rounds: int = ROUNDS) -> HiddenMarkovModel:
    """Baum-Welch over the texts that are not held out."""
    frequencies = lookup.frequencies()
    model = HiddenMarkovModel.first(frequencies, states)
    learn = encoded.where("not held_out").select("symbols")
    size = len(frequencies)
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            counts = np.zeros((size + states + 1, states))  # symbols, then transitions, then starts
            for batch in batches:
                texts = [np.frombuffer(s, "<u2") for s in batch.column("symbols").to_pylist()]
                for group in _side_by_side(texts):
                    shared.value.expected(group, counts[-1], counts[size:-1], counts[:size])
            rows = np.flatnonzero(counts.any(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.int32()), *(pa.array(counts[rows, s]) for s in range(states))], names=["row", *(f"s{s}" for s in range(states))]
            )

        sums = learn.mapInArrow(run, "row int, " + ", ".join(f"s{s} double" for s in range(states))).groupBy("row")
        total = np.zeros((size + states + 1, states))
        rows = sums.agg(*(F.sum(f"s{s}").alias(f"s{s}") for s in range(states))).toArrow()
        for s in range(states):
            total[rows["row"].to_numpy(), s] = rows[f"s{s}"].to_numpy()
        emit = total[:size] + 5.0 * frequencies[:, None]
        move, start = total[size:-1] + 0.1, total[-1] + 0.1
        model = HiddenMarkovModel(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))
    return model


def score_texts(docs: DataFrame, states: int = STATES, rounds: int = ROUNDS, symbols: int = SYMBOLS, words: int = LOOKUP_WORDS) -> DataFrame:
    """Train on the rows of ``(doc_id, held_out, text)`` that are not held out, and score all."""
    counts = written(count_words(docs.where("not held_out")), "word_counts")
    lookup = Lookup(counts, symbols, words)
    encoded = written(encode(docs, lookup).withColumn("row", F.monotonically_increasing_id()), "encoded_texts")
    model = train(encoded, lookup, states, rounds)
    in_class = lookup.class_tokens + 0.5 * (lookup.class_words + 1)
    emit = np.concatenate([model.emit[: lookup.symbols], model.emit[lookup.symbols :] / in_class[:, None]])
    shared = docs.sparkSession.sparkContext.broadcast(HiddenMarkovModel(model.start, model.move, emit))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(s, "<u2") for s in batch.column("symbols").to_pylist()]
            order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
            logs = [shared.value.forward(group) for group in _side_by_side(texts)]
            found = np.zeros(len(texts))
            found[order] = np.concatenate(logs) if logs else []
            at = batch.schema.get_field_index("symbols")
            yield batch.set_column(at, "likelihood", pa.array(found))

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "log_counts", "log_counts_in_class"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    likely = encoded.select(*kept, "symbols").mapInArrow(
        run, f"row long, doc_id {kind}, held_out boolean, n_tokens long, n_known long, log_counts double, log_counts_in_class double, likelihood double"
    )
    others = encoded.select("row", F.explode("others").alias("word")).join(counts.select("word", "count"), "word", "left")
    others = others.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("other_logs"), F.count("count").alias("other_known")
    )
    logs = F.coalesce("other_logs", F.lit(0.0))
    below = float(np.log10(lookup.tokens + 0.5 * (lookup.words + 1)))
    return likely.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("other_known", F.lit(0))).alias("n_known"),
        F.lit(lookup.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs - F.col("n_tokens") * below).alias("base_score"),
        (F.col("likelihood") + F.col("log_counts_in_class") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model of four fifths of them, dealt out by a checksum of the id."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return score_texts(read_documents(spark, base_dir).select("doc_id", "text", held_out.alias("held_out")))
