"""Pseudo-likelihood of documents under a network that predicts each word from the words on both sides of it.

1. Every word of every document is counted.  The counts stay a distributed table,
   which grows with the corpus.
   Texts are split into words once; the words' hashes are stored for all steps.
2. The most frequent words are the network's vocabulary; others are told apart by
   groups of endings.  It starts from stretches of a random sample of documents.
   Then every task trains a copy on all words of its documents, and the mean of
   the copies' weights, by words, is the network.
3. Each word is hidden in turn and predicted from three words on either side.  A
   word outside the vocabulary has the probability of its group, by the network,
   times its share of the group, by the counts.

A document's score is the sum of the logarithms.
"""

from __future__ import annotations

import copy
import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.joins import written
from tallyframe.llm.words import Words, strings

#: Words predicted one by one, groups of endings for all others, and the word beyond either end of a text.
FREQUENT, GROUPS = 3999, 96
EDGE = FREQUENT + GROUPS
#: Bits that hold a group's number.
KEY_BITS = (GROUPS - 1).bit_length()
#: A word is common if it makes up at least one in COMMON of all words; there are no more than COMMON such words.
COMMON = 500_000
#: Words on either side that a prediction sees.
SIDE = 3
#: Documents that the network's training starts with, give or take a few, and the most characters of each.
SAMPLE, STRETCH = 3000, 2000
#: Words are predicted in two steps: one of CLASSES classes, then one of its members.
CLASSES = 64
#: Words of short texts that are put together for scoring, and words predicted at a time, few enough for the processor's cache.
TOGETHER, AT_ONCE = 20_000, 4000


def _words(text: str) -> np.ndarray:
    """A key of each word in lower case: its hash, with its group of endings in place of the last KEY_BITS bits."""
    words = Words(text.lower())
    groups = words.endings * np.uint16(40503) * np.uint32(GROUPS) >> 16
    return words.hashes(1).view(np.int64) & -(1 << KEY_BITS) | groups


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            keys = np.sort(np.concatenate(list(_unpacked(batch.column(0), np.int64))))
            first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            yield pa.RecordBatch.from_arrays([pa.array(keys[first]), pa.array(np.diff(first, append=len(keys)))], names=["word", "times"])


class Vocabulary:
    """Numbers of words: frequent ones by frequency, then the groups of endings.

    Of further common words it knows how often they come.
    """

    def __init__(self, frequent: np.ndarray, common: np.ndarray, times: np.ndarray):
        common, times = common[~np.isin(common, frequent)], times[~np.isin(common, frequent)]
        keys = np.concatenate([frequent, common])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._numbers = np.concatenate([np.arange(len(frequent)), _group_numbers(common)])[order]
        self._logs = np.concatenate([np.zeros(len(frequent)), np.log(times)])[order]

    def numbers(self, keys: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
        """The number of each word; the sum of the logarithms of the common ones' counts; and the keys of words that are neither."""
        if not len(self._keys):
            return _group_numbers(keys), 0.0, keys
        at = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        known = self._keys[at] == keys
        return np.where(known, self._numbers[at], _group_numbers(keys)), float(self._logs[at] @ known), keys[~known]


def _group_numbers(keys: np.ndarray) -> np.ndarray:
    return FREQUENT + (keys & (1 << KEY_BITS) - 1)


def _unpacked(column: pa.Array, stored: type) -> Iterator[np.ndarray]:
    """The numbers of each text's words, from the bytes they are stored as."""
    return (np.frombuffer(numbers.as_buffer(), stored).astype(np.int64, copy=False) for numbers in column)


def _joined(texts: list[np.ndarray]) -> np.ndarray:
    """Texts one after another, with SIDE times EDGE around each."""
    edge = np.full(SIDE, EDGE)
    return np.concatenate([edge, *(part for text in texts for part in (text, edge))])


def contexts(joined: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The words on either side of those at some places."""
    return joined[at[:, None] + np.delete(np.arange(-SIDE, SIDE + 1), SIDE)]


def _reuse_memory() -> None:
    """Once a block of this size was freed, the allocator keeps smaller ones for reuse; fresh memory for each batch costs up to a quarter more."""
    np.empty(1 << 24, np.uint8)


def _windows(rows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Every 2 * SIDE + 1 consecutive rows, end to end: windows that do not overlap come together, as a view, with their places."""
    size = 2 * SIDE + 1
    for first in range(min(size, len(rows) - size + 1)):
        count = (len(rows) - first) // size
        yield slice(first, None, size), rows[first : first + count * size].reshape(count, -1)


def _slide(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Every 2 * SIDE + 1 consecutive rows, each times the matrix for its place among them, summed."""
    found = np.empty((len(rows) - 2 * SIDE, weights.shape[2]), np.float32)
    for places, windows in _windows(rows):
        np.matmul(windows, weights.reshape(-1, weights.shape[2]), out=found[places])
    return found


def _over_rows(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b``, some rows at a time, which is faster for many short rows."""
    whole = len(a) & -64
    parts = a[:whole].reshape(-1, 64, a.shape[1]).transpose(0, 2, 1) @ b[:whole].reshape(-1, 64, b.shape[1])
    return parts.sum(axis=0) + a[whole:].T @ b[whole:]


def _portions(runs: list[tuple[int, slice]], size: int = 500) -> Iterator[tuple[slice, list[tuple[int, slice]]]]:
    """Neighbouring runs of rows put together until they have some size: the rows of each portion, and its runs counted from its start."""
    start, some = 0, []
    for number, (c, rows) in enumerate(runs, 1):
        some.append((c, slice(rows.start - start, rows.stop - start)))
        if rows.stop - start >= size or number == len(runs):
            yield slice(start, rows.stop), some
            start, some = rows.stop, []


def _exponentials(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace logits by their exponentials, up to a factor for each row; returns the sum of each row and the logarithm of the true sum."""
    greatest = logits.max(initial=0)
    # One factor for all rows is found faster, but rows of far smaller logits would vanish.
    if greatest - logits.min(initial=0) > 80:
        greatest = logits.max(axis=1, keepdims=True)
    logits -= greatest
    np.exp(logits, out=logits)
    total = logits @ np.ones(logits.shape[1], logits.dtype)
    return total, np.log(total) + np.ravel(greatest)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Turn each row of logits into probabilities, in place."""
    logits /= _exponentials(logits)[0][:, None]
    return logits


def _add_rows(target: np.ndarray, numbers: np.ndarray, rows: np.ndarray) -> None:
    """Add each row, of an even length, to the row of ``target`` that its number names; numbers may repeat."""
    # Two numbers at a time, as the parts of a complex one.
    target, rows = target.view(np.complex64), rows.view(np.complex64)
    width = target.shape[1]
    np.add.at(target.ravel(), (numbers[:, None] * width + np.arange(width)).ravel(), rows.ravel())


class Network:
    """Predicts a word's number from those around it, by one hidden layer over their embeddings."""

    def __init__(self, counts: np.ndarray, width: int = 24, hidden: int = 32):
        rng, members = np.random.default_rng(0), (EDGE + CLASSES) // CLASSES
        start = np.log(np.pad(counts[:EDGE], (0, members * CLASSES - EDGE)).reshape(CLASSES, members) + 0.1)
        shapes = {"embed": (EDGE + 1, width), "in": (2 * SIDE * width, hidden), "class": (hidden, CLASSES), "member": (CLASSES, hidden, members)}
        self.p = {k: rng.normal(0, 0.1 if k != "in" else 0.1 / np.sqrt(SIDE), s).astype(np.float32) for k, s in shapes.items()}
        self.p["hidden_bias"] = np.zeros(hidden, np.float32)
        # The last row of these is the bias: the hidden layer ends with a 1.
        self.p["class"] = np.vstack([self.p["class"], np.log(np.exp(start).sum(axis=1))]).astype(np.float32)
        self.p["member"] = np.concatenate([self.p["member"], start[:, None]], axis=1).astype(np.float32)
        self.members = members

    def _by_class(self, own: np.ndarray) -> tuple[np.ndarray, list[tuple[int, slice]]]:
        """An order of some words that puts those of a class together, and where each class then lies."""
        classes = (own // self.members).astype(np.uint8)
        bounds = np.concatenate([[0], np.cumsum(np.bincount(classes, minlength=CLASSES))]).tolist()
        return np.argsort(classes, kind="stable"), [(c, slice(*bounds[c : c + 2])) for c in range(CLASSES) if bounds[c] < bounds[c + 1]]

    def _member_logits(self, layer: np.ndarray, runs: list[tuple[int, slice]]) -> np.ndarray:
        """Logits of the members of each word's own class, for words in the order of ``_by_class``."""
        inside = np.empty((len(layer), self.members), np.float32)
        for c, rows in runs:
            np.matmul(layer[rows], self.p["member"][c], out=inside[rows])
        return inside

    def _around(self) -> np.ndarray:
        """The weights from each place around a word to the hidden layer, with zeros for the word's own place."""
        weights = self.p["in"].reshape(2 * SIDE, -1, self.p["in"].shape[1])
        return np.concatenate([weights[:SIDE], np.zeros_like(weights[:1]), weights[SIDE:]])

    def _layer(self, sums: np.ndarray) -> np.ndarray:
        """The hidden layer, and a 1 after it, from what the words around add up to."""
        layer = np.ones((len(sums), sums.shape[1] + 1), np.float32)
        sums += self.p["hidden_bias"]
        np.tanh(sums, out=layer[:, :-1])
        return layer

    def log_probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log-probability of each word of some texts, one after another, between the words around it."""
        _reuse_memory()
        joined = _joined(texts)
        places = np.flatnonzero(joined != EDGE)
        found = np.zeros(len(places), np.float32)
        around = self._around()
        for start in range(0, len(places), AT_ONCE):
            at = places[start : start + AT_ONCE]
            order, runs = self._by_class(joined[at])
            sums = _slide(self.p["embed"].take(joined[at[0] - SIDE : at[-1] + SIDE + 1], axis=0), around)
            layer = self._layer(sums.take(at[order] - at[0], axis=0))
            own, every = joined[at[order]], np.arange(len(at))
            logs = np.zeros(len(at), np.float32)
            for logits, picked in ((layer @ self.p["class"], own // self.members), (self._member_logits(layer, runs), own % self.members)):
                logs += logits[every, picked]
                logs -= _exponentials(logits)[1]
            found[start + order] = logs
        return found

    def train(self, texts: list[np.ndarray], steps: int = 400, batch: int = 4096, rate: float = 0.01) -> None:
        """Fit the network to the words of some texts with Adam, on random batches of them."""
        joined, rng = _joined(texts), np.random.default_rng(1)
        places = np.flatnonzero(joined != EDGE)
        moments = self._moments()
        for step in range(1, steps + 1) if len(places) else ():
            self._step(joined, rng.choice(places, batch), moments, step, rate * min(1.0, 2 * (1 - step / (steps + 1))))

    def refine(self, texts: Iterable[np.ndarray], batch: int = 4096, rate: float = 0.003) -> int:
        """Go on training with every word of some texts once, in batches as they come; returns how many words there were."""
        moments, step, words, waiting, size = self._moments(), 0, 0, [], 0
        for text in itertools.chain(texts, [None]):
            if text is not None:
                waiting.append(text)
                size += len(text)
            if size >= batch or text is None and size:
                joined = _joined(waiting)
                places = np.flatnonzero(joined != EDGE)
                for at in np.array_split(places, -(-size // batch)):
                    step += 1
                    self._step(joined, at, moments, step, rate * min(1.0, len(at) / batch), in_a_row=True)
                words, waiting, size = words + size, [], 0
        return words

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.p.values()])

    def set_weights(self, weights: np.ndarray) -> None:
        self.p = self._parts(weights.astype(np.float32))

    def _parts(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        """Views of one long array in the shapes of the weights."""
        parts = np.split(flat, np.cumsum([v.size for v in self.p.values()])[:-1])
        return {k: part.reshape(v.shape) for (k, v), part in zip(self.p.items(), parts, strict=True)}

    def _moments(self) -> np.ndarray:
        """The weights, which the network then shares, their mean slopes and squares, and room for new slopes."""
        rows = np.zeros((4, sum(v.size for v in self.p.values())), np.float32)
        rows[0] = self.weights()
        self.p = self._parts(rows[0])
        _reuse_memory()
        return rows

    def _step(self, joined: np.ndarray, at: np.ndarray, moments: np.ndarray, step: int, pace: float, in_a_row: bool = False) -> None:
        """One step of Adam on the words at some places, which are all different if they are ``in_a_row``."""
        p, batch, (weights, _, _, slopes) = self.p, len(at), moments
        slopes.fill(0)
        g = self._parts(slopes)
        order, runs = self._by_class(joined[at])
        first, last = at[0], at[-1]
        at = at[order]
        own = joined[at]
        near = joined[first - SIDE : last + SIDE + 1] if in_a_row else contexts(joined, at)
        inputs = p["embed"].take(near, axis=0)
        if in_a_row:
            around = self._around()
            layer = self._layer(_slide(inputs, around).take(at - first, axis=0))
        else:
            inputs = inputs.reshape(batch, -1)
            layer = self._layer(inputs @ p["in"])
        back = np.empty((batch, layer.shape[1] - 1), np.float32)
        for some, runs in _portions(runs):
            self._output_slopes(layer[some], own[some], runs, g, back[some])
        back *= 1 - layer[:, :-1] ** 2
        np.sum(back, axis=0, out=g["hidden_bias"])
        if in_a_row:
            # By place, with zeros where no word is and beyond either end.
            spread = np.zeros((len(near) + 2 * SIDE, back.shape[1]), np.float32)
            spread[at - first + 2 * SIDE] = back
            slope = sum(_over_rows(windows, spread[2 * SIDE : -2 * SIDE][places]) for places, windows in _windows(inputs))
            g["in"][:] = np.delete(slope.reshape(around.shape), SIDE, axis=0).reshape(g["in"].shape)
            _add_rows(g["embed"], near, _slide(spread, around[::-1].transpose(0, 2, 1)))
        else:
            np.matmul(inputs.T, back, out=g["in"])
            _add_rows(g["embed"], near.ravel(), (back @ p["in"].T).reshape(near.size, -1))
        # A part of the weights at a time, which stays in the processor's cache.
        for start in range(0, len(weights), 1 << 14):
            self._adam(moments[:, start : start + (1 << 14)], batch, step, pace)

    def _output_slopes(self, layer: np.ndarray, own: np.ndarray, runs: list[tuple[int, slice]], g: dict[str, np.ndarray], back: np.ndarray) -> None:
        """Add some words' slopes of the output weights to ``g``; ``back`` takes those of the hidden layer."""
        p, every = self.p, np.arange(len(own))
        error = _softmax(layer @ p["class"])
        error[every, own // self.members] -= 1
        g["class"] += _over_rows(layer, error)
        np.matmul(error, p["class"][:-1].T, out=back)
        inside = _softmax(self._member_logits(layer, runs))
        inside[every, own % self.members] -= 1
        for c, rows in runs:
            np.matmul(layer[rows].T, inside[rows], out=g["member"][c])
            back[rows] += inside[rows] @ p["member"][c, :-1].T

    @staticmethod
    def _adam(moments: np.ndarray, batch: int, step: int, pace: float) -> None:
        """Move some weights against their slopes, which are sums over a batch."""
        weights, mean, square, slopes = moments
        room = slopes * np.float32(0.1 / batch)
        mean *= 0.9
        mean += room
        # A hundredth of the squared slope is the square of a tenth of it.
        room *= room
        square *= 0.99
        square += room
        np.sqrt(square, out=room)
        # Both means are too small at first, by known factors.
        late = (1 - 0.99**step) ** 0.5
        room += 1e-6 * late
        np.divide(mean, room, out=room)
        room *= pace * late / (1 - 0.9**step)
        weights -= room


def document_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document: ``id, n_words, log_likelihood, mean_log_probability`` (null without words).

    Rows that repeat count as often as they come.  The network, the counts of
    words and the scores cover all of every text; about ``SAMPLE`` documents, chosen
    by a hash of id and text, only give the training its start.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    @F.arrow_udf("binary")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([_words(text).tobytes() for text in strings(texts)], pa.binary())

    keyed = written(docs.select(F.col(id_col).alias("id"), keys(text).alias("keys"), F.monotonically_increasing_id().alias("row")), "word-keys")
    counted = keyed.select("keys").mapInArrow(_count_words, "word long, times long")
    words = written(counted.groupBy("word").agg(F.sum("times").alias("times")), "word-counts")

    # Written first, the list is put together by a task; a plain collect would send every task's own list to the driver.
    frequent = written(words.orderBy(F.col("times").desc(), "word").limit(FREQUENT), "frequent-words")
    frequent = frequent.orderBy(F.col("times").desc(), "word").collect()
    counts = np.zeros(EDGE, dtype=np.int64)
    group = F.col("word").bitwiseAND((1 << KEY_BITS) - 1)
    for ending, times in words.groupBy(group).agg(F.sum("times")).collect():
        counts[FREQUENT + ending] = times
    for number, row in enumerate(frequent):
        counts[number] = row.times
        counts[FREQUENT + (row.word & (1 << KEY_BITS) - 1)] -= row.times
    common = words.filter(F.col("times") * COMMON >= int(counts.sum())).toArrow()
    vocabulary = Vocabulary(np.array([r.word for r in frequent], dtype=np.int64), *(column.to_numpy() for column in common.columns))
    network = Network(counts)

    chosen = F.xxhash64(F.col(id_col).cast("string"), text)
    start = F.pmod(chosen, F.greatest(F.length(text) - STRETCH, F.lit(0)) + 1).cast("int") + 1
    # A share of all hashes that about SAMPLE documents have; the limit only matters if very many of these are equal.
    share = int(min(1.0, SAMPLE / max(1, docs.count())) * (1 << 62))
    sample = docs.filter(F.shiftrightunsigned(chosen, 2) <= share).select(F.substring(text, start, F.lit(STRETCH)).alias("text"))
    network.train([vocabulary.numbers(_words(r.text))[0] for r in sample.limit(2 * SAMPLE).collect()])

    @F.arrow_udf("numbers binary, shares double, rare array<long>")
    def number(keys: pa.Array) -> pa.Array:
        numbers, shares, rare = zip(*(vocabulary.numbers(k) for k in _unpacked(keys, np.int64)), strict=True) if len(keys) else ((),) * 3
        columns = [pa.array([n.astype(np.int16).tobytes() for n in numbers], pa.binary()), pa.array(shares, pa.float64()), pa.array(rare, pa.list_(pa.int64()))]
        return pa.StructArray.from_arrays(columns, ["numbers", "shares", "rare"])

    numbered = written(keyed.select("id", "row", number("keys").alias("w")).select("id", "row", "w.*"), "numbered-words")

    def refined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = copy.deepcopy(network)
        words = own.refine(numbers for batch in batches for numbers in _unpacked(batch.column(0), np.int16))
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([own.weights()]), pa.array([words])], names=["weights", "words"])

    copies = numbered.select("numbers").mapInArrow(refined, "weights array<float>, words long")
    weight = (F.sum(F.col("col") * F.col("words")) / F.sum("words")).alias("weight")
    mean = written(copies.select("words", F.posexplode("weights")).groupBy("pos").agg(weight), "network-weights")
    weights = mean.orderBy("pos").select("weight").toArrow().column(0).to_numpy()
    if len(weights):
        network.set_weights(weights)
    groups = np.log(np.maximum(counts[FREQUENT:], 1))

    def rows(texts: list[np.ndarray]) -> Iterator[dict]:
        logs = np.concatenate([[0.0], np.cumsum(network.log_probabilities(texts), dtype=np.float64)])
        end = 0
        for numbers in texts:
            start, end = end, end + len(numbers)
            total = logs[end] - logs[start] - groups[numbers[numbers >= FREQUENT] - FREQUENT].sum()
            yield {"n_words": len(numbers), "total": float(total)}

    @F.arrow_udf("n_words long, total double")
    def score(texts: pa.Array) -> pa.Array:
        found, waiting, size = [], [], 0
        for numbers in _unpacked(texts, np.int16):
            waiting.append(numbers)
            size += len(numbers)
            if size >= TOGETHER:
                found += rows(waiting)
                waiting, size = [], 0
        found += rows(waiting)
        return pa.array(found, pa.struct([("n_words", pa.int64()), ("total", pa.float64())]))

    scored = written(numbered.select("id", "row", "shares", score("numbers").alias("s")).select("id", "row", "shares", "s.*"), "document-scores")
    # A word's share of its group: its own count by that of the group, which is in the total already.  Common words' counts were at hand; the rest are found here.
    # A word that comes once adds the logarithm of 1.
    repeated = words.filter("times > 1")
    rare = numbered.select("row", F.explode("rare").alias("word")).join(repeated, "word").groupBy("row").agg(F.sum(F.log("times")).alias("rare_shares"))
    total = (F.col("total") + F.col("shares") + F.coalesce("rare_shares", F.lit(0.0))).alias("log_likelihood")
    return (
        scored.join(rare, "row", "left")
        .select(F.col("id").alias(id_col), "n_words", total)
        .withColumn("mean_log_probability", F.expr("try_divide(log_likelihood, n_words)"))
    )
