"""Language identification with a small recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from fimkit.llm.remembered import slices
from fimkit.llm.words import utf8
from fimkit.llm.worker_memory import tidy_batches

_STEPS = 64
_BLOCK = 1024


def _gates(sums: np.ndarray, hidden: int) -> None:
    """Turn the first two thirds of ``sums`` into gates between 0 and 1."""
    gates = sums[:, : 2 * hidden]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5


@dataclass
class ByteTagger:
    """A bidirectional gated recurrent network that gives each byte of a text a language.

    Both directions are held side by side: index 0 reads forwards, 1 backwards.
    """

    languages: list[str]
    hidden: int = 8
    seed: int = 0
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        random = np.random.default_rng(self.seed)
        h, n = self.hidden, len(self.languages)
        shapes = {"inputs": (2, 3 * h, 256), "states": (2, 3 * h, h), "out": (n, 2 * h), "bias": (n, 1)}
        scale = {"inputs": 0.3, "states": 0.5 / np.sqrt(h), "out": 0.3, "bias": 0.0}
        self.weights = self.weights or {k: (random.standard_normal(s) * scale[k]).astype(np.float32) for k, s in shapes.items()}

    def _run(self, data: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        """States after every byte of ``data`` (steps x rows): steps x 2 x hidden x rows."""
        h, (steps, rows) = self.hidden, data.shape
        rows_of, weights = np.ascontiguousarray(self.weights["inputs"].transpose(0, 2, 1)), self.weights["states"]
        states, trace = np.empty((steps, 2, h, rows), np.float32), []
        state = np.zeros((2, h, rows), np.float32)
        for t in range(steps):
            sums = np.empty((2, 3 * h, rows), np.float32)
            sums[0], sums[1] = rows_of[0].take(data[t], axis=0).T, rows_of[1].take(data[steps - 1 - t], axis=0).T
            past = weights @ state
            sums[:, : 2 * h] += past[:, : 2 * h]
            _gates(sums, h)
            update, reset, new = sums[:, :h], sums[:, h : 2 * h], sums[:, 2 * h :]
            new += reset * past[:, 2 * h :]
            np.tanh(new, out=new)
            before, state = state, new + update * (state - new)
            states[t, 0], states[steps - 1 - t, 1] = state[0], state[1]
            if keep:
                trace.append((sums, past[:, 2 * h :], before))
        return states, trace

    def _labels(self, states: np.ndarray) -> np.ndarray:
        """Language probabilities at every byte: steps x languages x rows."""
        steps, _, h, rows = states.shape
        scores = self.weights["out"] @ states.reshape(steps, 2 * h, rows) + self.weights["bias"]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Loss and its gradients, by backpropagation through time; ``truth`` has a language per row."""
        h, (steps, rows) = self.hidden, data.shape
        states, trace = self._run(data, keep=True)
        wrong = self._labels(states)
        hit = wrong[:, truth, np.arange(rows)]
        wrong[:, truth, np.arange(rows)] -= 1
        wrong /= steps * rows
        flat = states.reshape(steps, 2 * h, rows)
        grads = {k: np.zeros_like(w) for k, w in self.weights.items()}
        grads["out"] = np.einsum("tlr,thr->lh", wrong, flat, optimize=True)
        grads["bias"] = wrong.sum(axis=(0, 2))[:, None]
        direct = (self.weights["out"].T @ wrong).reshape(steps, 2, h, rows)
        weights, carried = self.weights["states"], np.zeros((2, h, rows), np.float32)
        for t in range(steps - 1, -1, -1):
            sums, recalled, before = trace[t]
            update, reset, new = sums[:, :h], sums[:, h : 2 * h], sums[:, 2 * h :]
            state = carried + np.stack([direct[t, 0], direct[steps - 1 - t, 1]])
            d_new = state * (1 - update) * (1 - new * new)
            d_update = state * (before - new) * update * (1 - update)
            d_reset = d_new * recalled * reset * (1 - reset)
            d_inputs = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            grads["states"] += d_past @ before.transpose(0, 2, 1)
            carried = state * update + weights.transpose(0, 2, 1) @ d_past
            for side, step in ((0, t), (1, steps - 1 - t)):
                one_hot = np.zeros((rows, 256), np.float32)
                one_hot[np.arange(rows), data[step]] = 1
                grads["inputs"][side] += d_inputs[side] @ one_hot
        return float(-np.log(hit + 1e-9).mean()), grads

    def fit(self, data: np.ndarray, truth: np.ndarray, rounds: int = 300, batch: int = 256, rate: float = 0.02) -> float:
        """Train on rows of bytes (steps x rows) with Adam; returns the last losses' mean."""
        random = np.random.default_rng(self.seed)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        losses = []
        for i in range(1, rounds + 1):
            rows = random.integers(0, data.shape[1], batch)
            loss, grads = self.gradients(data[:, rows], truth[rows])
            losses.append(loss)
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                step = float(rate * (1 - i / (rounds + 1)) / (1 - 0.9**i) * np.sqrt(1 - 0.99**i))
                self.weights[k] = self.weights[k] - step * mean[k] / (np.sqrt(square[k]) + 1e-8)
        return float(np.mean(losses[-20:]))

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean of the language probabilities over all bytes of each text; texts x languages."""
        data, offsets = utf8(texts)
        sizes = np.diff(offsets)
        pieces = -(-sizes // _STEPS)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        begins = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * _STEPS
        lengths = np.minimum(offsets[owner + 1] - begins, _STEPS)
        data = np.concatenate([data, np.full(_STEPS, 32, np.uint8)])
        totals = np.zeros((len(sizes), len(self.languages)))
        step = np.arange(_STEPS)[:, None]
        for at in range(0, len(owner), _BLOCK):
            part = slice(at, at + _BLOCK)
            inside = step < lengths[part]
            rows = np.where(inside, data[begins[part] + step], np.uint8(32))
            labels = self._labels(self._run(rows, keep=False)[0])
            np.add.at(totals, owner[part], np.einsum("tlr,tr->rl", labels, inside.astype(np.float32)))
        return totals / np.maximum(sizes, 1)[:, None]


def training_bytes(texts: list[str], per_text: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """``per_text`` random stretches of each text (steps x rows), and the text that each is from."""
    random = np.random.default_rng(seed)
    rows, owners = [], []
    for i, text in enumerate(texts):
        data = np.frombuffer(text.encode(), np.uint8)
        for at in random.integers(0, max(1, len(data) - _STEPS + 1), per_text) if len(data) else ():
            rows.append(np.pad(data[at : at + _STEPS], (0, max(0, _STEPS - len(data))), constant_values=32))
            owners.append(i)
    return np.array(rows, np.uint8).reshape(-1, _STEPS).T, np.array(owners, np.int64)


def train(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", sample: int = 3000, rounds: int = 300, seed: int = 0
) -> ByteTagger:
    """Fit a tagger on at most ``sample`` labelled documents for each language, chosen by a hash of their id.

    A stretch of up to 1,000 characters of each chosen document comes to the
    driver, from a hashed position. Documents without a label or a letter are
    not used; without any labelled document the tagger knows no language.
    """
    place = F.xxhash64(F.lit(seed), id_column)
    text = F.col(text_column)
    start = F.pmod(place, F.greatest(F.length(text) - 1000, F.lit(1))).cast("int") + 1
    usable = docs.where(F.col(label_column).isNotNull() & text.rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in usable.groupBy(label_column).count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col(label_column) == label, F.lit(min(1.0, sample / count))).otherwise(share)
    chosen = usable.where((place / 2.0**64 + 0.5) < share).select(F.col(label_column).alias("label"), F.substring(text, start, F.lit(1000)).alias("text"), place.alias("place"))
    rows = chosen.orderBy("place", "text").limit(2 * sample * max(1, len(counts))).collect()
    languages = sorted(counts)
    tagger = ByteTagger(languages, seed=seed)
    data, owner = training_bytes([r["text"] for r in rows], 4, seed)
    if len(owner):
        tagger.fit(data, np.array([languages.index(r["label"]) for r in rows])[owner], rounds)
    return tagger


def refine(docs: DataFrame, tagger: ByteTagger, text_column: str = "text", label_column: str = "lang", passes: int = 3, rate: float = 0.5) -> ByteTagger:
    """Go on training with every labelled document: each pass follows the mean gradient over a stretch of each.

    Tasks add up the gradients of their documents, so one small array comes
    back from each. Documents without a letter, or with a label that the
    tagger doesn't know, are not used.
    """
    usable = docs.where(F.col(label_column).isin(tagger.languages) & F.col(text_column).rlike(r"\p{L}")).select(text_column, label_column)
    names = list(tagger.weights)
    for turn in range(passes):

        def add_up(batches: Iterator[pa.RecordBatch], tagger: ByteTagger = tagger, turn: int = turn) -> Iterator[pa.RecordBatch]:
            total, count = 0, 0
            for part in slices(batches):
                data, owner = training_bytes(part[text_column].to_pylist(), 1, turn)
                truth = np.array([tagger.languages.index(label) for label in part[label_column].to_pylist()], np.int64)[owner]
                for at in range(0, len(owner), _BLOCK):
                    rows = slice(at, at + _BLOCK)
                    grads = tagger.gradients(data[:, rows], truth[rows])[1]
                    total = total + np.concatenate([grads[k].ravel() for k in names]) * len(truth[rows])
                    count += len(truth[rows])
            if count:
                yield pa.RecordBatch.from_pydict({"total": [total.astype(np.float64).tobytes()], "count": [count]})

        sums = usable.mapInArrow(tidy_batches(add_up), "total binary, count long").collect()
        if not sums:
            break
        mean = sum(np.frombuffer(r["total"]) for r in sums) / sum(r["count"] for r in sums)
        parts = np.split(mean, np.cumsum([tagger.weights[k].size for k in names])[:-1])
        weights = {k: (tagger.weights[k] - rate * g.reshape(tagger.weights[k].shape)).astype(np.float32) for k, g in zip(names, parts, strict=True)}
        tagger = ByteTagger(tagger.languages, tagger.hidden, tagger.seed, weights)
    return tagger


def identify(docs: DataFrame, tagger: ByteTagger, text_column: str = "text") -> DataFrame:
    """The input rows with the language of each whole text: ``lang_pred`` and ``score``.

    The network labels every byte, in stretches of 64; the mean probabilities
    over a text decide, and ``score`` is the winner's (0 to 1). ``lang_pred``
    is ``und`` with score 0 for a null text, a text without letters, or a
    tagger without languages. Input columns of these two names are replaced;
    repeated rows give equal results.
    """
    rows = docs.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*tagger.languages, "und"], object)
        for part in slices(batches):
            texts = part[text_column]
            letters = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)) & bool(tagger.languages)
            pooled = np.hstack([tagger.pooled(texts), np.zeros((len(texts), 1))])
            best = np.where(letters, pooled[:, :-1].argmax(axis=1) if tagger.languages else 0, len(names) - 1)
            score = np.clip(pooled[np.arange(len(best)), best], 0, 1)
            found = [pa.array(names[best].tolist(), pa.string()), pa.array(score)]
            yield pa.RecordBatch.from_arrays([*part.columns, *found], [*part.schema.names, "lang_pred", "score"])

    result = StructType([*rows.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(tidy_batches(predict), result)


def lowest_score(docs: DataFrame, tagger: ByteTagger, label_column: str = "lang", keep: float = 0.995) -> float:
    """The score that a share ``keep`` of labelled documents reach, among those whose label the tagger finds.

    With documents that the tagger was not trained on, text below this score is
    unlikely to be in one of its languages. A tagger of one language gives
    every text the score 1, so nothing can be told apart then. Without such
    documents the result is 0.
    """
    found = identify(docs, tagger).where(F.col("lang_pred") == F.col(label_column))
    return found.agg(F.percentile("score", F.lit(1 - keep))).first()[0] or 0.0
