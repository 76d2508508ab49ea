"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over one-hot bytes, each filter keeps its maximum over a
window, and a softmax layer reads those maxima. A text is cut into windows of fixed
length that cover all of it; its language is the one with the highest mean probability,
windows weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.textbatch import Texts, slices

WINDOW = 160
WIDTHS = (2, 3, 4)
FILTERS = 16
UNDETERMINED = "und"
#: Most labelled texts that training looks at; one window of each is used.
TRAINING_TEXTS = 6000


@dataclass
class ByteNetwork:
    """``filters[w]`` has a weight for each byte at each of the w places, by filter."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def _maxima(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's maximum over each window, at least 0, and where it lies."""
        tops, places = [], []
        for width, table in self.filters.items():
            span = windows.shape[1] - width + 1
            score = table[0][windows[:, :span]]
            for k in range(1, width):
                score += table[k][windows[:, k : k + span]]
            places.append(score.argmax(1))
            tops.append(np.take_along_axis(score, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate(tops, 1) + self.bias, 0), np.concatenate(places, 1)

    def _maxima_only(self, windows: np.ndarray) -> np.ndarray:
        tops = []
        for width, table in self.filters.items():
            span = windows.shape[1] - width + 1
            score = table[0][windows[:, :span]]
            for k in range(1, width):
                score += table[k][windows[:, k : k + span]]
            tops.append(score.max(1))
        return np.maximum(np.concatenate(tops, 1) + self.bias, 0)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = np.empty((len(windows), len(self.languages)), np.float32)
        for k in range(0, len(windows), 512):
            out[k : k + 512] = softmax(self._maxima_only(windows[k : k + 512]) @ self.weights + self.offset)
        return out


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def fit(windows: np.ndarray, labels: list[str], steps: int = 750, rate: float = 0.01) -> ByteNetwork:
    """Train on windows of bytes (0 pads) by Adam on the cross-entropy, languages weighted alike.

    Few windows are seen more often, so that a small table trains as long as a large one.
    """
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(7)
    n_filters = FILTERS * len(WIDTHS)
    net = ByteNetwork(
        languages,
        {w: rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(n_filters, np.float32),
        rng.normal(0, 0.1, (n_filters, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    share = np.bincount(target, minlength=len(languages))
    weight = (len(target) / len(languages) / np.maximum(share, 1))[target].astype(np.float32)
    learned = [*net.filters.values(), net.bias, net.weights, net.offset]
    first, second, step = [np.zeros_like(x) for x in learned], [np.zeros_like(x) for x in learned], 0
    while step < steps:
        order = rng.permutation(len(windows))
        for chosen in np.array_split(order, max(1, len(order) // 64)):
            batch = windows[chosen]
            tops, places = net._maxima(batch)
            wrong = softmax(tops @ net.weights + net.offset)
            wrong[np.arange(len(batch)), target[chosen]] -= 1
            wrong *= weight[chosen, None] / len(batch)
            back = (wrong @ net.weights.T) * (tops > 0)
            slopes = []
            for k, width in enumerate(WIDTHS):
                own = slice(k * FILTERS, (k + 1) * FILTERS)
                slope = np.zeros_like(net.filters[width])
                for j in range(width):
                    seen = np.take_along_axis(batch, places[:, own] + j, 1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), back[:, own])
                slopes.append(slope)
            slopes += [back.sum(0), tops.T @ wrong, wrong.sum(0)]
            step += 1
            for x, slope, m, v in zip(learned, slopes, first, second, strict=True):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope * slope - v)
                x -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return net


def cut(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all bytes of the texts, the text of each and the bytes it covers."""
    length = texts.ends - texts.starts
    per_text = -(-length // WINDOW)
    text = np.repeat(np.arange(len(texts)), per_text)
    place = np.arange(len(text)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    start = texts.starts[text] + place * WINDOW
    covered = np.minimum(texts.ends[text] - start, WINDOW)
    padded = np.concatenate([texts.data, np.zeros(WINDOW, np.uint8)])
    windows = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[start].copy()
    short = covered < WINDOW
    windows[short] *= np.arange(WINDOW) < covered[short, None]
    return windows, text, covered


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", id_col: str = "doc_id", most: int = TRAINING_TEXTS) -> ByteNetwork | None:
    """Fit a network on a bounded sample: the ``most`` texts whose hashed ids come first.

    Of each, one window from a hashed place in the text reaches the trainer. Rows with a
    null text or language, or without text, are left out; with none left, there is no
    network. Only rows whose hash lies under a bound are sorted, about twice as many as
    needed, so what reaches the driver does not grow with the table.
    """
    usable = labelled.where(F.col(lang).isNotNull() & (F.length(text) > 0))
    share = min(1.0, 2 * most / max(usable.count(), 1))
    drawn = F.xxhash64(F.col(id_col), F.lit(1))
    usable = usable.where(drawn <= int((2 * share - 1) * (2**63 - 1024)))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(2)), F.greatest(F.length(text) - WINDOW, F.lit(0)) + 1).cast("int") + 1
    rows = (
        usable.select(drawn.alias("draw"), F.substring(F.col(text), place, F.lit(WINDOW)).alias("part"), F.col(lang).alias("label"))
        .orderBy("draw", "part", "label").limit(most).collect()
    )
    if not rows:
        return None
    windows = np.zeros((len(rows), WINDOW), np.uint8)
    for k, row in enumerate(rows):
        part = row["part"].encode()[:WINDOW]
        windows[k, : len(part)] = np.frombuffer(part, np.uint8)
    return fit(windows, [row["label"] for row in rows])


def language(spark: SparkSession, network: ByteNetwork | None, text: Column) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each text.

    Texts that are null or have no letter, and all texts without a network, get
    ``und`` and 0. The whole text is read, however long.
    """
    shared = spark.sparkContext.broadcast(network)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(column: pa.Array) -> pa.Array:
        net = shared.value
        lang, score = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        if net is not None and len(column):
            names = np.array(net.languages, object)
            for texts in slices(column):
                windows, text, covered = cut(texts)
                total = np.zeros((len(texts), len(names)))
                for k, p in enumerate(net.probabilities(windows).T):
                    total[:, k] = np.bincount(text, p * covered, len(texts))
                total /= np.maximum(total.sum(1, keepdims=True), 1e-300)
                own = slice(texts.first, texts.first + len(texts))
                lang[own], score[own] = names[total.argmax(1)], total.max(1)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
            lang[~lettered], score[~lettered] = UNDETERMINED, 0
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(np.clip(score, 0, 1))], ["lang", "score"])

    return predict(text)
