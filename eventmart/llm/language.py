"""Language identification: averaged hashed subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character sequences,
taken inside words from the UTF-8 bytes; a linear layer and a softmax give
the probability of each language. Embeddings and layer are trained by
stochastic gradient descent. After training the two are multiplied into one
table of scores for each hashed sequence, so a prediction is one lookup and
one average however long the text is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventmart.llm.common import broadcast_value, map_batches, sample_by_label

UNDETERMINED = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
EPOCHS = 4
SAMPLE_PER_LANGUAGE = 1500
RATE = 0.5
SEED = 7

_SPACE = 32
_SEPARATORS = bytes(b if b >= 128 or chr(b).isalpha() else _SPACE for b in range(256))


def subwords(text: str) -> np.ndarray:
    """Bucket of every 2- to 4-byte sequence inside a word; a word's edges count as one byte."""
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_SEPARATORS) + b" "
    code = np.frombuffer(raw, np.uint8).astype(np.uint32)
    inner = code != _SPACE
    found = []
    gram = code[:-1] * np.uint32(257) + code[1:]
    usable = inner[:-1] | inner[1:]
    found.append(gram[usable])
    for n in (3, 4):
        if len(code) < n:
            break
        gram = gram[:-1] * np.uint32(257) + code[n - 1:]
        usable = inner[1:-1] if n == 3 else usable[:-1] & inner[2:-1]
        found.append((gram + np.uint32(n))[usable])
    grams = np.concatenate(found) * np.uint32(2654435761)
    return (grams >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds each bucket's score for each language, ``temperature`` calibrates the
    probabilities, and a probability below ``reject_below`` counts as no decision."""

    languages: tuple[str, ...]
    table: np.ndarray
    temperature: float
    reject_below: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its calibrated probability; ``und`` and 0 without any letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        p = _softmax(self._scores(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])

    def _scores(self, text: str) -> np.ndarray:
        ids = subwords(text)
        return np.array([column[ids].mean(dtype=np.float64) if len(ids) else 0.0 for column in self.table])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def _excerpt(text: str, rng: np.random.Generator) -> str:
    """A random run of words, so that the model also learns short texts."""
    words = text.split()
    length = int(rng.integers(2, 30))
    start = int(rng.integers(0, max(1, len(words) - length)))
    return " ".join(words[start:start + length])


def train(texts: list[str], labels: list[str]) -> LanguageModel:
    """Fit on four fifths of the texts; calibrate and set the rejection bound on the rest."""
    languages = tuple(sorted(set(labels)))
    usable = [(t, languages.index(y)) for t, y in zip(texts, labels, strict=True) if t and any(map(str.isalpha, t))]
    if not usable:
        return LanguageModel((), np.zeros((0, 1 << BUCKET_BITS), np.float32), 1.0, 0.0)
    rng = np.random.default_rng(SEED)
    rng.shuffle(usable)
    cut = len(usable) // 5
    held, fit = usable[:cut], usable[cut:]
    units = []
    for text, label in fit:
        for part in (text, _excerpt(text, rng), _excerpt(text, rng)):
            ids, counts = np.unique(subwords(part), return_counts=True)
            if len(ids):
                units.append((ids, (counts / counts.sum()).astype(np.float32), label))
    embeddings = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    layer = np.zeros((DIMENSIONS, len(languages)), np.float32)
    steps, done = EPOCHS * len(units), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(units)):
            ids, weights, label = units[i]
            rate = RATE * (1 - done / steps)
            hidden = weights @ embeddings[ids]
            error = _softmax(hidden @ layer)
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            embeddings[ids] -= (rate * weights * len(ids) ** 0.5)[:, None] * back
            done += 1
    raw = LanguageModel(languages, np.ascontiguousarray((embeddings @ layer).T), 1.0, 0.0)
    return _calibrated(raw, held, rng)


def _calibrated(model: LanguageModel, held: list[tuple[str, int]], rng: np.random.Generator) -> LanguageModel:
    if not held:
        return model
    whole = [(model._scores(t), y) for t, y in held]
    short = [(model._scores(_excerpt(t, rng)), y) for t, y in held]

    def loss(temperature: float) -> float:
        return -sum(np.log(max(_softmax(s / temperature)[y], 1e-12)) for s, y in whole + short)

    temperature = min((0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0, 5.0), key=loss)
    right = [p[y] for s, y in whole if (p := _softmax(s / temperature)).argmax() == y]
    bound = min(0.5, float(np.quantile(right, 0.001))) if right else 0.0
    return LanguageModel(model.languages, model.table, temperature, bound)


def fit_language_model(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                       per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Train on about ``per_language`` whole texts of each language, chosen by a hash of the id.

    Rows without text, label or id are not used. With no usable row every
    prediction is ``und``.
    """
    rows = sample_by_label(labelled.select(doc_id, text, lang), lang, doc_id, per_language).orderBy(doc_id).collect()
    return train([r[text] for r in rows], [r[lang] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    Only ``text`` is read. A null text, or one without a letter, gives
    ``und``, score 0 and not accepted; other texts are accepted when their
    probability reaches the model's rejection bound. Existing columns named
    like the new ones are replaced. An empty table gives an empty result.
    """
    shared = broadcast_value(docs.sparkSession, model)
    kept = docs.drop("lang_pred", "score", "accepted")

    def predict(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [shared.value.predict(t) for t in batch.column(text).to_pylist()]
        accepted = [name != UNDETERMINED and p >= shared.value.reject_below for name, p in found]
        new = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
               pa.array(accepted, pa.bool_())]
        return pa.RecordBatch.from_arrays([*batch.columns, *new],
                                          names=[*batch.schema.names, "lang_pred", "score", "accepted"])

    schema = kept.selectExpr("*", "'' lang_pred", "0D score", "true accepted").schema
    return map_batches(kept, predict, schema)
