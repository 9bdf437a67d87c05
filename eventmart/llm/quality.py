"""Text quality by compression: a dictionary of good text against one of bad text.

Two zstandard dictionaries are built from labelled texts. A text that packs
better with the good dictionary than with the bad one resembles the good
texts; the difference of the two sizes, divided by the length of the text,
is turned into a probability by a logistic curve fitted on labelled texts
that the dictionaries have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.common import broadcast_value, map_batches, sample_by_label

SAMPLE_PER_LABEL = 1500
DICTIONARY_BYTES = 112 * 1024
LEVEL = 3
#: A text is packed in pieces, so that a long one cannot become its own dictionary.
PIECE_BYTES = 2048
#: Length at which a text's own evidence weighs as much as the share of good texts.
EVIDENCE_CHARS = 20
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of ``good`` and ``bad`` text, the curve's ``slope`` and ``offset``, and the score of empty text."""

    good: bytes
    bad: bytes
    slope: float = 1.0
    offset: float = 0.0
    prior: float = 0.5

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_packers"}

    @cached_property
    def _packers(self):
        return [zstandard.ZstdCompressor(dict_data=_prepared(d), write_content_size=False, write_dict_id=False)
                for d in (self.good, self.bad)]

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary over the bad one, per byte of text."""
        raw = text.encode("utf-8", "replace")
        good, bad = self._packers
        pieces = [raw[i:i + PIECE_BYTES] for i in range(0, len(raw), PIECE_BYTES)]
        return sum(len(bad.compress(p)) - len(good.compress(p)) for p in pieces) / len(raw)

    def score(self, text: str | None) -> float:
        """Probability of label 1; the shorter a text, the closer to the share of good texts, which empty ones get."""
        if not text or not self.good or not self.bad:
            return self.prior
        curve = 1 / (1 + np.exp(-np.clip(self.slope * self.difference(text) + self.offset, -40, 40)))
        weight = len(text) / (len(text) + EVIDENCE_CHARS)
        return float(weight * curve + (1 - weight) * self.prior)


def _prepared(content: bytes) -> zstandard.ZstdCompressionDict:
    dictionary = zstandard.ZstdCompressionDict(content)
    dictionary.precompute_compress(level=LEVEL)
    return dictionary


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the pieces of all texts; plain joined text where there is too little to build one."""
    pieces = [raw[i:i + PIECE_BYTES] for t in texts if (raw := t.encode("utf-8", "replace"))
              for i in range(0, len(raw), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly regularised logistic curve, by Newton's method."""
    scale = x.std() or 1.0
    design = np.column_stack([x / scale, np.ones_like(x)])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -40, 40)))
        gradient = design.T @ (y - p) - 1e-2 * beta
        hessian = (design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-9:
            break
    return float(beta[0] / scale), float(beta[1])


def train(texts: list[str], labels: list[int], prior: float | None = None) -> QualityModel:
    """Two thirds of the texts of each label build the dictionaries, the rest fit the curve.

    ``prior`` is the share of good texts among all labelled ones, where it
    differs from the share in ``labels``. Without texts of both labels every
    score is the prior.
    """
    rows = sorted(((t, int(y)) for t, y in zip(texts, labels, strict=True) if t), key=lambda r: r[1])
    share = float(np.mean([y for _, y in rows])) if rows else 0.5
    prior = share if prior is None else prior
    fit, held = [r for i, r in enumerate(rows) if i % 3], rows[::3]
    if {y for _, y in fit} != {0, 1} or {y for _, y in held} != {0, 1}:
        return QualityModel(b"", b"", prior=prior)
    raw = QualityModel(_dictionary([t for t, y in fit if y]), _dictionary([t for t, y in fit if not y]))
    slope, offset = _logistic(np.array([raw.difference(t) for t, _ in held]), np.array([y for _, y in held], float))
    odds = np.log(prior / (1 - prior)) - np.log(share / (1 - share)) if 0 < prior < 1 else 0.0
    return QualityModel(raw.good, raw.bad, slope, float(offset + odds), prior)


def fit_quality_model(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      quality: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> QualityModel:
    """Train on about ``per_label`` whole texts of each label, chosen by a hash of the id.

    Labels other than 0 and 1, null ids and null texts are not used.
    """
    known = labels.select(doc_id, quality).where(F.col(quality).isin(0, 1)).dropDuplicates([doc_id])
    prior = known.agg(F.avg(quality)).first()[0]
    chosen = sample_by_label(known, quality, doc_id, per_label)
    # The sample has at most a few thousand ids whatever the size of the tables.
    rows = docs.select(doc_id, text).join(F.broadcast(chosen), doc_id).orderBy(doc_id).collect()
    return train([r[text] for r in rows], [r[quality] for r in rows], prior)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """All columns of ``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on).

    Only ``text`` is read. Null and empty texts get the share of good texts
    as their score. Existing columns named like the new ones are replaced.
    """
    shared = broadcast_value(docs.sparkSession, model)
    kept = docs.drop("score", "predicted")

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = [shared.value.score(t) for t in batch.column(text).to_pylist()]
        new = [pa.array(scores, pa.float64()), pa.array([int(s >= threshold) for s in scores], pa.int32())]
        return pa.RecordBatch.from_arrays([*batch.columns, *new], names=[*batch.schema.names, "score", "predicted"])

    return map_batches(kept, score, kept.selectExpr("*", "0D score", "0 predicted").schema)
