"""Language of texts by the nearest of several centroids per language."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshlake.llm.batches import table_batch, text_slices
from meshlake.plans.storage import scratch_path

DIMENSIONS = 1 << 13
CENTROIDS = 4
# Labelled documents that the centroids are fitted on, for each language (about this many).
SAMPLE_PER_LANGUAGE = 500
# A text is rejected when its cosine is below this share of the first percentile of its language.
REJECT_SHARE = 0.15
UNDETERMINED = "und"

# Letters, and number characters such as fractions.
_LETTER = re.compile(r"[^\W\d_]")
# Upper-case ASCII letters become lower-case ones; other ASCII characters but letters, a space.
_PLAIN = bytes(c if c >= 128 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def has_letter(text: str | None) -> bool:
    """Whether a text holds a letter of any script."""
    return any(m[0].isalpha() for m in _LETTER.finditer(text or ""))


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed counts of the byte trigrams of each text: texts x DIMENSIONS.

    Runs of non-letters count as one space, and a space is set around each text.
    """
    plain = [b" " + b" ".join((t or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()) + b"  " for t in texts]
    sizes = np.array([len(p) for p in plain], np.int64)
    b = np.frombuffer(b"".join(plain), np.uint8).astype(np.uint32)
    codes = (b[:-2] | b[1:-1] << 8 | b[2:] << 16) * np.uint32(0x9E3779B1) >> np.uint32(19)
    owner = np.repeat(np.arange(len(texts)), sizes)[:-2]
    # A trigram that reaches into the next text begins with this text's last two spaces.
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(sizes)
    inside[np.concatenate((ends[:-1] - 1, ends[:-1] - 2)).astype(np.int64)] = False
    cells = owner[inside] * DIMENSIONS + codes[inside]
    return np.bincount(cells, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)


def _weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Unit vectors of logarithmic counts times inverse document frequencies."""
    v = np.log1p(counts.astype(np.float32)) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-12)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Up to ``k`` unit centroids of unit vectors, begun from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < min(k, len(vectors)):
        nearest = (vectors @ centres.T).max(axis=1)
        centres = np.concatenate((centres, vectors[[int(nearest.argmin())]]))
    for _ in range(rounds):
        of = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[of == c].sum(axis=0) for c in np.unique(of)])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centres


@dataclass
class LanguageModel:
    """Fitted centroids: ``languages[i]`` names row i of ``centroids``; ``floors[i]`` rejects."""

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    floors: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine (0 to 1) and whether it is accepted, for each text."""
        lettered = np.array([has_letter(t) for t in texts], bool)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        cosines = _weigh(ngram_counts(texts), self.idf) @ self.centroids.T
        best = cosines.argmax(axis=1)
        score = np.where(lettered, np.clip(cosines[np.arange(len(texts)), best], 0, 1), 0).astype(np.float64)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, score, lettered & (score >= self.floors[best])


def fit_languages(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit centroids on ``labelled`` (text, lang), about ``sample_per_language`` rows of each language.

    Rows without a language or text teach nothing; without any such row every text is undetermined.
    """
    spark = labelled.sparkSession
    labelled = labelled.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    labelled = labelled.where("lang is not null and text is not null")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return LanguageModel(np.zeros(DIMENSIONS, np.float32), [], np.zeros((0, DIMENSIONS), np.float32), np.zeros(0))
    path = scratch_path(spark, "language-sample")
    fractions = {k: min(1.0, sample_per_language / n) for k, n in rows.items()}
    labelled.sampleBy("lang", fractions, seed=5).write.parquet(path)
    sample = spark.read.parquet(path)

    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, texts_seen = np.zeros(DIMENSIONS, np.int64), 0
        for part, texts in text_slices(batches):
            total += (ngram_counts(texts) > 0).sum(axis=0)
            texts_seen += len(texts)
        cells = np.concatenate((np.arange(DIMENSIONS), [-1]))
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.append(total, texts_seen))], ["cell", "n"])

    held = {r["cell"]: r["n"] for r in sample.mapInArrow(holders, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).collect()}
    texts_seen = held.pop(-1, 0)
    frequency = np.array([held.get(c, 0) for c in range(DIMENSIONS)], np.float32)
    idf = np.log((1 + texts_seen) / (1 + frequency)).astype(np.float32) + 1

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        texts = group["text"].tolist()
        vectors = np.concatenate([_weigh(ngram_counts(texts[i : i + 500]), idf) for i in range(0, len(texts), 500)])
        centres = _cluster(vectors, CENTROIDS)
        floor = REJECT_SHARE * float(np.quantile((vectors @ centres.T).max(axis=1), 0.01))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centre": list(centres), "floor": floor})

    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, centre array<float>, floor double").collect()
    fitted.sort(key=lambda r: r["lang"])
    return LanguageModel(idf, [r["lang"] for r in fitted], np.array([r["centre"] for r in fitted], np.float32), np.array([r["floor"] for r in fitted]))


_PREDICTED = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every document by cosine with the model's centroids.

    Takes doc_id and text and returns one row per input row: doc_id, lang_pred, score (cosine, 0 to
    1) and accepted (false when even the nearest centroid is too far). A null text, or one without a
    letter, is ``und`` with score 0 and not accepted. Equal cosines go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            names, score, accepted = shared.value.predict(texts)
            yield table_batch({"doc_id": part.column("doc_id"), "lang_pred": names, "score": score, "accepted": accepted}, _PREDICTED)

    plain = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return plain.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def in_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` (any columns, with a string column text) whose language is accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            yield part.filter(pa.array(shared.value.predict(texts)[2]))

    return docs.mapInArrow(keep, docs.schema)
