"""Score document quality with a Bradley-Terry model of preferences.

Each pair of a good and a bad labelled document says that the first is
preferred.  The probability of a preference is the logistic function of the
difference of two document scores, and a score is linear in features of the
text.  The scores of the labelled documents set the threshold: the quantile that
leaves out as many documents as are labelled bad.

All labelled documents take part.  They are dealt into blocks, pairs are drawn inside
each block, and every Newton step adds up what the blocks say, so only sums of the
model's size reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitparade.llm import measures, textbytes
from hitparade.llm.staging import written
from hitparade.operators.profile import exact_quantiles

#: About how many labelled documents a block holds, and pairs drawn for each of them.
BLOCK_ROWS, PAIRS_PER_ROW = 20_000, 10
#: A label with fewer documents than this for each block joins every block with all of them.
LEAST_PER_BLOCK = 20
RIDGE = 1e-3
MARKS = [measures.byte_set(m) for m in (b"#*$%&", b"|<>", b"!?", b".,;:", b"\n", b"(){}[]=_/\\@")]


def features(texts: textbytes.Texts) -> np.ndarray:
    """One row of features for each text; an empty text has zeros."""
    found = measures.n_words(texts)
    words = np.maximum(found, 1)
    letters = measures.count(texts, measures.UPPER) + measures.count(texts, measures.LOWER)
    shares = [measures.count(texts, m) / words for m in MARKS]
    shares += [measures.count(texts, measures.UPPER) / np.maximum(letters, 1),
               measures.count(texts, measures.DIGITS) / words,
               measures.n_dup_lines(texts) / words, measures.n_repeat_words(texts) / words]
    shares = np.sqrt(np.array(shares))
    return np.column_stack([*shares, np.log1p(measures.word_chars(texts) / words), np.log1p(found)])


class QualityModel(NamedTuple):
    """A document's score is the logistic function of ``features @ weights - threshold``."""

    weights: np.ndarray
    threshold: float

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights - self.threshold, -500, 500)))


def _pairs(x: np.ndarray, good: np.ndarray, seed: int) -> np.ndarray:
    """Feature differences of PAIRS_PER_ROW pairs for each row; each label's rows come up equally often."""
    rng, n = np.random.default_rng(seed), PAIRS_PER_ROW * len(x)

    def drawn(rows: np.ndarray) -> np.ndarray:
        return rng.permuted(np.tile(rows, (ceil(n / len(rows)), 1)), axis=1).ravel()[:n]

    return x[drawn(np.flatnonzero(good))] - x[drawn(np.flatnonzero(~good))]


def _blocks(rows: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Write one row for each block of ``rows`` (doc_id, good, x), with its labels and features as bytes."""
    n = ceil((n_good + n_bad) / BLOCK_ROWS)
    few = [label for label, count in ((True, n_good), (False, n_bad)) if count < LEAST_PER_BLOCK * n]
    own = F.array(F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int"))
    places = F.when(F.col("good").isin(few), F.sequence(F.lit(0), F.lit(n - 1))).otherwise(own)

    def gather(table: pa.Table) -> pa.Table:
        good = table.column("good").to_numpy()
        x = table.column("x").combine_chunks().flatten().to_numpy().reshape(len(good), -1)
        order = np.lexsort((good, *x.T[::-1]))
        return pa.table({"block": table.column("block").slice(0, 1), "good": [good[order].tobytes()],
                         "x": [x[order].tobytes()]})

    return written(rows.select(F.explode(places).alias("block"), "good", "x").groupBy("block")
                   .applyInArrow(gather, "block int, good binary, x binary"), "training_blocks")


def _newton_sums(blocks: DataFrame, weights: np.ndarray, scale: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of pairs, slope and curvature of their log-likelihood at ``weights``, over all blocks."""
    width = len(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, good, x in zip(*(batch.column(c) for c in ("block", "good", "x"))):
                good = np.frombuffer(good.as_py(), bool)
                if good.all() or not good.any():
                    continue
                difference = _pairs(np.frombuffer(x.as_py()).reshape(-1, width) / scale, good, 11 + block.as_py())
                p = 1 / (1 + np.exp(np.clip(difference @ weights, -500, 500)))
                curve = (difference * (p * (1 - p))[:, None]).T @ difference
                sums = np.concatenate([[len(p)], difference.T @ p, curve.ravel()])
                yield pa.RecordBatch.from_pydict({"block": pa.array([block.as_py()], pa.int32()), "sums": [sums.tolist()]})

    # Added in the order of the blocks, so that a rerun gives the same model.
    found = sorted(blocks.mapInArrow(run, "block int, sums array<double>").collect())
    total = np.sum([r.sums for r in found], axis=0)
    return int(total[0]), total[1:width + 1], total[width + 1:].reshape(width, width)


def fit(rows: DataFrame, width: int) -> QualityModel:
    """Fit by Newton steps on feature differences of all ``rows`` (doc_id, good, x), which are read often.

    Without both labels every document scores 0.5.
    """
    spread = [F.stddev_pop(F.get("x", F.lit(i))).alias(f"x{i}") for i in range(width)]
    n_good, n_bad, *scale = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *spread).first()
    if not n_good or not n_bad:
        return QualityModel(np.zeros(width), 0.0)
    scale = np.maximum(np.round(scale, 9), 1e-9)
    blocks, weights = _blocks(rows, n_good, n_bad), np.zeros(width)
    for _ in range(25):
        n, slope, curve = _newton_sums(blocks, weights, scale)
        slope = slope / n - RIDGE * weights
        weights += np.linalg.solve(curve / n + RIDGE * np.eye(width), slope)
        if np.abs(slope).max() < 1e-8:
            break
    weights = weights / scale

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            yield pa.RecordBatch.from_pydict({"all": pa.array(np.zeros(len(x), np.int32)), "v": pa.array(x @ weights)})

    # Halfway between the last score to leave out and the next one.
    share = (min(n_bad, n_good + n_bad - 1) - 0.5) / (n_good + n_bad - 1)
    scores = rows.select("x").mapInArrow(run, "all int, v double")
    return QualityModel(weights, float(exact_quantiles(scores, "all", [share]).first().q[0]))


def train(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents of ``docs`` (doc_id, text) that ``labels`` (doc_id, quality) names.

    Labels with a null id or quality are left out.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), (F.col("quality").cast("int") == 1).alias("good")))
    width = features(textbytes.Texts(0, np.zeros(0, np.uint8), np.zeros(2, np.int64))).shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                x = features(texts)
                ends = np.arange(len(texts) + 1, dtype=np.int32) * width
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)),
                    "x": pa.ListArray.from_arrays(pa.array(ends), pa.array(x.ravel()))})

    # Features are joined with the labels, not texts, as they are far smaller.
    measured = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                .mapInArrow(run, "doc_id long, x array<double>"))
    return fit(written(measured.join(chosen, "doc_id").select("doc_id", "good", "x"), "labelled"), width)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return doc_id, score (0 to 1, high is good) and predicted (1 from 0.5 on) for every row.

    Null and empty texts get the score of a text without words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                found = model.score(features(texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(texts.first, len(texts)), "score": pa.array(found),
                    "predicted": pa.array((found >= 0.5).astype(np.int32))})

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, score double, predicted int"))


def keep_good(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores 0.5 or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in textbytes.blocks(batch.column("text")):
                good = model.score(features(texts)) >= 0.5
                yield batch.slice(texts.first, len(texts)).filter(pa.array(good))

    return docs.mapInArrow(run, docs.schema)
