"""Document quality from a classifier and from the record of the document's site.

A logistic classifier looks at the make-up of a text: the share of each byte value, repetition, and words that
are typical of bad documents. Its evidence is then weighed against the site: by the host's record and that of the section
(path) within the host. Records are Beta posteriors. A section is shrunk toward its host and a host toward the
corpus, the more so the fewer documents it has and the less sites differ at all; the strength of that prior is
estimated from the corpus itself (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fuelflow.llm.shingles import small_batches, text_buffer, word_sequences
from fuelflow.llm.storage import store

SAMPLE_ROWS = 10_000        # labelled documents the classifier is fitted on, at most
WORD_BINS = 1 << 18
STYLE_FEATURES = 259
THRESHOLD = 0.5
TELLING_Z = 6.0             # standard errors by which a word must favour bad documents to count
MIN_PRIOR, MAX_PRIOR = 2.0, 1e6   # bounds of the priors' strength, in documents


class Classifier(NamedTuple):
    """Weights of the classifier.

    ``style`` weighs the square roots of the 256 byte shares, that of the share of words that repeat the word before,
    the share of distinct words, and one over the root of the length. ``words`` weighs each bin of words.
    """

    style: np.ndarray
    words: np.ndarray
    constant: float


def _features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The style of each text (see :class:`Classifier`) and the bins of its distinct words."""
    raw, offsets = text_buffer(column)
    for i, words in enumerate(word_sequences(column)):
        counts = np.bincount(raw[offsets[i]:offsets[i + 1]], minlength=256)
        distinct = np.unique(words)
        style = np.sqrt(counts / max(1, counts.sum()))
        repeated = (words[1:] == words[:-1]).mean() if len(words) > 1 else 0.0
        style = np.append(style, [np.sqrt(repeated), len(distinct) / max(1, len(words)), 1 / np.sqrt(1 + len(words))])
        yield style.astype(np.float32), np.unique(distinct % np.uint64(WORD_BINS)).astype(np.int32)


def fit_classifier(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   good_col: str = "good", sample_rows: int = SAMPLE_ROWS) -> Classifier:
    """Fit on at most ``sample_rows`` labelled documents, drawn by a hash of their ids.

    ``labels`` has the id and a boolean ``good_col``; rows with NULL in either are ignored. Without labels of
    both kinds every document gets the same score.
    """
    sample = (labels.select(F.col(id_col).alias("id"), F.col(good_col).cast("boolean").alias("good")).dropna()
              .dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample_rows))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            styles, words = [], []
            for s, w in _features(batch.column("text")):
                styles.append(s.tobytes())
                words.append(w.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(styles, pa.binary()), pa.array(words, pa.binary())],
                                             names=["good", "style", "words"])

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id")
            .select("good", "text").mapInArrow(extract, "good boolean, style binary, words binary").collect())
    good = np.array([r.good for r in rows], bool)
    if not len(rows) or good.all() or not good.any():
        return Classifier(np.zeros(STYLE_FEATURES), np.zeros(WORD_BINS, np.float32), 0.0)
    x = np.stack([np.frombuffer(r.style, np.float32) for r in rows]).astype(float)
    bins = [np.frombuffer(r.words, np.int32) for r in rows]
    words = _telling_words(bins, good)
    flagged = np.array([words[b].sum() for b in bins])
    weights = _logistic(np.column_stack([x, flagged, np.ones(len(x))]), good.astype(float))
    return Classifier(weights[:-2], (weights[-2] * words).astype(np.float32), float(weights[-1]))


def _telling_words(bins: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """1 for the bins whose words occur in clearly more bad than good documents, else 0."""
    seen = [np.bincount(np.concatenate([b for b, g in zip(bins, good, strict=True) if g == side] or [np.zeros(0, int)]),
                        minlength=WORD_BINS) for side in (False, True)]
    n = [(~good).sum(), good.sum()]
    share = (seen[0] + seen[1]) / len(good)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n[0] + 1 / n[1]))
    return ((seen[0] / n[0] - seen[1] / n[1] > TELLING_Z * error) & (seen[0] / n[0] > 4 * seen[1] / n[1])).astype(float)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 30) -> np.ndarray:
    """Ridge-regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def _with_evidence(docs: DataFrame, model: Classifier, text_col: str, name: str) -> DataFrame:
    """``docs`` with the classifier's log odds of each text in a further column ``name``."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            logits = [float(s @ model.style + model.words[w].sum() + model.constant)
                      for s, w in _features(batch.column(text_col))]
            yield batch.append_column(name, pa.array(logits, pa.float64()))

    return docs.mapInArrow(judged, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def _prior_strength(sites: DataFrame, mean: float) -> float:
    """How many documents the prior of a site counts as: few when sites differ, many when they are alike."""
    # Variance of the sites' rates beyond what their documents' own spread explains, weighted by size.
    n, between, noise = sites.where("n > 1").agg(
        F.sum("n"), F.sum(F.col("n") * F.pow(F.col("total") / F.col("n") - mean, 2)),
        F.sum(F.greatest(F.lit(0.0), F.col("squares") / F.col("n") - F.pow(F.col("total") / F.col("n"), 2)))).first()
    spread = ((between or 0.0) - (noise or 0.0)) / n if n else 0.0
    return min(MAX_PRIOR, max(MIN_PRIOR, mean * (1 - mean) / spread - 1)) if spread > 0 else MAX_PRIOR


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _probability(evidence: Column) -> Column:
    return 1 / (1 + F.exp(-evidence))


class SiteRecords(NamedTuple):
    """What the corpus says about its sites."""

    sites: DataFrame      # host, path, n, total, host_n, host_total: documents and their summed probabilities
    mean: float           # share of good documents in the corpus
    of_host: float        # strength of the priors of hosts and of paths, in documents
    of_path: float

    def rates(self, site: str, p: Column) -> tuple[Column, Column]:
        """Posterior shares of good documents of a document's host and path, without the document itself."""
        n, total, host_n, host_total = (F.col(f"{site}.{c}") for c in ("n", "total", "host_n", "host_total"))
        host = (host_total - p + self.of_host * self.mean) / (host_n - 1 + self.of_host)
        return host, (total - p + self.of_path * host) / (n - 1 + self.of_path)

    def score(self, evidence: Column, path_rate: Column) -> Column:
        return _probability(evidence + _logit(path_rate) - _logit(F.lit(self.mean)))


def _site(column: Column) -> Column:
    return F.coalesce(column.cast("string"), F.lit(""))


def _records(rows: DataFrame) -> SiteRecords:
    """The records of all sites, from ``host``, ``path`` and ``p`` of every document."""
    sums = [F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") * F.col("p")).alias("squares")]
    paths = store(rows.groupBy("host", "path").agg(*sums), "quality")
    hosts = store(paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))), "quality")
    n, total = hosts.agg(F.sum("n"), F.sum("total")).first()
    mean = min(1 - 1e-6, max(1e-6, total / n)) if n else 0.5
    sites = store(paths.drop("squares").join(
        hosts.select("host", F.col("n").alias("host_n"), F.col("total").alias("host_total")), "host"), "quality")
    return SiteRecords(sites, mean, _prior_strength(hosts, mean), _prior_strength(paths, mean))


def document_quality(docs: DataFrame, model: Classifier, host: Column, path: Column, id_col: str = "doc_id",
                     text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The probability that each document is good: one row per input row.

    Returns ``id``, ``host``, ``path``, ``text_score`` (the classifier alone), ``host_rate`` and ``path_rate`` (posterior
    shares of good documents, leaving the document itself out), ``score`` and ``kept`` (score at or above ``threshold``).
    NULL in ``host`` or ``path`` forms a site of its own; a NULL text is judged as empty.
    """
    given = docs.select(F.col(id_col).cast("long").alias("id"), _site(host).alias("host"), _site(path).alias("path"),
                        F.col(text_col).alias("text"))
    rows = store(_with_evidence(given, model, "text", "evidence").drop("text")
                 .withColumn("p", _probability(F.col("evidence"))), "quality")
    records = _records(rows)
    sites = records.sites.select("host", "path", F.struct("*").alias("site"))
    host_rate, path_rate = records.rates("site", F.col("p"))
    return (rows.join(sites, ["host", "path"])
            .withColumns({"host_rate": host_rate, "path_rate": path_rate})
            .withColumn("score", records.score(F.col("evidence"), F.col("path_rate")))
            .select("id", "host", "path", F.col("p").alias("text_score"), "host_rate", "path_rate", "score",
                    (F.col("score") >= threshold).alias("kept")))


def keep_good(docs: DataFrame, model: Classifier, host: Column, path: Column, text_col: str = "text",
              threshold: float = THRESHOLD) -> DataFrame:
    """The documents that :func:`document_quality` keeps, with all their columns.

    Texts are judged where they are read: once for the records of the sites and once to decide. Only the records
    travel, not the texts.
    """
    def unused(name: str) -> str:
        return name if name not in docs.columns else unused(f"_{name}")

    evidence, site = unused("evidence"), unused("site")
    narrow = docs.select(_site(host).alias("host"), _site(path).alias("path"), F.col(text_col).alias("text"))
    records = _records(_with_evidence(narrow, model, "text", "evidence")
                       .select("host", "path", _probability(F.col("evidence")).alias("p")))
    sites = records.sites.select(F.struct("*").alias(site))
    rows = _with_evidence(docs, model, text_col, evidence)
    odds = F.col(evidence)
    path_rate = records.rates(site, _probability(odds))[1]
    return (rows.join(sites, (_site(host) == F.col(f"{site}.host")) & (_site(path) == F.col(f"{site}.path")))
            .where(records.score(odds, path_rate) >= threshold).select(*(F.col(f"`{c}`") for c in docs.columns)))
