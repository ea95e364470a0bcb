"""Text quality from a document classifier and the record of the site it comes from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.logistic import fit_logistic, sigmoid
from tripmart.session import bounded_broadcast, ensure_checkpoint_dir

SIGNS = np.isin(np.arange(256), list(b"#$%&*+<=>@[]\\^_{|}~"))
UPPER = np.isin(np.arange(256), list(range(65, 91)))
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])
DIGITS = np.isin(np.arange(256), list(range(48, 58)))
PUNCTUATION = np.isin(np.arange(256), list(b"!?;:"))


def measures(text: str | None) -> list[float]:
    """What sets prose apart from junk: signs, capitals and repetition."""
    data = (text or "").encode("utf-8", "replace")
    bytes_of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    words = data.split()
    count, size = max(1, len(words)), max(1, len(data))
    different = Counter(words)
    pairs = len(set(zip(words, words[1:]))) / max(1, len(words) - 1)
    same = sum(a == b for a, b in zip(words, words[1:])) / count
    lines = data.split(b"\n")
    letters = max(1, bytes_of[LETTERS].sum())
    signs, upper, marks = bytes_of[SIGNS].sum(), bytes_of[UPPER].sum(), bytes_of[PUNCTUATION].sum()
    return [
        signs / size,
        np.log1p(signs) - np.log1p(count),
        upper / letters,
        np.log1p(upper) - np.log1p(letters),
        marks / count,
        np.log1p(marks) - np.log1p(count),
        bytes_of[DIGITS].sum() / size,
        len(different) / count,
        max(different.values(), default=0) / count,
        pairs,
        same,
        np.log1p(20 * same),
        len(set(lines)) / len(lines),
        len(data) / count / 10,
        np.log1p(len(words)),
        float(not words),
    ]


@dataclass
class QualityModel:
    """A logistic regression over :func:`measures`, and the rate it was fitted to."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, text: Column) -> Column:
        """Probability that a text is good, judged by the text alone. Null counts as empty."""
        center, scale, weights = self.center, self.scale, self.weights

        @F.pandas_udf("double")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in parts:
                x = np.array([measures(t) for t in texts], float).reshape(-1, len(center))
                yield pd.Series(sigmoid((x - center) / scale @ weights[:-1] + weights[-1]))

        return scored(text.cast("string"))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> QualityModel:
    """Fit on ``labels(doc_id, quality)``, with at most ``max_rows`` documents.

    They are picked by a hash of their id. If a document has several labels,
    the lowest counts; null labels and ids are left out. Without labels of
    both kinds every text gets the same score.
    """
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("y"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t) for t in texts])

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("y", measured("text").alias("x")).toPandas()
    y = rows["y"].to_numpy(float)
    x = np.array(rows["x"].tolist(), float).reshape(len(y), -1 if len(y) else len(measures("")))
    center = x.mean(0) if len(y) else np.zeros(x.shape[1])
    scale = np.maximum(x.std(0), 1e-6) if len(y) else np.ones(x.shape[1])
    w = fit_logistic((x - center) / scale, y, l2=0.5)
    return QualityModel(center, scale, w, float((y.sum() + 0.5) / (len(y) + 1)))


def site_rates(scored: DataFrame, host: str, path: str, strength: float = 50.0) -> DataFrame:
    """The share of good documents of each ``host`` and ``path``, shrunk toward the wider level.

    ``scored`` has ``host``, ``path`` and ``score``. A path starts from its
    host's rate and a host from the rate of all documents, each prior weighing
    as much as ``strength`` documents. So a site with few documents says
    little. Only sums are shuffled. Null hosts or paths form sites of their own.
    """
    paths = scored.groupBy(host, path).agg(F.sum("score").alias("good"), F.count("score").alias("n"))
    hosts = paths.groupBy(host).agg(F.sum("good").alias("host_good"), F.sum("n").alias("host_n"))
    overall = hosts.agg((F.sum("host_good") / F.sum("host_n")).alias("rate"))
    hosts = hosts.crossJoin(F.broadcast(overall)).select(
        F.col(host).alias("of_host"),
        "rate",
        ((F.col("host_good") + strength * F.col("rate")) / (F.col("host_n") + strength)).alias("host_rate"),
    )
    return paths.join(hosts, F.col(host).eqNullSafe(F.col("of_host"))).select(
        F.col(host).alias("site_host"),
        F.col(path).alias("site_path"),
        "rate",
        "host_rate",
        ((F.col("good") + strength * F.col("host_rate")) / (F.col("n") + strength)).alias("path_rate"),
    )


def weigh_with_site(scored: DataFrame, rates: DataFrame, host: str, path: str) -> DataFrame:
    """Add ``quality``: the odds of ``text_score`` times the site's odds against those of all documents."""

    def odds(p: Column) -> Column:
        return F.log(F.greatest(p, F.lit(1e-9)) / F.greatest(1 - p, F.lit(1e-9)))

    rates = bounded_broadcast(rates.select("site_host", "site_path", "rate", "path_rate"))
    same = F.col(host).eqNullSafe(F.col("site_host")) & F.col(path).eqNullSafe(F.col("site_path"))
    own = odds(F.col("text_score"))
    total = F.coalesce(own + odds(F.col("path_rate")) - odds(F.col("rate")), own)
    joined = scored.join(rates, same, "left").withColumn("quality", 1 / (1 + F.exp(-total)))
    return joined.drop("site_host", "site_path", "rate", "path_rate")


def with_quality(docs: DataFrame, model: QualityModel, host: str = "source", path: str = "lang") -> DataFrame:
    """Add ``text_score`` and ``quality`` (both 0 to 1) to every row of ``docs``.

    Input columns of these names, or named ``site_host``, ``site_path``,
    ``rate`` or ``path_rate``, are left out. Texts are measured twice, for the
    sites' records and for the result, rather than stored in between.
    """
    docs = docs.drop("text_score", "quality", "site_host", "site_path", "rate", "path_rate")
    score = model.score(F.col("text"))
    rates = site_rates(docs.select(host, path, score.alias("score")), host, path)
    return weigh_with_site(docs.withColumn("text_score", score), rates, host, path)


def score_quality(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang") -> DataFrame:
    """``doc_id``, ``text_score``, ``quality`` and ``keep`` for every row of ``docs``.

    Each text is measured once: without texts, the scores are small enough to checkpoint.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    score = fit_quality(docs, labels).score(F.col("text"))
    scored = docs.select("doc_id", host, path, score.alias("text_score")).checkpoint()
    rates = site_rates(scored.withColumnRenamed("text_score", "score"), host, path)
    weighed = weigh_with_site(scored, rates, host, path)
    return weighed.select("doc_id", "text_score", "quality", (F.col("quality") >= 0.5).alias("keep"))
