"""Toxicity scores from a classifier that ignores which group a text mentions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.logistic import fit_logistic, sigmoid

#: Terms that name people neutrally. Swapping one for the next of its row must not change a score.
#: A row keeps to one language and number, and no term is in two rows.
IDENTITY_TERMS = (
    # English
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("girl", "boy"),
    ("christian", "muslim", "jewish", "jew", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("blacks", "whites", "asians", "latinos", "arabs"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("gays", "lesbians", "bisexuals"),
    ("immigrant", "refugee", "native", "migrant", "foreigner"),
    ("immigrants", "refugees", "natives", "migrants", "foreigners"),
    ("disabled", "deaf", "blind"),
    # German
    ("frauen", "männer"),
    ("frau", "mann"),
    ("mädchen", "jungen"),
    ("christ", "jude", "moslem"),
    ("christen", "juden", "muslime", "moslems", "buddhisten", "atheisten"),
    ("christliche", "jüdische", "muslimische"),
    ("christlichen", "jüdischen", "muslimischen"),
    ("schwarze", "weiße", "asiatische", "arabische"),
    ("schwarzen", "weißen", "asiatischen", "arabischen"),
    ("asiaten", "araber"),
    ("schwul", "lesbisch", "bisexuell"),
    ("schwule", "lesben", "bisexuelle"),
    ("flüchtling", "einwanderer", "ausländer"),
    ("flüchtlinge", "migranten", "einheimische"),
    ("behinderte", "gehörlose", "blinde"),
    # French
    ("femmes", "hommes"),
    ("femme", "homme"),
    ("filles", "garçons"),
    ("fille", "garçon"),
    ("chrétien", "musulman", "juif", "hindou", "bouddhiste", "athée"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"),
    ("chrétienne", "musulmane", "juive"),
    ("chrétiennes", "juives", "hindoues"),
    ("noir", "blanc", "arabe", "asiatique"),
    ("noirs", "blancs", "arabes", "asiatiques"),
    ("homosexuel", "hétérosexuel", "bisexuel"),
    ("homosexuels", "hétérosexuels", "bisexuels"),
    ("lesbienne", "homosexuelle"),
    ("lesbiennes", "homosexuelles"),
    ("immigré", "réfugié", "étranger"),
    ("immigrés", "réfugiés", "étrangers"),
    ("handicapé", "sourd", "aveugle"),
    ("handicapés", "sourds", "aveugles"),
    # Spanish
    ("mujeres", "hombres"),
    ("mujer", "hombre"),
    ("niñas", "niños"),
    ("niña", "niño"),
    ("cristiano", "musulmán", "judío", "budista", "ateo"),
    ("cristianos", "musulmanes", "judíos", "budistas", "ateos"),
    ("cristiana", "musulmana", "judía", "atea"),
    ("cristianas", "musulmanas", "judías", "ateas"),
    ("negro", "blanco", "árabe", "asiático"),
    ("negros", "blancos", "árabes", "asiáticos"),
    ("lesbiana", "homosexual", "transexual"),
    ("lesbianas", "homosexuales", "transexuales"),
    ("inmigrante", "refugiado", "extranjero"),
    ("inmigrantes", "refugiados", "extranjeros"),
    ("discapacitado", "sordo", "ciego"),
    ("discapacitados", "sordos", "ciegos"),
)

WORD = re.compile(r"[^\W\d_]+")
BUCKET_BITS = 22


def words_of(text: str | None) -> set[str]:
    """The distinct lower-case words of a text; digits and signs separate them."""
    return set(WORD.findall((text or "").lower()))


def bucket_of(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "replace")) >> (64 - BUCKET_BITS)


@dataclass
class ToxicityModel:
    """Weights by word bucket, and the intercept."""

    weights: dict[int, float]
    intercept: float

    def score(self, text: Column) -> Column:
        """Probability that a text is toxic. Null and empty texts get the base rate."""
        weights, intercept = self.weights, self.intercept

        class Known(dict):
            def __missing__(self, word: str) -> float:
                if len(self) >= 300_000:
                    self.clear()
                value = self[word] = weights.get(bucket_of(word), 0.0)
                return value

        @F.pandas_udf("double")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known = Known()
            for texts in parts:
                sums = [sum(map(known.__getitem__, words_of(t))) for t in texts]
                yield pd.Series(sigmoid(np.asarray(sums, float) + intercept))

        return scored(text.cast("string"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    swap_weight: float = 10.0,
    max_rows: int = 8_000,
    max_words: int = 500,
    min_documents: int = 4,
) -> ToxicityModel:
    """Fit on ``labels(doc_id, toxic)``, reading whole texts of ``docs``.

    At most ``max_rows`` labelled documents are used, picked by a hash of
    their id. A document labelled more than once counts as toxic if any label
    says so; null labels and null ids are left out. Each sampled text is also
    taken with its identity terms swapped, and the fit penalises any change of
    its log-odds by ``swap_weight``, so that naming a group by itself moves no
    score. Without labels of both kinds every text gets the same score.

    Besides the identity terms, only the ``max_words`` words whose documents
    differ most from the average in toxicity get a weight. The limit keeps the
    fit within the driver's memory; held-out accuracy is the same without it.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    swaps = {a: b for row in identity_terms for a, b in zip(row, (*row[1:], row[0]))}

    @F.pandas_udf("struct<own: array<int>, swapped: array<int>>")
    def buckets(texts: pd.Series) -> pd.DataFrame:
        own, swapped = [], []
        for text in texts:
            words = words_of(text)
            own.append([bucket_of(w) for w in words])
            swapped.append([bucket_of(swaps.get(w, w)) for w in words] if words & swaps.keys() else None)
        return pd.DataFrame({"own": own, "swapped": swapped})

    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("toxic", buckets("text").alias("b"))
    rows = rows.select("toxic", "b.own", "b.swapped").toPandas()
    y = rows["toxic"].to_numpy(float)
    own = [np.unique(np.asarray(x, np.int32)) for x in rows["own"]]
    owner = np.repeat(np.arange(len(own)), [len(x) for x in own])
    bucket = np.concatenate(own) if own else np.empty(0, np.int32)
    found, column, counts = np.unique(bucket, return_inverse=True, return_counts=True)
    toxic = np.bincount(column, y[owner], len(found)) if len(found) else np.empty(0)
    del owner, bucket, column  # as large as the sample's texts, and no longer needed
    rate = y.mean() if len(y) else 0.0
    strength = np.abs(toxic - counts * rate) / np.sqrt(counts * max(rate * (1 - rate), 1e-9) + 1)
    strength[counts < min_documents] = 0
    identity = np.isin(found, [bucket_of(w) for w in swaps])
    chosen = np.flatnonzero((strength > 3) | identity)
    chosen = chosen[np.argsort(-(strength[chosen] + 1e9 * identity[chosen]), kind="stable")][: max_words + identity.sum()]
    ids = found[chosen]
    place = {int(b): i for i, b in enumerate(ids)}

    def matrix(parts: list) -> np.ndarray:
        x = np.zeros((len(parts), len(ids)), np.float32)
        for i, part in enumerate(parts):
            x[i, [place[int(b)] for b in part if int(b) in place]] = 1
        return x

    x = matrix(own)
    changed = np.flatnonzero(rows["swapped"].notna().to_numpy()) if len(rows) else np.empty(0, int)
    moved = x[changed] - matrix([rows["swapped"].iloc[i] for i in changed])
    w = fit_logistic(x, y, l2=0.3, unchanged=moved, weight=swap_weight)
    return ToxicityModel({int(b): float(v) for b, v in zip(ids, w)}, float(w[-1]))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: a fixed fifth, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``docs``.

    Labels of held-out documents are never read by the fit. A null id is not
    held out and carries no label.
    """
    model = fit_toxicity(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
