"""Language identification in two steps: the family, then the language in it.

Texts become relative frequencies of hashed byte trigrams. Linear support
vector machines, one for each pair of classes, first decide the family and
then between the languages of that family, which resemble each other most.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xsmom.llm.tables import read, stored, tidy

UNKNOWN = "und"
BUCKETS = 4096
# Labelled documents that training takes of each language at most.
SAMPLE = 1000
CHUNK = 1 << 20
# Families of common languages by ISO 639-1 code; any other is its own family.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "turkic": ["az", "kk", "tr", "uz"],
    "uralic": ["et", "fi", "hu"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

# Letters in lower case, all other ASCII characters as a space.
_FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_FOLD[65:91] += 32


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed byte trigrams occurs in the whole text."""
    raw = np.frombuffer(f" {text} ".encode(), np.uint8)
    total = np.zeros(BUCKETS)
    for at in range(0, len(raw) - 2, CHUNK):
        b = _FOLD[raw[at : at + CHUNK + 2]].astype(np.uint32)
        key = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
        total += np.bincount(key >> 20, minlength=BUCKETS)
    spaces = int(np.uint32(0x202020 * 2654435761 & 0xFFFFFFFF) >> 20)
    total[spaces] = 0
    return total


def frequencies(text: str) -> np.ndarray:
    counts = trigram_counts(text)
    return 100 * counts / max(1.0, counts.sum())


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training, so that accuracy can be measured on it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4 == 2, F.lit(False))


def separate(x: np.ndarray, y: np.ndarray, passes: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear support vector machine with squared hinge loss (``y`` is 1 or -1).

    Solves the dual problem one row at a time.
    """
    x = np.hstack([x, np.ones((len(x), 1))])
    weights, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    size = (x * x).sum(axis=1) + 0.5
    order = np.random.default_rng(1)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            new = max(0.0, alpha[i] - (y[i] * (x[i] @ weights) - 1 + 0.5 * alpha[i]) / size[i])
            weights += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weights[:-1], float(weights[-1])


def _fit(frame: pd.DataFrame) -> pd.DataFrame:
    first = frame.iloc[0]
    weights, bias = separate(np.stack([frequencies(t) for t in frame["text"]]), np.where(frame["own"] == first["a"], 1.0, -1.0))
    return pd.DataFrame({"level": [first["level"]], "a": [first["a"]], "b": [first["b"]], "weights": [weights], "bias": [bias]})


class Model(NamedTuple):
    """The classes of a level with the planes (a, b, weights, bias) between each two of them: families, and the languages of each family."""

    families: tuple[list[str], list]
    languages: dict[str, tuple[list[str], list]]


def train(labelled: DataFrame, sample: int = SAMPLE) -> Model:
    """Planes between families and between the languages of each family.

    Takes at most ``sample`` documents of each language, spread by a hash of
    their id, and fits each pair of classes in a task of its own. Rows without
    text or language are passed over; an empty language is one like any other.
    """
    usable = labelled.where("text is not null and lang is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample).select("doc_id").distinct()

    family = F.coalesce(F.create_map(*[F.lit(x) for pair in FAMILY_OF.items() for x in pair])[F.col("lang")], F.col("lang"))
    rows = stored(usable.join(F.broadcast(ids), "doc_id").select("lang", family.alias("family"), "text"), "language-sample")
    members: dict[str, list[str]] = {}
    for lang, name in sorted(rows.select("lang", "family").distinct().collect()):
        members.setdefault(name, []).append(lang)
    model = Model((sorted(members), []), {name: (langs, []) for name, langs in members.items()})
    # The level of a duel is its family, or null between families.
    levels = [(None, model.families), *model.languages.items()]
    duels = [F.struct(F.lit(level).cast("string").alias("level"), F.lit(a).alias("a"), F.lit(b).alias("b")) for level, (classes, _) in levels for a, b in combinations(classes, 2)]
    if duels:
        own = lambda d: F.when(d["level"].isNull(), F.col("family")).when(d["level"] == F.col("family"), F.col("lang"))
        fights = F.filter(F.array(*duels), lambda d: (own(d) == d["a"]) | (own(d) == d["b"]))
        pairs = rows.select("text", "family", "lang", F.explode(fights).alias("d")).select("text", own(F.col("d")).alias("own"), "d.level", "d.a", "d.b")
        for r in pairs.groupBy("level", "a", "b").applyInPandas(_fit, "level string, a string, b string, weights array<double>, bias double").collect():
            planes = model.families[1] if r.level is None else model.languages[r.level][1]
            planes.append((r.a, r.b, np.array(r.weights), r.bias))
    return model


def _decide(classes: list[str], planes: list, x: np.ndarray) -> tuple[str, float]:
    """The class that wins most pairs, and the mean confidence of its decisions."""
    if len(classes) == 1:
        return classes[0], 1.0
    chance = {c: 0.0 for c in classes}
    for a, b, weights, bias in planes:
        p = 1 / (1 + np.exp(-np.clip(4 * (x @ weights + bias), -50, 50)))
        chance[a] += p + (p >= 0.5) * len(classes)
        chance[b] += 1 - p + (p < 0.5) * len(classes)
    best = max(classes, key=lambda c: chance[c])
    return best, float(chance[best] % len(classes) / (len(classes) - 1)) if len(classes) > 2 else float(chance[best] - 2)


def predict(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",), names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """The columns ``keep`` of every document, its language and the score of that (0 to 1), called ``names``.

    Null texts, texts without a letter and all texts under a model that has
    seen no language are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letter = regex.compile(r"\p{L}")

    def label(text: str | None) -> tuple[str, float]:
        model = shared.value
        if text is None or not letter.search(text) or not model.families[0]:
            return UNKNOWN, 0.0
        x = frequencies(text)
        family, p = _decide(*model.families, x)
        lang, q = _decide(*model.languages[family], x)
        return lang, min(1.0, p * q)

    def run(batches):
        for batch in batches:
            found = [label(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array([x for x, _ in found], pa.string()), pa.array([p for _, p in found], pa.float64())], names=[*keep, *names])

    kept = "".join(f"`{c}` {t}, " for c, t in docs.select(*keep).dtypes)
    return docs.select(*dict.fromkeys((*keep, "text"))).mapInArrow(tidy(run), f"{kept}`{names[0]}` string, `{names[1]}` double")


def identify(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learnt from those of them that are not held out."""
    found = predict(docs, train(docs.where(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def identify_table(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the table ``documents``."""
    return identify(read(spark, folder, "documents"))
