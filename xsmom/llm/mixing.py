"""Sampling a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting: the tokens of each (source, language, topic)
cell are scaled until the sums over every source, language and topic agree
with their targets. Scaled to the number of tokens wanted in all, the factor of
a cell says how often each of its documents is drawn: as many times as it has
whole units, and once more with the rest as probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import read, stored

DIMENSIONS = ("source", "lang", "topic")
# The default targets are the natural shares to this power, which favours small groups.
FLATTEN = 0.9
TOLERANCE = 1e-4
SWEEPS = 20
# Topics by words that mark them, the first match counts; all else is "general".
TOPICS = {
    "legal": r"(?i)licen[sc]e|copyright|warranty",
    "contact": r"@|\d{3}[-. ]\d{3,4}",
    "tabular": r" \| ",
}


def topic_of(text: Column) -> Column:
    """The topic of a text by its marking words."""
    found = F.lit("general")
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def described(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, source, lang, topic and tokens (words) of each document; what is null is ``unknown``."""
    text = F.coalesce("text", F.lit(""))
    known = {c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in ("source", "lang")}
    return docs.select(*keep, known["source"], known["lang"], topic_of(text).alias("topic"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"))


def _shares(cells: DataFrame, name: str, targets: dict[str, float] | None, flatten: float) -> DataFrame:
    """The target share of each value of a dimension; values that ``targets`` omits keep their natural weight."""
    sums = cells.groupBy(name).agg(F.sum("tokens").cast("double").alias("natural"))
    whole = F.sum("natural").over(_all())
    wanted = F.pow(F.col("natural") / whole, F.lit(flatten))
    if targets:
        wanted = F.coalesce(F.create_map(*[F.lit(x) for k, v in targets.items() for x in (k, float(v))])[F.col(name)], F.col("natural") / whole)
    sums = sums.select(name, wanted.alias("wanted"))
    return sums.select(name, (F.col("wanted") / F.sum("wanted").over(_all())).alias("share"))


def _all():
    from pyspark.sql import Window

    return Window.partitionBy(F.lit(0))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]] | None = None, flatten: float = FLATTEN) -> DataFrame:
    """``cells`` (one row for each source, lang and topic, with tokens) with their fitted ``weight``."""
    cells = stored(cells.where("tokens > 0"), "mixing-cells")
    shares = {d: stored(_shares(cells, d, (targets or {}).get(d), flatten), f"mixing-{d}") for d in DIMENSIONS}
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(SWEEPS):
        for d in DIMENSIONS:
            sums = fitted.groupBy(d).agg(F.sum("weight").alias("now")).join(shares[d], d)
            fitted = fitted.join(sums, d).select(*DIMENSIONS, "tokens", (F.col("weight") * F.col("share") / F.col("now")).alias("weight"))
        fitted = stored(fitted, "mixing-weights")
        off = 0.0
        for d in DIMENSIONS[:-1]:  # the last one fits exactly after each sweep
            gap = fitted.groupBy(d).agg(F.sum("weight").alias("now")).join(shares[d], d).agg(F.max(F.abs(F.col("now") - F.col("share"))))
            off = max(off, gap.first()[0] or 0.0)
        if off < TOLERANCE:
            break
    return fitted


def mix(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, flatten: float = FLATTEN, seed: int = 17, total: float | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every document (its columns ``keep``) with the number of ``copies`` drawn of it.

    ``targets`` gives wanted shares by dimension and value, ``total`` the number
    of tokens to draw, by default as many as the corpus has. ``probability`` is
    the chance that a document is drawn at all, ``sampled`` whether it is. The
    draw depends on the id (without one, on the text) and ``seed`` alone, so it
    can be repeated. Documents without words carry no weight and are drawn once.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    rows = stored(described(docs.withColumn("draw", draw), (*keep, "draw")), "mixing-documents")
    fitted = rake(rows.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), targets, flatten)
    wanted = F.sum("tokens").over(_all()) if total is None else F.lit(float(total))
    rates = fitted.select(*DIMENSIONS, (F.col("weight") / F.sum("weight").over(_all()) * wanted / F.col("tokens")).alias("rate"))
    whole = F.floor("rate")
    return (
        rows.join(rates, list(DIMENSIONS), "left")
        .withColumn("rate", F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0))
        .withColumn("copies", whole + (F.col("draw") < F.col("rate") - whole).cast("long"))
        .select(*keep, *DIMENSIONS, "tokens", F.least("rate", F.lit(1.0)).alias("probability"), (F.col("copies") > 0).alias("sampled"), "copies")
    )


def mix_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``documents`` drawn to flattened shares of sources, languages and topics."""
    return mix(read(spark, folder, "documents"))
