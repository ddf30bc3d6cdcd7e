"""Quality rules whose cutoffs are chosen with a guarantee on labelled documents.

A rule rejects documents in which a signal exceeds a cutoff. For each stratum
(language), one cutoff for all signals is tested on documents labelled good,
from the most lenient to the strictest: the exact binomial tail says how likely
so few false rejections are if the true rate were above the allowed one. The
first cutoff that fails ends the row, so a stratum costs one error level however
many cutoffs are tried. With the chosen confidence no stratum loses more than
the allowed share of good documents to all its rules together. Strata with too
few labels take the rules of the whole corpus, for which the share holds over
all documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import read, stored

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 8
# Share of good documents that the rules may reject in a stratum, and the chance that one exceeds it.
RISK = 0.04
ERROR = 0.05
CUTOFFS = (0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7, 1.0)
# Signals of the rules, all per word.
SIGNALS = {"symbols": "n_symbols", "marks": "n_marks", "repeats": "n_repeat_words", "lines": "n_dup_lines"}
# The largest of the signals, which exceeds a cutoff if any of them does.
JOINT = "any"


def _joined(a: str, by: int, length: int) -> Column:
    """Hashes of neighbouring runs joined, where ``a`` holds those of half the length."""
    n = F.greatest(F.size("words") - length + 1, F.lit(0))
    return F.zip_with(F.slice(a, F.lit(1), n), F.slice(a, F.lit(by + 1), n), lambda x, y: F.xxhash64(x, y))


def measure(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols and repetitions in each whole text; null counts as empty."""
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    rows = docs.select(
        "doc_id",
        F.coalesce(F.col("lang").cast("string"), F.lit("unknown")).alias("stratum"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, rf"{SPACE}+")).alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"[!?]")).cast("long").alias("n_marks"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    rows = rows.withColumn("one", F.transform("words", lambda w: F.xxhash64(w)))
    for name, a, by, length in (("two", "one", 1, 2), ("four", "two", 2, 4), ("runs", "four", 4, WINDOW)):
        rows = rows.withColumn(name, _joined(a, by, length))
    # Positions matter only in texts that do repeat a window.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    rows = rows.withColumn("sorted", F.when(repeats, F.array_sort(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    same = lambda i, x: F.coalesce(F.get("sorted", i)["h"] == x["h"], F.lit(False))
    rows = rows.withColumn("at", F.array_sort(F.transform(F.filter("sorted", lambda x, i: same(i - 1, x) | same(i + 1, x)), lambda x: x["i"])))
    gaps = F.zip_with(F.slice("at", F.lit(2), F.greatest(F.size("at") - 1, F.lit(0))), F.slice("at", F.lit(1), F.greatest(F.size("at") - 1, F.lit(0))), lambda b, a: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(WINDOW), lambda total, x: total + x)
    return rows.select(
        "doc_id",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        "n_marks",
        "n_dup_lines",
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def choose_cutoffs(measured: DataFrame, labels: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``stratum``, ``signal`` and ``cutoff`` of the rules that keep the guarantee and reject something bad.

    ``labels`` has doc_id and quality (1 good, 0 bad). Of the admissible
    cutoffs the one that rejects most bad documents is taken, then the most
    lenient. A signal that catches as many with a more lenient one gets that.
    Strata with too few good labels for any test get the
    rules of all labelled documents together.
    """
    values = {k: F.col(v) / F.greatest("n_words", F.lit(1)) for k, v in SIGNALS.items()}
    values[JOINT] = F.greatest(*values.values())
    values = F.array(*[F.struct(F.lit(k).alias("signal"), v.alias("value")) for k, v in values.items()])
    held = measured.join(labels.where("quality is not null").select("doc_id", "quality"), "doc_id").select("stratum", "quality", F.explode(values).alias("x"))
    level = sum(((F.col("x.value") > c).cast("int") for c in CUTOFFS), F.lit(0))
    counts = held.groupBy("stratum", "quality", "x.signal", level.alias("level")).count()
    # All documents together are the stratum null.
    counts = counts.withColumn("stratum", F.explode(F.array("stratum", F.lit(None))))
    tried = F.explode(F.sequence(F.lit(1), F.lit(len(CUTOFFS)))).alias("rule")
    good, over = F.col("quality") == 1, F.col("level") >= F.col("rule")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("count"))), F.lit(0))
    tests = counts.select("*", tried).groupBy("stratum", "signal", "rule").agg(total(good).alias("n"), total(good & over).alias("lost"), total(~good & over).alias("caught"))
    tests = stored(tests, "quality-tests")
    chance = error / (tests.agg(F.count_distinct("stratum")).first()[0] + 1)
    # P(at most ``lost`` of n) at the allowed rate is an incomplete beta function. It grows with each stricter cutoff.
    tail = F.call_function("java_method", F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"), F.lit(1 - risk), (F.col("n") - F.col("lost")).cast("double"), (F.col("lost") + 1).cast("double")).cast("double")
    joint = tests.where(F.col("signal") == JOINT)
    best = F.max(F.struct("caught", "rule"))["rule"]
    strictest = joint.where(F.when(F.col("n") > F.col("lost"), tail) <= chance).groupBy(F.col("stratum").alias("of")).agg(best.alias("strictest"))
    cutoff = F.element_at(F.array(*[F.lit(c) for c in CUTOFFS]), F.col("best"))
    admissible = tests.where((F.col("signal") != JOINT) & (F.col("caught") > 0)).join(F.broadcast(strictest), F.col("stratum").eqNullSafe(F.col("of"))).where("rule >= strictest")
    rules = admissible.groupBy("stratum", "signal").agg(best.alias("best")).select("stratum", "signal", cutoff.alias("cutoff"))
    enough = joint.where(F.pow(F.lit(1 - risk), F.col("n")) <= chance).select("stratum").distinct()
    short = measured.select("stratum").distinct().join(F.broadcast(enough), "stratum", "left_anti")
    return rules.where("stratum is not null").unionByName(short.crossJoin(F.broadcast(rules.where("stratum is null").drop("stratum"))))


def apply_rules(docs: DataFrame, labels: DataFrame, risk: float = RISK) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts of under 20 words and those of which more than
    30 % of the words lie in repeated eight-word windows. The others are
    ``kept`` unless a calibrated rule of their language rejects them.
    """
    measured = stored(measure(docs), "quality-measured")
    rules = choose_cutoffs(measured, labels, risk).groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("signal", "cutoff"))).alias("rules"))
    rejected = F.lit(False)
    for name, column in SIGNALS.items():
        rejected = rejected | F.coalesce(F.col(column) / F.greatest("n_words", F.lit(1)) > F.col("rules")[name], F.lit(False))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.join(rules, "stratum", "left").select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~rejected).alias("kept"))


def apply_rules_table(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over the table ``documents``, calibrated on the table ``labels``."""
    return apply_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))
