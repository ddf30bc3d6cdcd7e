"""Finding licence notices with a positional index of their rare words.

The templates' words are indexed with their positions. How many documents hold
each word is counted over the whole corpus. For every template whose key phrase
stands in a document, the rarest of the template's words are looked up; if at
least half of them lie as in the template, the document carries that licence.
Words that the document lacks count against it, so a mere mention of a licence
is no notice. Each template is judged by its own words, so a document may carry
any number of notices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xsmom.llm.tables import read, stored

# Label: (notice in normal form, phrase that must occur).
TEMPLATES = {
    "apache": ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache license"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    "cc-by-nc": ("licensed under cc by nc 4 0", "cc by nc"),
    "gpl": ("this work is licensed under the gnu general public license version 3", "general public license"),
    "mit": ("released under the mit license permission is hereby granted free of charge to any person obtaining a copy of this software", "mit license"),
    "mpl": ("this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
}
# Label: words that name the licence wherever they stand together.
PHRASES = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
# Words looked up for each template; a whole notice has all of them in place.
LOOKED_UP = 8
# Share of a template's looked-up words that must lie as in it.
ALIGNED = 0.5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def rare_words(docs: DataFrame) -> list[str]:
    """The templates' words, those that the fewest documents hold first."""
    vocabulary = sorted({w for notice, _ in TEMPLATES.values() for w in notice.split()})
    held = docs.select(F.explode(F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary)))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _places(phrase: list[str]) -> Column:
    """Where the words of a phrase stand one after the other in ``words``."""

    def start(word: Column, i: Column) -> Column:
        here = word == phrase[0]
        for k, p in enumerate(phrase[1:], 1):
            here = here & F.coalesce(F.get("words", i + k) == p, F.lit(False))
        return F.when(here, i)

    found = F.filter(F.transform("words", start), lambda i: i.isNotNull())
    return F.when(F.array_contains("words", phrase[0]) & F.array_contains("words", phrase[-1]), found).otherwise(F.array().cast("array<int>"))


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, places of the naming phrases, and the labels of every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` come from the
    phrases that name a licence, ``labels`` also from whole notices; ``score``
    is the best share of a template's looked-up words in place, 1 for a naming phrase. Null
    texts have no words.
    """
    rare = rare_words(docs)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", _words(F.col("text")).alias("words"))
    places = {label: _places(phrase) for label, phrase in PHRASES.items()}
    rows = rows.withColumn("joined", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))

    def template(label: str, notice: str, key: str) -> Column:
        keys = F.array(*[F.lit(w) for w in [w for w in rare if w in notice.split()][:LOOKED_UP]])
        return F.when(F.contains("joined", F.lit(f" {key} ")), F.struct(F.lit(label).alias("label"), keys.alias("keys")))

    rows = rows.withColumn("templates", F.array_compact(F.array(*[template(label, *t) for label, t in TEMPLATES.items()])))
    rows = rows.withColumn("keys", F.array_distinct(F.flatten("templates.keys")))
    spots = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains("keys", w), F.struct(w.alias("word"), i.alias("at")))), lambda x: x.isNotNull())
    rows = rows.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), *[p.alias(f"at_{k}") for k, p in places.items()], "templates", F.when(F.size("keys") > 0, spots).alias("spots"))
    rows = stored(rows, "license-rows")

    postings = [(w, label, i) for label, (notice, _) in TEMPLATES.items() for i, w in enumerate(notice.split())]
    index = docs.sparkSession.createDataFrame(postings, "word string, label string, place int")
    spot = rows.select("row", "spots", F.explode("templates").alias("t")).select("row", "t.label", "t.keys", F.explode("spots").alias("x")).where(F.array_contains("keys", F.col("x.word")))
    spot = spot.select("row", "label", F.size("keys").alias("n_keys"), "x.word", "x.at")
    aligned = spot.join(F.broadcast(index), ["word", "label"]).groupBy("row", "label", (F.col("at") - F.col("place")).alias("shift")).agg((F.count_distinct("word") / F.first("n_keys")).alias("share"))
    notices = aligned.where(F.col("share") >= ALIGNED).groupBy("row").agg(F.collect_set("label").alias("notices"), F.max("share").alias("share"))

    at = F.concat(*[F.col(f"at_{k}") for k in PHRASES])
    base = F.array_compact(F.array(*[F.when(F.size(f"at_{k}") > 0, F.lit(k)) for k in PHRASES]))
    named = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    none = F.array().cast("array<string>")
    return rows.join(notices, "row", "left").select(
        "doc_id",
        "n_words",
        F.size(at).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        named(base).alias("base_labels"),
        named(F.concat(base, F.coalesce("notices", none))).alias("labels"),
        F.when(F.size(at) > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Licences in the whole texts of the table ``documents``."""
    return scan(read(spark, folder, "documents"))
