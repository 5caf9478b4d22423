"""License scans: exact phrases, and license notices found as a set-similarity
join of text blocks with notice templates.

A block is a line of text with as many of the words after it as a notice that
begins in the line can reach, so notices may be wrapped anywhere.  It matches a
template when it holds at least 80 % of the template's distinct words, and all
those that name the license.  Words are ordered from rare to frequent
over all documents, so a matching block must hold one of the template's few
rarest words; only those blocks are joined, and counts and places of the
common words rule out most of them before the sets are compared.
Everything runs as built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table

#: Phrases whose words stand together, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Usual wordings of license notices, with their labels.
TEMPLATES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms "
            "of the gnu general public license as published by the free software foundation"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
]
CONTAINED = 80  # per cent of a template's words
#: Words that tell one license from another; a block must hold those of its template.
NAMING = {"apache", "attribution", "commons", "creative", "general", "gnu", "granted", "mit", "nc", "permission",
          "public", "sa"}

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normal_words(text: Column) -> Column:
    """The words of a text in lower case with single spaces between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), _SEPARATORS, " "))


def _count(words: Column) -> Column:
    """Words in a text of single-spaced words."""
    words = F.trim(words)
    return F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "))) + 1)


def phrase_places(docs: DataFrame) -> DataFrame:
    """Per document its words and the places of each phrase in PHRASES."""
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), normal_words(F.col("text")).alias("words"))
    # Each word gets its own two spaces, so that neighbouring phrases share none.
    spaced = F.concat(F.lit(" "), F.replace("words", F.lit(" "), F.lit("  ")), F.lit(" "))
    found = found.select("doc_id", "text_key", _count(F.col("words")).cast("long").alias("n_words"),
                         F.when(F.col("words").rlike("|".join(PHRASES)), spaced).alias("spaced"))
    none = F.lit(None).cast("array<string>")
    for k, phrase in enumerate(PHRASES):
        form = " " + phrase.replace(" ", "  ") + " "
        found = found.withColumn(f"p{k}", F.when(F.col("spaced").contains(form), F.split("spaced", form)).otherwise(none))
    single = lambda c: _count(F.regexp_replace(c, " +", " "))
    columns = range(len(PHRASES))
    size = [len(p.split()) for p in PHRASES]
    return found.select(
        "doc_id", "text_key", "n_words",
        sum(F.when(F.col(f"p{k}").isNotNull(), F.size(f"p{k}") - 1).otherwise(0)
            for k in columns).cast("long").alias("n_base"),
        F.least(*[single(F.col(f"p{k}")[0]) for k in columns]).cast("long").alias("first_word"),
        F.greatest(*[F.col("n_words") - single(F.element_at(f"p{k}", -1)) - size[k] for k in columns]).alias("last_word"),
        F.array_compact(F.array(*[F.when(F.col(f"p{k}").isNotNull(), label)
                                  for k, label in enumerate(PHRASES.values())])).alias("base"))


def word_order(docs: DataFrame, words: list[str]) -> list[str]:
    """The given words from rare to frequent over all documents."""
    counted = (docs.select(F.explode(F.split(normal_words(F.col("text")), " ")).alias("word"))
               .where(F.col("word").isin(words)).groupBy("word").count())
    count = {r["word"]: r["count"] for r in counted.collect()}
    return sorted(words, key=lambda w: (count.get(w, 0), w))


def text_blocks(text: Column, reach: int) -> tuple[Column, Column]:
    """The lines of a text that have words, with their numbers; and, from a
    column lines that holds these, each line with the next reach words."""
    first = lambda words: F.substring_index(words, " ", reach)
    lines = F.filter(F.transform(F.split(text, "\n"), lambda x, k: F.struct(k.alias("line"), normal_words(x).alias("words"))),
                     lambda x: x["words"] != "")
    # Each line after the first adds a word at least, so reach lines are enough.
    after = lambda k: F.transform(F.slice("lines", k + 2, reach), lambda x: first(x["words"]))
    return lines, F.transform("lines", lambda x, k: F.struct(
        x["line"].alias("line"), x["words"].alias("words"), first(F.array_join(after(k), " ")).alias("after")))


def matching_blocks(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Every line in which a block begins that holds CONTAINED per cent of a
    template's words and those that name its license, with the template's
    label and the share of its words."""
    spark = docs.sparkSession
    rank = {w: k for k, w in enumerate(word_order(docs, sorted({w for _, t in templates for w in t.split()})))}
    rows = []
    for number, (label, text) in enumerate(templates):
        own = sorted({rank[w] for w in text.split()})
        naming = sorted({rank[w] for w in text.split() if w in NAMING})
        least = -(-CONTAINED * len(own) // 100)
        rows += [(number, label, own, naming, len(text.split()) - 1, least, k, own[k]) for k in range(len(own) - least + 1)]
    index = spark.createDataFrame(rows, "template int, label string, own array<int>, naming array<int>, reach int, "
                                        "least int, template_place int, word int")
    word = {k: w for w, k in rank.items()}
    rare = "|".join(sorted({word[r[-1]] for r in rows}))
    rare = rf"(?i)(?<![a-z0-9])(?:{rare})(?![a-z0-9])"
    ranks = F.create_map(*[F.lit(x) for pair in rank.items() for x in pair])
    ranked = lambda words: F.transform(F.split(words, " "), lambda w: F.coalesce(F.try_element_at(ranks, w), F.lit(-1)))
    lines, with_next = text_blocks(F.col("text"), max(r[4] for r in rows))
    blocks = (docs.where(F.col("text").rlike(rare))
              .select("doc_id", F.xxhash64("text").alias("text_key"), lines.alias("lines"))
              .select("doc_id", "text_key", F.explode(with_next).alias("block"))
              .where(F.concat_ws(" ", "block.words", "block.after").rlike(rare))
              .select("doc_id", "text_key", "block.line", F.array_distinct(ranked(F.col("block.words"))).alias("words"),
                      ranked(F.col("block.after")).alias("after"))
              .withColumn("known", F.array_sort(F.array_remove(F.array_union("words", "after"), -1))))
    placed = blocks.select("*", F.posexplode("known").alias("place", "word"))
    within = F.array_union("words", F.slice("after", F.lit(1), F.col("reach")))
    both = F.size(F.array_intersect("own", "within"))
    return (placed.join(F.broadcast(index), "word")
            .where(F.size("known") >= F.col("least"))
            .where(F.least("place", "template_place")
                   + F.least(F.size("known") - F.col("place"), F.size("own") - F.col("template_place")) >= F.col("least"))
            .withColumn("within", within)
            .where((both >= F.col("least")) & (F.size(F.array_except("naming", "within")) == 0))
            .select("doc_id", "text_key", "line", "label", (both / F.size("own")).alias("share")).distinct())


def license_labels(docs: DataFrame) -> DataFrame:
    """Per document the phrases' places and labels, and all labels with those
    of matching blocks; the score is 1 with a phrase, else the best block's
    share.  A null or empty text has no words and no labels."""
    blocks = matching_blocks(docs).groupBy("doc_id", "text_key").agg(
        F.collect_set("label").alias("found"), F.max("share").alias("share"))
    blocks = blocks.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "found", "share")
    joined = phrase_places(docs).join(
        blocks, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", text(F.col("base")).alias("base_labels"),
        text(F.concat("base", F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that all documents name."""
    return license_labels(read_table(spark, folder, "documents"))
