"""Licences named or quoted in documents, by an exact set-similarity join with notices.

A text is cut into overlapping blocks of words, so that every passage of up to
half a block lies whole in one of them.  A block carries a notice if it holds
at least 90% of the notice's different words.  Candidates are found without
comparing every block with every notice: words are put in one global order,
rarest first, and a block can only carry a notice if it holds one of the few
rarest words of it (prefix filter), has enough words of notices at all (length
filter), and enough of both remain after the first common word (positional
filter).  What is left is compared in full.

Everything is expressed in DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.tables import read_table

# Phrases that name a licence, by the first letters that tell them apart.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Opening or summary sentences of common licences, in lower case and without punctuation.
NOTICES = [
    ("agpl", "gnu affero general public license"),
    ("apache", "licensed under the apache license version 2 0"),
    ("apache", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nc", "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-sa", "creative commons attribution sharealike"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "gnu lesser general public license"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]

BLOCK = 64
CONTAINED = 90  # percent of a notice's different words
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
PLACE = rf"(?<!{WORD})(?i:" + "|".join(p.replace(" ", f"{_BETWEEN}+") for p in PHRASES) + rf")(?!{WORD})"


def strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def named_licenses(text: Column) -> dict[str, Column]:
    """Where the phrases stand in a text, and their labels."""
    folded = F.lower(text)
    places = F.when(folded.contains("license") | folded.contains("cc"), F.regexp_extract_all(text, F.lit(PLACE), F.lit(0))).otherwise(
        F.array().cast("array<string>"))
    labels = F.create_map(*[F.lit(x) for phrase, label in PHRASES.items() for x in (phrase[0], label)])
    words_before = lambda any_text: F.when(F.size("places") > 0, F.regexp_count(F.regexp_extract(text, f"(?s)^({any_text}){PLACE}", 1), F.lit(f"{WORD}+")).cast("long"))
    return {
        "places": places,
        "n_words": F.regexp_count(text, F.lit(f"{WORD}+")).cast("long"),
        "first_word": words_before(".*?"),
        "last_word": words_before(".*"),
        "base": F.array_distinct(F.transform("places", lambda p: labels[F.lower(F.substring(p, 1, 1))])),
    }


def notice_prefixes(frequency: dict[str, int]) -> tuple[list[str], list[tuple]]:
    """All words of notices, rarest first, and (token, place, label, words, needed) for the prefix of each notice."""
    by_rarity = sorted({w for _, notice in NOTICES for w in notice.split()}, key=lambda w: (frequency.get(w, 0), w))
    rows = []
    for label, notice in NOTICES:
        words = sorted(set(notice.split()), key=by_rarity.index)
        needed = -(-CONTAINED * len(words) // 100)
        rows += [(words[i], i, label, words, needed) for i in range(len(words) - needed + 1)]
    return by_rarity, rows


def carried_notices(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, labels, containment) of the documents with a block that carries a notice."""
    all_words = strings(sorted({w for _, notice in NOTICES for w in notice.split()}))
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.regexp_extract_all(F.lower("text"), F.lit(f"{WORD}+"), F.lit(0)).alias("words"))
    held = words.select(F.explode(F.array_intersect(all_words, "words")).alias("token")).groupBy("token").count().collect()
    by_rarity, rows = notice_prefixes({r["token"]: r["count"] for r in held})
    prefixes = F.broadcast(docs.sparkSession.createDataFrame(rows, "token string, i int, label string, notice array<string>, needed int"))

    step = BLOCK // 2
    starts = F.sequence(F.lit(0), F.floor((F.size("words") - 1) / step).cast("int"))
    blocks = words.where(F.arrays_overlap("words", strings(sorted({r[0] for r in rows})))).select(
        "doc_id", "text_hash", F.explode(F.transform(starts, lambda s: F.slice("words", s * step + 1, BLOCK))).alias("block"))
    # Words that stand in no notice never count towards one, so blocks keep only the others, in the global order.
    tokens = blocks.select("doc_id", "text_hash", F.array_intersect(strings(by_rarity), "block").alias("tokens"))
    pairs = tokens.select("*", F.posexplode("tokens").alias("j", "token")).join(prefixes, "token").where(
        (F.size("tokens") >= F.col("needed")) & (F.least(F.size("notice") - F.col("i"), F.size("tokens") - F.col("j")) >= F.col("needed")))
    shared = F.size(F.array_intersect("notice", "tokens"))
    return pairs.where(shared >= F.col("needed")).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("labels"), F.max(shared / F.size("notice")).alias("containment"))


def document_notices(docs: DataFrame) -> DataFrame:
    """Licences of each row of (doc_id, text), named by a phrase or carried as a notice.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word``
    are the words at which the first and the last of them start, and
    ``base_labels`` their licences; ``labels`` adds those of notices.  ``score``
    is the greatest share of a notice's words found, 1 where a phrase names a
    licence and 0 without either.  A null text counts as empty; rows with equal
    or missing ids are judged each by its own text.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    named = reduce(lambda df, c: df.withColumn(*c), named_licenses(F.col("text")).items(), docs).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "n_words", F.size("places").cast("long").alias("n_base"), "first_word", "last_word", "base")
    found = carried_notices(docs).select(F.col("doc_id").alias("d"), F.col("text_hash").alias("h"), "labels", "containment")
    both = named.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left")
    listed = lambda labels: F.array_join(F.array_sort(labels), ",")
    return both.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", listed(F.col("base")).alias("base_labels"),
        listed(F.array_union("base", F.coalesce("labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences of every document."""
    return document_notices(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
