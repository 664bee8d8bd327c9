"""Find paragraphs that state a licence, and name its family.

A logistic regression over the templates' words and word pairs is trained on short templates
of each family against all ordinary paragraphs of the table itself. What it takes for a licence
is compared with the family's templates; without a match the family is ``unknown``. The limit
above which a paragraph counts as a licence is set on all ordinary paragraphs too. Many
paragraphs hold the same of these terms, so each different set of terms is trained on and judged
once, with the number of its paragraphs as its weight. All of it runs as DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table, stored

#: Opening or typical sentences of each licence family's notices.
TEMPLATES = {
    "all-rights-reserved": (
        "All rights reserved.",
        "Copyright. All rights reserved. No part of this work may be reproduced without permission.",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
        "except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:",
    ),
    "creative-commons": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GPL, version 2 or later.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation.",
    ),
    "mit": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
    ),
    "mozilla": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
}
FAMILIES = sorted(TEMPLATES)
#: Weight of all ordinary paragraphs in training, as a multiple of the templates'.
ORDINARY_WEIGHT = 15.0
#: Share of ordinary paragraphs that may pass the limit.
FALSE_ALARMS = 0.0005
#: Share of a template's words that a paragraph must hold to confirm its family.
TEMPLATE_SHARE = 0.8
#: Stands with the line's number in place of each line break while sentences are split.
BREAK = r"\x02\d+\x02"
#: Between sentences, or where a line without a word parts them.
NO_WORD = r"[^\p{L}\p{N}\x02]"
SENTENCE_END = (rf"(?<=[.!?])(?=[\s\x02])(?:{NO_WORD}{{0,40}}+{BREAK})?+{NO_WORD}{{0,40}}+(?=\p{{Lu}})"
                rf"|{BREAK}(?:{NO_WORD}*+{BREAK})++|^(?:{NO_WORD}*+{BREAK})++")


def template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def template_pairs(text: str) -> list[str]:
    words = template_words(text)
    return [" ".join(pair) for pair in zip(words, words[1:])]


def template_terms() -> list[str]:
    """All words and word pairs of the templates."""
    texts = [text for texts in TEMPLATES.values() for text in texts]
    return sorted({term for text in texts for term in template_words(text) + template_pairs(text)})


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def with_terms(rows: DataFrame) -> DataFrame:
    """Add ``terms``: the templates' words and word pairs that ``text`` holds, in a fixed order."""
    words = F.split(F.lower("text"), r"[^\p{L}\p{N}]+")
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    known = F.array(*map(F.lit, template_terms()))
    return rows.withColumn("words", words).withColumn(
        "terms", F.array_intersect(known, F.concat("words", pairs))).drop("words")


def paragraphs(docs: DataFrame) -> DataFrame:
    """doc_id, paragraph (its line number from 0), text and terms of every line with a word."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    return with_terms(lines.where(F.col("text").rlike(r"[\p{L}\p{N}]")))


def wrapped_sentences(docs: DataFrame) -> DataFrame:
    """The same columns for every sentence that goes over a line's end, by the line it begins on."""
    numbered = F.transform(F.split(F.translate("text", "\x02", " "), "\n"), lambda line, i: F.concat(
        line, F.lit("\x02"), i.cast("string"), F.lit("\x02")))
    sentences = docs.select("doc_id", F.explode(F.split(F.array_join(numbered, ""), SENTENCE_END)).alias("marked"))
    return with_terms(sentences.where(F.col("marked").rlike(rf"{BREAK}{NO_WORD}*+[\p{{L}}\p{{N}}]")).select(
        "doc_id", F.regexp_extract("marked", r"\x02(\d+)\x02", 1).cast("int").alias("paragraph"),
        F.regexp_replace(F.regexp_replace("marked", BREAK + "$", ""), BREAK, "\n").alias("text")))


def with_features(rows: DataFrame) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(template_terms(), "terms", "features").transform(rows)


def template_share(family: str, held: Column | None = None,
                   parts: Callable[[str], list[str]] = template_words) -> Column:
    """Largest share of a template's ``parts`` that ``held`` has; by default words and the row's.

    The parts are constants of the plan, so they are not worked out again for every row.
    """
    held = F.col("terms") if held is None else held
    shares = []
    for text in TEMPLATES[family]:
        known = sorted(set(parts(text)))
        shares.append(F.size(F.array_intersect(F.array(*map(F.lit, known)), held)) / len(known))
    return F.array_max(F.array(*shares))


def telling_words() -> list[str]:
    """Words of which every text that quotes a template holds at least one.

    The longest words of a template are taken until they stand in more of its word pairs than
    a quote may lack.
    """
    chosen = set()
    for text in (text for texts in TEMPLATES.values() for text in texts):
        pairs = set(template_pairs(text))
        covered = set()
        for word in sorted(set(template_words(text)), key=lambda word: (-len(word), word)):
            if len(covered) > (1 - TEMPLATE_SHARE) * len(pairs):
                break
            chosen.add(word)
            covered |= {pair for pair in pairs if word in pair.split()}
    return sorted(word for word in chosen if not any(other != word and other in word for other in chosen))


def term_sets(docs: DataFrame) -> DataFrame:
    """Every different set of terms that a paragraph holds, and n, the number of such paragraphs."""
    return stored(paragraphs(docs).groupBy("terms").agg(F.count("*").alias("n")), "licence_terms")


def train(sets: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """Classifier over FAMILIES and, as the last class, ordinary text; and its limit.

    ``sets`` holds the terms of all paragraphs, as ``term_sets`` returns them. Those that match
    a template are left out.
    """
    spark = sets.sparkSession
    examples = []
    for label, family in enumerate(FAMILIES):
        for text in TEMPLATES[family]:
            parts = text.split()
            examples += [(float(label), " ".join(parts[:i] + parts[i + 1:])) for i in range(len(parts))]
            examples += [(float(label), text)] * len(parts)
    positive = with_terms(spark.createDataFrame(examples, "label double, text string")).select(
        "terms", F.lit(1.0).alias("weight"), "label")
    ordinary = sets.where(F.greatest(*(template_share(f) for f in FAMILIES)) < TEMPLATE_SHARE / 2)
    total = ordinary.agg(F.sum("n")).first()[0] or 1
    rows = positive.union(ordinary.select(
        "terms", F.col("n") * (ORDINARY_WEIGHT * len(examples) / total), F.lit(float(len(FAMILIES)))))
    model = LogisticRegression(family="multinomial", maxIter=40, regParam=1e-4, standardization=False,
                               weightCol="weight").fit(with_features(rows))
    # Chances below the least limit needn't be told apart, which leaves few different ones.
    least = F.greatest("chance", F.lit(0.5))
    limit = licence_chance(model, with_features(ordinary)).agg(F.percentile(least, 1 - FALSE_ALARMS, F.col("n"))).first()[0]
    return model, limit or 0.5


def licence_chance(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``families``, the probability of each family, and ``chance``, that of any."""
    if model.numClasses <= len(FAMILIES):  # no ordinary text was there to train on
        return rows.withColumn("families", F.array(*[F.lit(0.0)] * len(FAMILIES))).withColumn(
            "chance", F.lit(0.0))
    scored = model.transform(rows).withColumn("families", vector_to_array("probability"))
    return scored.withColumn("chance", 1 - F.col("families")[len(FAMILIES)])


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each line of ``docs`` that states a licence, and each sentence over several.

    Returns doc_id, paragraph (number of the first line, from 0), text, family, probability
    (that it is a licence at all) and similarity (share of the closest template's words found).
    ``family`` is ``unknown`` if no template confirms it. A sentence over several lines has a
    row if it quotes a template and none of its lines confirms one alone; lines of it that read like a
    licence keep their own rows. Null or blank texts have no rows, repeated rows repeat
    theirs, and a null doc_id stays null.
    """
    sets = term_sets(docs)
    model, limit = train(sets)

    def named(found: DataFrame) -> DataFrame:
        likely = F.slice("families", 1, len(FAMILIES))
        place = F.array_position(likely, F.array_max(likely)).cast("int")
        shares = F.array(*(template_share(f) for f in FAMILIES))
        return found.select(*(c for c in ("doc_id", "paragraph", "text", "terms") if c in found.columns),
                            F.col("chance").alias("probability"),
                            F.element_at(F.array(*map(F.lit, FAMILIES)), place).alias("guess"),
                            F.element_at(shares, place).alias("similarity"))

    confirmed = F.col("similarity") >= TEMPLATE_SHARE
    alone = F.exists(F.transform(F.split("text", "\n"), words_of), lambda words: F.greatest(*(
        F.when(F.col("guess") == f, template_share(f, words)).otherwise(0.0) for f in FAMILIES))
        >= TEMPLATE_SHARE)
    # Few sets of terms read like a licence, so Spark can bring them to the paragraphs.
    judged = stored(named(licence_chance(model, with_features(sets)).where(F.col("chance") > limit)), "licence_like")
    lines = paragraphs(docs).join(judged, "terms")
    # Long sentences look less like a licence than what the classifier learnt, so instead of the
    # limit they must quote a template. Few texts hold a word that all quotes have.
    lowered = F.lower("text")
    telling = docs.where(reduce(or_, (lowered.contains(word) for word in telling_words())))
    quotes = F.greatest(*(template_share(f, F.col("terms"), template_pairs) for f in FAMILIES))
    quoting = wrapped_sentences(telling).where(quotes >= TEMPLATE_SHARE)
    sentences = named(licence_chance(model, with_features(quoting))).where(confirmed & ~alone)
    return lines.unionByName(sentences).select(
        "doc_id", "paragraph", "text", F.when(confirmed, F.col("guess")).otherwise("unknown").alias("family"),
        "probability", "similarity")


def run_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return find_licences(read_table(spark, tables_dir, "documents"))
