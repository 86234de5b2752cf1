"""Find licence notices in texts and name their family.

A multinomial logistic regression over hashed word n-grams is trained on the
notices below and on paragraphs that are none. Its answer counts if it is surer
than it ever is on held-out paragraphs without a licence, and if the paragraph
shares enough word pairs with a notice of that family. Training and prediction
are DataFrame operations in the JVM.
"""

from __future__ import annotations

import re

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.texts import read_documents

# Short notices by which texts name their licence, by family.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3.",
             "This program is released under the terms of the AGPL."],
    "apache": ["Licensed under the Apache License, Version 2.0.",
               "You may not use this file except in compliance with the Apache License.",
               "Distributed under the terms of the Apache License 2.0.", "Released under Apache-2.0."],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted.",
            "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "You can redistribute it under the terms of the GNU General Public License.", "Released under the GPL v2."],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1.", "Released under the LGPL v3."],
    "mit": ["Released under the MIT License.", "Licensed under the MIT License.", "Released under MIT.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the MPL 2.0."],
    "public-domain": ["This work is released into the public domain.", "Released under CC0 1.0.",
                      "This is free and unencumbered software released into the public domain."],
}

# Paragraphs that use the same words without naming a licence.
OTHERS = [
    "The driver had no licence and had to pay a fine.", "A fishing license costs more this year than last year.",
    "The council granted permission to build a new school.", "The warranty covers parts and labour for two years.",
    "All rights reserved.", "Copyright is a matter for the courts.", "The general public was invited to the show.",
    "The version released last week runs under any system.", "The software is free for students of the school.",
    "Students at MIT built a small robot.", "The Apache people live in the southwest.", "She works in the public sector.",
    "The restaurant lost its license to serve wine.", "He asked for a copy of the terms of his contract.",
    "The album was released under a new name.", "The prisoners were released under the terms of the treaty.",
    "Creative work is common in this group.", "The attribution of the painting is not certain.",
]

UNKNOWN = "unknown"

#: Features that n-grams are hashed to.
FEATURES = 4096

#: Share of the word pairs of some notice that a paragraph has to hold.
OVERLAP = 0.5


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)))


def _alike(text: Column) -> Column:
    """Families with a notice that ``text`` shares enough word pairs with."""
    notices = []
    for family, examples in NOTICES.items():
        for example in examples:
            words = re.findall(r"[^\W_]+", example.lower())
            notices.append((family, sorted({f"{a} {b}" for a, b in zip(words, words[1:])})))
    array = lambda pairs: F.array(*map(F.lit, pairs))
    templates = F.array(*(F.struct(F.lit(k).alias("family"), array(v).alias("pairs")) for k, v in notices))
    known = sorted({x for _, v in notices for x in v})

    def families(pairs: Column) -> Column:
        common = F.filter(pairs, lambda x: x.isin(known))
        enough = lambda shared: F.filter(templates, lambda t: F.size(F.array_intersect(t["pairs"], shared))
                                         >= OVERLAP * F.size(t["pairs"]))["family"]
        return F.flatten(F.transform(F.filter(F.array(common), lambda x: F.size(x) > 0), enough))

    # Each step is the variable of a function, so it is worked out once a text.
    return F.flatten(F.transform(F.transform(F.array(_words(text)), _pairs), families))


def _rows(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    values = F.array(*(F.struct(F.lit(a).alias("family"), F.lit(b).alias("paragraph")) for a, b in pairs))
    return spark.range(1).select(F.inline(values))


def _ordinary(docs: DataFrame, text_col: str, rows: int) -> DataFrame:
    """Up to ``rows`` ordinary paragraphs of the corpus, as further examples without a licence."""
    return (docs.limit(rows).select(F.explode(F.split(F.col(text_col), "\n")).alias("paragraph"))
            .where((F.length("paragraph") > 0) & (F.size(_alike(F.col("paragraph"))) == 0)).limit(rows)
            .select(F.lit(UNKNOWN).alias("family"), F.substring("paragraph", 1, 400).alias("paragraph")))


def train(docs: DataFrame, text_col: str = "text", sample_rows: int = 200) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its families in order of class, and the probability that an answer has to pass.

    Every notice is seen alone and among other words. ``sample_rows`` bounds
    the ordinary paragraphs taken from ``docs``; half of the paragraphs without
    a licence are held out, and the classifier's highest licence probability on
    them is the bar, at least one half.
    """
    spark = docs.sparkSession
    names = [UNKNOWN, *sorted(NOTICES)]
    notices = _rows(spark, [(k, x) for k, v in NOTICES.items() for x in v])
    padded = notices.select("family", F.explode(F.array(
        "paragraph", F.concat(F.lit("Note. "), "paragraph", F.lit(" See the file for details.")))).alias("paragraph"))
    others = _rows(spark, [(UNKNOWN, x) for x in OTHERS]).unionByName(_ordinary(docs, text_col, sample_rows))
    held_out = F.pmod(F.xxhash64("paragraph"), F.lit(2)) == 0
    label = F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1
    examples = padded.unionByName(others.where(~held_out)).select(
        label.cast("double").alias("label"), _words(F.col("paragraph")).alias("words")).coalesce(1).cache()
    grams = [NGram(n=n, inputCol="words", outputCol=f"grams{n}") for n in (1, 2, 3)]
    counts = [HashingTF(numFeatures=FEATURES, binary=True, inputCol=f"grams{n}", outputCol=f"counts{n}") for n in (1, 2, 3)]
    model = Pipeline(stages=[
        *grams, *counts, VectorAssembler(inputCols=[f"counts{n}" for n in (1, 2, 3)], outputCol="features"),
        LogisticRegression(family="multinomial", regParam=0.003, maxIter=40)]).fit(examples)
    examples.unpersist()
    sure = model.transform(others.where(held_out).select(_words(F.col("paragraph")).alias("words"))).select(
        F.max(F.array_max(F.slice(vector_to_array("probability"), 2, len(names)))).alias("sure")).first()["sure"]
    return model, names, max(0.5, sure or 0.0)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 200) -> DataFrame:
    """Licence notices in all texts, one row each.

    Returns ``id_col``, ``line`` (from 0), ``family``, ``probability`` and
    ``paragraph``. A paragraph is a line. Null and empty texts give no rows;
    repeated rows give repeated rows; an empty table gives an empty result.
    Paragraphs that the classifier isn't sure of, or that share too few word
    pairs with the family's notices, are unknown and left out.
    """
    model, names, bar = train(docs, text_col, sample_rows)
    paragraphs = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                  .select("id", F.posexplode(F.split("text", "\n")).alias("line", "paragraph"))
                  .withColumn("alike", _alike(F.col("paragraph"))).where(F.size("alike") > 0)
                  .withColumn("words", _words(F.col("paragraph"))))
    scores = vector_to_array("probability")
    family = F.element_at(F.array(*map(F.lit, names)), (F.col("prediction") + 1).cast("int"))
    named = model.transform(paragraphs).select(
        "id", "line", family.alias("family"), F.array_max(scores).alias("probability"), "paragraph", "alike")
    return (named.where((F.col("family") != UNKNOWN) & (F.col("probability") >= bar))
            .where(F.array_contains("alike", F.col("family")))
            .select(F.col("id").alias(id_col), "line", "family", "probability", "paragraph"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(read_documents(spark, root))
