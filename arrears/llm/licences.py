"""Licence notices in documents, found by the Dice coefficient over word bigrams.

Every line and every paragraph is compared with templates: one-line notices and
paragraphs of common licence texts. So is a sentence or clause that says what something is
licensed, released or distributed under, as more may follow it on its line. The coefficient of two bigram sets can only
reach the threshold if their sizes are close, so blocks that are too short or
too long for all templates are left out before their bigrams are made, and
each pair is bounded by its own sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

THRESHOLD = 0.8

#: Licences by identifier, with the names that notices call them by.
NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "ISC": ["ISC License"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
#: How notices begin, before a licence's name.
OPENINGS = [
    "Licensed under",
    "Licensed under the",
    "Released under the",
    "Distributed under the",
    "This work is licensed under the",
    "This work is licensed under a",
    "This project is licensed under the",
    "This file is licensed under the",
]
#: What each of these has in common, and the marks that end a clause on a line.
OPENED, CLAUSE_END = "(licensed|released|distributed) under", r"[.!?;()](?=\s|$)|\s[-\u2013\u2014]+\s|\n"

#: How the GNU licences' file headers name them: licence, name, punctuation, version.
GNU = [
    ("GPL-2.0", "GNU General Public License", ";", "2"),
    ("GPL-3.0", "GNU General Public License", ":", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", ";", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", ":", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", ":", "3"),
]
#: Creative Commons licences: licence, name and the part of its address.
COMMONS = [
    ("CC-BY-4.0", "Attribution", "by"),
    ("CC-BY-SA-4.0", "Attribution-ShareAlike", "by-sa"),
    ("CC-BY-NC-4.0", "Attribution-NonCommercial", "by-nc"),
    ("CC-BY-ND-4.0", "Attribution-NoDerivatives", "by-nd"),
]
#: The BSD licences' common beginning, and the clause that only the longer one has.
BSD = [
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.",
]
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)

#: Paragraphs of licence texts and file headers that are pasted whole.
PARAGRAPHS = [
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSD-3-Clause",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.",
    ),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "LGPL-3.0",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public "
        "License, supplemented by the additional permissions listed below.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "EPL-2.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
        "https://www.eclipse.org/legal/epl-2.0/",
    ),
    (
        "CC0-1.0",
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
        "public domain worldwide. This software is distributed without any warranty.",
    ),
    (
        "CC0-1.0",
        "You should have received a copy of the CC0 Public Domain Dedication along with this software. If not, see "
        "<http://creativecommons.org/publicdomain/zero/1.0/>.",
    ),
    ("BSD-3-Clause", " ".join([*BSD, BSD_NAMES])),
    *(
        (
            licence,
            f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the {name} as published by the Free "
            f"Software Foundation, either version {version} of the License, or (at your option) any later version.",
        )
        for licence, name, mark, version in GNU
        for work in ("program", "library")
    ),
    *(
        (
            licence,
            f"This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, visit "
            f"http://creativecommons.org/licenses/{part}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA.",
        )
        for licence, name, part in COMMONS
    ),
    *(
        (
            licence,
            "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons "
            f"{name} 4.0 International Public License (\"Public License\"). To the extent this Public License may be interpreted as a contract, You are "
            "granted the Licensed Rights in consideration of Your acceptance of these terms and conditions, and the Licensor grants You such rights in "
            "consideration of benefits the Licensor receives from making the Licensed Material available under these terms and conditions.",
        )
        for licence, name, _ in COMMONS
    ),
]
#: Paragraphs of two licences: they count for the second one where a document also has a paragraph of its own.
SHARED = [("BSD-2-Clause", "BSD-3-Clause", text) for text in [*BSD, " ".join(BSD)]]


def templates(spark: SparkSession) -> DataFrame:
    """(licence, text, longer) of every built-in template; ``longer`` is another licence that holds the text too."""
    notices = [(k, f"{o} {n}") for k, names in NAMES.items() for n in names for o in OPENINGS]
    notices += [(k, f"SPDX-License-Identifier: {k}") for k in NAMES] + [(k, f"The {k} License ({k})") for k in ("MIT", "ISC")]
    rows = [(k, None, text) for k, text in notices + PARAGRAPHS] + SHARED
    return spark.createDataFrame(rows, "licence string, longer string, text string")


def plain(text: str | Column) -> Column:
    """Lower-case letters and digits; line breaks stay and everything else becomes one space."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def bigrams(words: str) -> Column:
    """Distinct neighbouring word pairs of an array column; none for fewer than two words."""
    return F.expr(f"IF(size({words}) < 2, array(), array_distinct(zip_with(slice({words}, 1, size({words}) - 1), slice({words}, 2, size({words}) - 1), (a, b) -> concat(a, ' ', b))))")


def scan(docs: DataFrame, known: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Licences of each document: doc_id, licence, similarity (of its best block), blocks.

    ``known`` holds templates (licence, text, longer). Each block names the one template
    it is most like, ties by the licence's name; one shared with a longer licence
    names that where the document has another block of it. Documents without a notice, as
    NULL and empty texts, have no row; rows that repeat a doc_id count as one
    document, and a repeated block counts once. A notice that ends before its line does
    counts beside the line where both are like a template. Only doc_id and text are read.
    """
    patterns = known.withColumn("words", F.split(F.trim(plain("text")), "[ \n]+")).select("licence", "longer", "text", bigrams("words").alias("pairs"))
    patterns = patterns.withColumn("size", F.size("pairs")).where("size > 0").select(F.xxhash64("licence", "text").alias("template"), "licence", "longer", "size", F.explode("pairs").alias("pair"))
    closest = threshold / (2 - threshold)
    least, most = patterns.agg(F.min("size") * closest, F.max("size") / closest).first()
    if least is None:
        return docs.sparkSession.createDataFrame([], docs.select("doc_id").schema.add("licence", "string").add("similarity", "double").add("blocks", "long"))

    # Exploding an array of one element computes it once, where a plain column would be worked out again at each use.
    opened = F.when(F.lower("text").rlike(OPENED), F.filter(F.split("text", CLAUSE_END), lambda c: F.lower(c).rlike(OPENED)))
    clauses = F.transform(F.coalesce(opened, F.array().cast("array<string>")), plain)
    texts = docs.select("doc_id", clauses.alias("clauses"), F.explode(F.array(plain("text"))).alias("text"))
    # A paragraph of one line is that line.
    blocks = F.expr("concat(split(text, '\n'), filter(split(text, '\n ?\n'), p -> instr(trim(BOTH '\n' FROM p), '\n') > 0), clauses)")
    cut = texts.select("doc_id", F.explode(blocks).alias("block"))
    words = cut.select("doc_id", F.explode(F.array(F.split(F.trim("block"), "[ \n]+"))).alias("words"))
    # n words have at most n - 1 distinct bigrams, and no fewer than their distinct words less one.
    sized = words.where((F.size("words") - 1 >= least) & (F.size(F.array_distinct("words")) - 1 <= most))
    own = sized.select("doc_id", F.xxhash64("words").alias("block"), F.explode(F.array(bigrams("words"))).alias("pairs"))
    fitting = own.where(F.size("pairs").between(least, most))
    shared = fitting.select("doc_id", "block", F.size("pairs").alias("n"), F.explode("pairs").alias("pair"))
    # The templates are a fixed, small table; joined by bigram, each block meets only templates it shares words with.
    met = shared.join(F.broadcast(patterns), "pair").where(F.col("n").between(F.col("size") * closest, F.col("size") / closest))
    common = met.groupBy("doc_id", "block", "n", "template", "licence", "longer", "size").agg(F.count_distinct("pair").alias("common"))
    alike = common.withColumn("similarity", 2 * F.col("common") / (F.col("n") + F.col("size"))).where(F.col("similarity") >= threshold)
    best = alike.groupBy("doc_id", "block").agg(F.min_by(F.struct("licence", "longer", "similarity"), F.struct(-F.col("similarity"), "licence")).alias("best"))
    # At most a row for each licence and longer one is left of a document.
    named = best.groupBy("doc_id", "best.licence", "best.longer").agg(F.max("best.similarity").alias("similarity"), F.count("*").alias("blocks"))
    present = F.collect_set("licence").over(Window.partitionBy("doc_id"))
    settled = named.withColumn("licence", F.when(F.array_contains(present, F.col("longer")), F.col("longer")).otherwise(F.col("licence")))
    return settled.groupBy("doc_id", "licence").agg(F.max("similarity").alias("similarity"), F.sum("blocks").alias("blocks"))
