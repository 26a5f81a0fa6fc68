"""Find the licence of web pages or other files.

Sentences that may speak of a licence are compared with notices and clauses of known
licences by the cosine of their TF-IDF vectors. A page without a statement of its own
takes the licence of the nearest directory above it that has one, stated by a
licence file or by the directory's index page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: No licence: the owner keeps all rights. Any other licence in the same page goes before it.
RESERVED = "LicenseRef-All-Rights-Reserved"
#: Notices by which each licence is usually declared and clauses of its text, by its SPDX identifier.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "BSD-3-Clause": [
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["Licensed under a Creative Commons Attribution 4.0 International License CC BY 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0 Creative Commons Attribution-NonCommercial"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0 Creative Commons Attribution-ShareAlike"],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License LGPL, version 3"],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ],
    "MPL-2.0": ["Subject to the terms of the Mozilla Public License, version 2.0 MPL"],
    RESERVED: ["All rights reserved", "No license is granted"],
}
TEMPLATES = sum(map(len, NOTICES.values()))
#: Every template, and so every notice that is close to one, has one of these.
CUE = r"(?i)licen[cs]|public domain|redistribut|rights reserved|permission is|creative commons|\bcc[ -]?(by|0)|\bl?gpl"
#: Such words state a licence, be it a known one or not.
STATEMENT = r"(?i)licen[cs]ed under|under (the|an?) ([^ ]+ ){1,8}licen[cs]e\b"
LICENSE_FILE = r"(?i)^(licen[cs]es?|copying|notice|legal|terms)(\.[a-z]+)?$"
LEAST_COSINE = 0.5
#: Inverse document frequency of terms that no known notice has, such as another licence's name.
UNKNOWN_IDF = 2.5
#: Longer sentences are compared in windows of so many words, each half covered by the next.
WINDOW_WORDS = 60


def _terms(line: Column) -> Column:
    """Lower-case words; a version such as 4.0 or a name such as by-nc is one word."""
    return F.regexp_extract_all(F.lower(line), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _weights(notices: DataFrame, idf: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Weight of each term in each notice, scaled to length 1, and the inverse
    document frequencies, which are taken from `notices` unless they are given."""
    counts = notices.select("notice", F.explode(_terms(F.col("notice"))).alias("term")).groupBy("notice", "term").agg(F.count("*").alias("n"))
    if idf is None:
        idf = counts.groupBy("term").agg((F.log((TEMPLATES + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    weighed = counts.join(F.broadcast(idf), "term", "left").withColumn("w", F.col("n") * F.coalesce("idf", F.lit(UNKNOWN_IDF)))
    length = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("notice")))
    return weighed.select("notice", "term", (F.col("w") / length).alias("w")), idf


def match_notices(notices: DataFrame) -> DataFrame:
    """The most similar known licence of each distinct `notice`, with its cosine,
    where that is at least `LEAST_COSINE`. Ties go to the first name."""
    listed = F.create_map(*(F.lit(x) for name, texts in NOTICES.items() for text in texts for x in (text, name)))
    known = notices.sparkSession.range(1).select(F.explode(listed).alias("notice", "license"))
    known_weights, idf = _weights(known)
    known_weights = known_weights.join(known, "notice").select(F.col("notice").alias("template"), "license", "term", F.col("w").alias("v"))
    weights, _ = _weights(notices, idf)
    cosines = weights.join(F.broadcast(known_weights), "term").groupBy("notice", "template", "license").agg(F.round(F.sum(F.col("w") * F.col("v")), 9).alias("cosine"))
    best = F.min(F.struct((-F.col("cosine")).alias("far"), "license")).alias("best")
    return cosines.where(F.col("cosine") >= LEAST_COSINE).groupBy("notice").agg(best).select("notice", "best.license", (-F.col("best.far")).alias("cosine"))


def statements(text: Column) -> Column:
    """The sentences of a text that may speak of a licence, long ones in windows.

    Markup ends a sentence, but for that within a line. A line break may end one, as
    in a list, or not, as in wrapped prose, so both readings count.
    """
    text = F.regexp_replace(text, r"(?i)</?(a|abbr|b|code|em|i|small|span|strong|u)(\s[^>]*)?>", " ")
    blocks = F.filter(F.split(text, r"<[^>]*>|\n\s*\n"), lambda x: x.rlike(CUE))
    lines = F.flatten(F.transform(blocks, lambda x: F.split(x, r"[\r\n]+")))
    sentences = F.flatten(F.transform(F.array_union(blocks, lines), lambda x: F.split(x, r"(?<=[.!?])\s+")))
    words = F.transform(F.filter(sentences, lambda x: x.rlike(CUE)), lambda x: F.split(F.trim(F.regexp_replace(x, r"\s+", " ")), " "))
    half = WINDOW_WORDS // 2
    begins = lambda w: F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - half), F.lit(half))
    windows = F.flatten(F.transform(words, lambda w: F.transform(begins(w), lambda i: F.array_join(F.slice(w, i, WINDOW_WORDS), " "))))
    return F.array_distinct(F.filter(windows, lambda x: x.rlike(CUE)))


def scan(files: DataFrame, key: str = "page_id", url: str = "url", text: str = "html") -> DataFrame:
    """One row for each distinct key and address: `license`, its `cosine`, and
    `found`: own, inherited or none, with the `directory` that it came from.

    Of several notices in one page, the most similar counts. A page that states a licence
    which isn't known has `found` own without a `license`. A page without an address can only
    have a notice of its own.
    """
    plain = F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^?#]*)", 1)
    pages = files.select(F.col(key).alias("page_id"), F.col(url).alias("url"), plain.alias("path"), F.col(text).alias("text"))
    stated = pages.where(F.col("text").rlike(CUE)).select("page_id", "url", "path", F.explode(statements(F.col("text"))).alias("notice")).distinct().checkpoint()
    licenses = match_notices(stated.select("notice").distinct())
    rank = F.when(F.col("license").isNull(), 2).when(F.col("license") == RESERVED, 1).otherwise(0)
    best = F.min(F.struct(rank.alias("rank"), (-F.col("cosine")).alias("far"), "license")).alias("best")
    own = stated.join(licenses, "notice", "left").where(F.col("license").isNotNull() | F.col("notice").rlike(STATEMENT)).groupBy("page_id", "url", "path").agg(best)
    own = own.select("page_id", "url", "path", "best.license", (-F.col("best.far")).alias("cosine")).checkpoint()

    directory = F.regexp_replace("path", r"/?[^/]*$", "")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    for_all = (
        own.where((name == "") | name.rlike(LICENSE_FILE) | name.rlike(r"^index\.\w+$"))
        .groupBy(directory.alias("directory")).agg(best)
        .select("directory", "best.license", (-F.col("best.far")).alias("cosine"))
    )
    steps = F.split(directory, "/")
    above = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    addresses = pages.select("page_id", "url", "path").distinct()
    inherited = addresses.where(F.col("path") != "").select("page_id", "url", F.explode(above).alias("directory")).join(for_all, "directory")

    def ranked(rows: DataFrame, found: str, rank: Column, directory: Column = F.lit(None).cast("string")) -> DataFrame:
        known = [F.col(c) if c in rows.columns else F.lit(None) for c in ("license", "cosine")]
        return rows.select("page_id", "url", F.struct(rank.alias("rank"), F.lit(found).alias("found"), known[0].cast("string").alias("license"), known[1].cast("double").alias("cosine"), directory.alias("directory")).alias("best"))

    all_found = (
        ranked(own, "own", F.lit(-1_000_000))
        .unionByName(ranked(inherited, "inherited", -F.length("directory"), F.col("directory")))
        .unionByName(ranked(addresses, "none", F.lit(1)))
    )
    return all_found.groupBy("page_id", "url").agg(F.min("best").alias("best")).select("page_id", "url", "best.license", "best.cosine", "best.found", "best.directory")


def page_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence of every crawled page."""
    return scan(spark.read.parquet(f"{root}/pages.parquet"))
