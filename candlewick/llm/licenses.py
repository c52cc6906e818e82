"""Find license notices in texts with column expressions only.

Texts are cut into windows that overlap so far that one of them holds any
notice whole.  MinHash bands of a window and of the notices retrieve candidates, and
the share of the notice's shingles in the window decides.

A window is at most half as long again as the notice.  With 24 bands of two
values, one that holds 80 percent of the notice's shingles is retrieved with
probability above 0.99, and one that holds the whole notice above 0.999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.staging import staged

SHINGLE, BANDS, PERCENT = 5, 24, 80
FSF_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
              "either version {} of the License, or (at your option) any later version")
FSF_TITLE = "GNU {} Version {} Copyright (C) {} Free Software Foundation, Inc."
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission. ")
BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
# Usual notices of public licenses and how their texts begin, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0", "licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-2.0-or-later", FSF_HEADER.format("General Public License", "2")),
    ("GPL-3.0-or-later", FSF_HEADER.format("General Public License", "3")),
    ("LGPL-2.0-or-later", FSF_HEADER.format("Library General Public License", "2")),
    ("LGPL-2.1-or-later", FSF_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0-or-later", FSF_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0-or-later", FSF_HEADER.format("Affero General Public License", "3")),
    ("GPL-2.0-only", "under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-2.0-only", "under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License"),
    ("LGPL-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("AGPL-3.0", "licensed under the GNU Affero General Public License, version 3"),
    ("GPL-2.0", FSF_TITLE.format("GENERAL PUBLIC LICENSE", "2, June 1991", "1989, 1991")),
    ("GPL-3.0", FSF_TITLE.format("GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("LGPL-2.1", FSF_TITLE.format("LESSER GENERAL PUBLIC LICENSE", "2.1, February 1999", "1991, 1999")),
    ("LGPL-3.0", FSF_TITLE.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007", "2007")),
    ("AGPL-3.0", FSF_TITLE.format("AFFERO GENERAL PUBLIC LICENSE", "3, 19 November 2007", "2007")),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", BSD_TERMS + BSD_DISCLAIMER),
    ("BSD-3-Clause", BSD_TERMS + BSD_NAMES + BSD_DISCLAIMER),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. "
             'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'),
    ("ISC", "Licensed under the ISC License"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0 which is available at"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution"),
    ("EPL-2.0", 'Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT")'),
    ("MPL-2.0", 'Mozilla Public License Version 2.0 1. Definitions 1.1. "Contributor" means each individual or legal entity'),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "To the extent possible under law, the author has dedicated all copyright and related and neighboring rights to this software "
                "to the public domain worldwide"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]


def notices(spark: SparkSession) -> DataFrame:
    """The notices as a table of ``license`` and ``text``."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in NOTICES))
    return spark.range(1).select(F.inline(rows))


def computed(value: Column) -> Column:
    """The value as a generated column, so that it is worked out once and not within each expression that uses it."""
    return F.explode(F.array(value))


def with_shingles(rows: DataFrame) -> DataFrame:
    """``rows`` with the hashes of all runs of five words of letters and digits of ``text``, in order."""
    words = rows.withColumn("words", computed(F.regexp_extract_all(F.lower("text"), F.lit("[\\p{L}\\p{N}]+"), F.lit(0))))
    last = F.size("words") - SHINGLE
    hashed = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(SHINGLE))))
    return words.where(last >= 0).withColumn("shingles", computed(hashed)).drop("words", "text")


def bands(values: str) -> Column:
    """One key for each band: the smallest of two differently hashed copies of the shingles."""
    def least(k: int) -> Column:
        return F.array_min(F.transform(values, lambda x: F.xxhash64(x, F.lit(k))))
    return F.array(*(F.xxhash64(F.lit(b), least(2 * b), least(2 * b + 1)) for b in range(BANDS)))


def places(values: str, wanted: str) -> Column:
    """Where ``values`` has a member of ``wanted``."""
    return F.filter(F.transform(values, lambda x, i: F.when(F.array_contains(wanted, x), i)), lambda i: i.isNotNull())


def find_notices(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """``doc_id``, ``license``, ``percent`` of the notice found and the ``word`` where its window begins.

    One row for each document and license found, with the best match and of those the first.
    Where the places of two licenses' notices overlap, only the one with more shingles found counts.
    ``templates`` (``license``, ``text``) is a small table of notices of five
    words or more; shorter and null ones are never found, nor is anything in a null
    text.  Rows that share an id, or have none, are reported together.
    """
    wanted = with_shingles(templates.select("license", "text")).distinct()
    wanted = wanted.withColumn("length", F.size("shingles"))
    # the notices' own shingles: places without any of them can't match, so windows are formed around them only
    small = wanted.select("length", "shingles").collect()
    known = F.array(*(F.lit(x) for x in sorted({x for row in small for x in row.shingles}))).cast("array<bigint>")
    lengths = F.array(*(F.lit(x) for x in sorted({row.length for row in small}))).cast("array<int>")
    texts = with_shingles(docs.select("doc_id", "text")).where(F.arrays_overlap("shingles", known))
    texts = texts.withColumn("own", computed(F.array_intersect("shingles", known)))
    hits = places("shingles", "own")
    half = F.ceil(F.col("length") / 2).cast("int")
    steps = F.array_distinct(F.flatten(F.transform("hits", lambda i: F.sequence(
        F.greatest(F.lit(0), F.ceil((i - F.col("length") - half + 1) / half).cast("int")), F.floor(i / half).cast("int")))))
    windows = (
        texts.withColumn("hits", computed(hits)).withColumn("length", F.explode(lengths)).withColumn("step", F.explode(steps))
        .select("doc_id", "length", (F.col("step") * half + 1).alias("word"),
                computed(F.slice("shingles", F.col("step") * half + 1, F.col("length") + half)).alias("window")))
    keyed = windows.withColumn("band", F.explode(bands("window")))
    notice = wanted.withColumn("band", F.explode(bands("shingles")))
    matched = F.size(F.array_intersect("shingles", "window"))
    percent = F.floor(100 * F.col("matched") / F.size(F.array_distinct("shingles"))).cast("int")
    met = keyed.join(notice, ["length", "band"]).withColumn("matched", computed(matched)).withColumn("percent", percent).where(F.col("percent") >= PERCENT)
    found = staged(met.withColumn("at", computed(places("window", "shingles"))).select(
        "doc_id", "license", "word", "percent", "matched", (F.col("word") + F.array_min("at")).alias("begin"),
        (F.col("word") + F.array_max("at")).alias("end")).distinct())
    better = found.selectExpr("doc_id as other_id", "license as other", "begin as other_begin", "end as other_end", "matched as other_matched")
    beaten = (F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("license") != F.col("other")) & (F.col("other_matched") > F.col("matched"))
              & (F.col("begin") <= F.col("other_end")) & (F.col("other_begin") <= F.col("end")))
    return (found.join(better, beaten, "left_anti")
            .groupBy("doc_id", "license").agg(F.max(F.struct("percent", (-F.col("word")).alias("word"))).alias("best"))
            .select("doc_id", "license", "best.percent", (-F.col("best.word") - 1).alias("word")))
