"""Find the licence of each file: by its own text, or by that of the nearest directory above it.

Four kinds of parts are compared with templates, by the cosine of TF-IDF
vectors: licence files as a whole and their titles, the comments that open
other files, and lines or sentences that name a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.session import Workspace

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_THIRD_CONDITION = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""
BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

UNLICENSE = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest
in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of
our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and
future rights to this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES
OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: Usual statements, titles of long licences and whole texts of short ones, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD-2-Clause": ["Licensed under the 2-Clause BSD License.", BSD_CONDITIONS + BSD_DISCLAIMER],
    "BSD-3-Clause": ["Licensed under the 3-Clause BSD License.", "Use of this source code is governed by a BSD-style license.",
                     BSD_CONDITIONS + BSD_THIRD_CONDITION + BSD_DISCLAIMER],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2.", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "ISC": ["Licensed under the ISC License.", ISC],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3.",
                      "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", MIT],
    "MPL-2.0": ["This source code is subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0"],
    "Unlicense": ["Released into the public domain under the Unlicense.", UNLICENSE],
}
#: Words of a line or sentence that names a licence.
MARKERS = r"(?i)\b((un)?licen[cs]ed?|cc0|permission is hereby granted)\b"
LICENCE_FILE = r"(?i)^((un)?licen[cs]e|copying|notice)([.-][\w.-]+)?$"
#: Text before the first blank line.
TITLE = r"(?s)^\s*+(.*?)(?:\n[ \t\r]*\n|$)"
#: Comments before the first line of a program, in the usual languages.
OPENING_COMMENT = r"(?s)^\s*+(?:/\*.*?\*/|(?:[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++)"
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    """Words in lower case, with inner points and hyphens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([a-z0-9]+(?:[.-][a-z0-9]+)*)"))


def _file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def licence_parts(path: Column, text: Column) -> Column:
    """The distinct parts of a file that may state its licence; null or empty if there are none."""
    lines = F.split(text, r"\s*\n\s*|(?<=[.!?]) +(?=\p{Lu})")
    named = F.when(text.rlike(MARKERS), F.filter(lines, lambda p: p.rlike(MARKERS))).otherwise(F.array().cast("array<string>"))
    whole = F.when(F.coalesce(_file_name(path).rlike(LICENCE_FILE), F.lit(False)), F.array(text, F.regexp_extract(text, TITLE, 1))).otherwise(
        F.array(F.regexp_extract(text, OPENING_COMMENT, 0)))
    return F.array_distinct(F.filter(F.concat(named, whole), lambda p: p != ""))


def match_parts(found: DataFrame, templates: dict[str, list[str]], least_cosine: float) -> DataFrame:
    """The best template of each distinct part: digest, licence, cosine; none if all are too far.

    ``found`` has the columns part and digest, its MD5. Term weights come from
    how many of the parts and templates hold a term.
    """
    spark = found.sparkSession
    known = spark.createDataFrame([(name, t) for name, texts in templates.items() for t in texts], "licence string, part string")
    # Long parts: rows of terms carry the digest only.
    distinct = found.groupBy("digest").agg(F.first("part").alias("part")).select(F.lit("").alias("licence"), "digest", "part")
    both = distinct.unionByName(known.withColumn("digest", F.md5("part")))
    words = both.select("licence", "digest", F.explode(_terms(F.col("part"))).alias("term")).groupBy(
        "licence", "digest", "term").agg(F.count("*").alias("n"))
    words = Workspace(spark).checkpoint(words)
    total = F.broadcast(words.select("licence", "digest").distinct().agg(F.count("*").alias("total")))  # one row
    rarity = words.groupBy("term").agg(F.count("*").alias("df")).join(total).select(
        "term", (F.log(F.col("total") / F.col("df")) + 1.0).alias("idf"))
    vectors = words.join(rarity, "term").withColumn("w", F.col("n") * F.col("idf"))
    norms = vectors.groupBy("licence", "digest").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    unit = vectors.join(norms, ["licence", "digest"]).select("licence", "digest", "term", (F.col("w") / F.col("norm")).alias("w"))
    model = F.broadcast(unit.filter("licence != ''").select(  # as large as the templates
        F.col("licence").alias("name"), F.col("digest").alias("template"), "term", F.col("w").alias("v")))
    cosines = (unit.filter("licence = ''").join(model, "term").groupBy("digest", "name", "template")
               .agg(F.sum(F.col("w") * F.col("v")).alias("cosine")).filter(F.col("cosine") >= least_cosine))
    best = F.max(F.struct("cosine", "name"))
    return cosines.groupBy("digest").agg(best.alias("best")).select(
        "digest", F.col("best.name").alias("licence"), F.least("best.cosine", F.lit(1.0)).alias("cosine"))


def scan_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The licence of each file: path, licence, cosine, found_in.

    ``files`` has path and text. A file that states a licence itself takes the
    best matching one, and found_in is its path. Others take that of the
    nearest directory at or above theirs with a licence file (LICENSE,
    UNLICENSE, COPYING or NOTICE, with any ending), and found_in is that
    file's path; the nearest may be their own. The rest have nulls. Rows that
    repeat a path count as one file; a null path has no directory, and a null
    or empty text states nothing.
    """
    work = Workspace(files.sparkSession)
    parts = files.select("path", F.explode(licence_parts(F.col("path"), F.col("text"))).alias("part"))
    found = work.checkpoint(parts.withColumn("digest", F.md5("part")))
    matches = match_parts(found, templates, least_cosine)
    own = work.checkpoint(found.select("path", "digest").join(matches, "digest").groupBy("path").agg(F.max(F.struct("cosine", "licence")).alias("own")))
    paths = files.select("path").distinct()
    folder = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    nearest = F.min(F.struct("path", "own"))  # of several licence files in a directory, the first by name
    declared = own.filter(_file_name(F.col("path")).rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(nearest.alias("declared"))
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    inherited = (paths.select("path", F.explode(above).alias("a")).select("path", "a.*").distinct().join(declared, "above")
                 .groupBy("path").agg(F.max(F.struct("depth", "declared")).alias("from")))
    joined = (paths.join(own.withColumnRenamed("path", "_own"), F.col("path").eqNullSafe(F.col("_own")), "left")
              .join(inherited.withColumnRenamed("path", "_below"), F.col("path") == F.col("_below"), "left"))
    has_own = F.col("own").isNotNull()
    return joined.select(
        "path", F.coalesce("own.licence", "from.declared.own.licence").alias("licence"),
        F.coalesce("own.cosine", "from.declared.own.cosine").alias("cosine"),
        F.when(has_own, F.col("path")).otherwise(F.col("from.declared.path")).alias("found_in"))
