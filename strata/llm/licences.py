"""Tell the licence of every file of a source tree.

Licence notices in file headers and licence files are compared with templates by the cosine of their term weights. A
file without a notice of its own takes the licence of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import written

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_BSD_WARRANTY = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, "
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR "
    "PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR "
    "TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE."
)
#: Identifier, name, version and date of the GNU licences, which share their notices.
_GNU = (
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
)
#: Usual notices and whole texts, with the identifier of their licence; a licence may have several.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_WARRANTY),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    *((key, f"This work is licensed under the GNU {name}, version {version}") for key, name, version, _ in _GNU),
    *((key, f"GNU {name} Version {version}, {date}") for key, name, version, date in _GNU),
    *((key, "This program is free software; you can redistribute it and/or modify it under the terms of the "
            f"GNU {name} as published by the Free Software Foundation; either version {version} of the License, or "
            "(at your option) any later version.") for key, name, version, _ in _GNU),
)
NOTICE = r"(?i)(licen[cs]e|copyright|permission (is hereby|to use)|redistribution and use)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"
_MARKER = r"[ \t]*(?:#+|//+|/?\*+/?|--+|;+|%+|<!--)"
#: The comment lines that a source file starts with.
HEADER = rf"^(?:{_MARKER}[^\n]*(?:\n|$))+"


WORD = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _terms(text: Column) -> Column:
    """Lower-case terms and adjacent pairs of them, which tell apart notices that share most words."""
    words = _words(text)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def _weights(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Term weights of unit length per ``key``."""
    counted = texts.select(key, F.explode(_terms(F.col("notice"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))
    weighted = counted.join(idf, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def matched_notices(notices: DataFrame, templates: tuple[tuple[str, str], ...], least: float) -> DataFrame:
    """(notice, licence, cosine) of distinct notices whose nearest template has a cosine of at least ``least``.

    ``notices`` has notice and files, the number of files it stands in; document frequencies count all files.
    """
    rows = F.array(*[F.struct(F.lit(k).alias("licence"), F.lit(v).alias("notice")) for k, v in templates])
    models = notices.sparkSession.range(1).select(F.inline(rows)).withColumn("model", F.struct("licence", "notice"))
    seen = notices.select("files", F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term"))
    seen = seen.union(models.select(F.lit(1).alias("files"), F.explode(F.array_distinct(_terms(F.col("notice")))).alias("term")))
    total = notices.agg((F.coalesce(F.sum("files"), F.lit(0)) + len(templates)).alias("total"))
    frequency = seen.groupBy("term").agg(F.sum("files").alias("df")).join(F.broadcast(total))
    idf = written(frequency.select("term", (1 + F.log(F.col("total") / F.col("df"))).alias("idf")), "idf")
    found = _weights(notices, "notice", idf).join(
        _weights(models, "model", idf).withColumnRenamed("weight", "model_weight"), "term"
    )
    found = found.groupBy("notice", "model").agg(F.sum(F.col("weight") * F.col("model_weight")).alias("cosine"))
    best = found.groupBy("notice").agg(F.max(F.struct("cosine", "model.licence")).alias("best"))
    return best.where(F.col("best.cosine") >= least).select("notice", "best.licence", "best.cosine")


def _notices(path: Column, text: Column, templates: tuple[tuple[str, str], ...]) -> Column:
    """What a file says about its licence, as structs of whole and notice.

    Single lines of any text; of file headers and licence files also the paragraphs, with their lines joined, and the whole,
    if at least half of their different words are words of templates. Other texts are no licence as a whole.
    """
    vocabulary = F.array(*map(F.lit, sorted({w for _, t in templates for w in re.findall(WORD, t.lower())})))

    def legal(part: Column) -> Column:
        words = F.array_distinct(_words(part))
        return part.rlike(NOTICE) & (2 * F.size(F.array_intersect(words, vocabulary)) >= F.size(words))

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(NOTICE))
    body = F.when(path.rlike(LICENCE_FILE), text).otherwise(F.regexp_extract(text, HEADER, 0))
    body = F.regexp_replace(body, f"(?m)^{_MARKER}", "")
    joined = lambda part: F.trim(F.regexp_replace(part, r"\s+", " "))
    paragraphs = F.filter(F.split(body, r"\n\s*\n"), legal)
    parts = F.array_distinct(F.concat(F.transform(lines, F.trim), F.transform(paragraphs, joined)))
    entire = F.when(legal(body), F.array(joined(body))).otherwise(F.array())
    told = lambda notices, whole: F.transform(notices, lambda n: F.struct(F.lit(whole).alias("whole"), n.alias("notice")))
    return F.concat(told(parts, False), told(entire, True))


def file_licences(
    files: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = 0.5, least_whole: float = 0.8
) -> DataFrame:
    """The licence of each file: (path, licence, cosine, origin), origin being 'own', 'inherited' or null.

    ``files`` needs path and text; other columns are ignored. A header or licence file that as a whole comes within
    ``least_whole`` of a template has that licence. Otherwise the fullest line or paragraph decides that speaks of a licence and
    comes within ``least`` of a template. Null texts have no notice. Files with a null path keep their own licence
    and inherit none; repeated paths give repeated rows. An empty table gives an empty result.

    Equal notices are compared once, and directories inherit before their files do, so a common notice or a large
    directory makes no large group.
    """
    path = F.coalesce("path", F.lit(""))
    rows = files.select("path", _notices(path, F.col("text"), templates).alias("notices"))
    rows = written(rows.withColumn("file", F.monotonically_increasing_id()), "notices")
    each = rows.select("file", F.inline("notices"))
    distinct = written(each.groupBy("notice").agg(F.count("*").alias("files")), "distinct")
    matched = written(matched_notices(distinct, templates, least), "matched")
    near = each.join(matched, "notice").where(~F.col("whole") | (F.col("cosine") >= least_whole))
    weight = F.col("cosine") * F.sqrt(F.size(_terms(F.col("notice"))))  # a title without its version has less to say
    own = near.groupBy("file").agg(F.max(F.struct("whole", weight.alias("weight"), "cosine", "licence")).alias("best"))
    own = own.select("file", F.struct("best.cosine", "best.licence").alias("own"))
    rows = rows.select("file", "path", F.regexp_replace("path", "/?[^/]*$", "").alias("folder"))
    rows = written(rows.join(own, "file", "left"), "files")

    held = rows.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
    held = held.groupBy(F.col("folder").alias("above")).agg(F.max("own").alias("given"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    folders = rows.where("folder is not null").select("folder").distinct().select("folder", F.inline(above))
    given = folders.join(held, "above").groupBy("folder").agg(F.max(F.struct("depth", "given")).alias("nearest"))
    given = written(given.select(F.col("folder").alias("in_folder"), F.col("nearest.given").alias("given")), "folders")

    joined = rows.join(given, F.col("folder") == F.col("in_folder"), "left")
    licence = F.coalesce("own", "given")
    origin = F.when(F.col("own").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited")
    return joined.select("path", licence["licence"].alias("licence"), licence["cosine"].alias("cosine"), origin.alias("origin"))
