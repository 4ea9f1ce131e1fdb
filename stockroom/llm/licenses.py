"""Licences of files: notices matched to known texts, and inheritance from directories.

A notice is compared with known licence texts by the cosine of TF-IDF weights,
so that wording, order and added names matter little. Neighbouring lines of a
notice count as one header, and a licence file is also compared whole. An SPDX
tag names its licence itself. A file without a notice has the licence of the
nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.session import materialize

#: SPDX identifier and the names that notices use. A GNU licence named without
#: a version may be taken in any version.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License", "Apache License"),
    "MIT": ("MIT License",),
    "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3.0", "GPLv3 license"),
    "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2.0", "GPLv2 license"),
    "GPL-1.0-or-later": ("GNU General Public License", "GNU GPL"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "GNU LGPL v3.0", "LGPLv3 license"),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1"),
    "LGPL-2.0-or-later": ("GNU Lesser General Public License", "GNU LGPL"),
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL v3.0"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD License"),
    "BSD-2-Clause": ("BSD 2-Clause License",),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
}
PHRASES = ("{}", "Licensed under the {}", "Released under the {}", "This work is licensed under the {}",
           "This file is licensed under the {}. See the LICENSE file for details.")
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.
This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {} for more details. You should have received
a copy of the {} along with this program. If not, see https://www.gnu.org/licenses/."""
RESERVED = "LicenseRef-proprietary"
#: Notices in other words than the phrases.
HEADERS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, v. 2.0"),
    *((f"{short}-{version}", _GNU.format(name, version.removesuffix(".0"), name, name)) for short, name, version in (
        ("GPL", "GNU General Public License", "3.0"), ("GPL", "GNU General Public License", "2.0"),
        ("LGPL", "GNU Lesser General Public License", "3.0"), ("LGPL", "GNU Lesser General Public License", "2.1"),
        ("AGPL", "GNU Affero General Public License", "3.0"))),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    (RESERVED, "All rights reserved"),
)
#: What every notice says in some form; other lines are no notices.
NOTICE = r"(?i)licen[cs]e|copyright|rights reserved|public domain|permission is hereby|redistribution and use"
#: Cosine from which a notice has a known text's licence.
SIMILAR = 0.6
#: File names that speak for their directory.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"

_SAYS = NOTICE.removeprefix("(?i)")
_GOES_ON = _SAYS + (r"|software|program|warrant|distribut|modif|condition|permi[ts]|liab|damages|merchantab|later version"
                    r"|contributors|in writing|disclaimer|copies|https?://")
_LINE = rf"(?imd)^.*(?:{_SAYS}).*+"
#: Lines in a notice's words, with at most three lines without letters between them.
_HEADER = rf"(?imd)^.*(?:{_GOES_ON}).*+(?:\n(?:[^\p{{Alnum}}\n]*+\n){{0,3}}+.*(?:{_GOES_ON}).*+)*+"
_ONE_ID = r"[(]*[a-z0-9][a-z0-9.+:-]*[)]*"
_TAG = rf"(?i)SPDX-License-Identifier:[ \t]*({_ONE_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ONE_ID})*)"
#: Who holds the copyright since when, which says nothing about the licence.
_HOLDER = (r"(?imd)(?:copyright[ \t:]*(?:\(c\)|©|[0-9]|by |(?-i:[A-Z][a-z]))|(?:\(c\)|©)[ \t]*[0-9]).*?"
           r"(?=all rights|licen[cs]ed|released|distributed|permission|redistribution|this |spdx|$)")


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]++(?:[.\-][a-z0-9]++)*+"), F.lit(0))


def _notice_terms(text: Column) -> Column:
    return _terms(F.regexp_replace(text, _HOLDER, " "))


def known_notices(spark: SparkSession) -> DataFrame:
    """``(template, license, terms)``: whole licence texts, usual headers and short notices."""
    known = [(name, phrase.format(said)) for name, names in NAMES.items() for said in names for phrase in PHRASES]
    known += HEADERS
    known += [(text.name.removesuffix(".txt"), text.read_text("utf-8"))
              for text in sorted(package_files("stockroom.llm").joinpath("license_texts").iterdir(), key=lambda t: t.name)]
    return (spark.createDataFrame([(n, *k) for n, k in enumerate(known)], "template int, license string, notice string")
            .select("template", "license", _notice_terms(F.col("notice")).alias("terms")))


def term_rarity(texts: DataFrame, known: DataFrame) -> DataFrame:
    """``(term, idf)`` over all ``text`` values; each known licence counts as one more text."""
    own = texts.select(F.array_distinct(_terms(F.col("text"))).alias("terms"))
    licenses = known.groupBy("license").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))
    every = F.broadcast(texts.agg(F.count("text").alias("texts")).crossJoin(licenses.agg(F.count("*").alias("licenses"))))
    # the outer form keeps Spark from splitting each text a second time for a filter on empty arrays
    return (own.unionByName(licenses.select("terms")).select(F.explode_outer("terms").alias("term"))
            .where(F.col("term").isNotNull()).groupBy("term").agg(F.count("*").alias("having")).crossJoin(every)
            .select("term", F.log((F.col("texts") + F.col("licenses") + 1) / (F.col("having") + 1)).alias("idf")))


def notice_licenses(notices: DataFrame, texts: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``(notice_key, license, score)`` for the ``notices(notice_key, terms)`` that match a known text.

    Terms weigh by how few of all ``texts`` have them. One shared term is no
    match. Equal scores go to the first identifier.
    """
    known = materialize(known_notices(notices.sparkSession))
    own = (notices.select("notice_key", F.explode("terms").alias("term"))
           .groupBy("notice_key", "term").agg(F.count("*").alias("times")))
    terms = (known.select("template", "license", F.explode("terms").alias("term"))
             .groupBy("template", "license", "term").agg(F.count("*").alias("times")))
    wanted = own.select("term").unionByName(terms.select("term")).distinct()
    rarity = materialize(term_rarity(texts, known).join(wanted, "term", "left_semi"))
    weight = (F.col("times") * (F.col("idf") + 0.1))
    own = materialize(own.join(rarity, "term").select("notice_key", "term", weight.alias("own_weight")))
    weighed = terms.join(rarity, "term").select("template", "license", "term", weight.alias("weight"))
    norms = weighed.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("template_norm"))
    own_norms = own.groupBy("notice_key").agg(F.sqrt(F.sum(F.col("own_weight") ** 2)).alias("own_norm"))
    scores = (own.join(F.broadcast(weighed), "term").groupBy("notice_key", "template", "license")
              .agg(F.sum(F.col("own_weight") * F.col("weight")).alias("product"), F.count("*").alias("shared"))
              .where(F.col("shared") > 1).join(F.broadcast(norms), "template").join(own_norms, "notice_key")
              .withColumn("score", F.col("product") / (F.col("template_norm") * F.col("own_norm")))
              .where(F.col("score") >= similar))
    best = scores.groupBy("notice_key").agg(F.min(F.struct((-F.round("score", 9)).alias("rank"), "license")).alias("best"))
    return best.select("notice_key", "best.license", (-F.col("best.rank")).alias("score"))


def _notices(files: DataFrame) -> DataFrame:
    """``(path, level, tag, notice_key, terms)``: what a file says about its licence, the most telling level first."""
    def found(level: int, parts: Column) -> Column:
        return F.transform(parts, lambda part: F.struct(F.lit(level).alias("level"), part.alias("notice")))

    text = F.col("text")
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    headers = F.filter(F.regexp_extract_all(text, F.lit(_HEADER), F.lit(0)), lambda part: part.rlike(NOTICE))
    parts = F.concat(found(0, F.regexp_extract_all(text, F.lit(_TAG), F.lit(1))), found(1, whole), found(2, headers),
                     found(3, F.regexp_extract_all(text, F.lit(_LINE), F.lit(0))))
    return (files.where(text.rlike(NOTICE)).select("path", F.explode_outer(parts).alias("part"))
            .where(F.col("part").isNotNull()).select("path", "part.*")
            .select("path", "level", F.when(F.col("level") == 0, F.col("notice")).alias("tag"),
                    F.when(F.col("level") > 0, _notice_terms(F.col("notice"))).alias("terms"))
            .withColumn("notice_key", F.md5(F.array_join("terms", " "))))


def file_licenses(files: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """Every row of ``files(path, text, ...)`` without its text, with ``license, score, found_in``.

    An SPDX tag counts before a licence file as a whole, this before headers and
    these before single lines; then the best match counts, the first identifier
    among equal ones. Reserved rights count only where nothing is granted.
    ``found_in`` is the file itself, or the directory whose licence it inherits,
    and null like ``license`` where there is none. Several licence files of a
    directory count as its best match. Null paths have no directory.
    """
    notices = materialize(_notices(files))
    known_ids = F.create_map(*(F.lit(x) for name in NAMES for x in (name.lower(), name)))
    tags = notices.where("level = 0").select("path", "level", F.coalesce(known_ids[F.lower("tag")], "tag").alias("license"),
                                             F.lit(1.0).alias("score"))
    different = notices.where("level > 0").groupBy("notice_key").agg(F.first("terms").alias("terms"))
    matched = (notices.where("level > 0").select("path", "level", "notice_key").distinct()
               .join(notice_licenses(different, files, similar), "notice_key").select("path", "level", "license", "score"))
    order = F.struct((F.col("license") == RESERVED).alias("reserved"), "level", (-F.col("score")).alias("rank"), "license")
    own = materialize(tags.unionByName(matched).groupBy("path").agg(F.min(order).alias("best"))
                      .select("path", "best", "best.license", (-F.col("best.rank")).alias("score")))
    parent = F.regexp_replace("path", r"(^|/)[^/]*$", "")
    holders = (own.where(F.col("path").rlike(LICENSE_FILE)).withColumn("directory", parent)
               .groupBy("directory").agg(F.min("best").alias("best")))
    own = own.drop("best")
    # each directory looks for the nearest one above it, itself included
    steps = F.split("own_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("directory")))
    inherited = (files.where(F.col("path").isNotNull()).select(parent.alias("own_directory")).distinct()
                 .select("own_directory", F.explode(above).alias("above")).select("own_directory", "above.*")
                 .join(holders, "directory").groupBy("own_directory")
                 .agg(F.max_by(F.struct("directory", "best"), "depth").alias("from")))
    kept = files.select("path", parent.alias("own_directory"), F.struct(*[c for c in files.columns if c != "text"]).alias("row"))
    return (kept.join(own, "path", "left").join(inherited, "own_directory", "left")
            .select("row.*", F.coalesce("license", "from.best.license").alias("license"),
                    F.coalesce("score", -F.col("from.best.rank")).alias("score"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("from.directory")).alias("found_in")))
