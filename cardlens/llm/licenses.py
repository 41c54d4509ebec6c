"""Find the licence of every file: its own notice, or that of the nearest directory above.

Whole licence files, comment headers and single notices are compared with full licence texts and
usual notices by the cosine of sparse TF-IDF vectors. Licence files (LICENSE, COPYING and the
like) then cover all files below their directory that have no notice of their own. Everything is
a DataFrame expression; texts are read once and stay put.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Full licence texts, one file for each SPDX id.
TEXTS = Path(__file__).with_name("license_texts")

#: Usual wordings of licence notices, by SPDX id where there is one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution license, CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under the Creative Commons Attribution ShareAlike license, CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under the Creative Commons Attribution NonCommercial license, CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("all-rights-reserved", "All rights reserved"),
]

#: What counts only where nothing in the file names a licence.
NO_LICENSE = "all-rights-reserved"

#: A line without any of these words is no notice. Line ends and comment marks may part them.
MENTION = r"(?i)licen[cs]e|rights[^\p{L}\p{N}]+reserved|hereby[^\p{L}\p{N}]+granted|copyright"

#: The lines at the top of a file that look like this are its header.
COMMENT_LINE = r"^\s*(?:#|//|/?\*|--|;|%|<!--)"

LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([._-].*)?$"

LEAST_COSINE = 0.6


def notices(spark: SparkSession) -> DataFrame:
    """Full licence texts and usual notices: ``license`` and ``notice``."""
    texts = [(file.stem, file.read_text("utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(texts + NOTICES, "license string, notice string")


def _terms(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _passages(path: Column, text: Column) -> Column:
    """What may state a file's licence. The whole text of a licence file and the comment header
    come first (``level`` 0), before single lines and pairs of lines (1)."""
    lines = F.split(text, "\n")
    end = F.array_position(F.transform(lines, lambda line: line.rlike(COMMENT_LINE)), F.lit(False))
    header = F.array_join(F.when(end > 0, F.slice(lines, F.lit(1), end - 1)).otherwise(lines), "\n")
    whole = F.when(F.substring_index(path, "/", -1).rlike(LICENSE_FILE), text)
    # A notice may be wrapped, so each line is read with the next one, too.
    pairs = F.transform(lines, lambda line, i: F.concat_ws("\n", line, F.get(lines, i + 1)))
    level = lambda n: lambda passage: F.struct(F.lit(n).alias("level"), passage.alias("passage"))
    all_passages = F.concat(F.transform(F.array(whole, header), level(0)), F.transform(F.array_union(lines, pairs), level(1)))
    return F.filter(all_passages, lambda x: x["passage"].rlike(MENTION))


def own_licenses(files: DataFrame, known: DataFrame) -> DataFrame:
    """``path``, ``license``, ``level`` and ``cosine`` of every file with a notice: its best match,
    ties to the smaller name. ``known`` has few rows: it is sent to every task."""
    # Words that no known notice has are only counted, so a long text stays a few hundred rows.
    # The empty word, put before each passage, counts the passages themselves.
    vocabulary = known.select(F.explode(F.concat(F.array(F.lit("")), _terms(F.col("notice")))).alias("word")).distinct()
    counts = (
        files.filter(F.col("path").isNotNull() & F.col("text").rlike(MENTION))
        .select("path", F.inline(F.array_distinct(_passages(F.col("path"), F.col("text")))))
        .select("path", "level", _terms(F.col("passage")).alias("terms"))
        .select("path", "level", F.xxhash64("terms").alias("line"), F.explode(F.concat(F.array(F.lit("")), "terms")).alias("word"))
        .join(F.broadcast(vocabulary.withColumn("term", F.col("word"))), "word", "left")
        .groupBy("path", "level", "line", "term")
        .count()
        .checkpoint()
    )
    # Notices repeat word for word in many files, so each distinct passage is compared once.
    distinct = counts.groupBy("line", "term").agg(F.sum("count").alias("occurrences"))
    copies = distinct.filter("term = ''").select("line", F.col("occurrences").alias("n"))
    counted = distinct.filter("term IS NULL OR term != ''").join(copies, "line").withColumn("tf", F.col("occurrences") / F.col("n"))
    # A term's weight falls with the number of passages that have it; words that no known notice
    # has weigh most, and each adds to the length of a passage's vector.
    frequency = counted.groupBy("term").agg(F.sum("n").alias("df")).filter("term IS NOT NULL")
    total = copies.agg(F.sum("n").alias("total"))
    idf = F.log((F.col("total") + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    weighted = counted.join(F.broadcast(frequency), "term", "left").join(F.broadcast(total)).select("line", "term", "tf", (F.col("tf") * idf).alias("w"), idf.alias("idf"))
    square = F.when(F.col("term").isNull(), F.col("tf") * F.col("idf") * F.col("idf")).otherwise(F.col("w") * F.col("w"))
    length = weighted.groupBy("line").agg(F.sqrt(F.sum(square)).alias("length"))
    template = (
        known.select("license", "notice", F.explode(_terms(F.col("notice"))).alias("term"))
        .groupBy("license", "notice", "term")
        .agg(F.count("*").alias("tf"))
        .join(frequency, "term", "left")
        .join(F.broadcast(total))
        .select("license", "notice", "term", (F.col("tf") * idf).alias("v"))
    )
    template = template.withColumn("norm", F.sqrt(F.sum(F.col("v") * F.col("v")).over(Window.partitionBy("license", "notice"))))
    match = (
        weighted.join(F.broadcast(template), "term")
        .groupBy("line", "license", "notice")
        .agg(F.sum(F.col("w") * F.col("v") / F.col("norm")).alias("dot"))
        .join(length, "line")
        .select("line", "license", F.round(F.col("dot") / F.col("length"), 6).alias("cosine"))
        .filter(F.col("cosine") >= LEAST_COSINE)
        .groupBy("line")
        .agg(F.min(F.struct((-F.col("cosine")).alias("rank"), "license")).alias("best"))
    )
    level = F.when(F.col("best.license") == NO_LICENSE, 2).otherwise(F.col("level"))
    return (
        counts.filter("term = ''")
        .select("path", "level", "line")
        .join(match, "line")
        .groupBy("path")
        .agg(F.min(F.struct(level.alias("level"), "best.rank", "best.license")).alias("best"))
        .select("path", "best.license", "best.level", (-F.col("best.rank")).alias("cosine"))
    )


def scan(files: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The columns of ``files`` but ``text``, with ``license``, ``cosine`` and ``found_in``.

    ``found_in`` is the path whose notice counts: the file's own, else a licence file in the
    nearest directory above that has one. Files without either, and rows with a null path,
    have nulls; a null text has no notice. A licence file or header that matches as a whole
    counts before single lines, and "all rights reserved" only where no licence is named. Of
    several licence files in one directory the closest match counts, ties to the smaller name.
    Repeated rows stay repeated.
    """
    own = own_licenses(files, known if known is not None else notices(files.sparkSession)).checkpoint()
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    name = F.substring_index("path", "/", -1)
    by_folder = (
        own.filter(name.rlike(LICENSE_FILE))
        .groupBy(folder.alias("above"))
        .agg(F.min(F.struct("level", (-F.col("cosine")).alias("rank"), "license", "path")).alias("theirs"))
    )
    # Directories, not files, look for their ancestors: far fewer rows.
    folders = files.filter(F.col("path").isNotNull()).select(folder.alias("_folder")).distinct()
    steps = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    inherited = (
        folders.select("_folder", F.inline(above))
        .join(by_folder, "above")
        .groupBy("_folder")
        .agg(F.max_by("theirs", "depth").alias("_theirs"))
    )
    mine = own.select(F.col("path").alias("_path"), F.struct("level", (-F.col("cosine")).alias("rank"), "license", "path").alias("_mine"))
    rest = [c for c in files.columns if c not in ("text", "license", "cosine", "found_in")]
    rows = files.select(F.struct(*(F.col(f"`{c}`") for c in rest)).alias("_row"), folder.alias("_folder"))
    joined = rows.join(mine, F.col("_row.path") == F.col("_path"), "left").join(inherited, "_folder", "left")
    best = F.coalesce("_mine", "_theirs")
    columns = [F.col("_row")[c].alias(c) for c in rest]
    return joined.select(*columns, best["license"].alias("license"), (-best["rank"]).alias("cosine"), best["path"].alias("found_in"))
