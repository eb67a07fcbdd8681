"""Licence scans: statements in texts matched to templates, and inherited licences.

Statements are the whole text of a licence file, the comments that head any other
file, and single lines, as far as they speak of a licence, copyright or permission.
Distinct statements are compared with the templates (licence texts, standard headers,
usual sentences and SPDX lines) by the cosine of their TF-IDF vectors.
A file without a statement of its own takes the licence that the licence file in
the nearest directory above it states.
"""

from __future__ import annotations

from importlib.resources import files as package_files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import ensure_checkpoint_dir

# Usual statements of common licences, by SPDX identifier.
SENTENCES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "BSD-2-Clause": "Licensed under the BSD 2-Clause License",
    "BSD-3-Clause": "Licensed under the BSD 3-Clause License",
    "ISC": "Released under the ISC License",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-2.1": "Licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "Licensed under the GNU Lesser General Public License, version 3",
    "AGPL-3.0": "Licensed under the GNU Affero General Public License, version 3",
    "MPL-2.0": "Licensed under the Mozilla Public License, version 2.0",
    "CC0-1.0": "Released under CC0 1.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
}
# Identifiers in SPDX lines.  Near relatives are listed so that none passes for another.
IDENTIFIERS = [
    "MIT", "MIT-0", "ISC", "0BSD", "Zlib", "BSL-1.0", "Unlicense", "CC0-1.0",
    *(f"BSD-{n}-Clause" for n in (1, 2, 3, 4)), *(f"Apache-{v}" for v in ("1.0", "1.1", "2.0")),
    *(f"MPL-{v}" for v in ("1.0", "1.1", "2.0")), *(f"EPL-{v}" for v in ("1.0", "2.0")),
    *(name + kind for name in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0",
                               "AGPL-1.0", "AGPL-3.0") for kind in ("", "-only", "-or-later")),
    *(f"CC-{kind}-{v}" for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")
      for v in ("1.0", "2.0", "2.5", "3.0", "4.0"))]
SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|permission is|spdx-"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"
# Comments from the start of a file to its first other line.
HEADER = (r"^(?s)(?:\s*+(?:/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}"
          r"|(?:#|//|--|;|%|<\?)[^\n]*+))*+")
# Ends of comments, and empty lines between them.
BETWEEN_COMMENTS = r"\*/|-->|\n[ \t\r]*(?=\n)"
# Lines that name the holder, who is not part of the licence.
HOLDER = r"(?im)^[^a-z0-9\n]*(copyright\b[^a-z0-9\n]*(\(c\)|©|[0-9]{4})|\(c\)|©).*$"
LEAST_COSINE = 0.75


def known_templates() -> list[tuple[str, str]]:
    """Licences with their texts, standard headers, usual sentences and SPDX lines."""
    texts = [(file.name.removesuffix(".txt").removesuffix(".header"), file.read_text("utf-8"))
             for file in package_files(__package__).joinpath("licence_texts").iterdir()]
    lines = [(name.removesuffix("-only").removesuffix("-or-later"), f"SPDX-License-Identifier: {name}")
             for name in IDENTIFIERS]
    return sorted(texts) + list(SENTENCES.items()) + lines


def terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9.]+|[.]+(?![0-9])"), lambda t: t != "")


def match_statements(statements: DataFrame, templates: list[tuple[str, str]],
                     least: float = LEAST_COSINE) -> DataFrame:
    """``statement, licence, cosine``: each statement's nearest template, if near enough.

    ``statements`` has a short name ``statement`` for each list of ``terms``.  A term
    weighs less the more of the ``statements`` have it; each comes with the number
    ``n`` of its places, all of which count.  Ties go to the first identifier.
    """
    spark = statements.sparkSession
    counts = (statements.select("statement", "n", F.explode("terms").alias("term"))
              .groupBy("statement", "n", "term").agg(F.count("term").alias("tf")))
    total = statements.agg(F.sum("n")).first()[0] or 0
    rarity = counts.groupBy("term").agg(F.sum("n").alias("df"))
    known = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)],
                                  "template int, licence string, text string")
    wanted = (known.select("template", "licence", F.explode(
                  terms(F.regexp_replace("text", HOLDER, ""))).alias("term"))
              .groupBy("template", "licence", "term").agg(F.count("term").alias("template_tf")))
    rare = rarity.join(wanted.select("term").distinct(), "term", "full").select(
        "term", (1 + F.log((1 + total) / (1 + F.coalesce("df", F.lit(0))))).alias("idf"))
    stated = counts.join(rare, "term").withColumn("weight", F.col("tf") * F.col("idf"))
    asked = wanted.join(rare, "term").withColumn("wanted", F.col("template_tf") * F.col("idf"))
    norms = stated.groupBy("statement").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    lengths = asked.groupBy("template").agg(F.sqrt(F.sum(F.col("wanted") ** 2)).alias("length"))
    return (stated.join(F.broadcast(asked.select("template", "licence", "term", "wanted")), "term")
            .groupBy("statement", "template", "licence")
            .agg(F.sum(F.col("weight") * F.col("wanted")).alias("dot"))
            .join(norms, "statement").join(F.broadcast(lengths), "template")
            .withColumn("cosine", F.round(F.col("dot") / F.col("norm") / F.col("length"), 9))
            .where(F.col("cosine") >= least)
            .groupBy("statement").agg(F.min(F.struct(-F.col("cosine"), "licence")).alias("best"))
            .select("statement", "best.licence", (-F.col("best.col1")).alias("cosine")))


def statements_of(path: Column, text: Column) -> Column:
    """Structs ``part, said``: what a file says of licences, as a whole (0) and by line (1)."""
    header = F.regexp_extract(text, HEADER, 0)
    whole = F.when(path.rlike(LICENCE_FILE), F.array(text)).otherwise(
        F.concat(F.array(header), F.split(header, BETWEEN_COMMENTS)))
    parts = F.transform(whole, lambda x: F.struct(
        F.lit(0).alias("part"), F.regexp_replace(x, HOLDER, "").alias("said")))
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(F.lit(1).alias("part"), x.alias("said")))
    return F.array_distinct(F.filter(F.concat(parts, lines), lambda x: x["said"].rlike(SPEAKS_OF_LICENCE)))


def folder_of(path: Column) -> Column:
    """The path up to its last slash; empty at the top."""
    return F.regexp_extract(path, "^(.*)/[^/]*$", 1)


def scan_licences(files: DataFrame, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """``doc_id, path, licence, cosine, inherited_from`` of every file.

    ``files`` has ``doc_id, path, text``; ``templates`` are pairs of a licence and a
    text, by default the known ones.  A licence file's whole text or another file's
    header counts before single lines, and of several the one nearest to a template.
    ``inherited_from`` is the folder whose licence
    file gives the licence, null for a file's own.  Null paths inherit nothing; null
    and empty texts state nothing.  Other columns are left out.
    """
    named = files.select("doc_id", "path", "text")
    speaking = named.where(F.col("text").rlike(SPEAKS_OF_LICENCE))
    ensure_checkpoint_dir(files.sparkSession)
    said = (speaking.select("doc_id", "path", F.explode(statements_of(F.col("path"), F.col("text"))).alias("at"))
            .select("doc_id", "path", "at.part", terms(F.col("at.said")).alias("terms"))
            .withColumn("statement", F.md5(F.array_join("terms", " "))).checkpoint())
    distinct = said.groupBy("statement").agg(F.first("terms").alias("terms"), F.count("part").alias("n"))
    matches = match_statements(distinct, known_templates() if templates is None else templates)
    own = (said.drop("terms").join(matches, "statement").groupBy("doc_id", "path")
           .agg(F.min(F.struct("part", (-F.col("cosine")).alias("col1"), "licence")).alias("own"))
           .select(F.col("doc_id").alias("own_id"), F.col("path").alias("own_path"), "own.licence",
                   (-F.col("own.col1")).alias("cosine")))
    given = (own.where(F.col("own_path").rlike(LICENCE_FILE))
             .groupBy(folder_of(F.col("own_path")).alias("above"))
             .agg(F.min(F.struct(-F.col("cosine"), "licence")).alias("given"))
             .select("above", F.col("given.licence").alias("given")))
    folders = named.where("path IS NOT NULL").select(
        folder_of(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)),
        lambda k: F.array_join(F.slice(parts, 1, k), "/"))).alias("above")).distinct()
    inherited = (above.join(given, "above").groupBy("folder")
                 .agg(F.max_by(F.struct("given", "above"), F.length("above")).alias("from")))
    return (named.select("doc_id", "path", folder_of(F.col("path")).alias("folder"))
            .join(own, F.col("doc_id").eqNullSafe(F.col("own_id"))
                  & F.col("path").eqNullSafe(F.col("own_path")), "left")
            .join(inherited, "folder", "left")
            .select("doc_id", "path", F.coalesce("licence", "from.given").alias("licence"), "cosine",
                    F.when(F.col("licence").isNull(), F.col("from.above")).alias("inherited_from")))
