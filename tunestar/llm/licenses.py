"""Find software and content licences in texts by comparing passages with licence templates."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunestar.session import prepare
from tunestar.sources.tables import read_named

#: Licence notices and licence paragraphs.
TEMPLATES: tuple[tuple[str, str], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)
MIN_DICE = 0.8


#: Places are counted in this many steps per template length, so that one window frame fits all templates.
STEPS = 1 << 20


def _pairs(text: Column) -> Column:
    """The pairs of neighbouring words of a text, then null; the first word of a line has a line feed before it."""
    clean = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    words = F.split(F.trim(F.regexp_replace(clean, r" ?\n[ \n]*", " \n")), " ")
    return F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, F.size(w)), lambda a, b: F.concat(a, F.lit(" "), b)))[0]


def _tells(pair: str) -> bool:
    """Whether a pair tells licences of one family apart: what comes before a number, or after "GNU"."""
    return pair.split(" ")[1].isdigit() or pair.startswith("gnu ")


def _template_rows(templates: Sequence[tuple[str, str]]) -> list[tuple[int, str, int, str, int, int]]:
    """(template, license, number of distinct pairs, pair, 1 if a passage must have it, number of those)."""
    rows = []
    for number, (license, text) in enumerate(templates):
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})
        rows += [(number, license, len(pairs), pair, int(_tells(pair)), sum(map(_tells, pairs))) for pair in pairs]
    return rows


def _best_end(start: Column, pairs: Column, needed: Column, near: Column) -> Column:
    """(dice, end) of the passage from ``start`` most like a template, among those that end with one of its pairs.

    Passages without all ``needed`` pairs, which name the licence and its version, don't count. A passage is as long as the template, unless its line ends before or the template's pairs go on after that.
    """
    def add(best: Column, hit: Column) -> Column:
        fresh = F.coalesce(hit["before"] < start, F.lit(True)).cast("int")
        shared, again = best["shared"] + fresh, best["again"] + 1 - fresh
        telling = best["telling"] + fresh * hit["tells"]
        length = F.greatest(hit["at"] - start + 1, F.least(pairs, hit["stop"] - start)) - again
        dice = 2.0 * shared / (pairs + length)
        better = (dice > best["dice"]) & (telling >= needed)
        return F.struct(shared.alias("shared"), again.alias("again"), telling.alias("telling"), F.when(better, dice).otherwise(best["dice"]).alias("dice"),
                        F.when(better, hit["at"]).otherwise(best["end"]).alias("end"))

    none = F.struct(F.lit(0).alias("shared"), F.lit(0).alias("again"), F.lit(0).alias("telling"), F.lit(0.0).alias("dice"), F.lit(-1).alias("end"))
    return F.aggregate(near, none, add)


def find_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, min_dice: float = MIN_DICE
) -> DataFrame:
    """One row per document and licence found in it: doc_id, license, dice, n_passages.

    Passages are compared with the templates by the Dice coefficient of their sets of word
    bigrams, from every place where a template's bigram occurs, whatever the line breaks. Dice can only
    reach ``min_dice`` if the larger set is at most (2 - min_dice) / min_dice times the
    smaller one, which bounds a passage's length. A passage must also have the template's version
    numbers and the name after "GNU", which are a small part of a long notice. Of passages that overlap, the one most like its
    template counts, ties for the first name; ``dice`` is the document's best. Texts
    that are null, empty or without a licence give no row; repeated rows add passages.
    """
    rows = _template_rows(templates)
    table = docs.sparkSession.createDataFrame(rows, "template int, license string, pairs int, pair string, tells int, needed int")
    known = sorted({r[3] for r in rows})
    slack = (2 - min_dice) / min_dice

    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", F.monotonically_increasing_id().alias("row"), _pairs(F.col("text")).alias("all"))
    found = (
        texts.select("doc_id", "row", F.posexplode("all").alias("at", "raw"))
        .select("doc_id", "row", "at", F.replace("raw", F.lit("\n"), F.lit("")).alias("pair"),
                F.coalesce(F.contains("raw", F.lit(" \n")), F.lit(True)).alias("breaks"))
        .filter(F.col("pair").isin(known) | F.col("breaks"))
    )
    backwards = Window.partitionBy("row").orderBy(F.desc("at"))
    hits = (
        found.withColumn("stop", F.last(F.when(F.col("breaks"), F.col("at")), ignorenulls=True).over(backwards))
        .join(F.broadcast(table), "pair")
        .withColumn("before", F.lag("at").over(Window.partitionBy("row", "template", "pair").orderBy("at")))
        .withColumn("step", F.expr(f"at * {STEPS}L div pairs"))
    )
    ahead = Window.partitionBy("row", "template").orderBy("step").rangeBetween(0, int(STEPS * slack))
    passages = (
        hits.withColumn("n", F.count(F.lit(1)).over(ahead))
        .withColumn("near", F.collect_list(F.struct("at", "before", "stop", "tells")).over(ahead))
        .filter(F.col("n") >= F.col("pairs") / slack - 1e-9)  # a passage shares at least so many
        .select("doc_id", "row", "license", "at", F.explode(F.array(_best_end(F.col("at"), F.col("pairs"), F.col("needed"), F.col("near")))).alias("best"))
        .filter(F.col("best.dice") >= min_dice)
        .select("doc_id", "row", F.struct((-F.col("best.dice")).alias("minus_dice"), "license", (F.col("at") - F.col("best.end")).alias("minus_length"),
                                          "at", F.col("best.end").alias("end")).alias("p"))
    )
    forwards = Window.partitionBy("row").orderBy("p.at", "p.end")
    reached = F.max("p.end").over(forwards.rowsBetween(Window.unboundedPreceding, -1))
    groups = (
        passages.withColumn("apart", F.coalesce(F.col("p.at") > reached, F.lit(True)).cast("int"))
        .withColumn("group", F.sum("apart").over(forwards.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "row", "group").agg(F.sort_array(F.collect_list("p")).alias("all"))
    )
    kept = F.aggregate("all", F.slice("all", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: (k["at"] <= p["end"]) & (p["at"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(p))))
    return (
        groups.select("doc_id", F.explode(kept).alias("p"))
        .groupBy("doc_id", F.col("p.license").alias("license"))
        .agg((-F.min("p.minus_dice")).alias("dice"), F.count(F.lit(1)).alias("n_passages"))
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in the documents."""
    prepare(spark)
    return find_licenses(read_named(spark, tables_dir, "documents"))
