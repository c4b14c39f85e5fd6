"""License scan: MinHash bands over overlapping windows retrieve notices, exact containment verifies them.

DataFrame operations only, and no shuffle.  A text becomes an array of three-word shingles, cut
into windows of ``WINDOW`` that start every ``WINDOW / 2``.  A notice and a window meet if they
agree in one of ``BANDS`` bands of one MinHash each.  The shortest notice has two shingles, so
the window around it has a similarity of at least 2/16, and they meet with a probability of
1 - (14/16)^48 = 0.998.  Texts that share no shingle with any notice are set aside first, as
none can be contained in them.  A notice is found if the text holds ``CONTAINED`` of its shingles
and, word for word, the part that tells its license from similar ones, such as name and version.

Null and empty texts, and texts of fewer than three words, hold no notice; so a name alone, such as
"GPLv3", declares nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.texts import read

WINDOW = 16
BANDS = 48
CONTAINED = 0.8

_GNU = [
    ("GPL-3.0", "General", "3"), ("GPL-2.0", "General", "2"), ("GPL-1.0", "General", "1"), ("LGPL-3.0", "Lesser General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-2.0", "Library General", "2"), ("AGPL-3.0", "Affero General", "3"),
]
_CREATIVE_COMMONS = [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

#: Names in short, and how sentences declare a license by them.  Four words give two shingles.
_SHORT_GNU = [("GPL-3.0", "GPL", "v3"), ("GPL-2.0", "GPL", "v2"), ("LGPL-3.0", "LGPL", "v3"), ("LGPL-2.1", "LGPL", "v2.1"), ("AGPL-3.0", "AGPL", "v3")]
_DECLARED = [
    "licensed under the {0}{1}", "released under the {0}{1}", "distributed under the {0}{1}", "available under the {0}{1}",
    "is licensed under {0}{1}", "is released under {0}{1}", "under the GNU {0}{1}", "under the {0} {1}", "under GNU {0} {1}",
]

#: Licenses that files declare by a tag.
_TAGGED = [
    "MIT", "Apache-2.0", "MPL-2.0", "MPL-1.1", "EPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "ISC", "0BSD", "Unlicense", "CC0-1.0",
    *(license for license, _, _ in _GNU), *(f"CC-{short}-4.0" for short, _ in _CREATIVE_COMMONS),
]

#: License identifiers with wording by which texts declare or quote them.  Words in [] must occur in one
#: piece.  Texts with words in {} are not meant: another license continues so, or only mentions this one.
NOTICES = [
    ("MIT", "[under the MIT License]"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "licensed under the [Apache License, Version 2].0"),
    ("Apache-2.0", "[Apache License Version 2.0, January 2004]"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"
                   " http://[www.apache.org/licenses/LICENSE-2.0]"),
    *((license, f"[GNU {name} Public License, version {version}] {{Secondary License means either the GNU}}"
                + "{the ordinary GNU General Public License}" * (name == "General")) for license, name, version in _GNU),
    *((license, f"[GNU {name} Public License as published by the Free Software Foundation, {either}version {version}] of the License")
      for license, name, version in _GNU for either in ("either ", "")),
    *((license, f"[SPDX-License-Identifier: {license}]") for license in _TAGGED),
    *((license, f"[{form.format(name, version)}]") for license, name, version in _SHORT_GNU for form in _DECLARED),
    *(("EPL-2.0", f"[Eclipse Public License{version} 2.0]") for version in (", version", " v", " - v.", "")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]"),
    ("MPL-2.0", "[Mozilla Public License, Version 2.0]"),
    ("MPL-1.1", "[Mozilla Public License, Version 1.1]"),
    ("BSD-4-Clause", "All [advertising materials mentioning features or use of this software] must display the following acknowledgement"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions"
                     " are met [endorse or promote products derived from this software] {advertising materials mentioning features or use of this software}"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions"
                     " are met [3. Neither the name of]"),
    ("BSD-3-Clause", "licensed under the [BSD 3-Clause License]"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions"
                     " are met {endorse or promote products derived from this software}"),
    ("BSD-2-Clause", "other materials provided [with the distribution. THIS SOFTWARE IS PROVIDED BY]"),
    ("BSD-2-Clause", "licensed under the [BSD 2-Clause License]"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without [fee is hereby granted, provided that]"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
             " {fee is hereby granted, provided that}"),
    ("0BSD", "for any purpose with or without [fee is hereby granted. THE SOFTWARE IS PROVIDED]"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "dedicated to the public domain under [CC0 1.0]"),
    ("CC0-1.0", "[Legal Code CC0 1.0 Universal]"),
    ("CC0-1.0", "dedicated all copyright and related and neighboring rights to this software to the public domain worldwide"),
    *((f"CC-{short}-4.0", f"licensed under [CC {short} 4.0]") for short, _ in _CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"[Creative Commons {name} 4.0] International License") for short, name in _CREATIVE_COMMONS),
]


def shingles(text: Column) -> Column:
    """Hashes of the three-word runs of a text; words are runs of letters and digits."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def runs(w: Column) -> Column:
        at = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        return F.transform(at, lambda i: F.xxhash64(w[i], w[i + 1], w[i + 2]))

    return F.flatten(F.transform(F.array(words), runs))  # the words are computed once


def band_keys(runs: Column) -> Column:
    """The keys of all bands of all windows of a shingle array."""
    starts = F.when(F.size(runs) > 0, F.sequence(F.lit(1), F.size(runs), F.lit(WINDOW // 2))).otherwise(F.array().cast("array<int>"))

    def keys(start: Column) -> Column:
        window = F.slice(runs, start, WINDOW)
        bands = F.sequence(F.lit(1), F.lit(BANDS))
        return F.transform(bands, lambda band: F.array_min(F.transform(window, lambda s: F.xxhash64(s, band))))

    return F.flatten(F.transform(starts, keys))


def holds_run(runs: Column, part: Column) -> Column:
    """Whether a shingle array holds all of another in one piece; every array holds an empty one."""
    at = F.sequence(F.lit(1), F.greatest(F.size(runs), F.lit(1)))
    return (F.size(part) == 0) | F.exists(at, lambda i: (F.get(runs, i - 1) == F.get(part, F.lit(0))) & (F.slice(runs, i, F.size(part)) == part))


def find_licenses(spark: SparkSession, docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per text and license found: doc_id, license, contained (share of the notice's shingles) and first_word.

    Of several notices of a license the one contained best counts.
    """
    schema = "license string, shingles array<long>, required array<long>, absent array<array<long>>, bands array<long>"
    listed = spark.createDataFrame(notices, "license string, text string").select(
        "license", shingles(F.regexp_replace("text", r"\{.*?\}", "")).alias("shingles"), shingles(F.regexp_extract("text", r"\[(.*?)\]", 1)).alias("required"),
        F.transform(F.regexp_extract_all("text", F.lit(r"\{(.*?)\}"), F.lit(1)), shingles).alias("absent"),
    )
    rows = listed.withColumn("bands", F.array_distinct(band_keys(F.col("shingles")))).where(F.size("shingles") > 0)
    packed = rows.select(F.to_json(F.struct("*"))).collect()
    if not packed:
        raise ValueError("no notice has three words")
    templates = F.from_json(F.lit("[" + ",".join(r[0] for r in packed) + "]"), f"array<struct<{schema.replace(' string', ': string').replace(' array', ': array')}>>")
    texts = docs.select(F.col("doc_id").cast("long"), shingles(F.col("text")).alias("shingles"))
    texts = texts.where(F.arrays_overlap("shingles", F.flatten(F.transform(templates, lambda t: t.shingles))))
    met = texts.withColumn("bands", band_keys(F.col("shingles"))).select(
        "doc_id", "shingles", F.explode(F.filter(templates, lambda t: F.arrays_overlap(t.bands, F.col("bands")))).alias("t")
    )
    held = F.array_intersect("t.shingles", "shingles")
    told_apart = holds_run(F.col("shingles"), F.col("t.required")) & ~F.exists("t.absent", lambda part: holds_run(F.col("shingles"), part))
    contained = F.size(held) / F.size(F.array_distinct("t.shingles"))
    scored = met.where((contained >= CONTAINED) & told_apart).select(
        "doc_id", F.col("t.license").alias("license"), contained.alias("contained"),
        F.array_position("shingles", F.get(held, F.lit(0))).alias("first_word"),
    )
    return scored.groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every license that a document declares or quotes."""
    return find_licenses(spark, read(spark, data_dir, "documents"))
