"""License notices and texts in documents, found by MinHash over overlapping windows and verified exactly.

Texts and license templates are compared as shingles of four words, ignoring case and punctuation.
Windows of eight shingles begin at every fourth shingle of a document and at every shingle of a template.
Two windows become candidates if they share their minimum under any of 16 orderings of the hashes. With
a share s of common shingles, that fails with probability (1 - s)^16:

- Of a template of three shingles, some window holds all: 3 of 8 are common, and 1 in 1,800 is missed.
- Longer templates share more. A copy that has lost the fifth of its shingles that may be missing still has
  a window with 6 of 10 in common; less than 1 in a million is missed.

Names of four or five words have one or two shingles, too few for that; each is its own minimum and is
looked up as it is. Candidates count only if the document holds the required share of all shingles of the
template, in place. Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.joins import bounded_broadcast, materialize

SHINGLE = 4
WINDOW = 8
STRIDE = 4
BANDS = 16
#: Templates with fewer shingles are looked up by each of them.
FEWEST = 3

#: Licenses whose names are too short to stand alone. The words before them are then part of the notice.
_SHORT_NAMES = (
    ("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD"), ("Apache-2.0", "Apache 2.0"), ("MPL-2.0", "MPL 2.0"), ("EPL", "EPL"), ("EPL", "Eclipse Public"),
    ("GPL", "GPL"), ("GPL", "GNU GPL"), ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPLv3"), ("LGPL", "LGPL"), ("LGPL", "GNU LGPL"), ("AGPL", "AGPL"), ("AGPL", "GNU AGPL"),
    ("Unlicense", "Unlicense"),
)
_LEADS = ("licensed", "released", "distributed", "available", "published", "provided")

#: Identifiers of the SPDX list, as source files name them, by license.
_IDENTIFIERS = (
    ("Apache-2.0", "Apache-2.0"), ("MIT", "MIT"), ("ISC", "ISC"), ("BSD", "BSD"), ("GPL-2.0", "GPL-2.0"), ("GPL-3.0", "GPL-3.0"), ("LGPL", "LGPL"), ("AGPL", "AGPL"),
    ("MPL-2.0", "MPL-2.0"), ("EPL", "EPL"), ("Unlicense", "Unlicense"), ("CC0-1.0", "CC0-1.0"), ("CC-BY-4.0", "CC-BY-4.0"), ("CC-BY-SA", "CC-BY-SA"),
    ("BSL-1.0", "BSL-1.0"), ("Zlib", "Zlib"),
)

_AS_IS = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, '
    "FITNESS FOR A PARTICULAR PURPOSE"
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE '
    "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE "
    "LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE "
    "GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT "
    "LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)

#: Whole texts of the short licenses, without the line that names the holder.
WHOLE_TEXTS: tuple[tuple[str, str], ...] = (
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, '
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        f"{_AS_IS} AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN "
        "ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        'copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD '
        "TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE "
        "OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("BSD", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD", f"{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        f"derived from this software without specific prior written permission. {_BSD_DISCLAIMER}"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising "
        "from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; you must not claim that "
        "you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not "
        "required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. 3. This notice may "
        "not be removed or altered from any source distribution."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        'covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of '
        "the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following: The copyright notices in the Software "
        "and this entire statement, including the above license grant, this restriction and the following disclaimer, must be included in all copies of the "
        "Software, in whole or in part, and all derivative works of the Software, unless such copies or derivative works are solely in the form of "
        f"machine-executable object code generated by a source language processor. {_AS_IS}, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS "
        "OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software "
        "dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the "
        "detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to "
        "this software under copyright law."),
    ("Apache-2.0", 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT '
        "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under "
        "the License."),
)

#: Wording of license notices and texts, by license. Names stand without the words that lead to them, so that
#: the required share rests on the name. Long license texts hold their own name; for texts that may stand
#: without it, there is a passage that only they have. A family such as GPL is found beside its version.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *WHOLE_TEXTS,
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License 2.0"),
    ("Apache-2.0", "Apache Software License 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "shall mean the terms and conditions for use, reproduction, and distribution as defined by Sections 1 through 9 of this document"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "MIT License Copyright (c)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "ISC License Copyright (c)"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("BSD", "2-Clause BSD License"),
    ("BSD", "3-Clause BSD License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL", "GNU General Public License"),
    ("GPL-2.0", "GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License v2"),
    ("GPL-2.0", "version 2 of the GNU General Public License"),
    ("GPL-2.0", "GNU GPL version 2"),
    ("GPL-3.0", "GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License v3"),
    ("GPL-3.0", "version 3 of the GNU General Public License"),
    ("GPL-3.0", "GNU GPL version 3"),
    ("LGPL", "GNU Lesser General Public License"),
    ("LGPL", "GNU Library General Public License"),
    ("LGPL", "This license, the Lesser General Public License, applies to some specially designated software packages"),
    ("AGPL", "GNU Affero General Public License"),
    ("MPL-2.0", "Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("EPL", "Eclipse Public License v1.0"),
    ("EPL", "Eclipse Public License v2.0"),
    ("EPL", "Eclipse Public License - v 1.0"),
    ("EPL", "Eclipse Public License - v 2.0"),
    ("EPL", "Eclipse Public License 2.0"),
    ("EPL", "Eclipse Public License, Version"),
    ("EPL", "the accompanying program is provided under the terms of this Eclipse Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC-BY-4.0", "CC BY 4.0"),
    ("CC-BY", "Creative Commons Attribution 4.0 International"),
    ("CC-BY", "Creative Commons Attribution License"),
    ("CC-BY", "Creative Commons Attribution 3.0"),
    ("CC-BY-SA", "Creative Commons Attribution-ShareAlike"),
    ("CC-BY-SA", "Creative Commons Attribution-Share Alike"),
    ("CC-BY-SA", "CC BY-SA 4.0"),
    ("CC-BY-SA", "CC BY-SA 3.0"),
    ("CC-BY-SA", "under CC BY-SA"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC-BY-NC-SA", "CC BY-NC-SA"),
    ("CC-BY-NC-SA", "Creative Commons Attribution-NonCommercial-ShareAlike"),
    ("CC-BY-NC-ND", "CC BY-NC-ND"),
    ("CC-BY-NC-ND", "Creative Commons Attribution-NonCommercial-NoDerivatives"),
    ("CC-BY-ND", "CC BY-ND 4.0"),
    ("CC-BY-ND", "Creative Commons Attribution-NoDerivatives"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("Zlib", "In no event will the authors be held liable for any damages arising from the use of this software"),
    ("GFDL", "GNU Free Documentation License"),
    ("Artistic-2.0", "Artistic License 2.0"),
    *((name, f"SPDX-License-Identifier: {identifier}") for name, identifier in _IDENTIFIERS),
    *((name, f"{lead} {short} License") for name, short in _SHORT_NAMES for lead in ("under the", "of the", "licensed under")),
    *((name, f"{lead} under the {short}") for name, short in _SHORT_NAMES if "PL" in short or short == "Unlicense" for lead in _LEADS),
)


def _with_shingles(texts: DataFrame, text_column: str) -> DataFrame:
    """Add ``_shingles``: hashes of all runs of ``SHINGLE`` words. Rows with fewer words are left out."""
    words = F.split(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"[^\p{L}\p{N}]+")
    hashed = lambda w: F.when(F.size(w) >= SHINGLE, F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])))
    # As the output of a generator, the array is computed once for all filters and windows above it.
    return texts.withColumn("_shingles", F.explode(F.transform(F.array(F.array_remove(words, "")), hashed))).where("_shingles is not null")


def _keys(windows: DataFrame, start: str) -> DataFrame:
    """Add ``key``, one row per band: the smallest hash of the window in the ordering of the band.

    A band turns all hashes by ``_turn`` bits; turns of four bits order a window's hashes independently. Rows
    with turns from 64 on hold the window's first ``STRIDE`` hashes as they are, for the short names.
    """
    turned = lambda h: F.call_function("shiftleft", h, F.col("_turn")).bitwiseOR(F.call_function("shiftrightunsigned", h, 64 - F.col("_turn")))
    smallest = F.least(*[turned(F.get("_shingles", F.col(start) + k)) for k in range(WINDOW)])
    key = F.when(F.col("_turn") < 64, smallest).otherwise(F.get("_shingles", F.col(start) + F.col("_turn") - 64))
    turns = [*range(0, 64, 64 // BANDS), *range(64, 64 + STRIDE)]
    # Never NULL, so that joins need no filter that would compute the key a second time.
    return windows.withColumn("_turn", F.explode(F.array(*map(F.lit, turns)))).withColumn("key", F.coalesce(key, F.lit(0)))


def _template_shingles(spark: SparkSession, templates: tuple[tuple[str, str], ...]) -> DataFrame:
    """``template`` (its number), ``license`` and ``wanted``, all shingles."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(name).alias("license"), F.lit(text).alias("text")) for i, (name, text) in enumerate(templates)]
    listed = spark.range(1).select(F.inline(F.array(*rows))) if rows else spark.createDataFrame([], "template int, license string, text string")
    return materialize(_with_shingles(listed, "text").select("template", "license", F.col("_shingles").alias("wanted")))


def template_keys(known: DataFrame) -> DataFrame:
    """The different keys of every template, with the first window (``part``) that has each.

    These are the minima of all windows, or all shingles of a template that has too few for bands.
    """
    placed = known.withColumn("part", F.explode(F.expr(f"sequence(0, greatest(0, size(wanted) - {WINDOW}))")))
    keys = _keys(placed.withColumnRenamed("wanted", "_shingles"), "part")
    return keys.where((F.size("_shingles") >= FEWEST) == (F.col("_turn") < 64)).where("key <> 0").groupBy("key", "template").agg(F.min("part").alias("part"))


def find_licenses(
    docs: DataFrame,
    templates: tuple[tuple[str, str], ...] = TEMPLATES,
    containment: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Licenses that documents name: id, ``license``, ``containment`` and ``first_word``.

    ``containment`` is the largest share of a template's shingles found at one place, ``first_word`` the
    first such place (words as compared, from 0). Documents without a notice have no row; those with
    several licenses have one row each. NULL and short texts match nothing. Templates need four words.
    Rows that share an id count as one document.
    """
    known = _template_shingles(docs.sparkSession, templates)
    hashed = _with_shingles(docs.select(F.col(id_column).alias("id"), text_column), text_column).drop(text_column)
    windows = hashed.withColumn("_at", F.explode(F.expr(f"sequence(0, size(_shingles) - 1, {STRIDE})")))
    near = _keys(windows, "_at").join(bounded_broadcast(template_keys(known)), "key").join(bounded_broadcast(known), "template")
    begin = F.greatest(F.lit(0), F.col("_at") - F.col("part") - WINDOW)
    around = F.slice("_shingles", begin + 1, F.size("wanted") + 3 * WINDOW)
    shared = F.array_intersect("wanted", around)
    found = near.select("id", "license", (F.size(shared) / F.size(F.array_distinct("wanted"))).alias("share"), (begin + F.array_position(around, F.get(shared, F.lit(0))) - 1).alias("place"))
    return (
        found.where(F.col("share") >= containment)
        .groupBy("id", "license")
        .agg(F.max("share").alias("containment"), F.min("place").cast("int").alias("first_word"))
        .withColumnRenamed("id", id_column)
    )
