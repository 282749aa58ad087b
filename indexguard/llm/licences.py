"""Licence texts and notices by digest.

A text is brought to a canonical form: letter case, punctuation, white space, copyright
lines, list marks and equivalent spellings don't count. Its digest is then looked up among
the digests of known licences. Whole texts are looked up, and so is each of their paragraphs
and lines, for licences that stand within other text.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings with one meaning in licences, in canonical form.
SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub licence": "sublicense",
    "sub license": "sublicense", "noncommercial": "non commercial", "organisation": "organization",
    "favour": "favor", "fulfil": "fulfill", "judgement": "judgment", "merchantibility": "merchantability",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners", "v2": "version 2", "v3": "version 3",
}

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_NOTICE = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software."""
MIT_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TEXT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
ISC_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:"""
BSD_SOURCE = """1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer."""
BSD_BINARY = """2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
BSD_WARRANTY = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
APACHE_ADDRESS = "http://www.apache.org/licenses/LICENSE-2.0"
APACHE_WARRANTY = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License
for the specific language governing permissions and limitations under the License."""
GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version."""

TERMS_END = "END OF TERMS AND CONDITIONS"


def joined(title: str, *paragraphs: str) -> tuple[str, ...]:
    """A licence of some paragraphs as it is found: with and without its title and the reservation of rights."""
    text = "\n\n".join(paragraphs)
    reserved = f"All rights reserved.\n\n{text}"
    return text, f"{title}\n\n{text}", reserved, f"{title}\n\n{reserved}"


def complete_texts() -> dict[str, tuple[str, ...]]:
    """The long licences, each also without the advice on its use that follows the terms."""
    texts = {}
    for file in files(__package__).joinpath("licence_texts").iterdir():
        text = file.read_text(encoding="utf-8")
        terms, end, _ = text.partition(TERMS_END)
        texts[file.name.removesuffix(".txt")] = (text, terms, terms + end) if end else (text,)
    return texts


# Known licences (SPDX identifiers) and the texts and notices that name them.
NOTICES = {
    "MIT": (
        "\n\n".join(("MIT License", MIT_GRANT, MIT_NOTICE, MIT_WARRANTY)), "\n\n".join((MIT_GRANT, MIT_NOTICE, MIT_WARRANTY)),
        MIT_GRANT, "Released under the MIT License", "Licensed under the MIT License", "SPDX-License-Identifier: MIT",
    ),
    "Apache-2.0": (
        APACHE_HEADER, f"{APACHE_HEADER} {APACHE_ADDRESS}", f"{APACHE_HEADER} {APACHE_ADDRESS} {APACHE_WARRANTY}",
        "Licensed under the Apache License, Version 2.0", "Released under the Apache License, Version 2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "GPL-3.0": (
        GPL_HEADER, "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3", "Licensed under the GPL v3",
        "SPDX-License-Identifier: GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "BSD-2-Clause": joined("BSD 2-Clause License", BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_WARRANTY),
    "BSD-3-Clause": joined("BSD 3-Clause License", BSD_GRANT, BSD_SOURCE, BSD_BINARY, BSD_NAMES, BSD_WARRANTY),
    "ISC": (*joined("ISC License", ISC_TEXT, ISC_WARRANTY), ISC_TEXT, "Licensed under the ISC License", "SPDX-License-Identifier: ISC"),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0", "This work is licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0", "This work is licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC0-1.0": ("Released under CC0 1.0", "Licensed under CC0 1.0", "Dedicated to the public domain under CC0 1.0"),
}
COMPLETE = complete_texts()
KNOWN = {name: (*COMPLETE.get(name, ()), *NOTICES.get(name, ())) for name in sorted({*COMPLETE, *NOTICES})}


def canonical(text: Column) -> Column:
    """The words that count, separated by single spaces."""
    lines = F.regexp_replace(F.lower(text), r"(?m)^[\s\W]*(?:copyright|\(c\)|©)\s*(?:\(c\)|©|[0-9]).*$", " ")
    marks = F.regexp_replace(lines, r"(?m)^\s*(?:[*#/;-]+|\(?(?:[0-9]{1,2}|[a-z])[.)])\s+", " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(marks, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {common} "))
    return F.trim(words)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licences(like: DataFrame, catalogue: dict[str, tuple[str, ...]] = KNOWN) -> DataFrame:
    """The ``digest`` of every known text with its ``licence``."""
    rows = [(name, text) for name, own in catalogue.items() for text in own]
    table = like.sparkSession.createDataFrame(rows, "licence string, text string")
    return table.select(digest(F.col("text")).alias("digest"), "licence").dropDuplicates(["digest"])


def licence_finds(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", catalogue: dict[str, tuple[str, ...]] = KNOWN
) -> DataFrame:
    """One row per document: its id, ``whole`` (the licence that its entire text is, or null),
    ``licences`` (all that it holds, in order of name) and ``notices`` (how many of its parts matched).

    Texts, paragraphs and lines are hash-joined to the catalogue, which is a fixed list and
    hence broadcast. Only matches are shuffled. Null and empty texts hold no licence. Rows
    that share an id are one document.
    """
    known = F.broadcast(known_licences(docs, catalogue))
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    paragraphs, lines = F.split("text", r"\n\s*\n"), F.split("text", "\n")
    parts = F.array_distinct(F.concat(F.array("text"), paragraphs, lines))
    found = (
        texts.select("id", F.posexplode(parts).alias("place", "part"))
        .select("id", (F.col("place") == 0).alias("entire"), digest(F.col("part")).alias("digest"))
        .join(known, "digest")
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("entire"), F.col("licence"))).alias("whole"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.count("*").alias("notices"),
        )
        .withColumnRenamed("id", "found_id")
    )
    every = texts.select("id").distinct()
    return every.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left").select(
        F.col("id").alias(id_column), "whole", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("notices", F.lit(0)).alias("notices"),
    )
