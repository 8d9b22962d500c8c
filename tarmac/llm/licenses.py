"""Finds known licence texts by the digest of their canonical form, with SQL functions only.

Case, punctuation, spacing, copyright lines and equivalent spellings don't
change a licence, so they are normalised away before hashing; what remains must
be the whole of a known text. A document is looked up as a whole and line by
line, which finds one-line licence notices inside other text.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence, and the one that is kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense",
    "merchantibility": "merchantability", "non infringement": "noninfringement", "organisation": "organization",
    "acknowledgement": "acknowledgment", "per cent": "percent", "whilst": "while", "favour": "favor",
    "v": "version", "https": "http",
}

#: SPDX identifiers and the names that notices use for them.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL version 2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL version 3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
}

#: Sentences that put a text under a licence.
NOTICES = ["Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}",
           "This work is licensed under {}", "This work is licensed under the {}", "Distributed under the {}",
           "SPDX-License-Identifier: {}"]

#: Whole licence texts without their copyright lines. The longer ones are in the folder license_texts.
LICENSE_TEXTS = {
    "MIT": """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """ISC License

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
}
LICENSE_TEXTS["BSD-3-Clause"] = LICENSE_TEXTS["BSD-2-Clause"].replace("THIS SOFTWARE IS PROVIDED", """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED""")
LICENSE_TEXTS |= {spdx: files("tarmac.llm").joinpath("license_texts", f"{spdx}.txt").read_text("utf-8")
                  for spdx in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC0-1.0")}

#: Title lines that copies of a licence have or leave out; more than one where titles differ.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
}
#: Ends the terms; what follows says how to apply the licence and is often left out.
_END = "END OF TERMS AND CONDITIONS"

#: Words that follow "copyright" or "(c)" inside the terms. A line that only happens to start there stays, so that
#: line breaks can fall anywhere.
_TERMS = ("and|are|disclaimer|doctrines|holders?|if|interest|laws?|licenses?|notices?|on|owners?|ownership|permission|"
          "statement|the software|treaty|under|you")
_COPYRIGHT_LINE = (rf"(?m)^[ \t]*(?:(?:copyright(?![a-z.,\"-])|\(c\))(?!\s+(?:{_TERMS})\b)[^\n]*|©[^\n]*|"
                   r"all rights reserved\.?[ \t\r]*)$")


def _respell(text: Column, spellings: dict[str, str]) -> Column:
    for spelling, kept in spellings.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {kept} "))
    return text


def canonical_lines(text: Column) -> Column:
    """The text in canonical form, its line breaks kept: words in lower case, each between spaces."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, "")
    out = F.concat(F.lit(" "), F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), F.lit(" "))
    return _respell(F.replace(out, F.lit("\n"), F.lit(" \n ")), EQUIVALENT_SPELLINGS)


def _digest(canonical: Column) -> Column:
    # Spellings of two words can have a line break between them.
    joined = _respell(F.regexp_replace(canonical, r"\s+", " "), {k: v for k, v in EQUIVALENT_SPELLINGS.items() if " " in k})
    return F.sha2(F.trim(joined), 256)


def license_variants(spdx: str) -> list[str]:
    """A licence's text under each of its titles and under none, with and without what follows the terms."""
    text = LICENSE_TEXTS[spdx]
    for title in TITLES[spdx]:
        text = re.sub(r"\s*" + r"\s+".join(map(re.escape, title.split())) + r"[ \t]*\n[\s=]*\n?", "", text, count=1)
    bodies = {text: None, text.partition(_END)[0] + _END if _END in text else text: None,
              text.partition(_END)[0]: None}
    return [f"{title}\n{body}" for body in bodies for title in ("", *TITLES[spdx])]


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, text): the built-in licence texts and one-line notices."""
    known = [(spdx, text) for spdx in LICENSE_TEXTS for text in license_variants(spdx)]
    known += [(spdx, notice.format(name)) for spdx, names in LICENSE_NAMES.items() for name in names for notice in NOTICES]
    return spark.range(1).select(F.inline(F.array(*[F.struct(F.lit(spdx).alias("license"), F.lit(text).alias("text"))
                                                    for spdx, text in known])))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, license, line): every known licence that a document is or has as a line.

    ``known`` holds (license, text). ``line`` counts from 1 and is null where
    the whole document is the licence. Null and empty texts match nothing, as do
    known texts without a letter or digit. A text known under several names is
    reported once under each.
    """
    digests = (known.select("license", _digest(canonical_lines(F.col("text"))).alias("digest"))
               .where(F.col("digest") != F.sha2(F.lit(""), 256)).distinct())
    canonical = docs.select("doc_id", canonical_lines(F.col("text")).alias("canonical")).where("canonical is not null")
    lines = F.transform(F.split("canonical", "\n"), lambda line: F.sha2(F.trim(line), 256))
    parts = canonical.select("doc_id", F.posexplode(F.concat(F.array(_digest(F.col("canonical"))), lines)).alias("line", "digest"))
    found = parts.join(digests, "digest")
    # A one-line document is its own only line; it counts once, as a whole.
    return found.groupBy("doc_id", "license", "digest").agg(
        F.when(F.min("line") > 0, F.min("line")).alias("line")).select("doc_id", "license", "line")
