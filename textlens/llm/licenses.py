"""Finding known licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names that notices call each licence by.
LICENSE_NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0"),
    "MIT": ("MIT License", "MIT"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "BSD-3-Clause"),
    "ISC": ("ISC License", "ISC"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "MPL-2.0"),
    "GPL-2.0": ("GNU General Public License, Version 2", "GNU GPL v2", "GPLv2", "GPL-2.0", "GPL-2.0-only"),
    "GPL-3.0": ("GNU General Public License, Version 3", "GNU GPL v3", "GPLv3", "GPL-3.0", "GPL-3.0-only"),
    "LGPL-3.0": ("GNU Lesser General Public License, Version 3", "GNU LGPL v3", "LGPLv3", "LGPL-3.0"),
    "AGPL-3.0": ("GNU Affero General Public License, Version 3", "GNU AGPL v3", "AGPLv3", "AGPL-3.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-NC-SA-4.0": ("CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC-BY-NC-ND-4.0": ("CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
}

# Short texts and notices, without headings.
LICENSE_TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
    "Apache-2.0": """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
""",
    "BSD-2-Clause": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
""",
    "BSD-3-Clause": """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
""",
}

# Where the text begins after its heading, for those in the folder license_texts.
LONG_TEXTS = {
    "Apache-2.0": "TERMS AND CONDITIONS FOR USE",
    "GPL-2.0": "Everyone is permitted",
    "GPL-3.0": "Everyone is permitted",
    "LGPL-3.0": "Everyone is permitted",
    "MPL-2.0": "1. Definitions",
    "CC0-1.0": "CREATIVE COMMONS CORPORATION",
}
LAST_WORDS = "END OF TERMS AND CONDITIONS"

RESERVED = "All rights reserved."

# A copyright line, not a line of running text that happens to start with the word.
RUNNING_TEXT = (
    "holders?|owners?|ownership|notices?|laws?|licen[cs]es?|permission|statement|treaty|interest|disclaimer|doctrines"
    "|like|line|patent|and|or|on|if|are|also|those|the (?:software|library|program)"
)
COPYRIGHT_LINE = rf"(?m)^\W*(?:copyright\b(?!\W*(?:{RUNNING_TEXT})\b)|\(c\)\W*(?:copyright|\d{{4}})|©).*$"

# Spellings that mean the same, applied in this order to lower-case words
# separated by single spaces.
EQUIVALENT_SPELLINGS = (
    (r"\blicence(s|d|e)?\b", "license$1"),
    (r"\bsub license", "sublicense"),
    (r"\bnon (commercial|infringement)\b", "non$1"),
    (r"\bhttps?\b", "http"),
    (r"\bversion (\d)", "v$1"),
    (r"\bv (\d)", "v$1"),
    (r"\bspdx license identifier\b", "under"),
    (r"^(this|the) (work|software|project|program|file|document|text|content|code) is ", ""),
    (r"^(dual )?(licensed|released|distributed|published|available|provided) (under|by) (the )?(terms of (the )?)?", "under "),
    (r"^under the ", "under "),
    (r"\bneither the name of .{1,100}? nor the names of (its|the) contributors\b", "neither the name of the copyright holder nor the names of its contributors"),
)

# Every known text holds one of these, in any spelling.
MARKERS = ("licen", "permission", "rights", "redistribution")


def canonical(text: Column) -> Column:
    """A text without differences that do not matter: case, punctuation, white
    space, copyright lines and equivalent spellings."""
    plain = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    for pattern, spelling in EQUIVALENT_SPELLINGS:
        plain = F.regexp_replace(plain, pattern, spelling)
    return plain


def with_headings(license_id: str, text: str) -> Iterator[str]:
    """A short text as files hold it: with and without a heading, "All rights
    reserved" and numbers before its conditions."""
    names = LICENSE_NAMES.get(license_id, ())
    headings = ["", *names, *(f"The {name}" for name in names), *(f"{the}{name} ({license_id})" for the in ("", "The ") for name in names)]
    for body in {text, re.sub(r"(?m)^\d\. ", "", text)}:
        for heading in headings:
            yield f"{heading}\n{body}"
            yield f"{heading}\n{RESERVED}\n{body}"


def long_texts() -> Iterator[tuple[str, str]]:
    """The long texts, with and without their heading and what follows their terms."""
    for license_id, first_words in LONG_TEXTS.items():
        text = files(__package__).joinpath("license_texts", f"{license_id}.txt").read_text("utf-8")
        for part in (text, text[text.index(first_words) :]):
            yield license_id, part
            if LAST_WORDS in part:
                yield license_id, part[: part.index(LAST_WORDS)]
                yield license_id, part[: part.index(LAST_WORDS) + len(LAST_WORDS)]


def known_licenses(spark, names: Mapping[str, tuple[str, ...]] = LICENSE_NAMES, texts: Mapping[str, str] = LICENSE_TEXTS) -> DataFrame:
    """``license_id, digest`` of every known text and of the notices that name a licence."""
    rows = [(license_id, version) for license_id, text in texts.items() for version in with_headings(license_id, text)]
    rows += long_texts()
    rows += [(license_id, f"Licensed under the {name}.") for license_id, known in names.items() for name in known]
    rows.append(("LicenseRef-All-Rights-Reserved", RESERVED))
    return spark.createDataFrame(rows, "license_id string, text string").select("license_id", F.md5(canonical(F.col("text"))).alias("digest")).distinct()


def license_scan(documents: DataFrame, licenses: DataFrame) -> DataFrame:
    """Every document's licences: ``doc_id``, ``document_license`` (if its entire
    text is a known one), and ``notices``, the sorted ids of the licences that
    one of its lines is a notice of.

    A text is known by the digest of its entire canonical form, so a licence
    quoted within a line does not count. ``licenses`` is a table as made by
    :func:`known_licenses`; its size is that of the list of known texts. Null
    and empty texts have no licence.
    """
    text = F.col("text")
    marked = F.lower(text).rlike("|".join(MARKERS))
    whole = F.array(F.struct(F.lit(True).alias("whole"), text.alias("part")))
    lines = F.filter(F.split(text, "\n"), lambda line: F.lower(line).rlike("|".join(MARKERS)))
    parts = F.concat(whole, F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part"))))
    units = documents.where(marked).select("doc_id", F.inline(parts)).select("doc_id", "whole", F.md5(canonical(F.col("part"))).alias("digest"))
    found = units.join(F.broadcast(licenses), "digest").groupBy("doc_id").agg(
        F.min(F.when(F.col("whole"), F.col("license_id"))).alias("document_license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license_id")))).alias("notices"),
    )
    empty = F.array().cast("array<string>")
    return documents.select("doc_id").join(found, "doc_id", "left").withColumn("notices", F.coalesce("notices", empty))
