"""Finding the licence of every file of a source tree.

A notice is recognised by the TF-IDF cosine between a stretch of text and
known licence notices, or read from an SPDX line.  Files without a notice of their own inherit the licence
of the nearest directory above them that holds a licence file, even if that
licence is unknown.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from orderlake.llm.stored import stored

#: Short notices and opening sentences that identify common licences.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation, either version 3 of the License, or any later version",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License",
    ],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
        'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT"). ANY USE, '
        "REPRODUCTION OR DISTRIBUTION OF THE PROGRAM CONSTITUTES RECIPIENT'S ACCEPTANCE OF THIS AGREEMENT.",
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "Proprietary": ["All rights reserved."],
}
WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE '
    "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR "
    "COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR "
    "OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
#: Standard notices by paragraph.  They are known by their first paragraph, and as a whole where no blank line parts them.
STANDARD = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        WARRANTY,
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at",
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
        "specific language governing permissions and limitations under the License.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.",
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
        "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
        "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
        "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
        "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
        "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
        "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL '
        "IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, "
        "INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN "
        "ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF "
        "THIS SOFTWARE.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or "
        "as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and '
        "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software "
        "is furnished to do so, all subject to the following:",
    ],
    "MPL-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not use this "
        "file except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."
    ],
}
#: Words around a title in a sentence.
SENTENCE = frozenset(["this", "project", "is", "licensed", "under", "the"])
#: A title counts only with all of its own words, as it has few.
TITLES = {
    "MIT": ["MIT License", "The MIT License (MIT)"],
    "Apache-2.0": ["Apache License Version 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "ISC": ["ISC License"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
    "EPL-2.0": ["Eclipse Public License v 2.0", "Eclipse Public License 2.0"],
    "BSL-1.0": ["Boost Software License Version 1.0", "Boost Software License Version 1.0 August 17th, 2003"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International", "Attribution 4.0 International"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International", "Attribution-NonCommercial 4.0 International"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}
for _name, _title, _version, _date in [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]:
    TITLES[_name] = [f"{_title} Version {_version}", f"{_title} Version {_version}, {_date}"]
    STANDARD[_name] = [
        f"This program is free software: you can redistribute it and/or modify it under the terms of the {_title} as published "
        f"by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
        f"warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {_title} for more details.",
        f"You should have received a copy of the {_title} along with this program. If not, see <https://www.gnu.org/licenses/>.",
    ]
    NOTICES.setdefault(_name, [f"This work is licensed under the {_title}, version {_version}."])
for _name, _paragraphs in STANDARD.items():
    NOTICES.setdefault(_name, []).extend([_paragraphs[0], " ".join(_paragraphs)])
for _titles in TITLES.values():
    _titles.append(f"This project is licensed under the {_titles[0]}")

#: What a licence file gives whose text is no known notice.
UNKNOWN = "unknown"
#: Names of files that license the directory they lie in.
LICENCE_FILE = r"(?i)(^|/)((?:un)?licen[cs]e|copying|notice)([._-][^/]*)?$"
#: Those that do so whatever they say: neither notices of attribution nor program code.
SURE_LICENCE_FILE = (
    r"(?i)(^|/)((?:un)?licen[cs]e|copying)(?![^/]*\.(py|pyi|jsx?|tsx?|go|java|kt|scala|cs|c|cc|cpp|h|hpp|rb|rs|php|swift|sh|css|json|ya?ml|xml)$)"
    r"([._-][^/]*)?$"
)
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]*[A-Za-z0-9.+)])", re.IGNORECASE)
#: A blank line, which may hold comment marks.
BLANK = re.compile(r"\n(?:[^\w\n]*\n)+")
#: A line that names the holder of the rights, which differs from file to file.
HOLDER = re.compile(r"copyright\s*(?:\(c\)|©|[\d\[<{])|^\W*\(c\)\s|©", re.IGNORECASE)
WORD = re.compile(r"[a-z0-9]+")
LEAST_COSINE = 0.8


def words(text: str) -> list[str]:
    return WORD.findall(text.lower())


def spdx_name(expression: str) -> str:
    """An SPDX expression with the names used here, which leave out later versions and BSD clauses."""
    expression = re.sub(r"(?<=\d)(?:-only|-or-later|\+)(?![\w-])", "", " ".join(expression.split()))
    return re.sub(r"\bBSD-[23]-Clause(?![\w-])", "BSD", expression)


VOCABULARY = frozenset(word for known in (NOTICES, TITLES) for notices in known.values() for notice in notices for word in words(notice))


class NoticeMatcher:
    """Sparse TF-IDF vectors of the known notices, and their cosine with stretches of text.

    ``documents`` and ``holding`` give, over a whole corpus, the number of texts
    and how many hold each word of the notices.  Words of no notice weigh as
    much as a word that a single text holds.
    """

    def __init__(self, documents: int, holding: dict[str, int]):
        self.rarest = math.log(1 + documents)
        self.idf = {word: math.log((1 + documents) / max(1, holding.get(word, 0))) + 1e-3 for word in VOCABULARY}
        self.entries: dict[str, list[tuple[int, float]]] = {}
        self.names: list[str] = []
        self.titles: list[tuple[int, frozenset[str]]] = []
        for known in (NOTICES, TITLES):
            for name, notice in ((name, notice) for name, notices in known.items() for notice in notices):
                if known is TITLES:
                    self.titles.append((len(self.names), frozenset(words(notice)) - SENTENCE))
                weights = {w: n * self.idf[w] for w, n in Counter(words(notice)).items()}
                norm = math.sqrt(sum(x * x for x in weights.values()))
                for word, weight in weights.items():
                    self.entries.setdefault(word, []).append((len(self.names), weight / norm))
                self.names.append(name)

    def best(self, stretch: str) -> tuple[float, str | None]:
        """Cosine and name of the closest notice."""
        counts = Counter(words(stretch))
        dots = [0.0] * len(self.names)
        square = 0.0
        for word, n in counts.items():
            weight = n * self.idf.get(word, self.rarest)
            square += weight * weight
            for k, own in self.entries.get(word, ()):
                dots[k] += weight * own
        for k, needed in self.titles:
            if dots[k] and not needed <= counts.keys():
                dots[k] = 0.0
        cosine, k = max(zip(dots, range(len(dots), 0, -1)))
        return (cosine / math.sqrt(square), self.names[len(dots) - k]) if cosine else (0.0, None)

    def licence(self, text: str) -> tuple[float, str | None]:
        """The first SPDX line, or the closest notice among all lines and paragraphs of a text.

        Ties go to the first.  Reserved rights count only without another notice,
        as many licences begin with them.
        """
        if declared := SPDX.search(text):
            return 1.0, spdx_name(declared[1])
        found, reserved = (0.0, None), (0.0, None)
        for block in BLANK.split(text):
            if not HINT.search(block):
                continue
            lines = block.split("\n")
            rest = [line for line in lines if not HOLDER.search(line)]
            for stretch in [*lines, " ".join(rest)] if len(lines) > 1 else lines:
                if HINT.search(stretch):
                    match = self.best(stretch)
                    if match[1] == "Proprietary":
                        reserved = max(reserved, match)
                    elif match[0] > found[0] + 1e-9:
                        found = match
        return next((match for match in (found, reserved) if match[0] >= LEAST_COSINE), (0.0, None))


#: Every known notice has one of these; other stretches can't be close to any.
HINT = re.compile(r"licen|permission|permitted|redistribut|public domain|rights reserved|cc0", re.IGNORECASE)


def learn_weights(files: DataFrame, text_col: str = "text") -> NoticeMatcher:
    """Count over all texts how many hold each word of the notices."""

    @pandas_udf(ArrayType(StringType()))
    def held(texts: pd.Series) -> pd.Series:
        return texts.fillna("").map(lambda text: [*sorted(VOCABULARY.intersection(words(text))), ""])

    counts = files.select(F.explode(held(F.col(text_col))).alias("word")).groupBy("word").count().collect()
    holding = {row["word"]: row["count"] for row in counts}
    return NoticeMatcher(holding.pop("", 0), holding)


def file_licences(files: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """The licence of every file: ``path_col``, ``licence``, ``cosine`` and ``licensed_by``.

    ``licensed_by`` is the file's own path, or the directory whose licence file
    covers it, or null with a null ``licence``.  A licence file without a known
    notice has and gives the licence ``unknown``, with a cosine of 0.  A directory with licence
    files of several licences gives them all, in order of their names and joined by
    commas, with the least of their cosines.  Null texts hold no
    notice, null paths have no directory, and repeated rows are kept.  Other
    columns are ignored.
    """
    matcher = learn_weights(files, text_col)

    @pandas_udf("struct<cosine:double,licence:string>")
    def own_licence(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([matcher.licence(text) for text in texts.fillna("")], columns=["cosine", "licence"])

    directory = F.regexp_replace(F.regexp_replace("path", "[^/]*$", ""), "/+$", "")
    own = files.select(F.col(path_col).alias("path"), own_licence(F.col(text_col)).alias("own"))
    unknown = F.when(F.col("path").rlike(SURE_LICENCE_FILE), F.lit(UNKNOWN))
    own = own.select("path", "own.*").withColumn("licence", F.coalesce("licence", unknown))
    own = stored(own.withColumn("directory", directory), "own-licences")

    licensing = own.where("licence is not null").where(F.col("path").rlike(LICENCE_FILE))
    best = licensing.groupBy("directory", "licence").agg(F.max("cosine").alias("cosine"))
    names = F.array_join(F.array_sort(F.collect_list("licence")), ", ")
    covers = best.groupBy("directory").agg(F.struct(F.min("cosine").alias("cosine"), names.alias("licence")).alias("given"))
    # directories are joined instead of files, so a crowded one counts once
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    inside = own.where("licence is null and directory is not null").select("directory").distinct()
    pairs = inside.select(F.col("directory").alias("inner"), F.explode(F.array_distinct(above)).alias("directory"))
    nearest = pairs.join(covers, "directory").groupBy("inner").agg(
        F.max_by(F.struct("given", "directory"), F.length("directory")).alias("nearest")
    )
    inherits = F.when(F.col("licence").isNull(), F.col("directory"))
    joined = own.join(nearest, inherits == F.col("inner"), "left")
    return joined.select(
        F.col("path").alias(path_col),
        F.coalesce("licence", "nearest.given.licence").alias("licence"),
        F.when(F.col("licence").isNotNull(), F.col("cosine")).otherwise(F.col("nearest.given.cosine")).alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("nearest.directory")).alias("licensed_by"),
    )
