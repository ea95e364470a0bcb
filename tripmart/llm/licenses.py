"""Find licence texts and notices by the digest of their canonical form."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.words import id_of, row_key
from tripmart.session import bounded_broadcast

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: SPDX identifiers with short licence texts and the notices that stand for them.
KNOWN_TEXTS = (
    ("MIT", MIT),
    ("MIT", "MIT License\n" + MIT),
    ("MIT", "The MIT License (MIT)\n" + MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", "ISC License\n" + ISC),
    ("ISC", "Licensed under the ISC License."),
    ("0BSD", ISC.replace(", provided that the above copyright notice and this permission notice appear in all copies", "")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)

#: The publisher's address in GNU licences, and those that earlier copies have.
ADDRESS = r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA +02110-1301 +USA"
EARLIER_ADDRESSES = ("59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA")

#: The holder's name in the last condition of BSD licences, in canonical form.
HOLDER_NAME = r"neither the name of .+? nor the names of (its|their) contributors"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"

#: Spellings that mean the same in a licence, and the common one.
EQUIVALENTS = (
    ("licence", "license"),
    ("licences", "licenses"),
    ("licenced", "licensed"),
    ("sublicence", "sublicense"),
    ("owner", "holder"),
    ("owners", "holders"),
    ("authorisation", "authorization"),
    ("authorised", "authorized"),
    ("organisation", "organization"),
    ("noncommercial", "non commercial"),
    ("https", "http"),
)

#: A line such as "Copyright (c) 2020 A. Person" or "All rights reserved."
COPYRIGHT_LINE = r"^[^\p{L}]*(copyright[^\p{L}]*(\(c\)|\d{4}|©)|©|\(c\)[^\p{L}]*\d{4}|all rights reserved)"


def canonical_line(line: Column) -> Column:
    """Lower case, single spaces for punctuation, one spelling; a copyright line is empty."""
    lower = F.lower(line)
    plain = F.trim(F.regexp_replace(lower, r"[^\p{L}\p{N}]+", " "))
    common = plain
    for spelling, usual in EQUIVALENTS:
        common = F.regexp_replace(common, rf"\b{spelling}\b", usual)
    varied = plain.rlike(r"\b(" + "|".join(spelling for spelling, _ in EQUIVALENTS) + r")\b")
    return F.when(lower.rlike(COPYRIGHT_LINE), "").when(varied, common).otherwise(plain)


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text that are not empty."""
    lines = F.transform(F.split(F.coalesce(text.cast("string"), F.lit("")), r"\n"), canonical_line)
    return F.filter(lines, lambda line: line != "")


def digest(canonical: Column) -> Column:
    return F.unhex(F.sha2(canonical.cast("binary"), 256))


def whole_digest(lines: Column) -> Column:
    """Digest of a text's canonical lines; the holder that a BSD licence names does not matter."""
    return digest(F.regexp_replace(F.array_join(lines, " "), HOLDER_NAME, ANY_HOLDER))


def full_texts() -> dict[str, str]:
    """The licence texts that come with this package, by SPDX identifier."""
    files = resources.files(__package__).joinpath("license_texts").iterdir()
    return {file.name.removesuffix(".txt"): file.read_text("utf-8") for file in files if file.name.endswith(".txt")}


def usual_forms(license: str, text: str) -> set[str]:
    """A licence text as projects ship it.

    That is with or without the instructions after its terms, the blank
    copyright line to fill in, the title and numbers of BSD conditions, and with
    any address that its publisher had.
    """
    forms = {text}
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    forms |= {terms, terms + end}
    forms |= {form.replace("Copyright [yyyy] [name of copyright owner]", "") for form in forms}
    forms |= {re.sub(ADDRESS, address, form) for form in forms for address in EARLIER_ADDRESSES}
    if license.startswith("BSD"):
        regents = re.sub(r"COPYRIGHT\s+HOLDERS?\s+(AND|OR)", r"REGENTS \1", text)
        forms |= {re.sub(r"(?m)^ *\d\. ", "", form) for form in forms | {regents}} | {regents}
        n = license[4]
        titles = (f"BSD {n}-Clause License", f"The {n}-Clause BSD License", f"BSD-{n}-Clause")
        forms |= {f"{title}\n{form}" for form in forms for title in titles}
    return forms


def known_licenses(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """``license`` and ``digest`` of each known text, one row per digest.

    Without ``texts``, these are :data:`KNOWN_TEXTS` and :func:`full_texts` in
    their usual forms.
    """
    if texts is None:
        full = [(license, form) for license, text in sorted(full_texts().items()) for form in sorted(usual_forms(license, text))]
        texts = (*KNOWN_TEXTS, *full)
    rows = spark.createDataFrame(list(texts), "license string, text string")
    whole = whole_digest(canonical_lines(F.col("text")))
    return rows.groupBy(whole.alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of every row of ``docs(doc_id, text)``.

    Gives ``doc_id``, ``license`` (the licence whose text the whole document
    is, else null) and ``notices`` (licences of which a single line is a known
    notice or text in full; sorted, each once). Case, punctuation, line breaks,
    copyright lines, the holder that a BSD licence names and equivalent
    spellings do not matter; any other difference does. Null and empty texts have none; repeated rows each get
    their row. ``known`` has one row per ``digest``, as from
    :func:`known_licenses`.

    Documents never move: only digests meet the known ones, and only the
    matches are grouped and joined back.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    keys = ["key_id", "key_text"]
    lines = docs.select(*row_key(), canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    whole = F.struct(F.lit(True).alias("whole"), whole_digest(F.col("lines")).alias("digest"))
    single = F.transform("lines", lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")))
    parts = lines.select(*keys, F.inline(F.concat(F.array(whole), single)))
    found = parts.join(bounded_broadcast(known.select("digest", "license")), "digest").groupBy(*keys).agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )
    return docs.select(*row_key()).join(found, keys, "left").select(
        id_of().alias("doc_id"), "license", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
