"""Recognise licences by their sentences.

Texts are normalised to lower-case words with marks where sentences and lines
start and end. Known licence sentences are looked up between marks and mapped to their
identifiers; notices are wrapped, stand in code comments, and have colons or
"v. 2.0" inside, so a known sentence may hold marks itself. A licence is an ordered rule of identifiers; it
is found where a text has them in that order, with any other text between them.

Covered, by name, short notice, SPDX mark or full text: MIT, ISC, 0BSD, BSD-2-Clause,
BSD-3-Clause, Apache-2.0, Zlib, BSL-1.0, Unlicense, CC0-1.0, the other Creative
Commons 4.0 licences, GPL-1.0 to 3.0, LGPL-2.0 to 3.0, AGPL-3.0, MPL-2.0,
EPL-1.0, EPL-2.0 and BUSL-1.1; also "all rights reserved". Other licences are
not recognised. The full GNU texts end with a sample notice, so their "or
later" form is reported too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _named(*names: str) -> list[str]:
    """Sentences that put a work under a licence by its name."""
    subjects = ["", *(f"this {x} is " for x in ("work", "project", "software", "program", "library", "file", "code"))]
    return [f"{x}{verb} under {name}" for x in subjects for verb in ("licensed", "released", "distributed") for name in names]


def _gnu(name: str, version: str, later: bool) -> list[str]:
    """The notice of the GNU licences, from its start or from after "... is free software:"."""
    free = f"you can redistribute it and or modify it under the terms of the gnu {name}"
    by = "as published by the free software foundation"
    ends = ([f"{by} either version {version}{of} or at your option any later version" for of in (" of the license", "")] if later
            else [f"version {version} {by}", f"{by} version {version}", f"{by} version {version} of the license"])
    return [f"{start}{free} {end}" for start in ("", "this program is free software ", "this library is free software ") for end in ends]


def _eclipse(version: str, address: str) -> list[str]:
    start = f"this program and the accompanying materials are made available under the terms of the eclipse public license {version} which"
    return [f"{start} {x}is available at {address}" for x in ("", "accompanies this distribution and ")]


_GNU = [("GPL", "general public license", "1", "version 1 february 1989"), ("GPL", "general public license", "2", "version 2 june 1991"),
        ("GPL", "general public license", "3", "version 3 29 june 2007"), ("LGPL", "library general public license", "2", "version 2 june 1991"),
        ("LGPL", "lesser general public license", "2 1", "version 2 1 february 1999"), ("LGPL", "lesser general public license", "3", "version 3 29 june 2007"),
        ("AGPL", "affero general public license", "3", "version 3 19 november 2007")]
_HOLDER = "the copyright holder"
_CC = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives",
       "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives"}

#: Known sentences, normalised: lower-case words and numbers, joined by one space.
SENTENCES = {
    "mit-named": ["mit license", "the mit license", "the mit license mit", *_named("the mit license", "the mit license mit")],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "apache-named": _named("the apache license version 2 0", "the apache license version 2 0 the license", "the apache license 2 0"),
    "apache-text": ["license shall mean the terms and conditions for use reproduction and distribution as defined by sections 1 through 9 of this document"],
    "apache-use": ["you may not use this file except in compliance with the license"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-names": [f"neither the name of {_HOLDER} nor the names of {x}contributors may be used to endorse or promote products derived from this software without specific prior written permission"
                  for x in ("its ", "")],
    "mpl-terms": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "mpl-text": ["mozilla public license version 2 0", *_named("the mozilla public license version 2 0", "the mozilla public license 2 0")],
    "isc-grant": [f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted provided that "
                  "the above copyright notice and this permission notice appear in all copies" for x in ("", "or ")] + _named("the isc license"),
    "0bsd-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "zlib-grant": ["permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it "
                   "freely subject to the following restrictions", *_named("the zlib license")],
    "boost-text": ["boost software license version 1 0 august 17th 2003", *_named("the boost software license version 1 0")],
    "unlicense-text": ["this is free and unencumbered software released into the public domain", *_named("the unlicense")],
    "cc0-text": ["cc0 1 0 universal", "creative commons cc0 1 0 universal", *_named("cc0 1 0", "cc0 1 0 universal")],
    "epl1-text": ["eclipse public license v 1 0", *_eclipse("v1 0", "http www eclipse org legal epl v10 html"), *_named("the eclipse public license v1 0", "the eclipse public license 1 0")],
    "epl2-text": ["eclipse public license v 2 0", *_eclipse("2 0", "https www eclipse org legal epl 2 0"), *_eclipse("v2 0", "https www eclipse org legal epl v20 html"),
                  *_named("the eclipse public license v2 0", "the eclipse public license 2 0")],
    "busl-text": ["business source license 1 1", *_named("the business source license 1 1")],
    "reserved": ["all rights reserved"],
}
for _code, _name, _version, _title in _GNU:
    _id = f"{_code}{_version}".lower().replace(" ", ".")
    SENTENCES[f"{_id}-text"] = [f"gnu {_name} {_title}", *_gnu(_name, _version, later=False), *_named(f"the gnu {_name} version {_version}", f"the gnu {_name} v{_version}")]
    SENTENCES[f"{_id}-later"] = _gnu(_name, _version, later=True)
for _code, _name in _CC.items():
    _titles = [f"{x}{_name} 4 0 international" for x in ("", "creative commons ")]
    SENTENCES[f"cc-{_code.lower()}"] = [*(f"{x} public license" for x in _titles), *_named(f"cc {_code.lower().replace('-', ' ')} 4 0", f"a {_titles[1]} license", f"the {_titles[1]} license")]

#: Licences and their sentences in order. Where one rule holds another's sentences, both are reported.
RULES = [
    ("MIT", ["mit-named"]), ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-named"]),
    *((f"{code}-{v}{end}", [f"{code.lower()}{version.replace(' ', '.')}-{kind}"]) for code, _, version, _ in _GNU
      for v in [version.replace(" ", ".") if " " in version else f"{version}.0"] for end, kind in (("", "text"), ("-or-later", "later"))),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl-terms"]), ("MPL-2.0", ["mpl-text"]), ("Apache-2.0", ["apache-text"]),
    ("ISC", ["isc-grant"]), ("0BSD", ["0bsd-grant"]), ("Zlib", ["zlib-grant"]), ("BSL-1.0", ["boost-text"]), ("Unlicense", ["unlicense-text"]), ("CC0-1.0", ["cc0-text"]),
    ("EPL-1.0", ["epl1-text"]), ("EPL-2.0", ["epl2-text"]), ("BUSL-1.1", ["busl-text"]),
    *((f"CC-{code}-4.0", [f"cc-{code.lower()}"]) for code in _CC),
    ("all-rights-reserved", ["reserved"]),
]
# The machine-readable mark of source files names a licence as the rules do.
for _name in dict.fromkeys(name for name, _ in RULES[:-1]):
    SENTENCES[f"spdx-{_name.lower()}"] = [f"spdx license identifier {_name.lower().replace('-', ' ').replace('.', ' ')}"]
    RULES.append((_name, [f"spdx-{_name.lower()}"]))


def normalise(text: Column) -> Column:
    """Lower-case words and numbers, joined by "|" where a sentence or line ends and by a space elsewhere."""
    ends = F.regexp_replace(F.translate(F.lower(text), "|", " "), r"\v|[.:;!?](?=\s)", "|")
    words = F.regexp_replace(F.concat(F.lit("|"), ends, F.lit("|")), r"[^\p{L}\p{N}|]+", " ")
    return F.regexp_replace(words, r" ?\|[ |]*", "|")


def license_sentences(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    known = F.create_map(*(F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (form, name)))
    longest_first = sorted((form for forms in SENTENCES.values() for form in forms), key=len, reverse=True)
    pattern = r"\|(?:" + "|".join(form.replace(" ", "[ |]") for form in longest_first) + r")(?=\|)"
    # The BSD licence names its own holder.
    pattern = pattern.replace(_HOLDER.replace(" ", "[ |]"), "[^|]{1,100}(?:[|][^|]{1,100})?")
    plain = lambda x: F.regexp_replace(F.trim(F.translate(x, "|", " ")), "(?<=^neither the name of ).+(?= nor the names of )", _HOLDER)
    return F.transform(F.regexp_extract_all(F.coalesce(normalise(text), F.lit("")), F.lit(pattern), F.lit(0)), lambda x: F.element_at(known, plain(x)))


def licenses(sentences: Column) -> Column:
    """Licences whose rule the identifiers fulfil in order, in the order of ``RULES``."""
    joined = F.concat(F.lit(","), F.array_join(sentences, ",,"), F.lit(","))
    hit = [F.when(joined.like("%" + "%".join(f",{x}," for x in rule) + "%"), F.lit(name)) for name, rule in RULES]
    return F.array_distinct(F.filter(F.array(*hit), lambda x: x.isNotNull()))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, sentences, licenses) for each row of ``docs``; both lists are empty for null, empty and other texts."""
    return (docs.select(F.col(id_col).alias("id"), license_sentences(F.col(text_col)).alias("sentences"))
            .select("id", "sentences", licenses(F.col("sentences")).alias("licenses")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in the ``documents`` table."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
