"""Licences that a text declares, recognised from known sentences and ordered rules.

A text is cut into sentences, each normalised sentence is looked up among the
known licence sentences, and the identifiers found, in the order of the text,
are matched against the rules.  Rules are tried in order and take the sentences
they match, so a licence whose text continues another's comes first.  Sentences
are read twice, with line breaks as ends (notices on a line of their own) and
with only blank lines as ends (licence texts that wrap).  Short notices that name a
licence ("released under ...") and SPDX tags are reduced to that name first.

Everything runs as DataFrame functions on one row at a time.

Cases: null and empty texts, and texts without a known sentence, have no
licence.  An SPDX expression of several licences is not taken apart.  Repeated notices count once.  Repeated rows give repeated results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier and wording of each known sentence or clause, as ``_ENDS`` cuts it, in lower case without punctuation.
SENTENCES = {
    "mit notice": "released under the mit license",
    "mit notice 2": "licensed under the mit license",
    "mit notice 3": "this project is licensed under the mit license",
    "mit grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions",
    "mit condition": "the above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the software",
    "apache 2 notice": "licensed under the apache license version 2 0",
    "apache 2 header": "licensed under the apache license version 2 0 the license",
    "gpl 2 notice": "this work is licensed under the gnu general public license version 2",
    "gpl 3 notice": "this work is licensed under the gnu general public license version 3",
    "gpl 2 header": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                    "published by the free software foundation either version 2 of the license or at your option any "
                    "later version",
    "gpl 2 only header": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                         "published by the free software foundation version 2",
    "gpl 3 header": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                    "published by the free software foundation either version 3 of the license or at your option any "
                    "later version",
    "gpl 3 only header": "you can redistribute it and or modify it under the terms of the gnu general public license as "
                         "published by the free software foundation version 3",
    "cc by notice": "licensed under cc by 4 0",
    "cc by-sa notice": "licensed under cc by sa 4 0",
    "cc by-nc notice": "licensed under cc by nc 4 0",
    "cc by header": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc by-sa header": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc by-nc header": "this work is licensed under a creative commons attribution noncommercial 4 0 international "
                       "license",
    "bsd grant": "redistribution and use in source and binary forms with or without modification are permitted provided "
                 "that the following conditions are met",
    "bsd source": "redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer",
    "bsd binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution",
    "bsd names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                 "promote products derived from this software without specific prior written permission",
    "isc grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted",
    "zlib grant": "permission is granted to anyone to use this software for any purpose including commercial "
                  "applications and to alter it and redistribute it freely subject to the following restrictions",
    "unlicense grant": "this is free and unencumbered software released into the public domain",
    "mpl 2 header": "this source code form is subject to the terms of the mozilla public license v",
}
#: Versions of the other GNU licences, whose headers differ from the GPL's by name and version alone.
_GNU = {("LGPL", "gnu lesser general public license"): ("2.1", "3.0"), ("AGPL", "gnu affero general public license"): ("3.0",)}
_GNU_HEADERS = {}
for (_short, _long), _versions in _GNU.items():
    for _version in _versions:
        _start = (f"you can redistribute it and or modify it under the terms of the {_long} as published by the free "
                  "software foundation")
        _number = _version.removesuffix(".0").replace(".", " ")
        _GNU_HEADERS[f"{_short}-{_version}-or-later"] = (
            f"{_start} either version {_number} of the license or at your option any later version")
        _GNU_HEADERS[f"{_short}-{_version}-only"] = f"{_start} version {_number}"
SENTENCES |= {f"{_name} header": _wording for _name, _wording in _GNU_HEADERS.items()}
#: SPDX identifier and the sentences, in this order, that declare the licence.
RULES = (
    ("MIT", ("mit grant", "mit condition")),
    ("BSD-3-Clause", ("bsd grant", "bsd source", "bsd binary", "bsd names")),
    ("BSD-2-Clause", ("bsd grant", "bsd source", "bsd binary")),
    ("GPL-3.0-or-later", ("gpl 3 header",)),
    ("GPL-2.0-or-later", ("gpl 2 header",)),
    ("GPL-3.0-only", ("gpl 3 only header",)),
    ("GPL-3.0-only", ("gpl 3 notice",)),
    ("GPL-2.0-only", ("gpl 2 only header",)),
    ("GPL-2.0-only", ("gpl 2 notice",)),
    ("Apache-2.0", ("apache 2 header",)),
    ("Apache-2.0", ("apache 2 notice",)),
    ("CC-BY-NC-4.0", ("cc by-nc header",)),
    ("CC-BY-NC-4.0", ("cc by-nc notice",)),
    ("CC-BY-SA-4.0", ("cc by-sa header",)),
    ("CC-BY-SA-4.0", ("cc by-sa notice",)),
    ("CC-BY-4.0", ("cc by header",)),
    ("CC-BY-4.0", ("cc by notice",)),
    ("MIT", ("mit notice",)),
    ("MIT", ("mit notice 2",)),
    ("MIT", ("mit notice 3",)),
    ("ISC", ("isc grant",)),
    ("0BSD", ("0bsd grant",)),
    ("Zlib", ("zlib grant",)),
    ("Unlicense", ("unlicense grant",)),
    ("MPL-2.0", ("mpl 2 header",)),
    *((name, (f"{name} header",)) for name in _GNU_HEADERS),
)
#: What notices call a licence, beside its SPDX identifier.
NAMES = {
    "MIT": ("mit license", "expat license"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache license v2 0"),
    "BSD-2-Clause": ("bsd 2 clause license", "2 clause bsd license", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"),
    "ISC": ("isc license",),
    "0BSD": ("zero clause bsd license", "bsd zero clause license"),
    "Zlib": ("zlib license",),
    "Unlicense": ("unlicense license",),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v2 0"),
    "EPL-2.0": ("eclipse public license version 2 0", "eclipse public license 2 0", "eclipse public license v2 0"),
    "BSL-1.0": ("boost software license version 1 0", "boost software license 1 0"),
    "CC0-1.0": ("cc0", "creative commons zero v1 0 universal", "creative commons cc0 1 0 universal license"),
    "CC-BY-4.0": ("creative commons attribution 4 0 international license",),
    "CC-BY-SA-4.0": ("creative commons attribution sharealike 4 0 international license",),
    "CC-BY-NC-4.0": ("creative commons attribution noncommercial 4 0 international license",),
    "CC-BY-ND-4.0": ("creative commons attribution noderivatives 4 0 international license", "cc by nd 4 0"),
    "CC-BY-NC-SA-4.0": ("creative commons attribution noncommercial sharealike 4 0 international license",),
    "CC-BY-NC-ND-4.0": ("creative commons attribution noncommercial noderivatives 4 0 international license",),
}
for (_short, _long), _versions in ({("GPL", "gnu general public license"): ("2.0", "3.0")} | _GNU).items():
    for _version in _versions:
        _number = _version.removesuffix(".0").replace(".", " ")
        _called = [f"{_n} {_v}{_number}" for _n in (_long, f"gnu {_short.lower()}", _short.lower()) for _v in ("version ", "v", "")]
        _called += [f"{_short.lower()}v{_number}", f"{_short.lower()} {_version.replace('.', ' ')}"]
        NAMES[f"{_short}-{_version}-only"] = tuple(_called)
        NAMES[f"{_short}-{_version}-or-later"] = tuple(
            f"{_n} or {_later}" for _n in _called for _later in ("later", "any later version", "at your option any later version"))
#: How a notice begins before the name of the licence, and how it may go on after it.
_NOTICE = (r"^(?:spdx license identifier|(?:(?:this|the) (?:project|work|software|program|library|package|module|code|"
           r"source code|repository|file|text|document)(?: and the accompanying materials)? (?:is|are) )?(?:licensed|"
           r"released|distributed|published|available|made available|provided) under(?: the terms of)?)(?: the)? ")
_AFTER = r" (?:see (?:the )?(?:accompanying )?(?:file )?(?:license|copying)|which is available at|the license$).*$"
#: Every known sentence has one of these, in any case; texts without them need no closer look.
_HINT = r"(?i)licens|redistribut|permission|unencumbered|gnu|gpl|under\s+(?:the\s+)?(?:mit|isc|mpl|cc)"
#: Ends of paragraphs, sentences and clauses that licence texts set apart, such as numbered conditions.  A semicolon
#: before a version is none, since some notices have a comma there.
_ENDS = (r"(?:(?:[.!?:]|;(?!\W+(?i:either\W+)?(?i:version)\b))\s|\n[^\p{L}\p{N}\n]*\n)\s*"
         r"(?:\(?(?:\d|[a-z]|[ivx]+)[.)]\s+|[*-]\s+)?")
_LINES = _ENDS + r"|\s*\n\s*(?:\(?\d[.)]\s+|[*-]\s+)?"


def declared_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, licenses, sentences) of every row.

    ``licenses`` holds distinct SPDX identifiers in the order of the rules,
    ``sentences`` the known sentences in the order of the text.
    """
    hinted = F.when(F.col("text").rlike(_HINT), F.col("text"))
    found = documents.select("doc_id", _known(hinted, _LINES).alias("_lines"), _known(hinted, _ENDS).alias("_wrapped"))
    longer = F.when(F.size("_wrapped") > F.size("_lines"), F.col("_wrapped")).otherwise(F.col("_lines"))
    both = F.array_distinct(F.concat(_licenses(F.col("_lines")), _licenses(F.col("_wrapped"))))
    ordered = F.array(*[F.lit(name) for name in dict.fromkeys([*(name for name, _ in RULES), *NAMES])])
    return found.select("doc_id", F.array_intersect(ordered, both).alias("licenses"), longer.alias("sentences"))


def _known(text: Column, ends: str) -> Column:
    """Identifiers of the known sentences of a text, in its order."""
    names = F.create_map(*[F.lit(x) for name, wording in SENTENCES.items() for x in (wording, name)])
    called = {wording: name for name, wordings in NAMES.items() for wording in (_words(name), *wordings)}
    notices = F.create_map(*[F.lit(x) for wording, name in called.items() for x in (f"under {wording}", f"{name} notice")])
    plain = lambda s: F.trim(F.regexp_replace(F.regexp_replace(F.lower(s), r"(?<=\d)\+", " or later"), r"[^\p{L}\p{N}]+", " "))
    named = lambda s: F.regexp_replace(F.regexp_replace(s, _NOTICE, "under "), _AFTER, "")
    # the colon of a tag doesn't end a sentence
    whole = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?i)(SPDX-License-Identifier):[ \t]*", "$1 ")
    hinted = F.transform(F.filter(F.split(whole, ends), lambda s: s.rlike(_HINT)), plain)
    return F.array_compact(F.transform(hinted, lambda s: F.coalesce(
        F.try_element_at(names, s), F.when(s.rlike(_NOTICE), F.try_element_at(notices, named(s))))))


def _words(identifier: str) -> str:
    return identifier.lower().replace("-", " ").replace(".", " ")


def _licenses(sentences: Column) -> Column:
    """The licences whose rules match a sequence of identifiers."""
    left = F.concat(F.lit("|"), F.array_join(sentences, "||"), F.lit("|"))
    matched = []
    for name, sequence in RULES:
        if len(sequence) > 1:
            wanted = F.lit("".join(f"|{s}|" for s in sequence))
            matched.append(F.when(left.contains(wanted), F.lit(name)))
            left = F.replace(left, wanted, F.lit(""))
    # a sentence that declares a licence by itself is in no longer rule
    alone = {sequence[0]: name for name, sequence in RULES if len(sequence) == 1} | {f"{name} notice": name for name in NAMES}
    declared = F.create_map(*[F.lit(x) for pair in alone.items() for x in pair])
    rest = F.transform(F.split(left, r"\|+"), lambda s: F.try_element_at(declared, s))
    return F.array_compact(F.concat(F.array(*matched), rest))
