"""Licence scans by sentences: name each known licence sentence, then match the sequence of names.

A text is cut into sentences. Each is normalized (lower case, words only) and looked up among known
licence sentences. What remains of the text is a short sequence of sentence names, which ordered
rules turn into licences: a rule matches its names one after another, and longer rules go first.
So a notice of several sentences is one licence, and a sentence that several licences share counts
for the one whose other sentences stand beside it.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscribe.session import ship_package

#: Licences by SPDX identifier, and the names by which a one-sentence declaration calls them.
LICENCE_NAMES = {
    "MIT": ["MIT License", "MIT Licence"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
}

#: What may stand before the name in such a declaration.
DECLARATIONS = ["Licensed under", "Released under", "Distributed under", "Published under", "Available under"]
SUBJECTS = ["", "This work is", "This software is", "This file is", "This project is", "This program is", "This text is"]

#: Sentences of longer notices.
NOTICE_SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-no-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "bsd-endorsement": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-licensed": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    "apache-obtain": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-obtain-at": "You may obtain a copy of the License at",
    "apache-address": "http://www.apache.org/licenses/LICENSE-2.0",
    "gpl-3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "lgpl-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "mpl-2.0-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "apache-title": "Apache License Version 2.0, January 2004",
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
}

#: Licences of notices, by the names of their sentences in order.
NOTICE_RULES = [
    ("MIT", ["mit-grant", "mit-keep-notice", "mit-no-warranty"]),
    ("MIT", ["mit-grant", "mit-keep-notice"]),
    ("MIT-0", ["mit-grant", "mit-no-warranty"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-licensed", "apache-obtain-at", "apache-address"]),
    ("Apache-2.0", ["apache-licensed", "apache-obtain"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later", "gpl-no-warranty"]),
    ("GPL-3.0-or-later", ["gpl-3-or-later"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later", "gpl-no-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("MPL-2.0", ["mpl-2.0-terms"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-title"]),
]

#: Every known sentence has one of these words; a text without them has no licence sentence.
_CLUE = re.compile("licen[sc]|released under|distributed under|published under|available under|permission|redistribut|warranty|copyright|free software|advertising materials|endorse or promote", re.I)
#: What opens or closes a comment, or stands before each of its lines, in source code.
_COMMENT = re.compile(r"^[^\S\n]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--+|REM\b|dnl\b)|(?:\*/|-->)(?=[^\S\n]*$)", re.M)
#: A line without any letter or digit ends a sentence, too.
_SENTENCE_END = re.compile(r"(?<=[.!?])(?<!\bv\.)\s+|(?<=:)(?<!dentifier:)\s+(?=[^a-z])|\n(?:[^\w\n]*\n)+")
#: The holder's name in an endorsement sentence may hold full stops.
_HOLDER = re.compile(r"\bneither\s+the\s+names?\s+of\s.{1,2000}?\snor\s", re.I | re.S)
_ENDORSEMENT = re.compile("(?:neither )?the names? of .{0,2300}?may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission")
#: Stands for an endorsement sentence in other words, which no rule knows.
_OTHER_ENDORSEMENT = "other-endorsement"
_NOT_WORD = re.compile(r"[^0-9a-z]+")


def normalized(sentence: str) -> str:
    """Lower-case ASCII letters and digits in runs, one space between them."""
    return _NOT_WORD.sub(" ", sentence.lower().replace("https:", "http:")).strip()


@lru_cache(1)
def known_sentences() -> dict[str, str]:
    """The name of each known sentence, by its normalized text."""
    known = {
        normalized(f"{subject} {declared} {article} {name}"): f"declares-{licence}"
        for licence, names in LICENCE_NAMES.items() for name in names
        for subject in SUBJECTS for declared in DECLARATIONS for article in ("", "the", "a", "an")
    }
    return known | {normalized(text): name for name, text in NOTICE_SENTENCES.items()}


@lru_cache(1)
def _declarations() -> tuple[re.Pattern, dict[str, str]]:
    """Finds what declares a licence by name or SPDX identifier within other words; licences by normalized name."""
    licences = {normalized(name): licence for licence, names in LICENCE_NAMES.items() for name in [licence, *names]}
    licences |= {normalized(licence): licence for licence, _ in NOTICE_RULES}
    name = "(?:" + "|".join(sorted(licences, key=len, reverse=True)) + r")\b"
    verbs = "|".join(normalized(d) for d in DECLARATIONS)
    return re.compile(
        rf"(?P<before>(?:\w+ ){{0,4}})\b(?:{verbs}) (?:the (?:terms|conditions) of )?(?:(?:the|a|an) )?(?P<name>{name})"
        rf"|spdx license identifier (?P<ids>{name}(?: (?:or|and) {name})*)"
    ), licences


def declared_licences(normal: str) -> list[str]:
    """Licences that normalized words declare, unless they say that it doesn't apply."""
    pattern, licences = _declarations()
    found = []
    for m in pattern.finditer(normal):
        if m["ids"]:
            found += [licences[name] for name in re.findall("|".join(sorted(licences, key=len, reverse=True)), m["ids"])]
        elif not {"not", "never", "t", "longer", "neither", "nor"} & set(m["before"].split()):
            found.append(licences[m["name"]])
    return found


@lru_cache(1)
def licence_rules() -> list[tuple[str, list[str]]]:
    """All rules, the longest first."""
    licences = dict.fromkeys([*LICENCE_NAMES, *(licence for licence, _ in NOTICE_RULES)])
    return sorted([*NOTICE_RULES, *((name, [f"declares-{name}"]) for name in licences)], key=lambda rule: -len(rule[1]))


def sentence_name(normal: str) -> str | None:
    """The name of a normalized sentence, whoever holds the copyright; None if it isn't known."""
    return known_sentences().get(normal) or ("bsd-endorsement" if _ENDORSEMENT.fullmatch(normal) else None)


@lru_cache(1)
def _sentence_shapes() -> tuple[set[str], int]:
    """The first words of known sentences, and the most characters that one has."""
    return {known.split(" ", 1)[0] for known in known_sentences()}, max(map(len, known_sentences())) + 300


def _unknown(lines: list[str]) -> list[tuple[str | None, str]]:
    """Of lines without a known sentence, the licences that they declare in other words, or those lines that
    speak of licences; an endorsement stays whole."""
    whole = "\n".join(lines)
    normal = normalized(whole)
    if "endorse or promote" in normal:
        return [(_OTHER_ENDORSEMENT, whole.strip())]
    if declared := declared_licences(normal):
        return [(f"declares-{licence}", whole.strip()) for licence in declared]
    return [(None, line.strip()) for line in lines if _CLUE.search(line)]


def _sentences_in_lines(lines: list[str]) -> list[tuple[str | None, str]]:
    """Known sentences that begin and end with a line, though no full stop stands before or after them."""
    first_words, longest = _sentence_shapes()
    normal = [normalized(line) for line in lines]
    found, rest, at = [], [], 0
    while at < len(lines):
        name, end, joined = None, at + 1, ""
        if normal[at].split(" ", 1)[0] in first_words:
            for k in range(at, len(lines)):
                joined = f"{joined} {normal[k]}".strip()
                # An endorsement sentence may name a long list of holders.
                if len(joined) > longest + 2000 * joined.startswith("neither "):
                    break
                if known := sentence_name(joined):
                    name, end = known, k + 1
        if name:
            found += [*_unknown(rest), (name, "\n".join(lines[at:end]).strip())]
            rest = []
        else:
            rest.append(lines[at])
        at = end
    return found + _unknown(rest)


def licence_sentences(text: str | None) -> list[tuple[str | None, str]]:
    """Sentences that speak of licences, in order: the known sentence's name, or None, and the text.

    Signs of comments in source code are left out.
    """
    if not text or not _CLUE.search(text):
        return []
    found = []
    text = _HOLDER.sub(lambda m: re.sub(r"[.!?](?=\s)", "", m[0]), _COMMENT.sub("", text))
    for sentence in _SENTENCE_END.split(text):
        # A clue may itself run over lines.
        if _CLUE.search(" ".join(sentence.split())):
            name = sentence_name(normalized(sentence))
            found += [(name, sentence.strip())] if name else _sentences_in_lines(sentence.split("\n"))
    return found


def licences_of(names: list[str | None]) -> list[str]:
    """Licences of a sequence of sentence names, in order; each name counts for one rule at most."""
    found, at = [], 0
    while at < len(names):
        licence, size = next(((name, len(rule)) for name, rule in licence_rules() if names[at : at + len(rule)] == rule), (None, 1))
        at += size
        if licence == "BSD-2-Clause" and names[at - size] == "bsd-grant":
            # With a further condition, perhaps in unknown words, it is another licence.
            same_notice = takewhile(lambda name: name != "bsd-grant", names[at:])
            if {"bsd-advertising", "bsd-endorsement", _OTHER_ENDORSEMENT} & set(same_notice):
                continue
        if licence and licence not in found:
            found.append(licence)
    return found


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``licences``, ``sentences`` and ``unknown``.

    ``licences`` are SPDX identifiers in order of appearance, each once; ``sentences`` the names of all
    known sentences found; ``unknown`` the sentences that speak of a licence but aren't known, for
    review. All are empty for a null or empty text.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("licences array<string>, sentences array<string>, unknown array<string>")
    def scan(texts: pa.Array) -> pa.Array:
        columns: tuple[list, list, list] = ([], [], [])
        for text in texts:
            found = licence_sentences(text.as_py())
            names = [name for name, _ in found]
            columns[0].append(licences_of(names))
            columns[1].append([name for name in names if name and name != _OTHER_ENDORSEMENT])
            columns[2].append([sentence for name, sentence in found if not name or name == _OTHER_ENDORSEMENT])
        return pa.StructArray.from_arrays([pa.array(c, pa.list_(pa.string())) for c in columns], ["licences", "sentences", "unknown"])

    return docs.select(F.col(id_column), scan(F.col(text_column).cast("string")).alias("s")).select(id_column, "s.*")
