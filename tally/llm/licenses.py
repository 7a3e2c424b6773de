"""Licence recognition by sentence rules.

Texts are cut into sentences, each is reduced to its lower-case letters and
digits, and known licence sentences are replaced by short identifiers. A licence
is found where the identifiers of one of its rules follow each other in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from tally.llm.tables import map_rows

#: Stands at the start of a sentence that is known by its end, as names come before it.
ANY = "..."
#: Known licence sentences, in their public wording, by identifier. One entry may hold several sentences.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-this": "This project is licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
                 "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
                 "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
                 "following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial "
                     "portions of the Software.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-licensed": "Licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                         "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                         "later version.",
    "gpl3-redistribute-parted": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                                "published by the Free Software Foundation; either version 3 of the License, or (at your "
                                "option) any later version.",
    "gpl2-redistribute": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                         "published by the Free Software Foundation, either version 2 of the License, or (at your option) any "
                         "later version.",
    "gpl2-redistribute-parted": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                                "published by the Free Software Foundation; either version 2 of the License, or (at your "
                                "option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                 "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": ANY + "be used to endorse or promote products derived from this software without specific prior written "
                         "permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
                 "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "library-free": "This library is free software;",
    "mpl-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-title": "Mozilla Public License Version 2.0",
}
#: The header of further GNU licences: identifier, name and version.
_GNU = (("lgpl2", "LGPL-2.1-or-later", "Lesser General Public License", "2.1"), ("lgpl3", "LGPL-3.0-or-later", "Lesser General Public License", "3"),
        ("agpl3", "AGPL-3.0-or-later", "Affero General Public License", "3"))
SENTENCES |= {
    f"{name}-redistribute{end}": f"you can redistribute it and/or modify it under the terms of the GNU {title} as published by the Free Software "
                                 f"Foundation{mark} either version {version} of the License, or (at your option) any later version."
    for name, _, title, version in _GNU for end, mark in (("", ","), ("-parted", ";"))}

#: Names by which notices call a licence, and the notices.
NAMES = {
    "MIT": ("the MIT License", "MIT License", "the MIT licence", "MIT"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "the GPLv3", "GPLv3"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "the GPLv2", "GPLv2"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "the LGPLv3", "LGPLv3"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "the LGPLv2.1", "LGPLv2.1"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "the AGPLv3", "AGPLv3"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the Mozilla Public License, v. 2.0", "MPL 2.0"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"), "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "ISC": ("the ISC License",), "Unlicense": ("the Unlicense",),
}
_SUBJECTS = ("", "This project is ", "This file is ", "This software is ", "This program is ", "This work is ", "This code is ", "This library is ")
_VERBS = ("licensed under ", "released under ", "distributed under ")

#: Licence and its ordered sentence identifiers; a longer rule wins over a shorter one at the same place.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-notice",)), ("MIT", ("mit-licensed",)), ("MIT", ("mit-this",)),
    ("Apache-2.0", ("apache-header", "apache-compliance")),
    ("Apache-2.0", ("apache-notice",)),
    ("GPL-3.0-or-later", ("gpl-free", "gpl3-redistribute")), ("GPL-3.0-or-later", ("gpl-free", "gpl3-redistribute-parted")),
    ("GPL-3.0", ("gpl3-notice",)), ("GPL-3.0", ("gpl3-licensed",)),
    ("GPL-2.0-or-later", ("gpl-free", "gpl2-redistribute")), ("GPL-2.0-or-later", ("gpl-free", "gpl2-redistribute-parted")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("ISC", ("isc-grant",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)), ("CC-BY-SA-4.0", ("cc-by-sa-4",)), ("CC-BY-4.0", ("cc-by-4",)),
    *((license_id, (free, f"{name}-redistribute{end}")) for name, license_id, _, _ in _GNU for free in ("gpl-free", "library-free")
      for end in ("", "-parted")),
    ("MPL-2.0", ("mpl-header",)), ("Unlicense", ("unlicense",)), ("GPL-3.0", ("gpl3-title",)), ("GPL-2.0", ("gpl2-title",)),
    ("LGPL-3.0", ("lgpl3-title",)), ("LGPL-2.1", ("lgpl2-title",)), ("AGPL-3.0", ("agpl3-title",)), ("MPL-2.0", ("mpl-title",)),
)

#: A machine-readable line names its licences itself.
_TAG = re.compile(r"SPDX-License-Identifier:[^\S\n]*([\w.+-]+(?:[^\S\n]+(?:OR|AND|WITH)[^\S\n]+[\w.+-]+)*)")

#: A sentence ends at a mark before white space, or at a blank line.
_SENTENCE = re.compile(r"(?:[^.:;!?\n]|[.:;!?](?![\s]|$)|\n(?![^\S\n]*\n))+[.:;!?]*")
_NOISE = re.compile(r"[\W_]+")


def normal(sentence: str) -> str:
    return _NOISE.sub(" ", sentence.lower()).strip()


class SentenceRules:
    """Finds licences in one text by sentence identifiers and ordered rules."""

    def __init__(self, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES, gap: int = 2):
        #: Each rule sentence is cut as texts are, so that both sides agree; equal sentences have one identifier.
        self.known: dict[str, str] = {}
        self.endings: dict[str, str] = {}
        parts: dict[str, list[str]] = {}
        for name, text in sentences.items():
            known = self.endings if text.startswith(ANY) else self.known
            pieces = filter(None, map(normal, _SENTENCE.findall(text.removeprefix(ANY))))
            parts[name] = [known.setdefault(piece, f"{name}/{n}" if n else name) for n, piece in enumerate(pieces)]
        for license_id, names in NAMES.items():
            for notice in (normal(subject + verb + name) for subject in _SUBJECTS for verb in _VERBS for name in names):
                # A sentence that a rule names keeps its identifier.
                self.known.setdefault(notice, f"notice/{license_id}")
        notices = [(license_id, (f"notice/{license_id}",)) for license_id in NAMES]
        parts |= {rule[0]: list(rule) for _, rule in notices}
        #: Licence, the rule as given, and the identifiers of all its sentences.
        self.rules = sorted(((license_id, rule, tuple(part for name in rule for part in parts[name])) for license_id, rule in (*rules, *notices)),
                            key=lambda rule: -len(rule[2]))
        self.gap = gap
        self.shortest = min(map(len, (*self.known, *self.endings)))

    def name(self, sentence: str) -> str | None:
        if len(sentence) < self.shortest:
            return None
        words = normal(sentence)
        return self.known.get(words) or next((name for ending, name in self.endings.items() if words.endswith(ending)), None)

    def identify(self, text: str) -> list[tuple[int, int, int, str]]:
        """Known sentences as (number of the sentence, start, end, identifier).

        Lines are looked up on their own when the whole sentence is unknown, so
        a notice is found behind a line that has no full stop. List numbers and
        initials are no sentences of their own."""
        found, number = [], 0
        for match in _SENTENCE.finditer(text):
            at, sentence = match.start(), match.group()
            number += len(sentence.strip()) > 2
            for piece in (sentence, *sentence.split("\n")) if "\n" in sentence.strip() else (sentence,):
                name = self.name(piece)
                if name:
                    found.append((number, at + len(piece) - len(piece.lstrip()), at + len(piece.rstrip()), name))
                if piece is not sentence:
                    at += len(piece) + 1
                elif name:
                    break
        return found

    def find(self, text: str) -> list[tuple[str, int, int, list[str]]]:
        """Licences as (licence, start, end, identifiers), in text order, none overlapping another."""
        marks, found, i = self.identify(text), [], 0
        while i < len(marks):
            for license_id, rule, parts in self.rules:
                part = marks[i:i + len(parts)]
                near = all(b[0] - a[0] <= 1 + self.gap for a, b in zip(part, part[1:]))
                if near and tuple(mark[3] for mark in part) == parts:
                    found.append((license_id, part[0][1], part[-1][2], list(rule)))
                    i += len(parts) - 1
                    break
            i += 1
        if "SPDX-License-Identifier:" in text:
            found += [(tag.group(1), *tag.span(), ["spdx"]) for tag in _TAG.finditer(text)]
            found.sort(key=lambda licence: licence[1])
        return found


def scan_licenses(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: tuple = RULES, gap: int = 2) -> DataFrame:
    """One row per licence found in ``docs`` (``doc_id``, ``text``): licence, span in code points, sentence identifiers.

    Sentences of one rule may have up to ``gap`` unknown ones between them.
    Documents without licences, NULL and empty texts give no row; repeated rows
    give repeated findings; other columns are ignored.
    """
    def make():
        scanner = SentenceRules(sentences, rules, gap)

        def work(ids: list, texts: list) -> Iterator[tuple]:
            for doc_id, text in zip(ids, texts):
                for found in scanner.find(text or ""):
                    yield (doc_id, *found)
        return work

    return map_rows(docs.select("doc_id", "text"),
                    "doc_id long, license string, start int, stop int, sentences array<string>", make)
