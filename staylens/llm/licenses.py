"""Licences of texts, recognised by their sentences.

A text is cut into sentences, each is normalised (lower case, runs of other than
letters and digits become one space) and looked up among known licence sentences.
Sentences that put something under a licence, titles and SPDX lines are looked up by
the licence's name.
The identifiers found, in order, are matched against rules: a licence applies when
its rule's identifiers follow each other in the text. All of it is done by Spark
functions on the row itself, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.license_names import FILLERS, KEYS, LICENSES, identifier

# Known licence sentences, normalised, by identifier.
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license", "the mit license", "mit license"],
    "mit-grant": [
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
        " documentation files the software to deal in the software without restriction including without limitation the"
        " rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
        " persons to whom the software is furnished to do so subject to the following conditions"
    ],
    "mit-notice": [
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of"
        " the software"
    ],
    "apache2-name": [
        "licensed under the apache license version 2 0",
        "released under the apache license version 2 0",
        "licensed under the apache license version 2 0 the license",
    ],
    "apache2-comply": ["you may not use this file except in compliance with the license"],
    "apache2-copy": ["you may obtain a copy of the license at http www apache org licenses license 2 0"],
    "gpl3-name": [
        "this work is licensed under the gnu general public license version 3",
        "licensed under the gnu general public license version 3",
    ],
    "gpl-free": ["this program is free software"],
    "gpl-terms": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation"
    ],
    "lgpl-free": ["this library is free software"],
    "lgpl-terms": [
        f"you can redistribute it and or modify it under the terms of the gnu {kind} general public license as published by the"
        " free software foundation"
        for kind in ("lesser", "library")
    ],
    "agpl-terms": [
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the"
        " free software foundation"
    ],
    "lgpl21-or-later": ["either version 2 1 of the license or at your option any later version"],
    "gpl3-or-later": ["either version 3 of the license or at your option any later version"],
    "gpl2-only": ["version 2 of the license"],
    "lgpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the"
        " free software foundation either version 3 of the license or at your option any later version"
    ],
    "agpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the"
        " free software foundation either version 3 of the license or at your option any later version"
    ],
    "mpl2-notice": ["this source code form is subject to the terms of the mozilla public license v 2 0"],
    "isc-grant": [
        f"permission to use copy modify and {x}distribute this software for any purpose with or without fee is hereby granted"
        " provided that the above copyright notice and this permission notice appear in all copies"
        for x in ("", "or ")
    ],
    "unlicense-notice": ["this is free and unencumbered software released into the public domain"],
    "gpl2-or-later": ["either version 2 of the license or at your option any later version"],
    "gpl3-later": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation either version 3 of the license or at your option any later version"
    ],
    "gpl2-later": [
        "you can redistribute it and or modify it under the terms of the gnu general public license as published by the"
        " free software foundation either version 2 of the license or at your option any later version"
    ],
    "cc-by-nc4": ["licensed under cc by nc 4 0", "this work is licensed under cc by nc 4 0"],
    "cc-by4": ["licensed under cc by 4 0", "this work is licensed under cc by 4 0"],
    "cc-by-sa4": ["licensed under cc by sa 4 0", "this work is licensed under cc by sa 4 0"],
    "cc0": ["licensed under cc0 1 0", "this work is dedicated to the public domain under cc0 1 0"],
    "bsd-grant": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the"
        " following conditions are met"
    ],
    "bsd-source": [
        "redistributions of source code must retain the above copyright notice this list of conditions and the following"
        " disclaimer"
    ],
    "bsd-binary": [
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the"
        " following disclaimer in the documentation and or other materials provided with the distribution"
    ],
    "bsd-endorse": [
        "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote"
        " products derived from this software without specific prior written permission"
    ],
}

# Rules: licence and the identifiers that must follow each other, longer rules before those they contain.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-name"]),
    ("Apache-2.0", ["apache2-name", "apache2-comply", "apache2-copy"]),
    ("Apache-2.0", ["apache2-name"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl2-later"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-terms", "gpl2-or-later"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-terms", "gpl3-or-later"]),
    ("GPL-2.0-only", ["gpl-free", "gpl-terms", "gpl2-only"]),
    ("LGPL-2.0-or-later", ["lgpl-free", "lgpl-terms", "gpl2-or-later"]),
    ("LGPL-2.1-or-later", ["lgpl-free", "lgpl-terms", "lgpl21-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-terms", "gpl3-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl3-later"]),
    ("AGPL-3.0-or-later", ["agpl-terms", "gpl3-or-later"]),
    ("AGPL-3.0-or-later", ["agpl3-later"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    *((name, [identifier(name)]) for name in LICENSES if name not in ("MIT", "Apache-2.0")),
]

# A sentence that puts something under a licence, or is a licence's title; the group is the name.
_ABOUT = r"(?: (?:see|please see|refer to|for (?:more )?details|which|june|january|\d+ (?:june|november|february)) .*| january 2004| at your option| the license)*$"
NOTICE = r"^(?!.*\b(?:not|never|no longer|formerly)\b)(?:\w+ ){0,8}?(?:licen[sc]ed|released|distributed|available|published|provided|covered|dedicated)(?: \w+){0,4}? under (.+?)" + _ABOUT
TITLE = r"^((?:\w+ ){0,9}?(?:licen[sc]e|unlicense)\b.*?)" + _ABOUT
SPDX = r"(?s)spdx-license-identifier:\s*([^\n]*)"

# Every known sentence holds one of these; texts without them are not cut into sentences.
MARKS = ("licen", "permi", "software", "redistribut", "copyright", "public domain")

# Marks of comments, lists and quotations at the start of a line, and whole lines that name a copyright's holder.
LINE_MARKS = r"(?m)^(?:[ \t]*(?:/\*+|\*+/?|//+!?|#+|;+|--?(?=\s)|%+|<!--|>+|(?:dnl|REM)\b))+[ \t]*"
HOLDER = r"(?mi)^[ \t]*copyright[ \t]*(?:\(c\)|©|[0-9]).*$"

# Sentences end at a blank line and at . ! ? ; : before white space. Other line breaks are white space, but a
# sentence may also follow a line without a full stop, such as a title.
BOUNDARY = r"(?<=[.!?;:])(?<!(?i:identifier:))(?<!(?i:\bv\.))\s+|\n\s*\n"
NEW_LINE = r"\n(?=\s*[A-Z0-9])"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences in ``text``, in order; empty if it has none."""
    known = F.create_map(*[F.lit(x) for name, forms in SENTENCES.items() for form in forms for x in (form, name)], *[F.lit(x) for pair in KEYS.items() for x in pair])
    lowered = F.lower(text)
    marked = F.lit(False)
    for mark in MARKS:
        marked = marked | lowered.contains(mark)
    clean = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, r"\r\n?", "\n"), LINE_MARKS, ""), HOLDER, "")
    likely = F.filter(F.split(clean, BOUNDARY), lambda s: F.lower(s).rlike("|".join(MARKS)))

    def looked_up(piece: Column) -> Column:
        plain = F.trim(F.regexp_replace(F.lower(piece), "[^a-z0-9]+", " "))
        name = F.coalesce(F.nullif(F.regexp_extract(plain, NOTICE, 1), F.lit("")), F.regexp_extract(plain, TITLE, 1))
        names = F.array(F.array(name), F.split(name, " (?:and or|and|or) "))
        spdx = F.regexp_extract_all(F.regexp_extract(F.lower(piece), SPDX, 1), F.lit("([a-z0-9.+-]+)"), 1)
        key = lambda n: F.concat(F.lit("name "), F.trim(F.regexp_replace(n, FILLERS, "")))
        keys = F.concat(F.array(F.array(plain)), F.transform(names, lambda x: F.transform(x, key)), F.array(F.transform(spdx, lambda x: F.concat(F.lit("spdx "), x))))
        return _longest(F.transform(keys, lambda x: F.array_compact(F.transform(x, lambda k: F.try_element_at(known, k)))))

    def cuts(sentence: Column) -> Column:
        after_first = F.array(F.substring_index(sentence, "\n", 1), F.regexp_replace(sentence, r"^[^\n]*\n?", ""))
        return F.array(F.array(sentence), after_first, F.split(sentence, NEW_LINE))

    found = F.transform(likely, lambda s: _longest(F.transform(cuts(s), lambda c: F.flatten(F.transform(c, looked_up)))))
    return F.when(marked, F.flatten(found)).otherwise(F.array().cast("array<string>"))


def _longest(lists: Column) -> Column:
    """The first of the longest arrays of strings in ``lists``."""
    return F.reduce(lists, F.array().cast("array<string>"), lambda best, x: F.when(F.size(x) > F.size(best), x).otherwise(best))


def matched_licenses(ids: Column) -> Column:
    """Licences whose rule is met by the ordered identifiers ``ids``, each once.

    A rule's match is taken out before the next rule is tried, so a shorter rule
    cannot claim the sentences of a longer one.
    """
    line = F.array_join(F.transform(ids, lambda i: F.concat(F.lit("|"), i, F.lit("|"))), "")
    found = []
    for name, parts in RULES:
        rule = "".join(f"|{part}|" for part in parts)
        found.append(F.when(line.contains(rule), F.lit(name)))
        line = F.replace(line, F.lit(rule), F.lit("|-|"))
    return F.array_distinct(F.array_compact(F.array(*found)))


def license_report(docs: DataFrame) -> DataFrame:
    """Documents with a known licence sentence: doc_id, licenses, sentence_ids.

    ``licenses`` is empty where the sentences found complete no rule. Null and empty
    texts have no sentences; repeated rows are reported each. Columns other than
    doc_id and text are ignored.
    """
    ids = docs.select(docs["doc_id"], sentence_ids(docs["text"]).alias("sentence_ids"))
    return ids.where(F.size("sentence_ids") > 0).select("doc_id", matched_licenses(F.col("sentence_ids")).alias("licenses"), "sentence_ids")
