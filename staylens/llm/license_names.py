"""Names under which notices and SPDX lines mention licences."""

from __future__ import annotations

import re
from itertools import product

# Words that a name means the same without; the table below and the names in texts are both stripped of them.
FILLERS = r"\b(?:the|a|an|either|of|terms|gnu|licen[sc]e|licen[sc]es|version|international|unported|generic|v(?=\d| \d))(?: |$)|\bv(?=\d)"

_NAMES = {
    "MIT": "mit|expat|mit expat|mit x11",
    "MIT-0": "mit 0|mit no attribution",
    "Apache-2.0": "apache 2 0|apache 2|apache software 2 0|asl 2 0",
    "Apache-1.1": "apache 1 1|apache software 1 1",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd|freebsd|bsd 2 clause simplified",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd|bsd 3 clause new or revised",
    "BSD-4-Clause": "bsd 4 clause|4 clause bsd|original bsd",
    "0BSD": "0bsd|zero clause bsd|bsd zero clause",
    "ISC": "isc",
    "MPL-1.1": "mpl 1 1|mozilla public 1 1",
    "MPL-2.0": "mpl 2 0|mozilla public 2 0|mpl 2",
    "EPL-1.0": "epl 1 0|eclipse public 1 0",
    "EPL-2.0": "epl 2 0|eclipse public 2 0",
    "CDDL-1.0": "cddl 1 0|common development and distribution 1 0",
    "EUPL-1.2": "eupl 1 2|european union public 1 2",
    "Artistic-2.0": "artistic 2 0",
    "BSL-1.0": "bsl 1 0|boost software 1 0|boost software",
    "Zlib": "zlib",
    "Unlicense": "unlicense",
    "WTFPL": "wtfpl|do what the fuck you want to public",
    "OFL-1.1": "ofl 1 1|sil open font 1 1",
    "PostgreSQL": "postgresql",
    "CC0-1.0": "cc0 1 0|cc0|creative commons zero 1 0|cc0 1 0 universal|creative commons cc0 1 0 universal",
}
_IDENTIFIERS = {
    "MIT": "mit-name", "Apache-2.0": "apache2-name", "GPL-3.0-only": "gpl3-name", "CC-BY-NC-4.0": "cc-by-nc4",
    "CC-BY-4.0": "cc-by4", "CC-BY-SA-4.0": "cc-by-sa4", "CC0-1.0": "cc0",
}


def _families() -> dict[str, list[str]]:
    """The GNU and Creative Commons licences in all their versions."""
    names: dict[str, list[str]] = {}
    for short, kind, versions in (("gpl", "", "1.0 2.0 3.0"), ("lgpl", "lesser ", "2.0 2.1 3.0"), ("lgpl", "library ", "2.0"), ("agpl", "affero ", "3.0")):
        for v in versions.split():
            numbers = {v.replace(".", " "), v.removesuffix(".0").replace(".", " ")}
            forms = [f"{start}{n}" for n in numbers for start in (f"{short} ", f"{short}v", f"{kind}general public ", f"{kind}general public {short} ")]
            names.setdefault(f"{short.upper()}-{v}-only", []).extend(x for f in forms for x in (f, f"{f} only"))
            names.setdefault(f"{short.upper()}-{v}-or-later", []).extend(f"{f} or {x}" for f in forms for x in ("later", "any later", "at your option any later", "newer"))
    words = {"by": ["attribution"], "nc": ["noncommercial", "non commercial"], "sa": ["sharealike", "share alike"], "nd": ["noderivatives", "noderivs", "no derivatives", "no derivs"]}
    for parts, v in product(("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        number = v.replace(".", " ")
        long = [" ".join(x) for x in product(*(words[p] for p in parts.split()))]
        names[f"CC-{parts.replace(' ', '-').upper()}-{v}"] = [f"{x} {number}" for x in (f"cc {parts}", f"creative commons {parts}", *(f"creative commons {y}" for y in long))]
    return names


LICENSES = {k: v.split("|") for k, v in _NAMES.items()} | _families()


def identifier(license: str) -> str:
    """The identifier of sentences that name ``license``."""
    return _IDENTIFIERS.get(license, f"{license.lower()}-name")


def bare(name: str) -> str:
    """``name`` without fillers."""
    return re.sub(FILLERS, "", name).strip()


# Keys of names and of SPDX identifiers, with the identifiers of their sentences.
KEYS = {f"name {bare(form)}": identifier(k) for k, forms in LICENSES.items() for form in forms}
KEYS |= {f"spdx {k.lower()}": identifier(k) for k in LICENSES}
KEYS |= {f"spdx {k.lower().removesuffix(end)}{old}": identifier(k) for k in LICENSES for end, old in (("-only", ""), ("-or-later", "+")) if k.endswith(end)}
