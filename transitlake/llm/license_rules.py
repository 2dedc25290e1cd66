"""Signatures of software and content licenses in normalised text (lower-case words, single spaces)."""

from __future__ import annotations

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """``keyword`` is a plain text that every match of ``pattern`` contains.

    ``cue`` is a pattern found at the start of a word in every match; it tells
    texts that may hold a notice from all others. Without one, the keyword must
    start a word and is the cue.
    """

    label: str
    keyword: str
    pattern: str
    confidence: float
    cue: str = ""


# Phrases that always count, whatever other signatures say.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# Ways of writing a version number after a name, and what the standard headers of the GPL family put before it.
_V = r"(?: version| ?v)? ?"
_FSF = r"(?: as published by the free software foundation(?: inc)?)?(?: either)?"


def _gnu(kind: str, version: str) -> str:
    """A GNU license with its version behind or before the name; ``kind`` is the part before "general"."""
    return rf"(?:gnu {kind}general public license{_FSF}{_V}{version}|version {version} of the gnu {kind}general public license)"


# Label, keyword and the ways in which texts name each license.
NAMES = (
    ("agpl-3", "agpl", rf"(?:gnu )?agpl(?:{_V}3(?: 0)?)?"),
    ("agpl-3", "affero", _gnu("affero ", "3(?: 0)?")),
    ("agpl-3", "affero", r"gnu affero general public license"),
    ("gpl-1", "general public", _gnu("", "1(?: 0)?")),
    ("gpl-2", "general public", _gnu("", "2(?: 0)?")),
    ("gpl-3", "general public", _gnu("", "3(?: 0)?")),
    ("gpl-2", "gpl", rf"(?:gnu )?gpl{_V}2(?: 0)?"),
    ("gpl-3", "gpl", rf"(?:gnu )?gpl{_V}3(?: 0)?"),
    ("gpl", "general public", r"gnu general public license"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("lgpl-2", "general public", _gnu("(?:library|lesser) ", "2(?: 0)?(?! 1 )")),
    ("lgpl-2.1", "lesser", _gnu("lesser ", "2 1")),
    ("lgpl-3", "lesser", _gnu("lesser ", "3(?: 0)?")),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{_V}2 1"),
    ("lgpl-3", "lgpl", rf"(?:gnu )?lgpl{_V}3(?: 0)?"),
    ("lgpl", "general public", r"gnu (?:library|lesser) general public license"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-2", "apache", rf"apache(?: software)? license{_V}2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("mit", "mit", r"mit(?: x11)?"),
    ("mit", "expat", r"expat"),
    ("mit-0", "mit", r"mit (?:0|no attribution)"),
    ("bsd-2", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)"),
    ("isc", "isc", r"isc"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V}1 1"),
    ("mpl-2", "mozilla", rf"mozilla public license(?!{_V}1)(?:{_V}2(?: 0)?)?"),
    ("mpl-2", "mpl", rf"mpl{_V}2(?: 0)?"),
    ("epl-1", "eclipse", rf"eclipse public license{_V}1(?: 0)?"),
    ("epl-2", "eclipse", rf"eclipse public license(?!{_V}1)(?:{_V}2(?: 0)?)?"),
    ("cddl-1", "cddl", r"cddl(?: 1 [01])?"),
    ("cddl-1", "common development", rf"common development and distribution license(?:{_V}1(?: [01])?)?"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("eupl", "eupl", rf"eupl(?:{_V}1(?: [012])?)?"),
    ("artistic-2", "artistic", r"artistic(?: license)?(?: 2(?: 0)?)?"),
    ("boost", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "python software", r"python software foundation"),
    ("ofl", "font license", r"sil open font license(?: version)?(?: 1 1)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] [05])?"),
    ("odbl", "open database", r"open database license"),
)

_TERMS = r"(?:the |an? )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
# Ways of applying a license, the surest first, each with its cue.
USES = (
    (r"spdx license identifier {}", 1.0, "licen[cs]e"),
    (rf"licen[cs]ed under {_TERMS}{{}}(?: licen[cs]e)?", 0.95, "licen[cs]e"),
    (rf"(?:released|distributed|available|published|provided) under {_TERMS}{{}}(?: licen[cs]e)?", 0.9,
     "(?:released|distributed|available|published|provided) under"),
    (rf"(?:under|subject to) {_TERMS}{{}} licen[cs]e", 0.8, "licen[cs]e"),
    (r"licen[cs]e (?:is )?{}", 0.7, "licen[cs]e"),
)
# The same for names that hold the word "license" themselves, as in "under the terms of the GNU General Public License".
NAMED_USE = (rf"(?:under|subject to) {_TERMS}{{}}", 0.8, "licen[cs]e")

# Notices that don't name their license.
NOTICES = (
    Signature("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    Signature("boost", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy", 1.0),
    Signature("zlib", "permission is granted to anyone", r"permission is granted to anyone to use this software for any purpose", 0.9),
    Signature("cc0", "all copyright and related", r"(?:waived|dedicated) all copyright and related (?:and|or) neighbou?ring rights", 0.9),
    Signature("isc", "permission to use", r"permission to use copy modify and (?:or )?distribute this software for any purpose", 1.0),
    Signature("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification", 0.9),
    Signature("public-domain", "public domain", r"(?:released|dedicated|placed) (?:in)?to the public domain", 0.8),
    Signature("proprietary", "all rights reserved", r"all rights reserved", 0.3),
)


def signatures() -> list[Signature]:
    """All signatures by priority: each use of each name, longer names first, then notices."""
    names = sorted(NAMES, key=lambda n: -len(n[2]))
    applied = [(use, name) for use in USES for name in names]
    applied += [(NAMED_USE, name) for name in names if re.search(r" licen(?:\[cs\]|[cs])e(?!\)\?)", name[2])]
    used = [Signature(label, keyword, use.format(name), confidence, cue) for (use, confidence, cue), (label, keyword, name) in applied]
    return used + list(NOTICES)
