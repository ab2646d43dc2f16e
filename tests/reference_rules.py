"""Plain-Python versions of the address rules and matchers, used as brute-force checks."""

from __future__ import annotations

import re

WS = r"[\t\n\x0b\f\r ]+"
UNIT = re.compile(r"^(.*?)[\t\n\x0b\f\r ]*((?:#[\t\n\x0b\f\r ]*|\b(?:APT|APARTMENT|UNIT|SUITE|STE)\.?"
                  r"[\t\n\x0b\f\r ]+)[A-Za-z0-9-]+)$", re.I)
SUFFIXES = [("STREET", "ST"), ("AVENUE", "AVE"), ("ROAD", "RD"), ("DRIVE", "DR"), ("LANE", "LN"),
            ("BOULEVARD", "BLVD"), ("COURT", "CT"), ("PLACE", "PL"), ("HIGHWAY", "HWY")]
DIRECTIONS = [("NORTH", "N"), ("NO", "N"), ("SOUTH", "S"), ("EAST", "E"), ("WEST", "W")]
BASE_SUFFIXES = {"ST", "AVE", "RD", "DR", "LN", "WAY", "BLVD", "CT", "PL", "STREET", "AVENUE", "ROAD",
                 "DRIVE", "LANE", "BOULEVARD", "COURT", "PLACE"}


def ordinal(n: str) -> str:
    last2 = int(n[-2:])
    if 11 <= last2 <= 13:
        return "TH"
    return {1: "ST", 2: "ND", 3: "RD"}.get(last2 % 10, "TH")


def standard_street(street):
    if street is None:
        return None
    t = street.strip(" ")
    m = UNIT.match(t)
    base = m.group(1).strip(" ") if m else t
    s = re.sub(r"[,./@#]", " ", base.upper())
    s = re.sub(WS, " ", s).strip(" ")
    for word, abbr in SUFFIXES:
        s = re.sub(rf"(^| ){word}$", rf"\g<1>{abbr}", s)
    for word, abbr in DIRECTIONS:
        s = re.sub(rf"^([0-9]+) {word}( |$)", rf"\g<1> {abbr}\g<2>", s)
    words = []
    for w in s.split(" "):
        m = re.fullmatch(r"([0-9]+)(ST|ND|RD|TH)", w)
        words.append(m.group(1) + ordinal(m.group(1)) if m else w)
    s = " ".join(words)
    s = re.sub(r"(^| )(P O|POST OFFICE) BOX( |$)", r"\1PO BOX\3", s)
    return s or None


def split_house(std):
    if std is None:
        return None, None
    m = re.match(r"^([0-9]+) (.+)$", std)
    if not m:
        return None, std
    return int(m.group(1)) if len(m.group(1)) < 10 else None, m.group(2)


def zip5(z):
    if z is None:
        return None
    t = z.strip(" ")
    return t[:5] if re.fullmatch(r"[0-9]{5}(-[0-9]{4})?", t) else None


def state_code(s):
    if s is None:
        return None
    t = s.strip(" ").upper()
    return "CA" if t in ("CALIFORNIA", "CALIF", "CALIF.") else t


def upper_trim(s):
    return None if s is None else s.strip(" ").upper()


def norm(s):
    if s is None:
        return None
    t = re.sub(WS, " ", s).strip(" ").upper()
    return t or None


def base_name(name):
    parts = name.split(" ")
    if len(parts) > 1 and parts[-1] in BASE_SUFFIXES:
        return " ".join(parts[:-1])
    return name


def crossing(street):
    if street is None:
        return None
    s = re.sub(WS, " ", street).strip(" ").upper()
    s = re.sub(r"^CORNER OF ", "", s)
    if s.count(" & ") + s.count(" AND ") != 1:
        return None
    a, b = re.split(r" & | AND ", s, maxsplit=1)
    a, b = a.strip(" "), b.strip(" ")
    if not a or not b or re.match(r"^[0-9]+( |$)", a) or re.match(r"^[0-9]+( |$)", b):
        return None
    return base_name(a), base_name(b)


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]
