"""Licence mentions in texts by ordered signature rules.

Every rule is a regular expression over a text's words, with keywords that must occur before it is tried, and a
priority. Texts are written out as numbered words, so a match tells at which word it begins. Of overlapping
detections the one that lies within another of the same or a higher priority is dropped. Only built-in functions
are used, and all of it happens within a document's own row.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.llm.exact_dedup import lower_ascii

#: What lies between words: all ASCII characters but letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    """`pattern` is over lower-case words with one blank between them; 0 is the highest priority.

    Every match, by whichever alternative, holds one of the `anchors`, which are whole words, and a word that begins with `keyword`.
    """

    label: str
    anchors: tuple[str, ...]
    keyword: str
    pattern: str
    priority: int


#: Plain phrases that always count.
PHRASES = [
    Rule("cc-by", ("cc",), "cc", "cc by", 0),
    Rule("gpl", ("license",), "public", "general public license", 0),
    Rule("reserved", ("reserved",), "reserved", "all rights reserved", 0),
]

#: Between a name and its version number: after a full name, and after an abbreviation, which may run into it.
VERSION, CLOSE_VERSION = "( version)?( v ?| )", "( version)?( ?v ?| ?)"

#: Label, keyword, name in a notice (# for what is before a version), and SPDX identifier written as words, if the row has one.
LICENSES = [
    ("mit", "mit", "mit( style| x11)?", "mit"),
    ("mit", "expat", "expat", ""),
    ("mit", "x11", "x11", "x11"),
    ("mit-0", "mit", "mit (no attribution|0)", "mit 0"),
    ("isc", "isc", "isc", "isc"),
    ("isc", "internet", "internet (systems|software) consortium", ""),
    ("apache", "apache", "apache( software)?", ""),
    ("apache-1.1", "apache", "apache( software)? license#1 1", "apache 1 1"),
    ("apache-1.1", "apache", "apache( software)?#1 1", ""),
    ("apache-2.0", "apache", "apache( software)? license#2( 0)?", "apache 2 0"),
    ("apache-2.0", "apache", "apache( software)?(#| ?v?)2( 0)?", ""),
    ("bsd", "bsd", "bsd( style)?", ""),
    ("bsd-2-clause", "bsd", "((simplified|freebsd) bsd|bsd 2 clause|2 clause bsd|two clause bsd)", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "((new|modified|revised) bsd|bsd 3 clause|3 clause bsd|three clause bsd)", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "((original|old) bsd|bsd 4 clause|4 clause bsd|four clause bsd)", "bsd 4 clause"),
    ("0bsd", "bsd", "(zero clause bsd|bsd zero clause)", ""),
    ("0bsd", "0bsd", "0bsd", "0bsd"),
    ("gpl-1.0", "general", "(gnu )?general public license#1( 0)?", "gpl 1 0( only| or later)?"),
    ("gpl-2.0", "general", "(gnu )?general public license#2( 0)?", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", "general", "(gnu )?general public license#3( 0)?", "gpl 3 0( only| or later)?"),
    ("lgpl", "general", "(gnu )?(library|lesser) general public license", ""),
    ("lgpl-2.0", "general", "(gnu )?(library|lesser) general public license#2( 0)?", "lgpl 2 0( only| or later)?"),
    ("lgpl-2.1", "general", "(gnu )?(library|lesser) general public license#2 1", "lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "lesser", "(gnu )?lesser general public license#3( 0)?", "lgpl 3 0( only| or later)?"),
    ("agpl", "affero", "(gnu )?affero general public license", ""),
    ("agpl-3.0", "affero", "(gnu )?affero general public license#3( 0)?", "agpl 3 0( only| or later)?"),
    ("gfdl", "documentation", "(gnu )?free documentation license", ""),
    ("gfdl-1.2", "documentation", "(gnu )?free documentation license#1 2", "gfdl 1 2( only| or later)?"),
    ("gfdl-1.3", "documentation", "(gnu )?free documentation license#1 3", "gfdl 1 3( only| or later)?"),
    ("mpl", "mozilla", "mozilla public license", ""),
    ("mpl-1.1", "mozilla", "mozilla public license#1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license#2( 0)?", "mpl 2 0"),
    ("epl", "eclipse", "eclipse public license", ""),
    ("epl-1.0", "eclipse", "eclipse public license#1( 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license#2( 0)?", "epl 2 0"),
    ("eupl", "european", "european union public licen[cs]e", ""),
    ("eupl-1.2", "european", "european union public licen[cs]e#1 2", "eupl 1 2"),
    ("cddl", "common", "common development and distribution license", ""),
    ("cddl-1.0", "common", "common development and distribution license#1( 0)?", "cddl 1 0"),
    ("cpl-1.0", "common", "common public license(#1( 0)?)?", "cpl 1 0"),
    ("artistic", "artistic", "artistic license", ""),
    ("artistic-2.0", "artistic", "artistic license#2( 0)?", "artistic 2 0"),
    ("zlib", "zlib", "zlib( libpng)?", "zlib"),
    ("bsl-1.0", "boost", "boost software license(#1( 0)?)?", "bsl 1 0"),
    ("busl-1.1", "business", "business source license(#1 1)?", "busl 1 1"),
    ("sspl-1.0", "server", "server side public license(#1( 0)?)?", "sspl 1 0"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("python-2.0", "python", "python software foundation license(#2( 0)?)?", "(python|psf) 2 0"),
    ("python-2.0", "psf", "psf", ""),
    ("postgresql", "postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl", "openssl"),
    ("ms-pl", "microsoft", "microsoft public", "ms pl"),
    ("ms-pl", "ms", "ms pl", ""),
    ("elastic-2.0", "elastic", "elastic license(#2( 0)?)?", "elastic 2 0"),
    ("cecill", "cecill", "cecill( [abc])?(#[12]( [01])?)?", "cecill( [abc])?( [12] [01])?"),
    ("afl-3.0", "academic", "academic free license(#3( 0)?)?", "afl 3 0"),
    ("ofl-1.1", "font", "(sil )?open font license(#1 1)?", "ofl 1 1"),
    ("odbl-1.0", "database", "open (data commons open )?database license(#1( 0)?)?", "odbl 1 0"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?", "cc0 1 0"),
    ("cc0-1.0", "creative", "creative commons zero( 1 0)?( universal)?", ""),
]

#: Names that also mean software; in a notice, "license" must follow: `available under PostgreSQL 12` names none.
SOFTWARE = {"x11", "apache( software)?", "postgresql", "openssl", "expat", "zlib( libpng)?"}

#: Abbreviated families with their versions. Those in the first list mean a licence wherever they stand, the others by a notice or a version.
CLEAR_FAMILIES = [("gpl", "1.0 2.0 3.0"), ("lgpl", "2.0 2.1 3.0"), ("agpl", "1.0 3.0"), ("gfdl", "1.1 1.2 1.3"), ("eupl", "1.1 1.2"), ("cddl", "1.0 1.1")]
OTHER_FAMILIES = [("mpl", "1.0 1.1 2.0"), ("epl", "1.0 2.0"), ("cpl", "1.0"), ("ofl", "1.1"), ("bsl", "1.0"), ("busl", "1.1"), ("sspl", "1.0"), ("odbl", "1.0")]

#: Names that mean a licence by themselves, though they don't hold that word: label, keyword, which is a whole word of it, and pattern.
CLEAR_NAMES = [
    ("apache-2.0", "apache", "apache 2 0"),
    ("bsd-2-clause", "bsd", "(bsd 2 clause|2 clause bsd|two clause bsd)"),
    ("bsd-3-clause", "bsd", "(bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd-4-clause", "bsd", "(bsd 4 clause|4 clause bsd|four clause bsd)"),
    ("0bsd", "0bsd", "0bsd"),
    ("mit", "mit", "mit x11"),
    ("cecill", "cecill", "cecill( [abc])?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cc0-1.0", "creative", "creative commons zero( 1 0)?( universal)?"),
]

#: Sentences of licence texts, which often stand without the licence's name; in the same form.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge( to any person obtaining a copy)?"),
    ("bsl-1.0", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", "hereby", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms( with or without modification)?"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2.0", "contributor", "each contributor hereby grants to you a perpetual"),
    ("gpl", "freedom", "designed to take away your freedom to share"),
    ("zlib", "authors", "in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "unencumbered", "free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived", "waived all copyright and related( or neighboring)? rights"),
    ("wtfpl", "fuck", "do what the fuck you want to( public license)?"),
]

#: Ways in which a text names a licence: words of which one must occur, the words around the name, and the priority.
NOTICES = [
    (("under",), "(licensed|released|distributed|available|published|provided) under (the )?(terms of )?(the )?(conditions of )?(the )?{name}( licen[cs]e)?", 1),
    (("subject",), "subject to (the )?(terms of )?(the )?{name}( licen[cs]e)?", 1),
    (("governed", "covered"), "(governed|covered) by (the )?{name}( licen[cs]e)?", 1),
    (("license", "licence", "licensed", "licenced"), "{name} licen[cs]ed?", 2),
    (("license", "licence"), "licen[cs]e {name}", 2),
]
SPDX = "spdx license identifier {id}"

#: Creative Commons licences: the part after `cc-by`, its words in a title, and its code.
CC_PARTS = [("", "", ""), ("-sa", " share ?alike", " sa"), ("-nd", " no ?deriv(ative)?s", " nd"), ("-nc", " non ?commercial", " nc"), ("-nc-sa", " non ?commercial share ?alike", " nc sa"), ("-nc-nd", " non ?commercial no ?deriv(ative)?s", " nc nd")]


def default_rules() -> list[Rule]:
    """Every phrase, and every licence in each way a text may name it."""
    rules = list(PHRASES)

    def in_notices(label: str, keyword: str, name: str) -> list[Rule]:
        said = (lambda notice: notice.replace("( licen[cs]e)?", " licen[cs]e")) if name in SOFTWARE else str
        return [Rule(label, anchors, keyword, said(notice).format(name=name), priority) for anchors, notice, priority in NOTICES]

    for label, keyword, name, identifier in LICENSES:
        name = name.replace("#", VERSION)
        rules += in_notices(label, keyword, name)
        if " licen" in name:  # the name says what it is
            rules.append(Rule(label, ("license", "licence"), keyword, name, 2))
        if identifier:
            rules.append(Rule(label, ("spdx",), "spdx", SPDX.format(id=identifier), 1))
    for family, versions in CLEAR_FAMILIES + OTHER_FAMILIES:
        clear = (family, versions) in CLEAR_FAMILIES
        rules += in_notices(family, family, f"(gnu )?{family}")
        if clear:
            rules.append(Rule(family, (family,), family, f"(gnu )?{family}", 2))
        for major, minor in (v.split(".") for v in versions.split()):
            label, whole = f"{family}-{major}.{minor}", f"{CLOSE_VERSION}{major} {minor}"
            short = f"{CLOSE_VERSION}{major}" if clear else f" ?v{major}"
            later = "( only| or later| or any later version)?"
            rules += in_notices(label, family, f"(gnu )?{family}{CLOSE_VERSION}{major}" + (f"( 0)?{later}" if minor == "0" else f" {minor}{later}"))
            alone = f"(gnu )?{family}({whole}|{short})" if minor == "0" else f"(gnu )?{family}{whole}"
            rules.append(Rule(label, (family, f"{family}v", f"{family}{major}", f"{family}v{major}"), family, alone + later, 2))
    rules += [Rule(label, (word,), word, name, 2) for label, word, name in CLEAR_NAMES]
    rules += [Rule(label, (word,), word, sentence, 1) for label, word, sentence in SENTENCES]
    for part, title, code in CC_PARTS:
        rules.append(Rule(f"cc-by{part}", ("cc",), "cc", f"cc by{code}( [1-4] [05])?( international| unported)?", 1))
        rules.append(Rule(f"cc-by{part}", ("creative",), "creative", f"creative commons( cc)? by{code}( [1-4] [05])?( international| unported)?( licen[cs]e)?", 1))
        rules.append(Rule(f"cc-by{part}", ("creative",), "creative", f"creative commons attribution{title}( [1-4] [05])?( international| unported)?( public)?( licen[cs]e)?", 1))
    rules += [
        Rule("public-domain", ("domain",), "domain", "(in|into|to) the public domain", 1),
        Rule("proprietary", ("proprietary",), "proprietary", "proprietary and confidential", 1),
        Rule("proprietary", ("permission",), "permission", "(may not|not) be (reproduced|copied|redistributed) without( prior| written| prior written)? permission", 1),
    ]
    return rules


def _numbered(pattern: str) -> str:
    """The pattern over numbered words: `cc by` finds `7:cc 8:by`."""
    body = pattern.replace(" ?", r"(?: \d+:)?").replace(" ", r" \d+:").replace(r"(?: \d+: \d+:)?", r"(?: \d+:)?").replace(r"(?: \d+:\d+:)?", r"(?: \d+:)?")
    return rf"(?<= )\d+:(?:{body})(?= )"


def detections(text: Column | str, rules: list[Rule] | None = None) -> Column:
    """Struct of `n_words` and `found`, an array of (first, last, priority, label, phrase) in text order, of a text column.

    Words are runs of letters, digits and characters beyond ASCII, in lower case for A-Z, counted from 0; first and
    last are a detection's words. Detections of priority 0 are always kept. Null and empty texts have none.
    """
    rules = default_rules() if rules is None else rules

    def scan(lowered: Column) -> Column:
        words = F.array_remove(F.split(lowered, BETWEEN_WORDS), "")
        return _once(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _found(w, rules).alias("found")))

    return _once(lower_ascii(F.col(text) if isinstance(text, str) else text), scan)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """What `use` makes of a value that is computed once, however often `use` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(words: Column, rules: list[Rule]) -> Column:
    may_match = F.arrays_overlap(words, F.array(*map(F.lit, sorted({a for r in rules for a in r.anchors}))))
    numbered = F.concat(F.lit(" "), F.array_join(F.transform(words, lambda w, i: F.concat(i.cast("string"), F.lit(":"), w)), " "), F.lit(" "))
    by_keyword: dict[str, list[Rule]] = {}
    for r in rules:
        by_keyword.setdefault(r.keyword, []).append(r)
    rows = lambda group: F.array(*[F.struct(F.lit(r.label).alias("label"), F.lit(_numbered(r.pattern)).alias("pattern"), F.lit(r.priority).alias("priority")) for r in group])
    table = F.array(*[F.struct(F.lit(f":{keyword}").alias("keyword"), rows(group).alias("rules")) for keyword, group in by_keyword.items()])

    def places(rule: Column, line: Column) -> Column:
        def place(match: Column) -> Column:
            first = F.substring_index(match, ":", 1).cast("int")
            more = F.length(match) - F.length(F.replace(match, F.lit(" ")))
            phrase = F.regexp_replace(match, r"\d+:", "")
            return F.struct(first.alias("first"), (-(first + more)).alias("ends"), rule["priority"].alias("priority"), rule["label"].alias("label"), phrase.alias("phrase"))

        return F.transform(F.regexp_extract_all(line, rule["pattern"], F.lit(0)), place)

    def all_places(group: Column, line: Column) -> Column:
        return F.when(F.contains(line, group["keyword"]), F.flatten(F.transform(group["rules"], lambda rule: places(rule, line)))).otherwise(F.array().cast(_KIND))

    every = _once(numbered, lambda line: F.flatten(F.transform(table, lambda group: all_places(group, line))))
    kept = F.aggregate(F.array_sort(every), _start(), _keep_unless_within, lambda state: state["kept"])
    result = F.transform(kept, lambda d: F.struct(d["first"].alias("first"), (-d["ends"]).alias("last"), d["priority"].alias("priority"), d["label"].alias("label"), d["phrase"].alias("phrase")))
    return F.when(may_match, result).otherwise(F.array().cast("array<struct<first:int,last:int,priority:int,label:string,phrase:string>>"))


_KIND = "array<struct<first:int,ends:int,priority:int,label:string,phrase:string>>"


def _start() -> Column:
    """The farthest last word among detections so far, for each priority and all higher ones; and those kept."""
    return F.struct(F.lit(-1).alias("reach0"), F.lit(-1).alias("reach1"), F.lit(-1).alias("reach2"), F.array().cast(_KIND).alias("kept"))


def _keep_unless_within(state: Column, d: Column) -> Column:
    """Detections come by first word, the longest first, so one lies within an earlier one if that reaches as far."""
    last, priority = -d["ends"], d["priority"]
    reach = F.when(priority == 1, state["reach1"]).otherwise(state["reach2"])
    keep = (priority == 0) | (reach < last)
    further = lambda name, level: F.when(priority <= level, F.greatest(state[name], last)).otherwise(state[name]).alias(name)
    return F.struct(further("reach0", 0), further("reach1", 1), further("reach2", 2), F.when(keep, F.concat(state["kept"], F.array(d))).otherwise(state["kept"]).alias("kept"))
