"""Find license notices by ordered signature rules.

A rule is a regular expression over words, with the keywords that gate it: it is tried only on texts that have one of them.
Rules are listed from the most telling to the least. A detection is dropped if it lies within one of an earlier rule, so
"GNU General Public License, version 3" isn't also reported as a license of unknown version. Everything happens in one pass
over the texts, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.expressions import bound, fold_case

# Phrases that are always reported, wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Wording of license texts and notices that name no version: label, pattern over lower-case words, keywords.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "permission"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("bsd-3-clause", "neither the names? of .{1,80}? nor the names of its contributors may be used to endorse", "endorse"),
    ("gpl", "this program is free software you can redistribute it and or modify it", "redistribute"),
    ("apache-2.0", "you may not use this file except in compliance with the license", "compliance"),
    ("zlib", "this software is provided as is without any express or implied warranty", "warranty"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered"),
    ("wtfpl", "do what the fuck you want to public license", "fuck"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("public-domain", "(dedicated|released|placed) (to|into|in) the public domain", "domain"),
    ("no-derivatives", "no part of this (publication|book|work|document) may be reproduced", "reproduced"),
    ("confidential", "(proprietary and confidential|confidential and proprietary)", "confidential"),
]

# Licenses with versions: label, name, short name, versions, keywords.
VERSIONED = [
    ("gpl", "gnu general public licen[cs]e", "(gnu )?gpl", "1 2 3", "gnu gpl"),
    ("lgpl", "(gnu )?(lesser|library) general public licen[cs]e", "(gnu )?lgpl", "2 2.1 3", "lesser library lgpl"),
    ("agpl", "(gnu )?affero general public licen[cs]e", "(gnu )?agpl", "1 3", "affero agpl"),
    ("gfdl", "gnu free documentation licen[cs]e", "(gnu )?gfdl", "1.1 1.2 1.3", "documentation gfdl"),
    ("apache", "apache( software)? licen[cs]e", "apache", "1.0 1.1 2", "apache"),
    ("mpl", "mozilla public licen[cs]e", "mpl", "1.0 1.1 2", "mozilla mpl"),
    ("epl", "eclipse public licen[cs]e", "epl", "1 2", "eclipse epl"),
    ("cddl", "common development and distribution licen[cs]e", "cddl", "1.0 1.1", "distribution cddl"),
    ("cpl", "common public licen[cs]e", "cpl", "1.0", "common cpl"),
    ("eupl", "european union public licen[cs]e", "eupl", "1.0 1.1 1.2", "european eupl"),
    ("ofl", "(sil )?open font licen[cs]e", "ofl", "1.0 1.1", "font ofl"),
    ("artistic", "artistic licen[cs]e", "artistic", "1.0 2.0", "artistic"),
    ("bsl", "boost software licen[cs]e", "bsl", "1.0", "boost bsl"),
    ("odbl", "open database licen[cs]e", "odbl", "1.0", "database odbl"),
    ("zpl", "zope public licen[cs]e", "zpl", "2.0 2.1", "zope zpl"),
    ("osl", "open software licen[cs]e", "osl", "1.0 2.0 2.1 3.0", "open osl"),
    ("afl", "academic free licen[cs]e", "afl", "1.1 1.2 2.0 2.1 3.0", "academic afl"),
    ("lppl", "latex project public licen[cs]e", "lppl", "1.0 1.1 1.2 1.3", "latex lppl"),
    ("cecill", "cecill( free software)? licen[cs]e", "cecill", "1.0 1.1 2.0 2.1", "cecill"),
    ("ms-pl", "microsoft public licen[cs]e", "ms pl", "", "microsoft ms"),
    ("mit", "(the )?mit licen[cs]e", "mit licen[cs]ed", "", "mit"),
    ("isc", "(the )?isc licen[cs]e", "isc licen[cs]ed", "", "isc"),
    ("bsd", "([234] clause )?bsd licen[cs]e", "bsd [234] clause", "", "bsd"),
    ("psf", "python software foundation licen[cs]e", "psf licen[cs]e", "2", "python psf"),
    ("php", "php licen[cs]e", "php licen[cs]ed", "3.0 3.01", "php"),
]

# Conditions of Creative Commons licenses: label, short name, long name.
CONDITIONS = [
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(ative)?s"),
    ("by-nc", "by nc", "attribution non ?commercial"),
    ("by-sa", "by sa", "attribution share ?alike"),
    ("by-nd", "by nd", "attribution no ?deriv(ative)?s"),
    ("by", "by", "attribution"),
]
CONDITION_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# Wording that says no more than that there is a license or an owner.
GENERIC = [
    ("cc0", "(cc0|creative commons zero|cc zero)( 1 0)?", "cc0 zero"),
    ("gpl", "general public licen[cs]e", "public"),
    ("creative-commons", "creative commons( licen[cs]e)?", "commons"),
    ("reserved", "(all|some) rights reserved", "reserved"),
    ("copyright", "copyright( c)? (19|20)[0-9][0-9]", "copyright"),
    ("licensed", "(is |are )?(licen[cs]ed|released|distributed) under( the terms of)?( the| an?)? [^ ]+( [^ ]+)? licen[cs]e",
     "licensed licenced released distributed"),
]

CONFIDENCE = (1.0, 0.9, 0.7, 0.4)  # of rules that know a text or version, a name, and only some wording, the last for the phrases


class Rule(NamedTuple):
    label: str
    pattern: str
    keywords: tuple[str, ...]
    confidence: float


def _version(number: str) -> str:
    """A version as it stands behind a name: ``version 2``, ``v2``, ``2.0``."""
    major, _, minor = number.partition(".")
    return f"( version)? v?{major}" + (f" {minor}" if minor.strip("0") else "( 0)?") + "( or( any)? later( version)?)?"


def rules() -> list[Rule]:
    """All rules in order: texts and versions first, then names, then mere wording."""
    known = [Rule(label, pattern, tuple(keys.split()), CONFIDENCE[0]) for label, pattern, keys in NOTICES]
    named = []
    for label, name, short, versions, keys in VERSIONED:
        for form in (name, short):
            known += [Rule(f"{label}-{v}", form + _version(v), tuple(keys.split()), CONFIDENCE[0]) for v in versions.split()]
            named.append(Rule(label, form, tuple(keys.split()), CONFIDENCE[1]))
    for label, short, long in CONDITIONS:
        for form, key in ((f"cc {short}", "cc"), (f"creative commons {long}", "commons")):
            known += [Rule(f"cc-{label}-{v}", form + _version(v), (key,), CONFIDENCE[0]) for v in CONDITION_VERSIONS.split()]
            named.append(Rule(f"cc-{label}", form, (key,), CONFIDENCE[1]))
    return known + named + [Rule(label, pattern, tuple(keys.split()), CONFIDENCE[2]) for label, pattern, keys in GENERIC]


def _numbered(pattern: str) -> str:
    """The pattern for a text whose words carry their places, like ``all:7 rights:8 reserved:9``."""
    return r"(?<![^ ])(?:" + pattern.replace("[^ ]", "[^ :]").replace(" ?", r"(?::\d+ )?").replace(" ", r":\d+ ") + r"):\d+"


def _table(found: list[Rule]) -> Column:
    return F.array(*(F.struct(
        F.lit(i).alias("rank"), F.lit(r.label).alias("label"), F.lit(_numbered(r.pattern)).alias("pattern"),
        F.array(*map(F.lit, r.keywords)).alias("keywords"), F.lit(r.confidence).alias("confidence")) for i, r in enumerate(found)))


def _places(text: Column, rule: Column) -> Column:
    """Where a rule holds: first word, last word (negative, so that longer ones sort first), and the rule."""
    return F.transform(F.regexp_extract_all(text, rule["pattern"], F.lit(0)), lambda m: F.struct(
        F.regexp_extract(m, r":(\d+)", 1).cast("long").alias("first"),
        (-F.regexp_extract(m, r":(\d+)$", 1).cast("long")).alias("last"),
        rule["rank"].alias("rank"), rule["label"].alias("label"), rule["confidence"].alias("confidence")))


def _without_contained(places: Column, n_rules: int, classes: list[int]) -> Column:
    """Labels and confidence of the detections that don't lie within one of an earlier class of rules, or an equal one.

    In order of their first word, longer ones first, whatever contains a detection comes before it. So it is enough to
    remember how far the detections of each class reach.
    """
    def reach(acc: Column, k: int) -> Column:
        return acc[f"r{k}"]

    start = F.struct(*(F.lit(-1).cast("long").alias(f"r{k}") for k in range(len(classes))),
                     F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("score"))

    def add(acc: Column, p: Column) -> Column:
        end = -p["last"]
        inside = F.lit(False)
        for k, first_rank in enumerate(classes):
            inside = inside | ((p["rank"] >= first_rank) & (reach(acc, k) >= end))
        last_rank = [*classes[1:], n_rules]
        return F.struct(
            *(F.when((p["rank"] >= low) & (p["rank"] < high), F.greatest(reach(acc, k), end)).otherwise(reach(acc, k)).alias(f"r{k}")
              for k, (low, high) in enumerate(zip(classes, last_rank))),
            F.when(inside, acc["labels"]).otherwise(F.array_union(acc["labels"], F.array(p["label"]))).alias("labels"),
            F.when(inside, acc["score"]).otherwise(F.greatest(acc["score"], p["confidence"])).alias("score"))

    return F.aggregate(F.sort_array(places), start, add)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License notices in whole texts.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Words are runs of digits, ASCII letters (lower-cased) and
    non-ASCII characters. Returns ``doc_id``, ``n_words``, ``phrases`` (``first`` word, from 0, and ``label`` of every place of
    the ``PHRASES``), ``labels`` (distinct, sorted, of the phrases and of the rules' remaining detections) and ``score`` (0
    without a detection, 1 for a license text or version). A null or empty text has no words. Every row is judged alone, so
    null and repeated ids do no harm.
    """
    every = rules()
    classes = [next(i for i, r in enumerate(every) if r.confidence == c) for c in CONFIDENCE[:3]]
    phrases = [Rule(label, phrase, (phrase.split()[0],), CONFIDENCE[3]) for phrase, label in PHRASES.items()]
    keywords = sorted({k for r in [*every, *phrases] for k in r.keywords})
    padded = F.concat(F.lit(" "), fold_case(F.coalesce("text", F.lit(""))), F.lit(" "))
    split = docs.select("doc_id", F.split(padded, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+").alias("padded"))  # "" at both ends
    gated = split.select("doc_id", (F.size("padded") - 2).cast("long").alias("n_words"), F.array_intersect(
        "padded", F.array(*map(F.lit, keywords))).alias("keys"), "padded")
    numbered = F.array_join(F.transform("padded", lambda w, i: F.concat(w, F.lit(":"), (i - 1).cast("string"))), " ")

    def detect(text: Column, table: list[Rule]) -> Column:
        tried = F.filter(_table(table), lambda r: F.arrays_overlap(r["keywords"], "keys"))
        return F.flatten(F.transform(tried, lambda r: _places(text, r)))

    seen = F.when(F.size("keys") > 0, bound(numbered, lambda text: F.struct(
        detect(text, phrases).alias("phrases"),
        _without_contained(detect(text, every), len(every), classes).alias("rest"))))
    result = gated.select("doc_id", "n_words", seen.alias("seen"))
    base = F.coalesce(F.transform("seen.phrases", lambda p: F.struct(p["first"].alias("first"), p["label"].alias("label"))),
                      F.array().cast("array<struct<first: bigint, label: string>>"))
    return result.select("doc_id", "n_words", base.alias("phrases"), F.coalesce("seen.rest.score", F.lit(0.0)).alias("score"),
                         F.coalesce("seen.rest.labels", F.array().cast("array<string>")).alias("others")).select(
        "doc_id", "n_words", "phrases", F.array_sort(F.array_union("phrases.label", "others")).alias("labels"), F.greatest(
            "score", F.when(F.size("phrases") > 0, CONFIDENCE[3]).otherwise(0.0)).alias("score"))
