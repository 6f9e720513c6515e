"""License scan: ordered signature rules over whole texts, with DataFrame operations only.

Texts that hold none of the trigger words are only counted.  The others are
reduced to their words; of the rules, those whose keyword occurs are searched.
A detection inside a longer one, or in the same place as one of higher
priority, is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words hold digits, letters and all characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Stands in no word.
MARK = "\x01"
FOUND = "array<struct<last:int,before:int,priority:int,label:string,sure:double>>"

#: Phrases that are always reported, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword and name of licenses as they stand in texts reduced to lower-case words.
#: A rule is only searched where a word starts with its keyword, so every text it matches must have one.
LICENSES = [
    ("apache-1.1", "apache", r"apache( software)?( licen[cs]e)?( version| v)? 1 1"),
    ("apache-2.0", "apache", r"apache( software)?( licen[cs]e)?( version| v)? ?2( 0)?"),
    ("apache", "apache", r"apache( software)? licen[cs]e"),
    ("mit", "mit", r"mit( x11)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("bsd-2-clause", "bsd", r"bsd (2|two) clause( licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(2 clause|two clause|simplified|freebsd) bsd( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"bsd (3|three) clause( licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(3 clause|three clause|new|modified|revised) bsd( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"bsd (4|four) clause( licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(4 clause|four clause|original) bsd( licen[cs]e)?"),
    ("bsd", "bsd", r"bsd( style)? licen[cs]e"),
    ("gpl-1.0", "general", r"(gnu )?general public licen[cs]e( version| v)? 1( 0)?"),
    ("gpl-2.0", "general", r"(gnu )?general public licen[cs]e( version| v)? 2( 0)?"),
    ("gpl-3.0", "general", r"(gnu )?general public licen[cs]e( version| v)? 3( 0)?"),
    ("gpl-2.0", "general", r"(gnu )?general public licen[cs]e as published by the free software foundation (either )?version 2( of the licen[cs]e)?"),
    ("gpl-3.0", "general", r"(gnu )?general public licen[cs]e as published by the free software foundation (either )?version 3( of the licen[cs]e)?"),
    ("gpl-2.0", "gpl", r"(gnu )?gpl ?(version |v )?v?2( 0)?( only| or later)?"),
    ("gpl-3.0", "gpl", r"(gnu )?gpl ?(version |v )?v?3( 0)?( only| or later)?"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public licen[cs]e( version| v)? 2( \d)?"),
    ("lgpl-2.1", "library", r"(gnu )?library general public licen[cs]e( version| v)? 2( \d)?"),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public licen[cs]e( version| v)? 3( 0)?"),
    ("lgpl-2.1", "lesser", r"(gnu )?lesser general public licen[cs]e as published by the free software foundation (either )?version 2( \d)?( of the licen[cs]e)?"),
    ("lgpl-2.1", "library", r"(gnu )?library general public licen[cs]e as published by the free software foundation (either )?version 2( \d)?( of the licen[cs]e)?"),
    ("lgpl-3.0", "lesser", r"(gnu )?lesser general public licen[cs]e as published by the free software foundation (either )?version 3( of the licen[cs]e)?"),
    ("lgpl-2.1", "lgpl", r"(gnu )?lgpl ?(version |v )?v?2( \d)?( only| or later)?"),
    ("lgpl-3.0", "lgpl", r"(gnu )?lgpl ?(version |v )?v?3( 0)?( only| or later)?"),
    ("lgpl", "lgpl", r"(gnu )?lgpl"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public licen[cs]e(( version| v)? 3( 0)?)?"),
    ("agpl-3.0", "affero", r"(gnu )?affero general public licen[cs]e as published by the free software foundation (either )?version 3( of the licen[cs]e)?"),
    ("agpl-3.0", "agpl", r"(gnu )?agpl( ?(version |v )?v?3( 0)?( only| or later)?)?"),
    ("gfdl", "documentation", r"(gnu )?free documentation licen[cs]e( version \d( \d)?)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e( version| v)? 1( \d)?"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(( version| v)? 2( 0)?)?"),
    ("mpl-1.1", "mpl", r"mpl ?(version |v )?v?1( \d)?"),
    ("mpl-2.0", "mpl", r"mpl ?(version |v )?v?2( 0)?"),
    ("epl-1.0", "epl", r"epl ?(version |v )?v?1( 0)?"),
    ("epl-2.0", "epl", r"epl ?(version |v )?v?2( 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e( version| v)? 1( 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(( version| v)? 2( 0)?)?"),
    ("cddl", "distribution", r"common development and distribution licen[cs]e( version \d( \d)?)?"),
    ("eupl", "european", r"european union public licen[cs]e( version \d( \d)?)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e(( version)? 2( 0)?)?"),
    ("zlib", "zlib", r"zlib( libpng)? licen[cs]e"),
    ("boost-1.0", "boost", r"boost software licen[cs]e( version 1( 0)?)?"),
    ("unlicense", "unlicense", r"(the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl( version 2)?"),
    ("psf", "python", r"python software foundation licen[cs]e( version 2)?"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("php", "php", r"php licen[cs]e( version 3( 0\d?)?)?"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("ofl-1.1", "font", r"(sil )?open font licen[cs]e( version 1 1)?"),
    ("odbl", "database", r"open (data commons open )?database licen[cs]e( v?1 0)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("cc0", "cc0", r"(creative commons )?cc0( 1 0)?( universal)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd( \d \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa( \d \d)?"),
    ("cc-by-nc", "cc", r"cc by nc( \d \d)?"),
    ("cc-by-nd", "cc", r"cc by nd( \d \d)?"),
    ("cc-by-sa", "cc", r"cc by sa( \d \d)?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial( \d \d)?( international| unported)?"),
    ("cc-by-nd", "creative", r"creative commons attribution no deriv\w*( \d \d)?( international| unported)?"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike( \d \d)?( international| unported)?"),
    ("cc-by", "creative", r"creative commons attribution( \d \d)?( international| unported)?"),
    ("public-domain", "domain", r"public domain( dedication)?"),
    ("proprietary", "proprietary", r"proprietary (and confidential|(software )?licen[cs]e)"),
]
#: Names that mean a license only next to words which say so: as identifiers, or in short statements.
SHORT_NAMES = [
    ("apache", "apache", r"apache"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mit-0", "mit", r"mit 0"),
    ("x11", "x11", r"x11"),
    ("isc", "isc", r"isc"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"bsd"),
    ("gpl", "gpl", r"(gnu )?gpl"),
    ("gpl-1.0", "gpl", r"gpl 1 0( only| or later)?"),
    ("gfdl", "gfdl", r"gfdl( 1 \d)?( only| or later)?"),
    ("mpl", "mpl", r"mpl"),
    ("epl", "epl", r"epl"),
    ("cddl", "cddl", r"cddl( 1 \d)?"),
    ("eupl", "eupl", r"eupl( 1 \d)?"),
    ("artistic-2.0", "artistic", r"artistic 2 0"),
    ("zlib", "zlib", r"zlib"),
    ("boost-1.0", "bsl", r"bsl 1 0"),
    ("psf", "psf", r"psf( 2 0)?"),
    ("psf", "python", r"python 2 0( 1)?"),
    ("ruby", "ruby", r"ruby"),
    ("php", "php", r"php( 3 0\d?)?"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", "ofl", r"ofl( 1 1)?"),
    ("odbl", "odbl", r"odbl( 1 0)?"),
    ("ms-pl", "ms", r"ms pl"),
]
#: What may stand between the clauses of a BSD license; these words tell its variants apart.
CLAUSES = r"((?!all advertising materials |neither the name |the end user documentation |this software is provided )\S+ ){10,200}"
#: Sentences from the texts of licenses.
SENTENCES = [
    ("mit", "permission", r"permission is hereby granted free of charge( to any person obtaining a copy( of this software)?)?"),
    ("boost-1.0", "permission", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "permission", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission", r"permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms( with or without modification( are permitted)?)?"),
    ("bsd-2-clause", "redistribution", rf"redistribution and use in source and binary forms {CLAUSES}this software is provided"),
    ("bsd-3-clause", "redistribution", rf"redistribution and use in source and binary forms {CLAUSES}neither the name"),
    ("bsd-4-clause", "redistribution", rf"redistribution and use in source and binary forms {CLAUSES}all advertising materials"),
    ("apache-1.1", "redistribution", rf"redistribution and use in source and binary forms {CLAUSES}the end user documentation"),
    ("apache-2.0", "compliance", r"you may not use this file except in compliance with the licen[cs]e"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do", r"do what the fuck you want to( public licen[cs]e)?"),
    ("cc0", "waived", r"waived all copyright and related or neighboring rights"),
]
#: Every rule needs one of these strings.
TRIGGERS = (
    "licen", "reserved", "cc", "apache", "bsd", "gpl", "wtfpl", "creative", "domain", "proprietary", "hereby", "redistribution", "plainly", "fuck", "neighboring"
)
#: Or a match of this: names too short to search for inside of words, and statements without a longer word.
SHORT_TRIGGERS = r"(?i)(?<![a-z])[em]pl(?![a-uw-z])|(?:released|distributed|available|published)[^a-z]+under"
#: How a license is named: text before and after its name, priority, and how sure the form is.
FORMS = [
    (r"(licen[cs]ed|released|distributed|available|published) under (the |an? )?(terms of |conditions of )*(the )?", "", 4, 1.0),
    (r"(spdx )?licen[cs]e identifier ", "", 4, 1.0),
    (r"subject to (the )?(terms |conditions )*(and conditions )?(of )?(the )?", "", 3, 0.9),
    ("", r" (applies|governs|covers)", 2, 0.8),
    ("", "", 1, 0.6),
]


#: The same for short names, with what comes before the detection: the licenses before it in a list like "Apache-2.0 OR MIT".
LISTED = r"( (the|either|both|gnu|apache|mit|expat|x11|isc|0?bsd|[al]?gpl|[em]pl|zlib|unlicense|cc0|software|version|v?\d|\d|clause|licen[cs]e|only|or|and|later)){1,15} (or|and)"
SHORT_FORMS = [
    ("", FORMS[0][0] + "(either |both )?(the )?", "", 4, 1.0),
    ("", FORMS[1][0], "", 4, 1.0),
    ("", r"licen[cs]es? (type |name |is )?(the )?", "", 3, 0.8),
    ("", "", r" licen[cs]ed", 3, 0.9),
    (r" licen[cs]e identifier" + LISTED, "", "", 3, 0.9),
    (r" licen[cs]ed under" + LISTED, "(the )?", "", 3, 0.9),
    (r" licen[cs]e" + LISTED, "", "", 3, 0.8),
]


def rules() -> Column:
    """All rules, in order: every form with every license it is for, then the sentences."""
    forms = [("", f" {before}{name}{after}", label, keyword, priority, sure) for before, after, priority, sure in FORMS for label, keyword, name in LICENSES]
    forms += [(lead, f" {before}{name}{after}", label, keyword, priority, sure) for lead, before, after, priority, sure in SHORT_FORMS for label, keyword, name in SHORT_NAMES]
    forms += [("", f" {sentence}", label, keyword, 3, 0.9) for label, keyword, sentence in SENTENCES]
    return F.array(*(
        F.struct(F.lit(label).alias("label"), F.lit(keyword).alias("keyword"), F.lit(lead).alias("lead"), F.lit(f"{pattern}(?= )").alias("pattern"),
                 F.lit(priority).alias("priority"), F.lit(sure).alias("sure"))
        for lead, pattern, label, keyword, priority, sure in forms
    ))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def places(words: Column, rule: Column) -> Column:
    """Detections of a rule: every word at which it matches, in time linear in the text."""
    pattern = F.concat(F.lit("(?=(("), rule["lead"], F.lit(")"), rule["pattern"], F.lit("))"))

    def located(matched: Column) -> Column:
        # A mark before each match ends the word before it; the text starts with a space, so that "word" exists for the first one too.
        marked = F.split(F.regexp_replace(words, pattern, F.lit(MARK)), " ")
        starts = F.filter(F.transform(marked, lambda word, at: F.when(F.endswith(word, F.lit(MARK)), at)), lambda at: at.isNotNull())
        leads = F.regexp_extract_all(words, pattern, F.lit(2))
        return F.zip_with(starts, F.arrays_zip(matched.alias("text"), leads.alias("lead")), lambda at, match: F.struct(
            (at + spaces(match["text"]) - 1).alias("last"), (-at - spaces(match["lead"])).alias("before"),
            rule["priority"].alias("priority"), rule["label"].alias("label"), rule["sure"].alias("sure"),
        ))

    return once(F.regexp_extract_all(words, pattern, F.lit(1)), lambda matched: F.when(F.size(matched) > 0, located(matched)).otherwise(F.array().cast(FOUND)))


def outermost(found: Column) -> Column:
    """Detections that lie in no longer one, nor in the place of one with higher priority.

    In order of their start, longer and more important ones first, a detection is
    covered if one before it reaches further.  The furthest reach up to each one
    is found by doubling the distance looked back.
    """
    def reach(d: Column) -> Column:
        return F.struct(d["last"], d["before"], d["priority"])

    def ordered(d: Column) -> Column:
        return F.struct((-d["before"]).alias("first"), (-d["last"]).alias("back"), (-d["priority"]).alias("rank"), d.alias("found"))

    def look_back(furthest: Column, doubled: Column) -> Column:
        distance = F.pow(F.lit(2), doubled).cast("int")
        return F.transform(furthest, lambda r, at: F.greatest(r, F.get(furthest, at - distance)))

    def open_ones(rows: Column) -> Column:
        furthest = F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(F.size(rows) + 1)).cast("int")), F.transform(rows, reach), look_back)
        return once(furthest, lambda m: F.filter(rows, lambda d, at: F.get(m, at) <= reach(d)))

    return once(F.transform(F.sort_array(F.transform(found, ordered)), lambda row: row["found"]), open_ones)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``documents`` with the licenses that their whole texts name.

    Adds ``n_words``; ``phrases`` and ``detections``, arrays of ``label``,
    ``first`` (the word at which it starts, from 0), ``last``, ``priority`` and
    ``sure``.  Null and empty texts have no words and empty arrays.  Columns of
    ``documents`` with the names of added ones are replaced, all others stay.
    """
    text = F.coalesce("text", F.lit(""))
    lower = F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())
    plain = F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, BETWEEN, " ")), F.lit(" "))
    counted = documents.withColumn("n_words", F.regexp_count(text, F.lit(WORD)).cast("long")).withColumn(
        "_words", F.when(reduce(or_, (F.contains(F.lower(text), F.lit(t)) for t in TRIGGERS)) | F.regexp_like(text, F.lit(SHORT_TRIGGERS)), plain)
    )

    def named(found: Column) -> Column:
        return F.transform(found, lambda d: F.struct(d["label"].alias("label"), (-d["before"]).alias("first"), d["last"].alias("last"), d["priority"].alias("priority"), d["sure"].alias("sure")))

    def search(rules: Column) -> Column:
        return F.coalesce(F.flatten(F.transform(rules, lambda rule: places(F.col("_words"), rule))), F.array().cast(FOUND))

    known = F.array(*(
        F.struct(F.lit(label).alias("label"), F.lit("").alias("lead"), F.lit(f" {phrase}(?= )").alias("pattern"), F.lit(9).alias("priority"), F.lit(0.5).alias("sure"))
        for phrase, label in PHRASES.items()
    ))
    used = F.filter(rules(), lambda r: F.contains("_words", F.concat(F.lit(" "), r["keyword"])))
    return counted.withColumns({"phrases": named(search(known)), "detections": named(outermost(search(used)))}).drop("_words")
