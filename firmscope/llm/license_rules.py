"""License signatures as (label, keywords, pattern), ordered from strongest to weakest evidence.

Patterns match whole words in normalized text, which is lowercased with punctuation collapsed to a
single space: "Apache-2.0" becomes "apache 2 0". A pattern runs only on texts that contain all of
its keywords, so every possible match must contain them too. Labels are lowercase SPDX identifiers
or license family names.
"""

VERSION_PREFIX = "(?:v|v |ver |version )?"
LICENSE = "licen[cs]e"
GPL = f"general public {LICENSE}"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
BY_THE_FSF = "as published by the free software foundation (?:either )?version"
CC = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
SPDX = "spdx license identifier"

# Statements that a license does not apply. They have no label and suppress overlapping matches.
NEGATIONS = (
    (
        None,
        "not licensed",
        rf"not licensed under (?:\S+ ){{0,5}}?(?:{LICENSE}|[al]?gpl(?:v\d)?)",
    ),
    (
        None,
        "not released",
        rf"not released under (?:\S+ ){{0,5}}?(?:{LICENSE}|[al]?gpl(?:v\d)?)",
    ),
    (
        None,
        "not covered",
        rf"not covered by (?:\S+ ){{0,5}}?(?:{LICENSE}|[al]?gpl(?:v\d)?)",
    ),
    (
        None,
        "longer under",
        rf"no longer \S+ under (?:\S+ ){{0,5}}?(?:{LICENSE}|[al]?gpl(?:v\d)?)",
    ),
    (None, "not domain", "not (?:in )?(?:the )?public domain"),
)

# Machine-readable tags.
SPDX_TAGS = (
    ("0bsd", "spdx", f"{SPDX} 0bsd"),
    ("agpl-3.0-only", "spdx", f"{SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{SPDX} agpl 3 0 or later"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("artistic-2.0", "spdx", f"{SPDX} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("bsd-2-clause-patent", "spdx", f"{SPDX} bsd 2 clause patent"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-3-clause-clear", "spdx", f"{SPDX} bsd 3 clause clear"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("cc0-1.0", "spdx", f"{SPDX} cc0 1 0"),
    ("curl", "spdx", f"{SPDX} curl"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("gpl-2.0-only", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-3.0-only", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("lgpl-2.1-only", "spdx", f"{SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0-only", "spdx", f"{SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{SPDX} lgpl 3 0 or later"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("ncsa", "spdx", f"{SPDX} ncsa"),
    ("postgresql", "spdx", f"{SPDX} postgresql"),
    ("python-2.0", "spdx", f"{SPDX} python 2 0"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("x11", "spdx", f"{SPDX} x11"),
    ("zlib", "spdx", f"{SPDX} zlib"),
)

# URLs where the licenses are published.
LICENSE_URLS = (
    ("agpl", "gnu org", "gnu org licenses agpl"),
    ("agpl-3.0", "gnu org", "gnu org licenses agpl 3 0"),
    ("apache-1.1", "apache org", "apache org licenses license 1 1"),
    ("apache-2.0", "apache org", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource", "opensource org licenses? apache 2 0"),
    (
        "bsd-2-clause",
        "opensource",
        "opensource org licenses? bsd (?:2 clause|license php)",
    ),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsl-1.0", "boost org", "boost org license 1 0 txt"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d \d"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        r"creativecommons org licenses by (?:nc nd|nd nc) \d \d",
    ),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa \d \d"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd \d \d"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa \d \d"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark 1 0"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero 1 0"),
    ("epl-1.0", "eclipse org", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse org", "eclipse org legal epl (?:v20|2 0)"),
    ("gfdl", "gnu org", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu org", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu org", "gnu org licenses gpl 3 0"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("lgpl-2.1", "gnu org", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu org", "gnu org licenses lgpl 3 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license php)?"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("ofl", "sil org", "scripts sil org ofl"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
)

# Excerpts from license texts and their standard file headers.
LICENSE_TEXTS = (
    (
        "0bsd",
        "hereby fee",
        "with or without fee is hereby granted the software is provided as is",
    ),
    ("agpl-3.0", "affero foundation", f"affero {GPL} {BY_THE_FSF} 3"),
    ("agpl-3.0", "affero copyleft", f"gnu affero {GPL} is a free copyleft license"),
    (
        "agpl-3.0-or-later",
        "affero foundation",
        f"affero {GPL} {BY_THE_FSF} 3 of the license or",
    ),
    (
        "apache-2.0",
        "apache asf",
        "licensed to the apache software foundation asf under",
    ),
    ("apache-2.0", "apache january", "apache license version 2 0 january 2004"),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license",
    ),
    ("artistic-1.0", "semblance", "maintains some semblance of artistic control"),
    (
        "artistic-2.0",
        "establishes",
        "establishes the terms under which a given free software",
    ),
    (
        "beerware",
        "beer worth",
        "this stuff is worth it you can buy me a beer in return",
    ),
    (
        "blessing",
        "forgiveness",
        "may you find forgiveness for yourself and forgive others",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse promote",
        "used to endorse or promote products derived from this",
    ),
    (
        "bsd-3-clause-clear",
        "party patent",
        "no express or implied licenses to any party s patent",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "bsl-1.0",
        "organization",
        "hereby granted free of charge to any person or organization",
    ),
    (
        "busl-1.1",
        "anniversary",
        "on the change date or the fourth anniversary of the first",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cddl", "cddl header", "include this cddl header (?:notice )?in each file"),
    (
        "commons-clause",
        "grant sell",
        "the license does not grant to you the right to sell the",
    ),
    (
        "elastic-2.0",
        "hosted",
        "provide the software to third parties as a hosted or managed",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover",
    ),
    (
        "gpl-1.0-or-later",
        "foundation option",
        f"{GPL} {BY_THE_FSF} 1 or at your option any later",
    ),
    ("gpl-2.0", "public foundation", f"{GPL} {BY_THE_FSF} 2"),
    ("gpl-2.0", "june 1991", f"gnu {GPL} version 2 june 1991"),
    (
        "gpl-2.0-or-later",
        "public foundation",
        f"{GPL} {BY_THE_FSF} 2 (?:of the license )?or",
    ),
    ("gpl-3.0", "public foundation", f"{GPL} {BY_THE_FSF} 3"),
    ("gpl-3.0", "june 2007", f"gnu {GPL} version 3 29 june 2007"),
    ("gpl-3.0", "gnu copyleft", f"gnu {GPL} is a free copyleft license"),
    (
        "gpl-3.0-or-later",
        "public foundation",
        f"{GPL} {BY_THE_FSF} 3 (?:of the license )?or",
    ),
    (
        "hpnd",
        "publicity",
        "not be used in advertising or publicity pertaining to distribution",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "hereby fee",
        "with or without fee is hereby granted provided that the above",
    ),
    ("json", "good evil", "the software shall be used for good not evil"),
    (
        "lgpl-2.0-or-later",
        "library foundation",
        f"library {GPL} {BY_THE_FSF} 2 of the license or",
    ),
    ("lgpl-2.1", "lesser foundation", f"lesser {GPL} {BY_THE_FSF} 2 1"),
    ("lgpl-2.1", "lesser february", f"lesser {GPL} version 2 1 february 1999"),
    (
        "lgpl-2.1-or-later",
        "lesser foundation",
        f"lesser {GPL} {BY_THE_FSF} 2 1 of the license or",
    ),
    ("lgpl-3.0", "lesser foundation", f"lesser {GPL} {BY_THE_FSF} 3"),
    (
        "lgpl-3.0-or-later",
        "lesser foundation",
        f"lesser {GPL} {BY_THE_FSF} 3 of the license or",
    ),
    ("libpng", "png supplied", "the png reference library is supplied as is"),
    (
        "mit",
        "hereby obtaining",
        "hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "substantial portions",
        "shall be included in all copies or substantial portions of",
    ),
    (
        "mpl-1.1",
        "mozilla subject",
        "are subject to the mozilla public license version 1 1",
    ),
    (
        "mpl-2.0",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "ofl",
        "font sold",
        "neither the font software nor any of its .{1,60} may be sold by itself",
    ),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "hereby fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "python psf",
        "license agreement is between the python software foundation psf",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "zlib",
        "altered plainly",
        "altered source versions must be plainly marked as such",
    ),
)

# Names and abbreviations that identify a specific license.
LICENSE_NAMES = (
    ("0bsd", "0bsd", "0bsd"),
    ("0bsd", "zero bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("afl-2.1", "academic free", f"academic free {LICENSE} {VERSION_PREFIX}2 1"),
    (
        "afl-3.0",
        "academic free",
        f"academic free {LICENSE} (?:afl )?{VERSION_PREFIX}3 0",
    ),
    ("agpl-3.0", "affero", f"affero (?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agpl", f"agpl {VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("agpl-3.0-or-later", "agpl or", f"agpl {VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    ("apache-1.0", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{LICENSE} {VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    ("apache-2.0", "apache under", f"under (?:the )?apache {VERSION_PREFIX}2 0"),
    ("apsl-2.0", "apple source", f"apple public source {LICENSE} {VERSION_PREFIX}2 0"),
    ("artistic-1.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("beerware", "beer ware", f"beer ware {LICENSE}"),
    ("bigscience-openrail-m", "bigscience", "bigscience open ?rail m"),
    ("blueoak-1.0.0", "blue oak", f"blue oak model {LICENSE}"),
    ("bsd-2-clause", "bsd clause", "(?:bsd (?:2|two) clause|(?:2|two) clause bsd)"),
    ("bsd-2-clause", "simplified bsd", f"simplified bsd {LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("bsd-2-clause-patent", "bsd patent", "bsd (?:2 clause )?(?:plus )?patent"),
    ("bsd-3-clause", "bsd clause", "(?:bsd (?:3|three) clause|(?:3|three) clause bsd)"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {LICENSE}"),
    ("bsd-3-clause-clear", "clear bsd", f"(?:clear bsd {LICENSE}|bsd 3 clause clear)"),
    ("bsd-4-clause", "bsd clause", "(?:bsd (?:4|four) clause|(?:4|four) clause bsd)"),
    ("bsd-4-clause", "original bsd", f"original bsd {LICENSE}"),
    ("bsl-1.0", "boost software", f"boost software {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    (
        "busl-1.1",
        "business source",
        f"business source {LICENSE}(?: {VERSION_PREFIX}1 1)?",
    ),
    ("cc-by", "cc by", rf"cc by (?:\d \d|{LICENSE})"),
    ("cc-by", "commons attribution", CC),
    ("cc-by-nc", "cc nc", "cc by nc"),
    ("cc-by-nc", "commons attribution", f"{CC} {NC}"),
    ("cc-by-nc-nd", "cc nc nd", "cc by nc nd"),
    ("cc-by-nc-nd", "commons attribution", f"{CC} {NC} {ND}"),
    ("cc-by-nc-sa", "cc nc sa", "cc by nc sa"),
    ("cc-by-nc-sa", "commons attribution", f"{CC} {NC} {SA}"),
    ("cc-by-nd", "cc nd", "cc by nd"),
    ("cc-by-nd", "commons attribution", f"{CC} {ND}"),
    ("cc-by-sa", "cc sa", "cc by sa"),
    ("cc-by-sa", "commons attribution", f"{CC} {SA}"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "attribution commerciale",
        "attribution pas d utilisation commerciale",
    ),
    (
        "cc-by-sa",
        "attribution partage",
        "attribution partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc-by-nc", "atribuição", "atribuição não ?comercial"),
    ("cc-by-sa", "atribuição", "atribuição compartilha ?igual"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "commons zero", "creative commons zero"),
    ("cddl-1.0", "cddl", f"cddl {VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX}1 1"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data license agreement) sharing"),
    ("cecill-2.1", "cecill", f"cecill (?:{LICENSE} )?{VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("classpath-exception-2.0", "classpath", "classpath exception"),
    ("commons-clause", "commons clause", f"commons clause {LICENSE} condition"),
    ("cpal-1.0", "common attribution", f"common public attribution {LICENSE}"),
    ("cpl-1.0", "common public", f"common public {LICENSE}(?: {VERSION_PREFIX}1 0)?"),
    ("cpol-1.02", "project open", f"code project open {LICENSE}"),
    ("creativeml-openrail-m", "creativeml", "creativeml open ?rail(?: m)?"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    (
        "ecl-2.0",
        "educational community",
        f"educational community {LICENSE} {VERSION_PREFIX}2 0",
    ),
    ("elastic-2.0", "elastic", f"elastic {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}1 0"),
    ("epl-1.0", "epl", f"epl {VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION_PREFIX}2 0"),
    ("epl-2.0", "epl", f"epl {VERSION_PREFIX}2 0"),
    ("etalab-2.0", "ouverte", f"licence ouverte (?:open licence )?{VERSION_PREFIX}2 0"),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX}1 2"),
    (
        "eupl-1.2",
        "european union",
        f"european union public {LICENSE} {VERSION_PREFIX}1 2",
    ),
    ("fsl-1.1", "functional source", f"functional source {LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE}"),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception"),
    (
        "gfdl-1.2",
        "free documentation",
        f"free documentation {LICENSE} {VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "free documentation",
        f"free documentation {LICENSE} {VERSION_PREFIX}1 3",
    ),
    ("gpl-1.0", "general public", f"{GPL} {VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "general public", f"{GPL} (?:gpl )?{VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gnu version", f"version 2 of the gnu {GPL}"),
    ("gpl-2.0", "gpl", f"gpl {VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "gplv2"),
    (
        "gpl-2.0-or-later",
        "general public or",
        f"{GPL} {VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    ("gpl-2.0-or-later", "gpl or", f"gpl {VERSION_PREFIX}2(?: 0)? {OR_LATER}"),
    ("gpl-2.0-or-later", "gplv2 or", f"gplv2 {OR_LATER}"),
    ("gpl-3.0", "general public", f"{GPL} (?:gpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gnu version", f"version 3 of the gnu {GPL}"),
    ("gpl-3.0", "gpl", f"gpl {VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "gplv3"),
    (
        "gpl-3.0-or-later",
        "general public or",
        f"{GPL} {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("gpl-3.0-or-later", "gpl or", f"gpl {VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    ("gpl-3.0-or-later", "gplv3 or", f"gplv3 {OR_LATER}"),
    (
        "agpl-3.0-or-later",
        "affero or",
        f"affero (?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("icu", "icu", f"icu {LICENSE}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE}"),
    ("ipl-1.0", "ibm public", f"ibm public {LICENSE}"),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("lgpl-2.0", "library general", f"library {GPL} {VERSION_PREFIX}2(?: 0)?"),
    (
        "lgpl-2.0-or-later",
        "library general or",
        f"library {GPL} {VERSION_PREFIX}2(?: 0)? {OR_LATER}",
    ),
    ("lgpl-2.1", "lesser", f"lesser (?:{GPL}|gpl) (?:lgpl )?{VERSION_PREFIX}2(?: 1)?"),
    ("lgpl-2.1", "lgpl", f"lgpl {VERSION_PREFIX}2 1"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    (
        "lgpl-2.1-or-later",
        "lesser or",
        f"lesser (?:{GPL}|gpl) {VERSION_PREFIX}2(?: 1)? {OR_LATER}",
    ),
    ("lgpl-2.1-or-later", "lgpl or", f"lgpl {VERSION_PREFIX}2 1 {OR_LATER}"),
    ("lgpl-3.0", "lesser", f"lesser (?:{GPL}|gpl) (?:lgpl )?{VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl", f"lgpl {VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "lgpl-3.0-or-later",
        "lesser or",
        f"lesser (?:{GPL}|gpl) {VERSION_PREFIX}3(?: 0)? {OR_LATER}",
    ),
    ("lgpl-3.0-or-later", "lgpl or", f"lgpl {VERSION_PREFIX}3(?: 0)? {OR_LATER}"),
    ("llama-community", "llama community", rf"llama \d (?:\d )?community {LICENSE}"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("lppl", "latex project", f"latex project public {LICENSE}"),
    ("miros", "miros", f"miros {LICENSE}"),
    (
        "mit",
        "mit under",
        f"(?:{LICENSE}d|released|distributed|available) under (?:the )?mit",
    ),
    ("mit", "mit licensed", "mit licensed"),
    ("mit", "mit licence", "mit licence"),
    ("mit", "expat", f"expat {LICENSE}"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}1 1"),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION_PREFIX}2(?: 0)?"),
    ("mpl-2.0", "mpl", f"mpl {VERSION_PREFIX}2(?: 0)?"),
    ("ms-pl", "microsoft public", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {LICENSE}"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE}) {VERSION_PREFIX}2",
    ),
    ("nasa-1.3", "nasa agreement", "nasa open source agreement"),
    ("ncsa", "illinois ncsa", f"university of illinois ncsa open source {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odbl-1.0", "open database", f"open database {LICENSE}"),
    ("odc-by-1.0", "data commons", f"open data commons attribution {LICENSE}"),
    ("ofl-1.1", "open font", f"open font {LICENSE} {VERSION_PREFIX}1 1"),
    ("ogl-canada-2.0", "government canada", f"open government {LICENSE} canada"),
    (
        "ogl-uk-3.0",
        "open government",
        f"open government {LICENSE} {VERSION_PREFIX}3(?: 0)?",
    ),
    ("oldap-2.8", "openldap", f"openldap public {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    (
        "osl-3.0",
        "open software",
        f"open software {LICENSE} (?:osl )?{VERSION_PREFIX}3 0",
    ),
    ("pddl-1.0", "domain dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("php-3.01", "php", f"php {LICENSE}(?: {VERSION_PREFIX}3 01)?"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("psf-2.0", "python foundation", f"python software foundation {LICENSE}"),
    ("qpl-1.0", "q public", f"q public {LICENSE}"),
    ("rpl", "reciprocal public", f"reciprocal public {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("sspl-1.0", "server side", f"server side public {LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}(?: agreement| v3)"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "universal permissive", f"universal permissive {LICENSE}"),
    ("vim", "vim", f"vim {LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("x11", "x11", f"x11 {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
)

# The three baseline phrases that any license scanner detects.
BASE_PHRASES = (
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)

# Unversioned license families, fields like "License: MIT", and reservations or waivers of rights.
MENTIONS = (
    *BASE_PHRASES,
    ("agpl", "affero", f"affero (?:{GPL}|gpl)"),
    ("agpl", "agpl", "agpl"),
    ("apache", "apache software", f"apache software {LICENSE}"),
    ("apache-2.0", "apache", f"{LICENSE} apache {VERSION_PREFIX}2 0"),
    ("artistic", "artistic perl", f"perl artistic {LICENSE}"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    ("cc", "creative commons", f"creative commons (?:public )?{LICENSE}"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {LICENSE}",
    ),
    ("cecill", "cecill", "cecill"),
    ("epl", "eclipse public", f"eclipse public {LICENSE}"),
    ("eupl", "european union", f"european union public {LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gfdl", "free documentation", f"gnu free documentation {LICENSE}"),
    ("gpl", "general public licence", "general public licence"),
    ("gpl", "gpl", f"(?:gnu gpl|under (?:the )?gpl|gpl {LICENSE}d?)"),
    ("gpl", "publique générale", "licence publique générale gnu"),
    (
        "gpl",
        "pública gnu",
        "(?:licencia pública general|licença pública geral) (?:de )?gnu",
    ),
    ("isc", "isc", f"{LICENSE} isc"),
    ("lgpl", "general public", f"(?:lesser|library) {GPL}"),
    ("lgpl", "lgpl", "lgpl"),
    ("mit", "mit license", "license mit"),
    ("mpl", "mozilla public", f"mozilla public {LICENSE}"),
    ("ofl", "open font", f"open font {LICENSE}"),
    ("ogl", "open government", f"open government {LICENSE}"),
    ("no-redistribution", "redistributed", "may not be (?:\\S+ ){0,4}redistributed"),
    ("no-redistribution", "reproduced", "no part of this \\S+ may be reproduced"),
    (
        "no-training",
        "train",
        "may not be used to train (?:ai|artificial|machine|language)",
    ),
    ("no-training", "mining", "including (?:those|rights) for text and data mining"),
    ("noncommercial", "only", f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only"),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this \\S+ (?:via any medium )?is",
    ),
    ("proprietary", "user agreement", f"end user {LICENSE} agreement"),
    (
        "public-domain",
        "public domain",
        "(?:is|placed|released) in(?:to)? the public domain",
    ),
    ("public-domain", "dedicated domain", "dedicated to the public domain"),
    ("rights-reserved", "rights reserved", "all rights reserved"),
    ("rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    ("rights-reserved", "derechos", "todos los derechos reservados"),
    ("rights-reserved", "direitos", "todos os direitos reservados"),
    ("rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Each tier is (signatures, priority, match confidence).
TIERS = (
    (NEGATIONS, 6, 0.0),
    (SPDX_TAGS, 5, 1.0),
    (LICENSE_URLS, 4, 0.95),
    (LICENSE_TEXTS, 3, 0.9),
    (LICENSE_NAMES, 2, 0.8),
    (MENTIONS, 1, 0.5),
)
