"""Signature rules for detecting license statements.

Patterns match whole words in normalized text (lowercase, single-spaced, no punctuation), so "GPL-2.0+" becomes
``gpl 2 0``. Every match must contain one of the rule's keywords. At equal priority, earlier rules take precedence.
"""

from typing import NamedTuple


class Signature(NamedTuple):
    """A rule that maps a regex pattern to a label. ``keywords`` is a space-separated list of alternatives."""

    label: str
    keywords: str
    pattern: str
    priority: int


# Priorities by descending confidence: license text, exact name, license family, rights reservation, weak indicator.
WORDING = 5
EXACT_NAME = 4
FAMILY = 3
RESERVATION = 2
SIGN = 1
TOP_PRIORITY = WORDING

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_GPL = f"(?:gnu )?(?:general public {_LICENSE}(?: gpl)?|gpl)"
_LGPL = f"(?:gnu )?(?:(?:lesser|library) general public {_LICENSE}(?: lgpl)?|lesser gpl|lgpl)"
_AGPL = f"(?:gnu )?(?:affero general public {_LICENSE}(?: agpl)?|affero gpl|agpl)"
_GFDL = f"(?:gnu )?(?:free documentation {_LICENSE}|gfdl|gnu fdl)"
_GNU_VERSION_PREFIX = f"(?:v?|(?: as published by the free software foundation)?(?: either)? {_VERSION_PREFIX})"
_CC_BY = "(?:cc by|creative commons (?:by|attribution))"
_CC_BY_SPANISH = "(?:atribución|reconocimiento)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv(?:s|atives|ative works))"
_SA = "(?:sa|share ?alike)"
_CC_URL = "creativecommons org licenses"
_YEAR = "(?:19|20)[0-9]{2}"

_LICENSE_TEXT_RULES = [
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    (
        "bsl-1",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("ncsa", "deal", "to deal with the software without restriction"),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "fee",
        "copy modify and(?: or)? distribute this software for any purpose with or without fee",
    ),
    (
        "hpnd",
        "fee",
        "distribute this software and its documentation for any purpose and without fee",
    ),
    (
        "postgresql",
        "fee",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2",
        "compliance",
        f"you may not use this file except in compliance with the {_LICENSE} you may obtain a copy",
    ),
    (
        "apache-2",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "gpl-2",
        "freedom",
        "the licenses for most software are designed to take away your freedom",
    ),
    (
        "gpl-3",
        "copyleft",
        f"the gnu general public {_LICENSE} is a free copyleft {_LICENSE}",
    ),
    (
        "agpl-3",
        "affero",
        f"the gnu affero general public {_LICENSE} is a free copyleft {_LICENSE}",
    ),
    (
        "lgpl-3",
        "lesser",
        f"this version of the gnu lesser general public {_LICENSE} incorporates the terms",
    ),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "mpl-2",
        "secondary",
        "this source code form is incompatible with secondary licenses",
    ),
    (
        "epl",
        "eclipse",
        f"the accompanying program is provided under the terms of this eclipse public {_LICENSE}",
    ),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0",
        "dedicated",
        "ha(?:s|ve) dedicated all copyright and related and neighbou?ring rights",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "artistic",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php(?: software)? freely available"),
    (
        "ogl",
        "sector",
        f"contains public sector information licensed under the open government {_LICENSE}",
    ),
    (
        "public-domain",
        "government",
        "is a work of the (?:united states|u s|us) (?:federal )?government",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work|document|website) may be reproduced",
    ),
    (
        "proprietary",
        "medium",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
]

_EXACT_NAME_RULES = [
    ("agpl-3", "affero agpl agplv3 agpl3", f"{_AGPL}{_GNU_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-1", "affero agpl agplv1 agpl1", f"{_AGPL}{_GNU_VERSION_PREFIX}1(?: 0)?"),
    (
        "lgpl-3",
        "lesser library lgpl lgplv3 lgpl3",
        f"{_LGPL}{_GNU_VERSION_PREFIX}3(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser library lgpl lgplv2 lgpl2",
        f"{_LGPL}{_GNU_VERSION_PREFIX}2 1",
    ),
    (
        "lgpl-2",
        "lesser library lgpl lgplv2 lgpl2",
        f"{_LGPL}{_GNU_VERSION_PREFIX}2(?: 0)?",
    ),
    ("gpl-3", "general gpl gplv3 gpl3", f"{_GPL}{_GNU_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2", "general gpl gplv2 gpl2", f"{_GPL}{_GNU_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-1", "general gpl gplv1 gpl1", f"{_GPL}{_GNU_VERSION_PREFIX}1(?: 0)?"),
    ("gfdl-1.3", "documentation gfdl fdl", f"{_GFDL} {_VERSION_PREFIX}1 3"),
    ("gfdl-1.2", "documentation gfdl fdl", f"{_GFDL} {_VERSION_PREFIX}1 2"),
    ("gfdl-1.1", "documentation gfdl fdl", f"{_GFDL} {_VERSION_PREFIX}1 1"),
    (
        "apache-2",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2(?: 0)?(?: {_LICENSE})?",
    ),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}1 1",
    ),
    ("apache-1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}|identifier mit 0"),
    ("mit", "mit", f"(?:under the (?:terms of the )?)?mit (?:expat |x11 )?{_LICENSE}"),
    (
        "mit",
        "mit",
        f"{_LICENSE} (?:identifier )?mit|licen[cs]ed under mit|mit licen[cs]ed",
    ),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("0bsd", "0bsd bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
    ),
    ("cc-by-nc-nd", "cc commons", f"{_CC_BY} {_NC} {_ND}"),
    ("cc-by-nc-sa", "cc commons", f"{_CC_BY} {_NC} {_SA}"),
    ("cc-by-nc", "cc commons", f"{_CC_BY} {_NC}"),
    ("cc-by-nd", "cc commons", f"{_CC_BY} {_ND}"),
    ("cc-by-sa", "cc commons", f"{_CC_BY} {_SA}"),
    ("cc-by", "cc commons", f"{_CC_BY} (?:[1-4] [05]|{_LICENSE})"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    (
        "cc-by-nc-nd",
        "namensnennung",
        "namensnennung nicht ?kommerziell keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc-sa",
        "namensnennung",
        "namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen",
    ),
    ("cc-by-nc", "namensnennung", "namensnennung nicht ?kommerziell"),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    ("cc-by", "namensnennung", "namensnennung [1-4] [05]"),
    (
        "cc-by-nc-nd",
        "commerciale",
        "attribution pas d[ ’]utilisation commerciale pas de modification",
    ),
    (
        "cc-by-nc-sa",
        "commerciale",
        "attribution pas d[ ’]utilisation commerciale partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-nd", "attribution", "attribution pas de modification"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc-nd",
        "atribución reconocimiento",
        f"{_CC_BY_SPANISH} no ?comercial sin ?(?:obra ?)?derivadas?",
    ),
    (
        "cc-by-nc-sa",
        "atribución reconocimiento",
        f"{_CC_BY_SPANISH} no ?comercial compartir ?igual",
    ),
    ("cc-by-nc", "atribución reconocimiento", f"{_CC_BY_SPANISH} no ?comercial"),
    (
        "cc-by-nd",
        "atribución reconocimiento",
        f"{_CC_BY_SPANISH} sin ?(?:obra ?)?derivadas?",
    ),
    ("cc-by-sa", "atribución reconocimiento", f"{_CC_BY_SPANISH} compartir ?igual"),
    (
        "cc0",
        "cc0 zero",
        "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?|(?:cc|creative commons) zero",
    ),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "publicdomain mark",
        "creativecommons org publicdomain mark|public domain mark",
    ),
    (
        "mpl-2",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    ("mpl-1", "mozilla mpl", f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 0"),
    ("epl-2", "eclipse epl", f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0"),
    (
        "epl-1",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0|eclipse org legal epl v10",
    ),
    ("edl-1", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1", "common cpl", f"common public {_LICENSE}|cpl 1 0"),
    ("ipl-1", "ibm", f"ibm public {_LICENSE}"),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "cddl-1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    ("artistic-2", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    ("artistic-1", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("afl-3", "academic afl", f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0"),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}2 1",
    ),
    ("osl-3", "software osl", f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0"),
    (
        "ecl-2",
        "educational ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("bsl-1", "boost bsl", f"boost software {_LICENSE}|bsl 1 0|boost org license 1 0"),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    (
        "sspl-1",
        "server sspl",
        f"server side public {_LICENSE}|sspl {_VERSION_PREFIX}1(?: 0)?",
    ),
    ("elastic-2", "elastic elv2", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?|elv2"),
    ("fsl-1.1", "functional fsl", f"functional source {_LICENSE}|fsl 1 1"),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("prosperity", "prosperity", f"prosperity public {_LICENSE}"),
    ("parity", "parity", f"parity public {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("blueoak-1", "oak blueoak", f"blue oak model {_LICENSE}|blueoak 1 0"),
    ("upl-1", "permissive upl", f"universal permissive {_LICENSE}|upl 1 0"),
    (
        "mulanpsl-2",
        "mulan mulanpsl",
        f"mulan ?psl {_VERSION_PREFIX}2|mulan permissive software {_LICENSE}",
    ),
    ("ms-pl", "microsoft ms", f"microsoft public {_LICENSE}|ms pl"),
    ("ms-rl", "microsoft ms", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("apsl", "apple apsl", f"apple public source {_LICENSE}|apsl [12] [0-2]"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2(?: [01])?"),
    ("cpal-1", "attribution cpal", f"common public attribution {_LICENSE}|cpal 1 0"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("qpl-1", "q qpl", f"q public {_LICENSE}|qpl 1 0"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("spl-1", "sun", f"sun public {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("lppl", "latex lppl", f"latex project public {_LICENSE}|lppl"),
    ("ofl-1.1", "font ofl", f"(?:sil )?open font {_LICENSE}|ofl 1 1"),
    ("ufl-1", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("psf-2", "python psf", f"(?:python software foundation|psf) {_LICENSE}|psf 2 0"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("zpl", "zope zpl", f"zope public {_LICENSE}|zpl 2 [01]"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}|identifier zlib"),
    ("isc", "isc", f"isc {_LICENSE}|{_LICENSE} (?:identifier )?isc"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware beer", f"beerware|beer ware {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ("odbl-1", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "pddl-1",
        "dedication pddl",
        f"public domain dedication (?:and )?{_LICENSE}|odc pddl|pddl 1 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl", "government ogl", f"open government {_LICENSE}|ogl (?:uk|canada)"),
    ("etalab", "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("openrail", "openrail rail", f"openrail|open rail m|rail {_LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
]

_FAMILY_RULES = [
    ("agpl", "affero agpl", _AGPL),
    ("lgpl", "lesser library lgpl", _LGPL),
    ("gpl", "general gpl", _GPL),
    ("gfdl", "documentation gfdl fdl", _GFDL),
    ("apache", "apache", f"apache (?:software |style )?{_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mit", "mit", f"mit (?:style|like) {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    (
        "cddl",
        "distribution cddl",
        f"common development and distribution {_LICENSE}|cddl",
    ),
    ("eupl", "european eupl", f"european union public {_LICENSE}|eupl"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("cc-by", "commons", "creative commons attribution"),
    ("creative-commons", "commons", "creative commons"),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|text|image|code|software) is in the public domain",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|sont|placée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:es de|está en el) dominio público"),
]

_RIGHTS_RESERVED_RULES = [
    ("all-rights-reserved", "reserved", "all rights (?:are )?reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("all-rights-reserved", "защищены", "[Вв]се права защищены"),
    ("some-rights-reserved", "reserved", "some rights reserved"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "eula agreement", f"end user {_LICENSE} agreement|eula"),
    ("proprietary", "sold", "is licen[cs]ed not sold"),
    (
        "proprietary",
        "written",
        "without (?:the )?(?:express |prior ){1,2}written (?:permission|consent)",
    ),
    (
        "no-redistribution",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    ("no-redistribution", "redistribute", "(?:do|may) not redistribute"),
    (
        "no-redistribution",
        "redistribution",
        "redistribution is (?:strictly )?prohibited",
    ),
    ("no-redistribution", "nachdruck", "nachdruck (?:verboten|nur mit genehmigung)"),
    ("no-redistribution", "interdite", "reproduction (?:est )?interdite"),
    ("no-redistribution", "prohibida", "prohibida (?:su|la) reproducción"),
    (
        "non-commercial",
        "commercial noncommercial",
        "non ?commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not for commercial use|commercial use is (?:not permitted|prohibited)",
    ),
    ("personal-use", "personal", "for (?:your )?personal use only"),
    (
        "research-only",
        "research educational academic",
        "for (?:research|educational|academic) (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train training",
        "(?:may|must) not be used (?:to train|for training) (?:ai|machine learning)",
    ),
    (
        "no-ai-training",
        "mining",
        "(?:rights for|including for|including those for) text and data mining",
    ),
    ("no-ai-training", "noai tdm", "noai|tdm reservation"),
]

_INDICATOR_RULES = [
    ("copyright-notice", "copyright", f"copyright (?:c |© ?)?{_YEAR}"),
    ("copyright-notice", "©", f"© {_YEAR}"),
    ("copyright-notice", "copyright", "protected by (?:international )?copyright"),
    ("copyright-notice", "urheberrechtlich", "urheberrechtlich geschützt"),
    ("dual-license", "dual", "dual licen[cs]ed"),
    (
        "license-file",
        "file",
        f"see (?:the )?(?:accompanying )?(?:{_LICENSE}|copying)(?: txt| md)? file",
    ),
    (
        "license-file",
        "file",
        f"see (?:the )?(?:accompanying )?file (?:{_LICENSE}|copying)",
    ),
    (
        "used-with-permission",
        "permission",
        "(?:used|reprinted|reproduced) (?:with|by) (?:kind )?permission",
    ),
    ("fair-use", "fair", "constitutes (?:a )?fair use|fair use notice"),
]

SIGNATURES = tuple(
    Signature(*rule, priority)
    for priority, rules in (
        (WORDING, _LICENSE_TEXT_RULES),
        (EXACT_NAME, _EXACT_NAME_RULES),
        (FAMILY, _FAMILY_RULES),
        (RESERVATION, _RIGHTS_RESERVED_RULES),
        (SIGN, _INDICATOR_RULES),
    )
    for rule in rules
)
