"""Detection rules for licences and usage terms, in descending priority order.

Each pattern is a regular expression over normalized text: lower-case words, single spaces and no
punctuation, so "CC BY-SA 4.0" becomes ``cc by sa 4 0``. Patterns match whole words only. The word
in angle brackets is the prefilter keyword: the pattern is evaluated only on texts containing it.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Label for negation rules, which only suppress detections within their matched span.
NO_LICENSE = "none"


class Rule(NamedTuple):
    """A detection pattern and the confidence that a matching text is under the labelled terms."""

    label: str
    keyword: str
    pattern: str
    confidence: float


def parse_rules(definitions: str, confidence: float) -> tuple[Rule, ...]:
    """Parse one rule per line: a label, then a pattern with its keyword in angle brackets."""
    rules = []
    for line in definitions.strip().splitlines():
        label, raw_pattern = line.split(maxsplit=1)
        prefix, keyword, suffix = re.split("[<>]", raw_pattern)
        rules.append(Rule(label, keyword, prefix + keyword + suffix, confidence))
    return tuple(rules)


NEGATION_PATTERNS = r"""
none (not|never|no longer) (\w+ )?<licensed> under (the |a |an |any )?(\w+ ){1,5}?licen[cs]e
none (not|never|no longer) (released|distributed|available|covered) \w+ (\w+ ){1,6}?<license>
none (not|never|no longer) (licensed|released|available) under <cc> by( nc)?( sa| nd)?
none (not|never|no longer) in the public <domain>
none <incompatible> with the (\w+ ){1,5}?licen[cs]e
none not (intended to be |considered )?<confidential>( and proprietary)?
"""

SPDX_PATTERNS = r"""
0bsd <spdx> license identifier 0bsd
agpl-3.0 <spdx> license identifier agpl 3 0( only| or later)?
apache-2.0 <spdx> license identifier apache 2 0
artistic-2.0 <spdx> license identifier artistic 2 0
bsd-2-clause <spdx> license identifier bsd 2 clause
bsd-3-clause <spdx> license identifier bsd 3 clause
bsd-4-clause <spdx> license identifier bsd 4 clause
bsl-1.0 <spdx> license identifier bsl 1 0
busl-1.1 <spdx> license identifier busl 1 1
cc0 <spdx> license identifier cc0 1 0
cddl <spdx> license identifier cddl 1 [01]
epl-1.0 <spdx> license identifier epl 1 0
epl-2.0 <spdx> license identifier epl 2 0
eupl <spdx> license identifier eupl 1 [012]
gfdl <spdx> license identifier gfdl 1 [123]
gpl-2.0 <spdx> license identifier gpl 2 0( only| or later)?
gpl-3.0 <spdx> license identifier gpl 3 0( only| or later)?
isc <spdx> license identifier isc
lgpl-2.1 <spdx> license identifier lgpl 2 1( only| or later)?
lgpl-3.0 <spdx> license identifier lgpl 3 0( only| or later)?
mit-0 <spdx> license identifier mit 0
mit <spdx> license identifier mit
mpl-2.0 <spdx> license identifier mpl 2 0
ofl <spdx> license identifier ofl 1 [01]
unlicense <spdx> license identifier unlicense
zlib <spdx> license identifier zlib
"""

URL_PATTERNS = r"""
cc-by-nc-nd <creativecommons> org licenses by nc nd( \d \d)?
cc-by-nc-sa <creativecommons> org licenses by nc sa( \d \d)?
cc-by-nc <creativecommons> org licenses by nc( \d \d)?
cc-by-nd <creativecommons> org licenses by nd( \d \d)?
cc-by-sa <creativecommons> org licenses by sa( \d \d)?
cc-by <creativecommons> org licenses by( \d \d)?
cc0 <creativecommons> org publicdomain zero( 1 0)?
public-domain <creativecommons> org publicdomain mark( 1 0)?
apache-2.0 <apache> org licenses license 2 0
agpl <gnu> org licenses agpl
lgpl <gnu> org (licenses (old licenses )?lgpl|copyleft lesser)
gpl <gnu> org (licenses (old licenses )?|copyleft )gpl
gfdl <gnu> org (licenses|copyleft) fdl
mit <opensource> org licenses? mit
isc <opensource> org licenses? isc
bsd-2-clause <opensource> org licenses? bsd 2 clause
bsd-3-clause <opensource> org licenses? bsd 3 clause
mpl-2.0 <mozilla> org (en us )?mpl 2 0
epl-1.0 <eclipse> org legal epl v10
epl-2.0 <eclipse> org legal epl (2 0|v20)
bsl-1.0 <boost> org license 1 0 txt
odbl <opendatacommons> org licenses odbl
odc-by <opendatacommons> org licenses by
pddl <opendatacommons> org licenses pddl
ogl <nationalarchives> gov uk doc open government licence
ofl scripts <sil> org ofl
unlicense <unlicense> org
wtfpl <wtfpl> net
"""

GRANT_PATTERNS = r"""
mit permission is <hereby> granted free of charge to any person obtaining a copy of this software
mit this permission notice shall be included in all copies or <substantial> portions
bsl-1.0 permission is <hereby> granted free of charge to any person or organization obtaining
ofl permission is <hereby> granted free of charge to any person obtaining a copy of the font
unicode to any person obtaining a copy of the <unicode> data files
isc distribute this software for any purpose with or without fee is <hereby> granted provided
0bsd distribute this software for any purpose with or without fee is <hereby> granted the software
hpnd software and its documentation for any purpose and without fee is <hereby> granted
bsd-4-clause all <advertising> materials mentioning features or use of this software must display
bsd-3-clause may (not )?be used to <endorse> or promote products derived from this software
bsd <redistribution> and use in source and binary forms with or without modification are permitted
bsd <redistributions> of source code must retain the above copyright notice
apache-2.0 licensed to the <apache> software foundation (asf )?under one or more contributor
apache-2.0 terms and conditions for use <reproduction> and distribution
apache-1.1 this product includes software developed by the <apache> software foundation
openssl this product includes software developed by the <openssl> project
php this product includes <php> software freely available
zlib the origin of this software must not be <misrepresented>
zlib <altered> source versions must be plainly marked as such
mpl-2.0 this source code form is subject to the terms of the <mozilla> public license( v 2 0)?
mpl-2.0 if a copy of the <mpl> was not distributed with this file
unlicense this is free and <unencumbered> software released into the public domain
cc0 has <waived> all copyright and related or neighbou?ring rights
blessing the author <disclaims> copyright to this source code
beerware you can buy me a <beer> in return
fsfap are permitted in any medium without <royalty> provided the copyright notice
gfdl with no <invariant> sections no front cover texts and no back cover texts
json the software shall be used for good not <evil>
lppl this work has the <lppl> maintenance status
commons-clause the license does not <grant> to you the right to sell the software
"""

VERSIONED_NAME_PATTERNS = r"""
agpl-3.0 (gnu )?<affero> general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)3( 0)?
agpl-3.0 <agpl> (version |v ?)?3( 0)?
agpl-3.0 <agplv3>
lgpl-2.1 (gnu )?<lesser> general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)2 1
lgpl-3.0 (gnu )?<lesser> general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)3( 0)?
lgpl-2.0 <gnu> library general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)2( 0)?
lgpl-2.1 <lgpl> (version |v ?)?2 1
lgpl-3.0 <lgpl> (version |v ?)?3( 0)?
lgpl-2.1 <lgplv2> 1
lgpl-3.0 <lgplv3>
gpl-1.0 <gnu> general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)1( 0)?
gpl-2.0 <gnu> general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)2( 0)?
gpl-3.0 <gnu> general public licen[cs]e (as published (\w+ ){5,6})?(version |v ?)3( 0)?
gpl-2.0 version 2 of the <gnu> general public licen[cs]e
gpl-3.0 version 3 of the <gnu> general public licen[cs]e
gpl-2.0 (gnu )?<gpl> (version |v ?)?2( 0)?
gpl-3.0 (gnu )?<gpl> (version |v ?)?3( 0)?
gpl-2.0 <gplv2>
gpl-3.0 <gplv3>
apache-2.0 <apache> (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0 <apache> v?2( 0)? licen[cs]ed?
apache-1.1 <apache> (software )?licen[cs]e (version |v ?)?1 1
mpl-2.0 <mozilla> public licen[cs]e (version |v ?)?2 0
mpl-1.1 <mozilla> public licen[cs]e (version |v ?)?1 1
mpl-2.0 <mpl> v?2 0
mpl-1.1 <mpl> v?1 1
epl-1.0 <eclipse> public licen[cs]e (version |v ?)?1 0
epl-2.0 <eclipse> public licen[cs]e (version |v ?)?2 0
artistic-1.0 <artistic> licen[cs]e (version |v ?)?1 0
artistic-2.0 <artistic> licen[cs]e (version |v ?)?2 0
0bsd zero clause <bsd>( licen[cs]e)?
0bsd <bsd> zero clause( licen[cs]e)?
bsd-2-clause (simplified|(2|two) clause) <bsd>( licen[cs]e)?
bsd-3-clause (new|revised|modified|(3|three) clause) <bsd> licen[cs]e
bsd-4-clause (original|(4|four) clause) <bsd> licen[cs]e
bsd-2-clause <bsd> (2|two) clause
bsd-3-clause <bsd> (3|three) clause
bsd-4-clause <bsd> (4|four) clause
mit-0 <mit> no attribution( licen[cs]e)?
bsl-1.0 <boost> software licen[cs]e( version 1 0)?
busl-1.1 business source <license>( 1 1)?
elastic-2.0 <elastic> licen[cs]e (version |v ?)?2( 0)?
cc-by-nc-nd <cc> by nc nd( \d \d)?
cc-by-nc-sa <cc> by nc sa( \d \d)?
cc-by-nc <cc> by nc( \d \d)?
cc-by-nd <cc> by nd( \d \d)?
cc-by-sa <cc> by sa( \d \d)?
cc-by <cc> by \d \d
cc0 <cc0>( 1 0)?( universal)?
cc0 creative <commons> (zero|public domain dedication)
cc-by-nc-nd (creative commons )?<attribution> non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa (creative commons )?<attribution> non ?commercial share ?alike
cc-by-nc (creative commons )?<attribution> non ?commercial
cc-by-nd (creative commons )?<attribution> no ?deriv(s|atives|ative works)
cc-by-sa (creative commons )?<attribution> share ?alike
cc-by creative commons <attribution>( \d \d)?
cc-by <attribution> \d \d (international|unported|generic)
cc-by-nc-nd <namensnennung> nicht ?kommerziell keine ?bearbeitung(en)?
cc-by-nc-sa <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc <namensnennung> nicht ?kommerziell
cc-by-nd <namensnennung> keine ?bearbeitung(en)?
cc-by-sa <namensnennung> weitergabe unter gleichen bedingungen
cc-by creative commons (lizenz )?<namensnennung>
cc-by-nc-nd <attribution> pas d.utilisation commerciale pas de modifications?
cc-by-nc-sa <attribution> pas d.utilisation commerciale partage dans les mêmes conditions
cc-by-nc <attribution> pas d.utilisation commerciale
cc-by-nd <attribution> pas de modifications?
cc-by-sa <attribution> partage dans les mêmes conditions
cc-by-nc-nd <atribución> no ?comercial sin ?(obra ?)?derivadas?
cc-by-nc-sa <atribución> no ?comercial compartir ?igual
cc-by-nc <atribución> no ?comercial
cc-by-nd <atribución> sin ?(obra ?)?derivadas?
cc-by-sa <atribución> compartir ?igual
cc-by creative <commons> (atribución|reconocimiento)
"""

NAME_PATTERNS = r"""
agpl (gnu )?<affero> (general public licen[cs]e|gpl)
lgpl (gnu )?<lesser> (general public licen[cs]e|gpl)
lgpl <gnu> (library general public licen[cs]e|lgpl)
gpl <gnu> (general public licen[cs]e|gpl)
gpl licence publique générale <gnu>
gpl licencia pública general (de )?<gnu>
gfdl <gnu> (free documentation licen[cs]e|fdl)
gfdl <gnu> lizenz für freie dokumentation
apache <apache> (software )?licen[cs]ed?
mit <mit> (style )?licen[cs]ed?
mit (licen[cs]e|licencia) <mit>
mit <expat> licen[cs]e
x11 <x11> licen[cs]e
bsd <bsd> (style )?(licen[cs]ed?|lizenz)
isc <isc> licen[cs]ed?
zlib <zlib> (libpng )?licen[cs]e
mpl <mozilla> public licen[cs]e
epl <eclipse> public licen[cs]e
edl <eclipse> distribution licen[cs]e
cddl common development and distribution <license>
cpl common public <license>
cpal common public <attribution> licen[cs]e
eupl european union public <licence>
eupl <eupl>( v?1 [012])?
cecill <cecill>( [bc])?
afl academic free <license>
osl open software <license>
ecl educational community <license>
ms-pl <microsoft> public licen[cs]e
ms-rl <microsoft> reciprocal licen[cs]e
apsl apple public source <license>
upl universal <permissive> licen[cs]e
sspl server side public <license>
psf <python> software foundation licen[cs]e
php <php> licen[cs]e
postgresql <postgresql> licen[cs]e
openssl <openssl> licen[cs]e
ncsa <ncsa> open source licen[cs]e
zpl <zope> public licen[cs]e
lppl <latex> project public licen[cs]e
artistic under the same terms as <perl> (5 )?itself
ofl (sil )?open <font> licen[cs]e
w3c <w3c> (software|document|software and document) (notice and )?licen[cs]e
mulan <mulan> (psl|permissive software licen[cs]e)
blueoak blue <oak> model licen[cs]e
polyform <polyform> (noncommercial|shield|strict|perimeter|small business|internal use)
hippocratic <hippocratic> licen[cs]e
openrail (creativeml |bigscience )?<openrail>( m)?
commons-clause <commons> clause( license condition)?
unlicense the <unlicense>
wtfpl <wtfpl>
beerware <beerware>( licen[cs]e)?
odbl open (data commons open )?database <license>
odbl <odbl>
odc-by open data commons <attribution>( licen[cs]e)?
pddl public domain <dedication> and licen[cs]e
cdla community data <license> agreement
ogl open government <licence>
etalab licence <ouverte>( etalab)?
dl-de <datenlizenz> deutschland
fal licence art <libre>
fal free art <license>
opl open publication <license>
gutenberg project <gutenberg> (tm )?licen[cs]e
cc creative <commons> (licen[cs]e|lizenz)
"""

NOTICE_PATTERNS = r"""
reserved alle rechte <vorbehalten>
reserved tous <droits> r[ée]serv[ée]s
reserved todos los derechos <reservados>
reserved <reservados> todos los derechos
reserved todos os direitos <reservados>
reserved tutti i diritti (sono )?<riservati>
reserved alle rechten <voorbehouden>
reserved wszelkie prawa <zastrzeżone>
reserved alla <rättigheter> (förbehållna|reserverade)
reserved [Вв]се права <защищены>
reserved no part of this (\w+ ){1,3}may be <reproduced>
reserved may not be (\w+ ){0,4}<redistributed>
reserved <reproduction> (\w+ ){0,8}is (strictly )?(prohibited|forbidden)
reserved <unauthorized> (copying|use|distribution) (\w+ ){0,8}is (strictly )?prohibited
reserved <nachdruck> (verboten|nur mit genehmigung)
reserved <reproduction> interdite
reserved <prohibida> (su|la) reproducción
proprietary <confidential> and proprietary
proprietary proprietary and <confidential>
proprietary end user <license> agreement
noncommercial for (personal (and |or )?)?non <commercial> (use|purposes) only
noncommercial for (personal (and |or )?)?<noncommercial> (use|purposes) only
noncommercial not for <commercial> use
noncommercial <commercial> use is (strictly )?(prohibited|forbidden|not (allowed|permitted))
no-training (may|must) not be used to <train> (\w+ ){0,2}(ai|artificial|machine|language)
no-training (may|must) not be used for (ai |machine learning |model )<training>
no-training including (those |rights )?for text and data <mining>
no-training text and data <mining> is (prohibited|reserved|not permitted)
public-domain (released|placed|dedicated) (in|into|to) the public <domain>
public-domain this (work|file|text|image|book|code|document) is in the public <domain>
public-domain public <domain> mark
public-domain no known <copyright> restrictions
public-domain no rights <reserved>
public-domain ist <gemeinfrei>
some-reserved some rights <reserved>
"""

# The three most common phrases. Most occurrences are contained in a more specific match.
BASE_PATTERNS = r"""
cc-by <cc> by
gpl general public <license>
reserved all rights <reserved>
"""

COPYRIGHT_PATTERNS = r"""
copyright <copyright> (c |© ?)?(19|20)\d\d
copyright <©> (19|20)\d\d
copyright protected by (\w+ )?<copyright>
copyright <urheberrechtlich> geschützt
"""

BASE_RULES = parse_rules(BASE_PATTERNS, 0.7)
RULES = (
    *parse_rules(NEGATION_PATTERNS, 0.0),
    *parse_rules(SPDX_PATTERNS, 1.0),
    *parse_rules(URL_PATTERNS, 0.95),
    *parse_rules(GRANT_PATTERNS, 0.95),
    *parse_rules(VERSIONED_NAME_PATTERNS, 0.9),
    *parse_rules(NAME_PATTERNS, 0.8),
    *parse_rules(NOTICE_PATTERNS, 0.7),
    *BASE_RULES,
    *parse_rules(COPYRIGHT_PATTERNS, 0.4),
)
