"""Licence detection rules for :mod:`tillcast.llm.licenses`, in priority order.

Patterns are matched against normalized text (lower-cased words separated by single spaces), so ``GPL-2.0+`` becomes
``gpl 2 0``. Each rule line below holds a label and a pattern. Labels follow SPDX identifiers where available.
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A whole-word regex rule. The label of a ``base`` rule is reported even when a more specific rule also matches."""

    label: str
    pattern: str
    confidence: float
    base: bool = False

    @property
    def keywords(self) -> list[str]:
        """Return the three longest literal words that every match must contain."""
        simplified, num_replacements = self.pattern, 1
        while num_replacements:
            # Drop optional whole-word groups, which leave the adjacent words intact. Replace any other group with a
            # placeholder, so that the word containing it is not used as a keyword.
            simplified = re.sub(
                r"\( [^()|]*\)\?(?= |$)|(?<![^ ])\([^()|]* \)\?", "", simplified
            )
            simplified, num_replacements = re.subn(
                r"\([^()]*\)|\[[^\]]*\]", "#", simplified, count=1
            )
        words = {word for word in re.split(r" (?![?*{])", simplified) if word.isalnum()}
        if not words or "|" in simplified:
            raise ValueError(
                f"the pattern {self.pattern!r} needs a plain word outside all alternatives"
            )
        return sorted(words, key=lambda word: (-len(word), word))[:3]


# Machine-readable SPDX tags.
_SPDX_TAG_RULES = r"""
agpl-3.0            spdx license identifier agpl 3 0( only| or later)?
apache-2.0          spdx license identifier apache 2 0
artistic-2.0        spdx license identifier artistic 2 0
bsd-2-clause        spdx license identifier bsd 2 clause
bsd-3-clause        spdx license identifier bsd 3 clause
bsl-1.0             spdx license identifier bsl 1 0
cc0-1.0             spdx license identifier cc0 1 0
epl-2.0             spdx license identifier epl 2 0
gpl-2.0             spdx license identifier gpl 2 0( only| or later)?
gpl-3.0             spdx license identifier gpl 3 0( only| or later)?
isc                 spdx license identifier isc
lgpl-2.1            spdx license identifier lgpl 2 1( only| or later)?
lgpl-3.0            spdx license identifier lgpl 3 0( only| or later)?
mit-0               spdx license identifier mit 0
mit                 spdx license identifier mit
mpl-2.0             spdx license identifier mpl 2 0
unlicense           spdx license identifier unlicense
zlib                spdx license identifier zlib
"""

# Canonical licence URLs.
_URL_RULES = r"""
agpl                gnu org licenses agpl
apache-2.0          apache org licenses license 2 0
bsd-2-clause        opensource org licenses? bsd 2 clause
bsd-3-clause        opensource org licenses? bsd 3 clause
bsl-1.0             boost org license 1 0
cc-by-nc-nd         creativecommons org licenses by nc nd
cc-by-nc-sa         creativecommons org licenses by nc sa
cc-by-nc            creativecommons org licenses by nc
cc-by-nd            creativecommons org licenses by nd
cc-by-sa            creativecommons org licenses by sa
cc-by               creativecommons org licenses by
cc0-1.0             creativecommons org publicdomain zero
epl                 eclipse org legal epl
gfdl                gnu org (licenses|copyleft) fdl
gpl                 gnu org (licenses|copyleft) gpl
lgpl                gnu org (licenses lgpl|copyleft lesser)
mit                 opensource org licenses? mit
mpl-2.0             mozilla org (en us )?mpl 2 0
odbl                opendatacommons org licenses odbl
ofl                 scripts sil org ofl
public-domain       creativecommons org publicdomain mark
unlicense           unlicense org
"""

# Distinctive phrases from licence texts and their standard notices.
_LICENSE_TEXT_RULES = r"""
apache-2.0          licensed to the apache software foundation asf under one
apache-2.0          you may not use this file except in compliance with the license
beerware            you can buy me a beer in return
bsd-4-clause        all advertising materials mentioning features or use of this software
bsd-3-clause        (may|shall)( not)? be used to endorse or promote products derived from this software
bsd                 redistribution and use in source and binary forms
bsl-1.0             to any person or organization obtaining a copy of the software
cc0-1.0             has waived all copyright and related or neighbou?ring rights
gfdl                permission is granted to copy distribute and or modify this document
gfdl                with no invariant sections no front cover texts
isc                 permission to use copy modify and( or)? distribute this software for any purpose with or without fee
mit                 permission is hereby granted free of charge to any person obtaining a copy
mit                 shall be included in all copies or substantial portions of the software
mpl-2.0             if a copy of the mpl was not distributed with this file
ofl                 with reserved font names?
openssl             developed by the openssl project for use in the openssl toolkit
postgresql          for any purpose without fee and without a written agreement
unlicense           free and unencumbered software released into the public domain
zlib                altered source versions must be plainly marked as such
zlib                the origin of this software must not be misrepresented
"""

# Licence names with a version or variant.
_VERSIONED_NAME_RULES = r"""
afl-3.0             academic free licen[cs]e (version |v ?)?3( 0)?
agpl-3.0            (gnu )?affero general public licen[cs]e (version |v ?)?3( 0)?
agpl-3.0            affero general public license as published by the free software foundation (either )?version 3
agpl-3.0            agpl (version |v ?)?3( 0)?
agpl-3.0            agplv3
apache-1.0          apache (software )?licen[cs]e (version |v ?)?1 0
apache-1.1          apache (software )?licen[cs]e (version |v ?)?1 1
apache-2.0          apache (software )?licen[cs]e (version |v ?)?2( 0)?
apache-2.0          apache v?2( 0)? licen[cs]ed?
apsl-2.0            apple public source licen[cs]e (version |v ?)?2( 0)?
artistic-1.0        artistic licen[cs]e (version |v ?)?1 0
artistic-2.0        artistic licen[cs]e (version |v ?)?2( 0)?
0bsd                (zero|0) clause bsd
0bsd                bsd (zero|0) clause
bsd-2-clause        (two|2) clause bsd( licen[cs]e)?
bsd-2-clause        bsd (two|2) clause
bsd-2-clause        simplified bsd licen[cs]e
bsd-2-clause        freebsd licen[cs]e
bsd-3-clause        (three|3) clause bsd( licen[cs]e)?
bsd-3-clause        bsd (three|3) clause
bsd-3-clause        (new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear  clear bsd licen[cs]e
bsd-4-clause        (four|4) clause bsd( licen[cs]e)?
bsd-4-clause        bsd (four|4) clause
bsd-4-clause        original bsd licen[cs]e
busl-1.1            business source licen[cs]e (version |v ?)?1 1
cc-by-nc-nd         cc by nc nd( [1-4] [05])?
cc-by-nc-sa         cc by nc sa( [1-4] [05])?
cc-by-nc            cc by nc( [1-4] [05])?
cc-by-nd            cc by nd( [1-4] [05])?
cc-by-sa            cc by sa( [1-4] [05])?
cc-by               cc by [1-4] [05]
cc-by-nc-nd         creative commons attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa         creative commons attribution non ?commercial share ?alike
cc-by-nc            creative commons attribution non ?commercial
cc-by-nd            creative commons attribution no ?deriv(s|atives|ative works)
cc-by-sa            creative commons attribution share ?alike
cc-by-nc            creative commons namensnennung nicht ?kommerziell
cc-by-nd            creative commons namensnennung keine bearbeitung(en)?
cc-by-sa            creative commons namensnennung weitergabe unter gleichen bedingungen
cc-by-nc            creative commons attribution pas d.utilisation commerciale
cc-by-nd            creative commons attribution pas de modifications?
cc-by-sa            creative commons attribution partage dans les mêmes conditions
cc-by-nc            creative commons (atribución|reconocimiento) no ?comercial
cc-by-nd            creative commons (atribución|reconocimiento) sin ?(obra ?)?derivadas?
cc-by-sa            creative commons (atribución|reconocimiento) compartir ?igual
cc0-1.0             cc0 1 0( universal)?
cddl-1.0            common development and distribution licen[cs]e (cddl )?(version |v ?)?1 0
cddl-1.1            common development and distribution licen[cs]e (cddl )?(version |v ?)?1 1
cdla-permissive     (cdla|community data licen[cs]e agreement) permissive
cdla-sharing        (cdla|community data licen[cs]e agreement) sharing
cecill-2.1          cecill (version |v ?)?2 1
cecill-b            cecill b
cecill-c            cecill c
ecl-2.0             educational community licen[cs]e (version |v ?)?2( 0)?
elastic-2.0         elastic licen[cs]e (version |v ?)?2( 0)?
epl-1.0             eclipse public licen[cs]e (version |v ?)?1( 0)?
epl-2.0             eclipse public licen[cs]e (version |v ?)?2( 0)?
eupl-1.1            eupl (version |v ?)?1 1
eupl-1.2            eupl (version |v ?)?1 2
gfdl-1.1            gnu free documentation licen[cs]e (version |v ?)?1 1
gfdl-1.2            gnu free documentation licen[cs]e (version |v ?)?1 2
gfdl-1.3            gnu free documentation licen[cs]e (version |v ?)?1 3
gpl-1.0             gnu general public licen[cs]e (version |v ?)1( 0)?
gpl-2.0             gnu general public licen[cs]e (gpl )?(version |v ?)?2( 0)?
gpl-2.0             gnu general public license as published by the free software foundation (either )?version 2
gpl-2.0             (gnu )?gpl (version |v ?)?2( 0)?
gpl-2.0             gplv2
gpl-3.0             gnu general public licen[cs]e (gpl )?(version |v ?)?3( 0)?
gpl-3.0             gnu general public license as published by the free software foundation (either )?version 3
gpl-3.0             (gnu )?gpl (version |v ?)?3( 0)?
gpl-3.0             gplv3
lgpl-2.0            (gnu )?library general public licen[cs]e (version |v ?)?2( 0)?
lgpl-2.1            (gnu )?lesser general public licen[cs]e (version |v ?)?2 1
lgpl-2.1            lesser general public license as published by the free software foundation (either )?version 2 1
lgpl-2.1            (gnu )?lgpl (version |v ?)?2 1
lgpl-2.1            lgplv2 1
lgpl-3.0            (gnu )?lesser general public licen[cs]e (version |v ?)?3( 0)?
lgpl-3.0            lesser general public license as published by the free software foundation (either )?version 3
lgpl-3.0            (gnu )?lgpl (version |v ?)?3( 0)?
lgpl-3.0            lgplv3
lppl-1.3            latex project public licen[cs]e (either )?(version |v ?)?1 3[abc]?
mit-0               mit no attribution( licen[cs]e)?
mpl-1.0             mozilla public licen[cs]e (version |v ?)?1 0
mpl-1.1             mozilla public licen[cs]e (version |v ?)?1 1
mpl-1.1             mpl (version |v ?)?1 1
mpl-2.0             mozilla public licen[cs]e (version |v ?)?2( 0)?
mpl-2.0             mpl (version |v ?)?2 0
mulanpsl-2.0        mulan (psl|permissive software licen[cs]e) (version |v ?)?2
ofl-1.1             (sil )?open font licen[cs]e (version |v ?)?1 1
ogl-uk-2.0          open government licen[cs]e (version |v ?)2( 0)?
ogl-uk-3.0          open government licen[cs]e (version |v ?)3( 0)?
ogl-canada          open government licen[cs]e canada
osl-3.0             open software licen[cs]e (version |v ?)?3( 0)?
php-3.01            php licen[cs]e (version |v ?)?3 01
zpl-2.1             zope public licen[cs]e (zpl )?(version |v ?)?2 1
"""

# The four base licence names, whose labels are always reported when matched.
_BASE_NAME_RULES = r"""
gpl                 gnu general public license
apache              apache license
cc-by               cc by
mit                 mit license
"""

# Licence names without a version.
_NAME_RULES = r"""
afl                 academic free licen[cs]e
agpl                (gnu )?affero (general public licen[cs]e|gpl)
apache              apache (software licen[cs]e|licence|licensed)
apsl                apple public source licen[cs]e
artistic            (perl|under the) artistic licen[cs]e
blueoak             blue oak model licen[cs]e
bsd                 bsd (style )?licen[cs]ed?
bsl-1.0             boost software licen[cs]e
busl                business source licen[cs]e
cc-by               creative commons (attribution|namensnennung|atribución|reconocimiento)
cc0-1.0             creative commons (zero|cc0)
cc                  creative commons (licen[cs]e|lizenz)
cc                  (licence|licencia) creative commons
cddl                common development and distribution licen[cs]e
cecill              (licence|under the) cecill
commons-clause      commons clause licen[cs]e condition
cpal                common public attribution licen[cs]e
cpl                 common public licen[cs]e
cpol                code project open licen[cs]e
dl-de               datenlizenz deutschland
ecl                 educational community licen[cs]e
edl                 eclipse distribution licen[cs]e
efl                 eiffel forum licen[cs]e
epl                 eclipse public licen[cs]e
erlpl               erlang public licen[cs]e
etalab              licence ouverte
eupl                european union public licen[cs]e
fal                 free art licen[cs]e
fal                 licence art libre
gfdl                gnu free documentation licen[cs]e
gfdl                gnu lizenz für freie dokumentation
gpl                 gnu (general public licence|gpl)
gpl                 licence publique générale gnu
gpl                 licencia pública general (de )?gnu
hippocratic         hippocratic licen[cs]e
ipl                 ibm public licen[cs]e
isc                 isc licen[cs]ed?
lgpl                (gnu )?(lesser|library) general public licen[cs]e
lgpl                gnu lgpl
lpl                 lucent public licen[cs]e
lppl                latex project public licen[cs]e
mit                 mit (licence|licensed|style licen[cs]e|x11 licen[cs]e)
mit                 expat licen[cs]e
mpl                 mozilla public licen[cs]e
ms-pl               microsoft public licen[cs]e
ms-rl               microsoft reciprocal licen[cs]e
nasa                nasa open source agreement
ncsa                ncsa open source licen[cs]e
npl                 netscape public licen[cs]e
odbl                open database licen[cs]e
odc-by              open data commons attribution licen[cs]e
ofl                 (sil )?open font licen[cs]e
ogl                 open government licen[cs]e
oldap               openldap public licen[cs]e
openrail            (creativeml|bigscience|bigcode) openrail m
openssl             openssl licen[cs]e
opl                 open publication licen[cs]e
osl                 open software licen[cs]e
pddl                public domain dedication and licen[cs]e
polyform            polyform (noncommercial|small business|shield|strict) licen[cs]e
postgresql          postgresql licen[cs]e
psf                 python software foundation licen[cs]e
qpl                 q public licen[cs]e
rpl                 reciprocal public licen[cs]e
sleepycat           sleepycat licen[cs]e
spl                 sun public licen[cs]e
sspl                server side public licen[cs]e
unicode             unicode (inc )?licen[cs]e (agreement|v3)
unlicense           under the unlicense
upl                 universal permissive licen[cs]e
w3c                 w3c (software|document) (and document )?(notice and )?licen[cs]e
wtfpl               wtfpl
zlib                zlib (libpng )?licen[cs]e
zpl                 zope public licen[cs]e
"""

# Statements that reserve or waive rights without naming a licence.
_STATEMENT_RULES = r"""
no-ai-training      (may|must|shall) not be used (to train|for training) (ai|artificial intelligence|machine learning)
no-ai-training      (rights|those) for text and data mining
no-redistribution   no part of this (publication|book|work|document) may be reproduced
no-redistribution   may not be (published broadcast rewritten or|copied or|reproduced or) redistributed
no-redistribution   unauthori[sz]ed (copying|reproduction|distribution)( [^ ]+){0,8} is (strictly )?prohibited
non-commercial      for (personal (and )?)?non ?commercial (use|purposes) only
non-commercial      not for commercial use
proprietary         proprietary and confidential
proprietary         confidential and proprietary
proprietary         end user licen[cs]e agreement
all-rights-reserved all rights reserved
all-rights-reserved alle rechte vorbehalten
all-rights-reserved alle rechten voorbehouden
all-rights-reserved todos los derechos reservados
all-rights-reserved todos os direitos reservados
all-rights-reserved tous droits réservés
all-rights-reserved tutti i diritti (sono )?riservati
public-domain       (released|placed|dedicated) (in|into|to) the public domain
public-domain       this (work|file|text|software|image) is in the public domain
"""


def _parse_rules(
    rules_text: str, confidence: float, base: bool = False
) -> list[LicenseRule]:
    return [
        LicenseRule(*line.split(maxsplit=1), confidence, base)
        for line in rules_text.strip().splitlines()
    ]


RULES = (
    *_parse_rules(_SPDX_TAG_RULES, 1.0),
    *_parse_rules(_URL_RULES, 0.95),
    *_parse_rules(_LICENSE_TEXT_RULES, 0.95),
    *_parse_rules(_VERSIONED_NAME_RULES, 0.9),
    *_parse_rules(_BASE_NAME_RULES, 0.7, base=True),
    *_parse_rules(_NAME_RULES, 0.7),
    *_parse_rules(_STATEMENT_RULES, 0.5),
)
