"""License detection rules for license names, standard notices and excerpts of license texts.

Each line has the format ``label keywords pattern``. The pattern is a Java regular expression
matched against lowercase words joined by single spaces, so "CC BY-NC 4.0" is normalized to
``cc by nc 4 0``. Every match must contain one of the comma-separated keywords as a whole word.
Labels follow the SPDX identifiers.
"""

import re
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A license detection rule. A rule without a ``label`` only suppresses other detections."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


# Regex fragments shared by multiple patterns.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "V_": "(?:version |ver |v ?)?",
    "UNDER": "(?:licen[cs]ed|released|distributed|published|available|provided) under "
    "(?:the terms of )?(?:the |an? )?",
    "LATER": "(?:of the licen[cs]e )?or (?:at your option )?(?:any )?(?:later|newer|higher)",
    "GPL": "general public licen[cs]e",
    "FSF": "as published by the free software foundation (?:either )?",
    "CCBY": "creative commons attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:ative works|atives|s)",
    "SPDX": "spdx license identifier",
}

# Literal phrases that are always reported, regardless of other detections.
_BASE_PHRASES = """
mit                 mit           mit license
apache              apache        apache license
gpl                 general       general public license
"""

_NAMES = """
mit                 mit           mit (?:licence|licen[cs]ed|style LICENSE)
mit                 expat         expat LICENSE
x11                 x11           x11 LICENSE
apache              apache        apache (?:software LICENSE|licence|licen[cs]ed)
gpl                 gnu           gnu (?:GPL|gpl|public LICENSE)
gpl                 gpl           gpl licen[cs]ed?
lgpl                lesser        (?:gnu )?lesser (?:gnu )?GPL
lgpl                library       (?:gnu )?library GPL
lgpl                lgpl          gnu lgpl|lgpl licen[cs]ed?
agpl                affero        (?:gnu )?affero (?:gnu )?(?:GPL|gpl)
agpl                agpl          gnu agpl|agpl licen[cs]ed?
gfdl                documentation (?:gnu )?free documentation LICENSE
gfdl                gfdl,fdl      gnu fdl|gfdl LICENSE
bsd                 bsd           bsd (?:style |like )?licen[cs]ed?
isc                 isc           isc licen[cs]ed?
mpl                 mozilla       mozilla public LICENSE
epl                 eclipse       eclipse public LICENSE
bsd-3-clause        eclipse       eclipse distribution LICENSE
cddl                development   common development and distribution LICENSE
cpl-1.0             common        common public LICENSE
cpal-1.0            attribution   common public attribution LICENSE
eupl                union         european union public LICENSE
artistic            artistic      (?:perl )?artistic LICENSE
bsl-1.0             boost         boost software LICENSE
zlib                zlib          zlib (?:libpng )?LICENSE
libpng              libpng        libpng LICENSE
unlicense           unlicense     the unlicense
wtfpl               wtfpl         wtfpl
beerware            beerware,ware beer ?ware LICENSE
psf-2.0             python        python software foundation LICENSE
php                 php           php LICENSE
ruby                ruby          ruby (?:s )?LICENSE
postgresql          postgresql    postgresql LICENSE
openssl             openssl       openssl LICENSE
oldap               openldap      openldap public LICENSE
vim                 vim           vim LICENSE
curl                curl          curl LICENSE
icu                 icu           icu LICENSE
unicode             unicode       unicode (?:inc )?LICENSE(?: agreement)?
w3c                 w3c           w3c (?:software|document) (?:notice and |and document )?LICENSE
ncsa                ncsa          (?:university of illinois )?ncsa open source LICENSE
ms-pl               microsoft     microsoft public LICENSE
ms-rl               microsoft     microsoft reciprocal LICENSE
apsl                apple         apple public source LICENSE
ipl-1.0             ibm           ibm public LICENSE
spl-1.0             sun           sun public LICENSE
npl                 netscape      netscape public LICENSE
qpl-1.0             q             q public LICENSE
zpl                 zope          zope public LICENSE
lppl                latex         latex project public LICENSE
ofl                 font          (?:sil )?open font LICENSE
ubuntu-font-1.0     ubuntu        ubuntu font LICENSE
afl                 academic      academic free LICENSE
osl                 software      open software LICENSE
ecl                 educational   educational community LICENSE
upl-1.0             permissive    universal permissive LICENSE
nasa-1.3            nasa          nasa open source agreement
cecill              cecill        cecill (?:[bc] )?LICENSE|licence cecill
sleepycat           sleepycat     sleepycat LICENSE
blueoak-1.0.0       oak           blue oak model LICENSE
mulanpsl            mulan         mulan (?:psl|permissive software LICENSE)
hippocratic         hippocratic   hippocratic LICENSE
sspl-1.0            server        server side public LICENSE
busl-1.1            business      business source LICENSE
elastic             elastic       elastic LICENSE
fsl                 functional    functional source LICENSE
polyform            polyform      polyform (?:NC|shield|strict|small business|perimeter) LICENSE
commons-clause      commons       commons clause (?:LICENSE )?(?:condition|restriction)
odbl-1.0            database      open (?:data commons open )?database LICENSE
odc-by-1.0          commons       open data commons attribution LICENSE
pddl-1.0            dedication    public domain dedication (?:and )?LICENSE
cdla                community     community data LICENSE agreement
ogl                 government    open government LICENSE
etalab              ouverte       licence ouverte
dl-de               datenlizenz   datenlizenz deutschland
lal                 art           free art LICENSE|licence art libre
opubl-1.0           publication   open publication LICENSE
cern-ohl            cern          cern open hardware LICENSE
openrail            openrail,rail (?:creativeml |bigscience )?open ?rail(?: m)? LICENSE
cc                  commons       creative commons licen[cs]e[ds]?
cc                  commons       licen(?:ce|cia|za|ça) (?:de )?creative commons
cc                  lizenz        creative commons lizenz
cc0-1.0             cc0           cc0(?: 1 0)?(?: universal)?
cc0-1.0             zero          creative commons zero
cc-by               commons       CCBY
cc-by               cc            cc by LICENSE
cc-by-sa            cc,commons    cc by sa|CCBY SA
cc-by-nd            cc,commons    cc by nd|CCBY ND
cc-by-nc            cc,commons    cc by nc|CCBY NC
cc-by-nc-sa         cc,commons    cc by nc sa|CCBY NC SA
cc-by-nc-nd         cc,commons    cc by nc nd|CCBY NC ND
"""

_NOTICES = """
mit                 mit           UNDERmit(?: LICENSE)?
mit                 mit           sous (?:la )?licence mit|bajo (?:la )?licencia mit
mit                 lizenz        unter der mit lizenz
apache              apache        UNDERapache(?: LICENSE)?
apache              apache        sous (?:la )?licence apache|bajo (?:la )?licencia apache
apache              apache        unter der apache lizenz
gpl                 gpl,general   UNDER(?:gnu )?(?:gpl|GPL)
gpl                 générale      licence publique générale(?: gnu)?
gpl                 pública       licencia pública general(?: de)?(?: gnu)?
lgpl                lgpl,lesser   UNDER(?:gnu )?(?:lgpl|lesser GPL)
agpl                agpl,affero   UNDER(?:gnu )?(?:agpl|affero GPL)
bsd                 bsd           UNDERbsd(?: LICENSE)?
bsd                 bsd           governed by a bsd style LICENSE
isc                 isc           UNDERisc(?: LICENSE)?
mpl                 mpl           UNDERmpl
eupl                eupl          UNDEReupl
artistic            perl          under the same terms as perl(?: 5)? itself
public-domain       domain        (?:released|dedicated|placed) (?:in|into|to) the public domain
public-domain       domain        this (?:work|file|code|software|text) is in the public domain
public-domain       mark          public domain mark
public-domain       gemeinfrei    (?:werk|datei|text) ist gemeinfrei
all-rights-reserved reserved      all rights (?:are )?reserved
all-rights-reserved réservés      tous droits réservés
all-rights-reserved vorbehalten   alle rechte vorbehalten
all-rights-reserved reservados    todos (?:los derechos|os direitos) reservados
all-rights-reserved riservati     tutti i diritti (?:sono )?riservati
all-rights-reserved voorbehouden  alle rechten voorbehouden
proprietary         proprietary   proprietary and confidential|confidential and proprietary
proprietary         prohibited    unauthori[sz]ed (?:copying|reproduction)(?: \\S+){0,9} prohibited
proprietary         reproduced    no part of this \\S+ may be reproduced
proprietary         agreement     end user LICENSE agreement
non-commercial      only          for (?:personal (?:and )?)?NC (?:use|purposes) only
non-commercial      research      for (?:academic )?research (?:use|purposes) only
no-ai-training      training      not be used for (?:ai|machine learning|model) training
no-ai-training      mining        text and data mining rights (?:are )?reserved
"""

_VERSIONS = """
apache-2.0          apache        apache (?:software )?LICENSE V_2(?: 0)?
apache-2.0          apache        apache V_2(?: 0)? licen[cs]ed?|UNDERapache V_2(?: 0)?
apache-1.1          apache        apache (?:software )?LICENSE V_1 1
gpl-1.0             general       (?:gnu )?GPL V_1(?: 0)?
gpl-2.0             general       (?:gnu )?GPL (?:FSF)?V_2(?: 0)?
gpl-3.0             general       (?:gnu )?GPL (?:FSF)?V_3(?: 0)?
gpl-2.0-or-later    general       (?:gnu )?GPL (?:FSF)?V_2(?: 0)? LATER
gpl-3.0-or-later    general       (?:gnu )?GPL (?:FSF)?V_3(?: 0)? LATER
gpl-2.0             gpl,gplv2     (?:gnu )?(?:gplv2|gpl V_2(?: 0)?)
gpl-3.0             gpl,gplv3     (?:gnu )?(?:gplv3|gpl V_3(?: 0)?)
gpl-2.0-or-later    gpl,gplv2     (?:gnu )?(?:gplv2|gpl V_2(?: 0)?) LATER
gpl-3.0-or-later    gpl,gplv3     (?:gnu )?(?:gplv3|gpl V_3(?: 0)?) LATER
lgpl-2.0            library       (?:gnu )?library GPL (?:FSF)?V_2(?: 0)?(?: LATER)?
lgpl-2.1            lesser        (?:gnu )?lesser GPL (?:FSF)?V_2(?: 1)?(?: LATER)?
lgpl-3.0            lesser        (?:gnu )?lesser GPL (?:FSF)?V_3(?: 0)?(?: LATER)?
lgpl-2.1            lgpl,lgplv2   (?:lgplv2|lgpl V_2) 1
lgpl-3.0            lgpl,lgplv3   lgplv3|lgpl V_3(?: 0)?
agpl-3.0            affero        (?:gnu )?affero GPL (?:FSF)?V_3(?: 0)?(?: LATER)?
agpl-3.0            agpl,agplv3   agplv3|agpl V_3(?: 0)?
gfdl-1.2            documentation free documentation LICENSE V_1 2
gfdl-1.3            documentation free documentation LICENSE V_1 3
0bsd                0bsd,bsd      0bsd|zero clause bsd|bsd zero clause
bsd-2-clause        bsd           bsd (?:2|two) clause|(?:(?:2|two) clause|simplified) bsd
bsd-2-clause        freebsd       freebsd LICENSE
bsd-3-clause        bsd           bsd (?:3|three) clause|(?:3|three) clause bsd
bsd-3-clause        bsd           (?:new|modified|revised) bsd LICENSE
bsd-4-clause        bsd           bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd LICENSE
mit-0               attribution   mit no attribution
mpl-1.1             mozilla,mpl   (?:mozilla public LICENSE|mpl) V_1 1
mpl-2.0             mozilla,mpl   (?:mozilla public LICENSE|mpl) V_2 0
epl-1.0             eclipse,epl   (?:eclipse public LICENSE|epl) V_1 0
epl-2.0             eclipse,epl   (?:eclipse public LICENSE|epl) V_2 0
cddl-1.0            cddl,common   (?:common development and distribution LICENSE|cddl) V_1 0
cddl-1.1            cddl,common   (?:common development and distribution LICENSE|cddl) V_1 1
eupl-1.1            eupl,union    (?:european union public LICENSE|eupl) V_1 1
eupl-1.2            eupl,union    (?:european union public LICENSE|eupl) V_1 2
artistic-1.0        artistic      artistic LICENSE V_1 0
artistic-2.0        artistic      artistic LICENSE V_2 0
afl-3.0             academic      academic free LICENSE V_3 0
osl-3.0             software      open software LICENSE V_3 0
ecl-2.0             educational   educational community LICENSE V_2 0
ofl-1.1             font,ofl      (?:open font LICENSE|ofl) V_1 1
lppl-1.3c           latex,lppl    (?:latex project public LICENSE|lppl) V_1 3c
zpl-2.1             zope          zope public LICENSE (?:zpl )?V_2 1
php-3.01            php           version 3 01 of the php LICENSE|php LICENSE V_3 01
elastic-2.0         elastic       elastic LICENSE V_2(?: 0)?
ogl-uk-3.0          government    open government LICENSE V_3(?: 0)?
ogl-canada-2.0      canada        open government LICENSE canada
cc-by-2.0           cc,commons    (?:cc by|CCBY) 2 0
cc-by-2.5           cc,commons    (?:cc by|CCBY) 2 5
cc-by-3.0           cc,commons    (?:cc by|CCBY) 3 0
cc-by-4.0           cc,commons    (?:cc by|CCBY) 4 0
cc-by-sa-2.0        cc,commons    (?:cc by sa|CCBY SA) 2 0
cc-by-sa-3.0        cc,commons    (?:cc by sa|CCBY SA) 3 0
cc-by-sa-4.0        cc,commons    (?:cc by sa|CCBY SA) 4 0
cc-by-nd-3.0        cc,commons    (?:cc by nd|CCBY ND) 3 0
cc-by-nd-4.0        cc,commons    (?:cc by nd|CCBY ND) 4 0
cc-by-nc-3.0        cc,commons    (?:cc by nc|CCBY NC) 3 0
cc-by-nc-4.0        cc,commons    (?:cc by nc|CCBY NC) 4 0
cc-by-nc-sa-3.0     cc,commons    (?:cc by nc sa|CCBY NC SA) 3 0
cc-by-nc-sa-4.0     cc,commons    (?:cc by nc sa|CCBY NC SA) 4 0
cc-by-nc-nd-3.0     cc,commons    (?:cc by nc nd|CCBY NC ND) 3 0
cc-by-nc-nd-4.0     cc,commons    (?:cc by nc nd|CCBY NC ND) 4 0
"""

_LINKS = """
mit                 opensource       opensource org licenses? mit
bsd-2-clause        opensource       opensource org licenses? bsd 2 clause
bsd-3-clause        opensource       opensource org licenses? bsd 3 clause
apache-2.0          apache           apache org licenses license 2 0
gpl                 gnu              gnu org (?:licenses|copyleft) gpl (?:html|txt)
lgpl                gnu              gnu org (?:licenses|copyleft) (?:lgpl|lesser) (?:html|txt)
agpl                gnu              gnu org licenses agpl (?:html|txt)
mpl-2.0             mozilla          mozilla org (?:en us )?mpl 2 0
epl-1.0             eclipse          eclipse org legal epl v10
bsl-1.0             boost            boost org license 1 0 txt
unlicense           unlicense        unlicense org
odbl-1.0            opendatacommons  opendatacommons org licenses odbl
cc0-1.0             creativecommons  creativecommons org publicdomain zero
public-domain       creativecommons  creativecommons org publicdomain mark
cc-by               creativecommons  creativecommons org licenses by
cc-by-sa            creativecommons  creativecommons org licenses by sa
cc-by-nd            creativecommons  creativecommons org licenses by nd
cc-by-nc            creativecommons  creativecommons org licenses by nc
cc-by-nc-sa         creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd         creativecommons  creativecommons org licenses by nc nd
"""

_SENTENCES = """
mit           hereby          permission is hereby granted free of charge to any person obtaining
isc           fee             distribute this software for any purpose with or without fee is hereby
bsd           redistribution  redistribution and use in source and binary forms with or without
bsd-3-clause  endorse         may (?:not )?be used to endorse or promote products derived from
bsd-4-clause  advertising     all advertising materials mentioning features or use of this software
apache-2.0    asf             licensed to the apache software foundation asf under one or more
gpl-2.0       freedom         the licenses for most software are designed to take away your freedom
gpl-3.0       copyleft        the gnu GPL is a free copyleft license
agpl-3.0      cooperation     cooperation with the community in the case of network server software
gfdl          invariant       with no invariant sections (?:with )?no front cover texts
mpl-2.0       mpl             if a copy of the mpl was not distributed with this file
zlib          misrepresented  the origin of this software must not be misrepresented
bsl-1.0       organization    to any person or organization obtaining a copy of the software
unlicense     unencumbered    free and unencumbered software released into the public domain
json          evil            the software shall be used for good not evil
beerware      beer            you can buy me a beer in return
cc0-1.0       waived          has waived all copyright and related or neighbou?ring rights
ofl           font            neither the font software nor any of its individual components
fsfap         royalty         are permitted in any medium without royalty provided the copyright
"""

_SPDX_TAGS = """
mit                 spdx          SPDX mit
mit-0               spdx          SPDX mit 0
isc                 spdx          SPDX isc
zlib                spdx          SPDX zlib
unlicense           spdx          SPDX unlicense
apache-2.0          spdx          SPDX apache 2 0
bsd-2-clause        spdx          SPDX bsd 2 clause
bsd-3-clause        spdx          SPDX bsd 3 clause
bsl-1.0             spdx          SPDX bsl 1 0
busl-1.1            spdx          SPDX busl 1 1
mpl-2.0             spdx          SPDX mpl 2 0
gpl-2.0             spdx          SPDX gpl 2 0(?: only)?
gpl-3.0             spdx          SPDX gpl 3 0(?: only)?
gpl-2.0-or-later    spdx          SPDX gpl 2 0 or later
gpl-3.0-or-later    spdx          SPDX gpl 3 0 or later
lgpl-2.1            spdx          SPDX lgpl 2 1
lgpl-3.0            spdx          SPDX lgpl 3 0
agpl-3.0            spdx          SPDX agpl 3 0
proprietary         spdx          SPDX unlicensed
"""

# Phrases that mention a license without granting it.
_NEGATIONS = """
-   under         (?:not|never|no longer) UNDER\\S+
-   domain        not (?:been )?(?:released|dedicated|placed) (?:in|into|to) the public domain
-   incompatible  incompatible with the (?:gnu )?\\S+
-   compatible    compatible with the (?:gnu )?\\S+
-   artistic      (?:takes?|took|taken|taking|some|little|much) artistic LICENSE
"""


def _parse_rules(table: str, priority: int, confidence: float) -> list[LicenseRule]:
    macro_regex = re.compile("|".join(_PATTERN_MACROS))
    rules = []
    for line in table.strip().splitlines():
        raw_label, keywords, pattern = line.split(maxsplit=2)
        expanded_pattern = macro_regex.sub(
            lambda match: _PATTERN_MACROS[match[0]], pattern
        )
        label = None if raw_label == "-" else raw_label
        rules.append(
            LicenseRule(
                label,
                tuple(keywords.split(",")),
                expanded_pattern,
                priority,
                confidence,
            )
        )
    return rules


BASE_RULES = tuple(_parse_rules(_BASE_PHRASES, priority=1, confidence=0.5))

RULES = (
    *BASE_RULES,
    *_parse_rules(_NAMES, priority=1, confidence=0.6),
    *_parse_rules(_NOTICES, priority=2, confidence=0.8),
    *_parse_rules(_VERSIONS, priority=3, confidence=0.9),
    *_parse_rules(_LINKS, priority=4, confidence=0.9),
    *_parse_rules(_SENTENCES, priority=5, confidence=0.95),
    *_parse_rules(_SPDX_TAGS, priority=6, confidence=1.0),
    *_parse_rules(_NEGATIONS, priority=7, confidence=0.0),
)
