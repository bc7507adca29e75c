"""Licence notice detection rules, in order of precedence.

Patterns match whole words in normalised text: lowercased, with each run of ASCII punctuation and
whitespace collapsed to one space, so "CC BY-NC 4.0" becomes "cc by nc 4 0". Each table row holds a
label, a keyword that every match contains, and the pattern. The label ``-`` marks known false
positives: these matches suppress overlapping matches and are not reported.
"""

import re
from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Matches of a ``base`` rule are reported even when suppressed."""

    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False


NO_LABEL = "-"
MENTION = 1
NAME = 2
VERSION = 3
TERMS = 4
DENIAL = 5

_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "V": "(?:version |ver |v ?)?",
    "UNDER": "(?:licen[cs]ed|released|distributed|available|published|provided) under "
    "(?:the terms of )?(?:the |an? )?",
    "GAP": "(?: [^ ]+){0,12}?",
    "LATER": "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?",
    "FSF": "(?: as published by the free software foundation)?(?: either)?",
    "SPDX": "spdx license identifier",
    "CC": "creative commons attribution",
    "NC": "non ?commercial",
    "SA": "share ?alike",
    "ND": "no ?deriv(?:s|atives|ative works)",
}

_BASE_RULES = """
cc-by                 cc              cc by
gpl                   general         general public license
reserved              reserved        all rights reserved
"""

_DENIALS = """
-                     under           (?:not|never|no longer) <UNDER>[^ ]+
-                     domain          not (?:in|part of|released into) the public domain
-                     copyright       (?:no|without|free of|not subject to) copyright
-                     compatible      compatible with (?:the )?(?:gnu )?(?:[al]?gpl[^ ]*|apache|mit)
-                     incompatible    incompatible with (?:the )?(?:gnu )?(?:[al]?gpl[^ ]*|apache)
"""

_EXACT_TERMS = """
agpl-3.0-or-later     spdx            <SPDX> agpl 3 0 or later
agpl-3.0              spdx            <SPDX> agpl 3 0
gpl-2.0-or-later      spdx            <SPDX> gpl 2 0 or later
gpl-2.0               spdx            <SPDX> gpl 2 0
gpl-3.0-or-later      spdx            <SPDX> gpl 3 0 or later
gpl-3.0               spdx            <SPDX> gpl 3 0
lgpl-2.1-or-later     spdx            <SPDX> lgpl 2 1 or later
lgpl-2.1              spdx            <SPDX> lgpl 2 1
lgpl-3.0-or-later     spdx            <SPDX> lgpl 3 0 or later
lgpl-3.0              spdx            <SPDX> lgpl 3 0
apache-2.0            spdx            <SPDX> apache 2 0
mit-0                 spdx            <SPDX> mit 0
mit                   spdx            <SPDX> mit
isc                   spdx            <SPDX> isc
zlib                  spdx            <SPDX> zlib
x11                   spdx            <SPDX> x11
ncsa                  spdx            <SPDX> ncsa
postgresql            spdx            <SPDX> postgresql
bsl-1.0               spdx            <SPDX> bsl 1 0
python-2.0            spdx            <SPDX> (?:python|psf) 2 0
agpl-3.0-or-later     affero          affero general public <LICENSE><FSF> <V>3(?: 0)?(?: of the <LICENSE>)? <LATER>
lgpl-2.0-or-later     library         library general public <LICENSE><FSF> <V>2(?: 0)?(?: of the <LICENSE>)? <LATER>
lgpl-2.1-or-later     lesser          lesser general public <LICENSE><FSF> <V>2 1(?: of the <LICENSE>)? <LATER>
lgpl-3.0-or-later     lesser          lesser general public <LICENSE><FSF> <V>3(?: 0)?(?: of the <LICENSE>)? <LATER>
gpl-1.0-or-later      general         general public <LICENSE><FSF> <V>1(?: 0)?(?: of the <LICENSE>)? <LATER>
gpl-2.0-or-later      general         general public <LICENSE><FSF> <V>2(?: 0)?(?: of the <LICENSE>)? <LATER>
gpl-3.0-or-later      general         general public <LICENSE><FSF> <V>3(?: 0)?(?: of the <LICENSE>)? <LATER>
gpl-2.0-or-later      gpl             gpl <V>2(?: 0)? <LATER>
gpl-3.0-or-later      gpl             gpl <V>3(?: 0)? <LATER>
gpl-2.0-or-later      gplv2           gplv2 <LATER>
gpl-3.0-or-later      gplv3           gplv3 <LATER>
gfdl-1.2-or-later     documentation   free documentation <LICENSE> <V>1 2 <LATER>
gfdl-1.3-or-later     documentation   free documentation <LICENSE> <V>1 3 <LATER>
classpath-exception   classpath       (?:with|subject to) (?:the )?classpath exception
gcc-exception         gcc             gcc runtime library exception
llvm-exception        llvm            with (?:the )?llvm exceptions?
commons-clause        commons         commons clause (?:<LICENSE> condition|restriction)
"""

_VERSIONS = """
agpl-1.0              affero          affero general public <LICENSE> <V>1(?: 0)?
agpl-3.0              affero          affero (?:general public <LICENSE>|gpl)<FSF> <V>3(?: 0)?
agpl-3.0              agpl            agpl <V>3(?: 0)?
agpl-3.0              agplv3          agplv3
lgpl-2.0              library         library general public <LICENSE><FSF> <V>2(?: 0)?
lgpl-2.1              lesser          lesser (?:general public <LICENSE>|gpl)<FSF> <V>2 1
lgpl-3.0              lesser          lesser (?:general public <LICENSE>|gpl)<FSF> <V>3(?: 0)?
lgpl-2.1              lgpl            lgpl <V>2 1
lgpl-3.0              lgpl            lgpl <V>3(?: 0)?
lgpl-2.1              lgplv2          lgplv2 1
lgpl-3.0              lgplv3          lgplv3
gpl-1.0               general         general public <LICENSE><FSF> <V>1(?: 0)?
gpl-2.0               general         general public <LICENSE>(?: gpl)?<FSF> <V>2(?: 0)?
gpl-3.0               general         general public <LICENSE>(?: gpl)?<FSF> <V>3(?: 0)?
gpl-2.0               gnu             version 2 of the gnu (?:general public <LICENSE>|gpl)
gpl-3.0               gnu             version 3 of the gnu (?:general public <LICENSE>|gpl)
gpl-2.0               gpl             gpl <V>2(?: 0)?
gpl-3.0               gpl             gpl <V>3(?: 0)?
gpl-2.0               gplv2           gplv2
gpl-3.0               gplv3           gplv3
gfdl-1.1              documentation   free documentation <LICENSE> <V>1 1
gfdl-1.2              documentation   free documentation <LICENSE> <V>1 2
gfdl-1.3              documentation   free documentation <LICENSE> <V>1 3
apache-1.0            apache          apache (?:software )?<LICENSE> <V>1 0
apache-1.1            apache          apache (?:software )?<LICENSE> <V>1 1
apache-2.0            apache          apache (?:software )?<LICENSE> <V>2(?: 0)?
apache-2.0            apache          apache <V>2(?: 0)? licen[cs]ed?
apache-2.0            apache          <UNDER>apache <V>2(?: 0)?
apache-2.0            apache          apache org licenses license 2 0
bsd-4-clause          bsd             (?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd <LICENSE>)
bsd-3-clause          bsd             (?:bsd (?:3|three) clause|(?:3|three) clause bsd)
bsd-3-clause          bsd             (?:new|modified|revised) bsd <LICENSE>
bsd-2-clause          bsd             (?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd <LICENSE>)
bsd-2-clause          freebsd         freebsd <LICENSE>
bsd-4-clause          advertising     all advertising materials mentioning features or use of this software
bsd-3-clause          endorse         may (?:not )?be used to endorse or promote products derived from this software
0bsd                  bsd             (?:bsd zero clause|zero clause bsd)
0bsd                  0bsd            0bsd
mit-0                 attribution     mit no attribution
mpl-1.0               mozilla         mozilla public <LICENSE> <V>1 0
mpl-1.1               mozilla         mozilla public <LICENSE> <V>1 1
mpl-2.0               mozilla         mozilla public <LICENSE> <V>2(?: 0)?
mpl-2.0               mozilla         mozilla org (?:en us )?mpl 2 0
mpl-1.1               mpl             mpl <V>1 1
mpl-2.0               mpl             mpl <V>2 0
epl-1.0               eclipse         eclipse public <LICENSE> <V>1 0
epl-2.0               eclipse         eclipse public <LICENSE> <V>2 0
epl-1.0               epl             epl (?:<V>1 0|v10)
epl-2.0               epl             epl (?:<V>2 0|v20)
cddl-1.0              distribution    common development and distribution <LICENSE>(?: cddl)? <V>1 0
cddl-1.1              distribution    common development and distribution <LICENSE>(?: cddl)? <V>1 1
cddl-1.0              cddl            cddl <V>1 0
cddl-1.1              cddl            cddl <V>1 1
eupl-1.1              eupl            eupl <V>1 1
eupl-1.2              eupl            eupl <V>1 2
eupl-1.1              european        european union public <LICENSE> <V>1 1
eupl-1.2              european        european union public <LICENSE> <V>1 2
artistic-1.0          artistic        artistic (?:<LICENSE> )?<V>1 0
artistic-2.0          artistic        artistic (?:<LICENSE> )?<V>2 0
afl-2.1               academic        academic free <LICENSE>(?: afl)? <V>2 1
afl-3.0               academic        academic free <LICENSE>(?: afl)? <V>3 0
osl-2.1               software        open software <LICENSE>(?: osl)? <V>2 1
osl-3.0               software        open software <LICENSE>(?: osl)? <V>3 0
ecl-2.0               educational     educational community <LICENSE> <V>2 0
lppl-1.3              latex           latex project public <LICENSE><GAP> <V>1 3[abc]?
ofl-1.1               font            open font <LICENSE> <V>1 1
ofl-1.1               ofl             ofl <V>1 1
bsl-1.0               boost           boost software <LICENSE>(?: <V>1 0)?
busl-1.1              business        business source <LICENSE> <V>1 1
elastic-2.0           elastic         elastic <LICENSE> <V>2(?: 0)?
cecill-2.1            cecill          cecill (?:<LICENSE> )?<V>2 1
cecill-b              cecill          cecill b
cecill-c              cecill          cecill c
mulanpsl-2.0          mulan           mulan (?:psl|permissive software <LICENSE>) <V>2
php-3.01              php             (?:php <LICENSE> <V>3 01|version 3 01 of the php <LICENSE>)
zpl-2.1               zope            zope public <LICENSE>(?: zpl)? <V>2 1
apsl-2.0              apple           apple public source <LICENSE> <V>2 0
odbl-1.0              database        open database <LICENSE>(?: odbl)? <V>1 0
ogl-uk-2.0            government      open government <LICENSE> <V>2 0
ogl-uk-3.0            government      open government <LICENSE> <V>3 0
cdla-permissive       permissive      (?:cdla|community data <LICENSE> agreement) permissive
cdla-sharing          sharing         (?:cdla|community data <LICENSE> agreement) sharing
dl-de-by-2.0          datenlizenz     datenlizenz deutschland (?:– )?namensnennung (?:– )?<V>2 0
dl-de-zero-2.0        datenlizenz     datenlizenz deutschland (?:– )?zero (?:– )?<V>2 0
etalab-2.0            ouverte         licence ouverte (?:open licence |etalab )?<V>2 0
cc0-1.0               cc0             cc0 <V>1 0
cc0-1.0               creativecommons creativecommons org publicdomain zero 1 0
public-domain-mark    creativecommons creativecommons org publicdomain mark 1 0
"""

# Each rule also expands to one VERSION rule per entry in _CREATIVE_COMMONS_VERSIONS.
_CREATIVE_COMMONS = """
cc-by-nc-nd           cc              cc by nc nd
cc-by-nc-sa           cc              cc by nc sa
cc-by-nc              cc              cc by nc
cc-by-nd              cc              cc by nd
cc-by-sa              cc              cc by sa
cc-by                 cc              cc by(?= <V>[1-4] [05](?![^ ]))
cc-by-nc-nd           commons         <CC> <NC> <ND>
cc-by-nc-sa           commons         <CC> <NC> <SA>
cc-by-nc              commons         <CC> <NC>
cc-by-nd              commons         <CC> <ND>
cc-by-sa              commons         <CC> <SA>
cc-by                 commons         <CC>
cc-by-nc-nd           creativecommons creativecommons org licenses by nc nd
cc-by-nc-sa           creativecommons creativecommons org licenses by nc sa
cc-by-nc              creativecommons creativecommons org licenses by nc
cc-by-nd              creativecommons creativecommons org licenses by nd
cc-by-sa              creativecommons creativecommons org licenses by sa
cc-by                 creativecommons creativecommons org licenses by
"""
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

_NAMES = """
agpl                  affero          affero (?:general public <LICENSE>|gpl)
lgpl                  lesser          lesser (?:general public <LICENSE>|gpl)
lgpl                  library         library general public <LICENSE>
gpl                   gnu             gnu (?:(?:general )?public <LICENSE>|gpl)
gpl                   gpl             (?:<UNDER>gpl|gpl licen[cs]ed?)
gpl                   générale        licence publique générale(?: gnu)?
gpl                   pública         licencia pública general(?: de gnu)?
gfdl                  documentation   gnu free documentation <LICENSE>
gfdl                  dokumentation   gnu lizenz für freie dokumentation
apache                apache          apache (?:software )?<LICENSE>
apache                apache          licensed to the apache software foundation
mit                   mit             mit (?:style |expat |x11 )?licen[cs]ed?
mit                   mit             (?:<UNDER>|<LICENSE> )mit
mit                   opensource      opensource org licenses? mit
mit                   expat           expat <LICENSE>
mit                   hereby          permission is hereby granted free of charge to any person obtaining a copy
mit                   substantial     permission notice shall be included in all copies or substantial portions
x11                   x11             x11 <LICENSE>
isc                   isc             isc <LICENSE>
isc                   hereby          distribute this software for any purpose with or without fee is hereby granted
bsd                   bsd             (?:bsd (?:style |like )?licen[cs]ed?|<UNDER>bsd)
bsd                   redistribution  redistribution and use in source and binary forms
zlib                  zlib            zlib (?:libpng )?<LICENSE>
zlib                  misrepresented  the origin of this software must not be misrepresented
libpng                libpng          libpng <LICENSE>
mpl                   mozilla         mozilla public <LICENSE>
npl                   netscape        netscape public <LICENSE>
epl                   eclipse         eclipse public <LICENSE>
edl                   eclipse         eclipse distribution <LICENSE>
cpl                   common          common public <LICENSE>
cpal                  attribution     common public attribution <LICENSE>
ipl                   ibm             ibm public <LICENSE>
cddl                  distribution    common development and distribution <LICENSE>
eupl                  european        european union public <LICENSE>
artistic              artistic        (?:<UNDER>|perl )artistic <LICENSE>
artistic              perl            under the same terms as perl(?: 5)? itself
afl                   academic        academic free <LICENSE>
osl                   software        open software <LICENSE>
ecl                   educational     educational community <LICENSE>
lppl                  latex           latex project public <LICENSE>
ofl                   font            (?:sil )?open font <LICENSE>
ms-pl                 microsoft       microsoft public <LICENSE>
ms-rl                 microsoft       microsoft reciprocal <LICENSE>
rpl                   reciprocal      reciprocal public <LICENSE>
qpl                   q               q public <LICENSE>
upl                   permissive      universal permissive <LICENSE>
ncsa                  ncsa            ncsa open source <LICENSE>
nasa                  nasa            nasa open source agreement
postgresql            postgresql      postgresql <LICENSE>
python-2.0            python          python software foundation <LICENSE>
php                   php             php <LICENSE>
ruby                  ruby            (?:ruby <LICENSE>|under the same terms as ruby)
openssl               openssl         openssl <LICENSE>
openssl               openssl         includes software developed by the openssl project
openldap              openldap        openldap public <LICENSE>
sleepycat             sleepycat       sleepycat (?:public )?<LICENSE>
vim                   vim             vim <LICENSE>
curl                  curl            curl <LICENSE>
freetype              freetype        freetype (?:project )?<LICENSE>
unicode               unicode         unicode (?:inc )?<LICENSE>
w3c                   w3c             w3c (?:software|document)(?: and document)?(?: notice and)? <LICENSE>
zpl                   zope            zope public <LICENSE>
apsl                  apple           apple public source <LICENSE>
cecill                cecill          (?:cecill <LICENSE>|licence cecill)
blueoak               oak             blue oak model <LICENSE>
json                  evil            the software shall be used for good not evil
beerware              ware            beer ware <LICENSE>
beerware              beer            you can buy me a beer in return
wtfpl                 wtfpl           wtfpl
unlicense             unlicense       (?:the unlicense|unlicense org)
unlicense             unencumbered    free and unencumbered software released into the public domain
sspl                  server          server side public <LICENSE>
busl                  business        business source <LICENSE>
elastic               elastic         elastic <LICENSE>
fsl                   functional      functional source <LICENSE>
polyform-nc           polyform        polyform <NC>
polyform-shield       polyform        polyform shield
hippocratic           hippocratic     hippocratic <LICENSE>
openrail              openrail        openrail(?: m)?
openrail              rail            open rail m
cern-ohl              cern            cern (?:ohl|open hardware <LICENSE>)
odbl                  database        open database <LICENSE>
odc-by                commons         open data commons attribution <LICENSE>
pddl                  dedication      public domain dedication and <LICENSE>
ogl                   government      open government <LICENSE>
open-game             game            open game <LICENSE>
open-publication      publication     open publication <LICENSE>
free-art              art             (?:free art <LICENSE>|licence art libre)
cc-by                 cc              (?:<UNDER>cc by(?! (?:nc|nd|sa)(?![^ ]))|cc by <LICENSE>)
cc-by-sa              namensnennung   namensnennung (?:– )?weitergabe unter gleichen bedingungen
cc-by-nc              namensnennung   namensnennung (?:– )?nicht ?kommerziell
cc-by-nd              namensnennung   namensnennung (?:– )?keine bearbeitung(?:en)?
cc-by-sa              partage         attribution (?:– )?partage dans les mêmes conditions
cc-by-nc              commerciale     attribution (?:– )?pas d[ ’]utilisation commerciale
cc-by-sa              atribución      atribución compartir ?igual
cc-by-nc              atribución      atribución no ?comercial
cc0-1.0               cc0             cc0
cc0-1.0               commons         creative commons (?:zero|public domain dedication)
cc0-1.0               waived          has waived all copyright and related or neighbou?ring rights
public-domain-mark    domain          public domain mark
public-domain         domain          (?:released|placed|dedicated|put) (?:in|into|to) the public domain
public-domain         domain          (?:work|text|file|code|software|image|book) is in the public domain
public-domain         gemeinfrei      (?:ist|sind) gemeinfrei
public-domain         domaine         (?:est|sont) dans le domaine public
public-domain         dominio         (?:es de|está en el) dominio público
us-government         government      work of the (?:united states|u s|us) (?:federal )?government
crown-copyright       crown           crown copyright
proprietary           proprietary     (?:proprietary and confidential|confidential and proprietary)
proprietary           prohibited      unauthori[sz]ed (?:copying|reproduction|distribution|use)<GAP> prohibited
proprietary           reproduced      no part of this<GAP> may be reproduced
proprietary           permission      (?:may|must) not be (?:copied|reproduced|republished)<GAP> permission
proprietary           rewritten       may not be published broadcast rewritten or redistributed
eula                  agreement       end user <LICENSE> agreement
non-commercial        only            for (?:personal (?:and )?)?<NC> (?:use|purposes) only
non-commercial        commercial      (?:not for commercial use|commercial use is (?:prohibited|not permitted))
research-only         research        for (?:academic )?research (?:use|purposes) only
no-training           training        (?:may|must) not be used for (?:the )?(?:ai training|training (?:of )?(?:ai|machine learning))
no-training           mining          rights?<GAP> text and data mining<GAP> reserved
reserved              vorbehalten     alle rechte vorbehalten
reserved              réservés        tous droits réservés
reserved              reservados      (?:todos los derechos reservados|reservados todos los derechos)
reserved              direitos        todos os direitos reservados
reserved              riservati       tutti i diritti (?:sono )?riservati
reserved              voorbehouden    alle rechten voorbehouden
reserved              zastrzeżone     wszelkie prawa zastrzeżone
reserved              защищены        все права защищены
"""

_MENTIONS = """
agpl                  agpl            agpl
lgpl                  lgpl            lgpl
gpl                   gpl             gpl
gpl                   licence         general public licence
gfdl                  gfdl            gfdl
cddl                  cddl            cddl
eupl                  eupl            eupl
odbl                  odbl            odbl
sspl                  sspl            sspl
creative-commons      commons         creative commons
some-rights-reserved  reserved        some rights reserved
copyright             copyright       copyright (?:c |© ?)?(?:19|20)[0-9]{2}
copyright             ©               © (?:19|20)[0-9]{2}
"""


def _parse_rules(table: str, priority: int, base: bool = False) -> list[Rule]:
    expanded = re.sub(r"<([A-Z]+)>", lambda match: _PATTERN_MACROS[match[1]], table)
    lines = expanded.strip().splitlines()
    return [Rule(*line.split(maxsplit=2), priority, base) for line in lines]


def _with_version(rule: Rule, version: str) -> Rule:
    suffix = f"(?: {_PATTERN_MACROS['LICENSE']})? {_PATTERN_MACROS['V']}{version.replace('.', ' ')}"
    return Rule(f"{rule.label}-{version}", rule.keyword, rule.pattern + suffix, VERSION)


RULES = (
    *_parse_rules(_DENIALS, DENIAL),
    *_parse_rules(_EXACT_TERMS, TERMS),
    *_parse_rules(_VERSIONS, VERSION),
    *(
        _with_version(rule, v)
        for rule in _parse_rules(_CREATIVE_COMMONS, NAME)
        for v in _CREATIVE_COMMONS_VERSIONS
    ),
    *_parse_rules(_CREATIVE_COMMONS, NAME),
    *_parse_rules(_NAMES, NAME),
    *_parse_rules(_BASE_RULES, MENTION, base=True),
    *_parse_rules(_MENTIONS, MENTION),
)
