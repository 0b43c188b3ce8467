"""Licence notice templates, and the keywords that are significant when matching them."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    terms: str
    text: str


_CC_ATTRIBUTION_PREFIX = "Creative Commons Attribution"
# SPDX identifier, licence category, and the names used for the licence in notices.
_LICENSES = (
    ("AGPL-3.0", "copyleft", "GNU Affero General Public License, version 3"),
    ("Apache-2.0", "permissive", "Apache License, Version 2.0", "Apache 2.0 License"),
    ("Artistic-2.0", "copyleft", "Artistic License 2.0"),
    ("BSD-2-Clause", "permissive", "BSD 2-Clause License"),
    ("BSD-3-Clause", "permissive", "BSD 3-Clause License"),
    ("BSL-1.0", "permissive", "Boost Software License, Version 1.0"),
    ("CC-BY-3.0", "permissive", "CC BY 3.0", f"{_CC_ATTRIBUTION_PREFIX} 3.0"),
    ("CC-BY-4.0", "permissive", "CC BY 4.0", f"{_CC_ATTRIBUTION_PREFIX} 4.0"),
    (
        "CC-BY-NC-4.0",
        "restricted",
        "CC BY-NC 4.0",
        f"{_CC_ATTRIBUTION_PREFIX}-NonCommercial 4.0",
    ),
    ("CC-BY-NC-ND-4.0", "restricted", "CC BY-NC-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "restricted", "CC BY-NC-SA 4.0"),
    (
        "CC-BY-ND-4.0",
        "restricted",
        "CC BY-ND 4.0",
        f"{_CC_ATTRIBUTION_PREFIX}-NoDerivatives 4.0",
    ),
    (
        "CC-BY-SA-3.0",
        "copyleft",
        "CC BY-SA 3.0",
        f"{_CC_ATTRIBUTION_PREFIX}-ShareAlike 3.0",
    ),
    (
        "CC-BY-SA-4.0",
        "copyleft",
        "CC BY-SA 4.0",
        f"{_CC_ATTRIBUTION_PREFIX}-ShareAlike 4.0",
    ),
    ("CC0-1.0", "public_domain", "CC0 1.0 Universal"),
    ("EPL-1.0", "copyleft", "Eclipse Public License 1.0"),
    ("EPL-2.0", "copyleft", "Eclipse Public License 2.0"),
    ("GFDL-1.2", "copyleft", "GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "copyleft", "GNU Free Documentation License, Version 1.3"),
    ("GPL-1.0", "copyleft", "GNU General Public License, version 1"),
    (
        "GPL-2.0",
        "copyleft",
        "GNU General Public License, version 2",
        "GNU GPL, version 2",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "GNU General Public License, version 3",
        "GNU GPL, version 3",
    ),
    ("ISC", "permissive", "ISC License"),
    ("LGPL-2.0", "copyleft", "GNU Library General Public License, version 2"),
    ("LGPL-2.1", "copyleft", "GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "copyleft", "GNU Lesser General Public License, version 3"),
    ("MIT", "permissive", "MIT License"),
    ("MPL-1.1", "copyleft", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "copyleft", "Mozilla Public License, v. 2.0"),
    ("Unlicense", "public_domain", "Unlicense"),
)
_TERMS_BY_LICENSE = {identifier: terms for identifier, terms, *_ in _LICENSES}
_GRANT_FORMATS = ("under the {}", "under the terms of the {}", "License: {}")

# Standard notices and grant clauses, as published with each licence.
_GNU_NOTICE = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
    License as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions
    in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the
    distribution."""
_BSD_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_NOTICES = (
    ("AGPL-3.0", _GNU_NOTICE.format("Affero General", "3")),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-3-Clause", _BSD_GRANT + _BSD_ENDORSEMENT),
    ("GPL-2.0", _GNU_NOTICE.format("General", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("General", "3")),
    ("ISC", _ISC_GRANT),
    ("LGPL-2.0", _GNU_NOTICE.format("Library General", "2")),
    ("LGPL-2.1", _GNU_NOTICE.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("Lesser General", "3")),
    ("MIT", _MIT_GRANT),
    ("MPL-1.1", "are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "is subject to the terms of the Mozilla Public License, v. 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
)
# Opening headings of the full licence texts.
_HEADINGS = (
    ("AGPL-3.0", "GNU Affero General Public License, Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License, Version 2.0, January 2004"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "Creative Commons Legal Code, CC0 1.0 Universal"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2, November 2002"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3, 3 November 2008"),
    ("GPL-1.0", "GNU General Public License, Version 1, February 1989"),
    ("GPL-2.0", "GNU General Public License, Version 2, June 1991"),
    ("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License, Version 2, June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License, Version 2.1, February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License, Version 3, 29 June 2007"),
    ("MPL-1.1", "Mozilla Public License, Version 1.1, 1. Definitions"),
    ("MPL-2.0", "Mozilla Public License, Version 2.0, 1. Definitions"),
)

TEMPLATES = (
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
    *(
        LicenseTemplate(name, _TERMS_BY_LICENSE[name], " ".join(text.split()))
        for name, text in _NOTICES
    ),
    *(
        LicenseTemplate(name, _TERMS_BY_LICENSE[name], heading)
        for name, heading in _HEADINGS
    ),
    *(
        LicenseTemplate(name, terms, f"SPDX-License-Identifier: {name}")
        for name, terms in _TERMS_BY_LICENSE.items()
    ),
    *(
        LicenseTemplate(identifier, terms, grant_format.format(name))
        for identifier, terms, *names in _LICENSES
        for name in names
        for grant_format in _GRANT_FORMATS
    ),
)

# Every passage of a notice contains one of these keywords, ignoring case.
CUE_PATTERN = (
    r"licen[cs]|copyright|reserved|permission|permit|distribut|public\s+domain|creative\s+commons"
    r"|\bcc[\s-]+by\b|\bcc0\b|\bgpl\b"
)
NEGATIONS = frozenset("neither never no non nor not".split())
# Words that identify a licence family.
LICENSE_NAME_WORDS = frozenset("""
    agpl apache artistic boost bsd bsl cc cc0 commons eclipse epl gfdl gnu gpl isc lgpl mit mozilla
    mpl unlicense
    """.split())
# Words that change the licence variant, what it allows, or whether it is granted.
_QUALIFIERS = frozenset("""
    affero attribution by commercial documentation lesser library nc nd noderivatives noncommercial
    sa sharealike subject under without
    """.split())
# Version numbers are also treated as significant.
SIGNIFICANT_WORDS = NEGATIONS | LICENSE_NAME_WORDS | _QUALIFIERS
