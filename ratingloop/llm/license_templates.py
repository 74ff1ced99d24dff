"""Text templates for detecting common licences, keyed by SPDX identifier."""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons conditions and versions, mapped to the names used in licence titles.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ["BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"]
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def _creative_commons_titles(kind: str, version: str) -> list[str]:
    conditions = "-".join(_CC_CONDITIONS[condition] for condition in kind.split("-"))
    title_conditions = (
        conditions
        if version == "4.0"
        else conditions.replace("NoDerivatives", "NoDerivs")
    )
    return [
        f"Creative Commons {title_conditions} {version} {_CC_VERSIONS[version]} License",
        f"CC {kind} {version}",
    ]


# Full and abbreviated names of each licence.
_TITLES = {
    "AGPL-3.0": [
        "GNU Affero General Public License, version 3",
        "AGPL 3.0 license",
        "GNU AGPL v3",
    ],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "BSD-4-Clause": ["BSD 4-Clause License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    **{
        f"CC-{kind}-{version}": _creative_commons_titles(kind, version)
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
    },
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication", "CC0 1.0"],
    "CDDL-1.0": ["Common Development and Distribution License (CDDL) Version 1.0"],
    "EPL-1.0": ["Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "EUPL-1.2": ["European Union Public Licence v. 1.2", "EUPL 1.2"],
    "GFDL-1.2": ["GNU Free Documentation License, Version 1.2"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
    "GPL-1.0": [
        "GNU General Public License, version 1",
        "GPL 1.0 license",
        "GNU GPL v1",
    ],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GPL 2.0 license",
        "GNU GPL v2",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GPL 3.0 license",
        "GNU GPL v3",
    ],
    "ISC": ["ISC License"],
    "LGPL-2.0": [
        "GNU Library General Public License, version 2",
        "LGPL 2.0 license",
        "GNU LGPL v2",
    ],
    "LGPL-2.1": [
        "GNU Lesser General Public License, version 2.1",
        "LGPL 2.1 license",
        "GNU LGPL v2.1",
    ],
    "LGPL-3.0": [
        "GNU Lesser General Public License, version 3",
        "LGPL 3.0 license",
        "GNU LGPL v3",
    ],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0"],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License"],
}

# Common formats for a one-sentence licence notice.
_NOTICE_FORMATS = [
    "{}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the terms of the {}",
]

# GNU SPDX identifiers take an optional suffix that specifies whether later versions also apply.
_GNU_SPDX_SUFFIXES = ["", "-only", "-or-later"]

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
    "Public License as published by the Free Software Foundation, either version {} of the License, or (at "
    "your option) any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. {} This software is provided by the "
    'copyright holders and contributors "as is" and any express or implied warranties, including, but not '
    "limited to, the implied warranties of merchantability and fitness for a particular purpose are "
    "disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, "
    "incidental, special, exemplary, or consequential damages however caused and on any theory of liability."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_BSD_ADVERTISING_CLAUSE = (
    "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization."
)

# Standard file headers and opening lines of each licence text.
_LICENSE_TEXTS = {
    "AGPL-3.0": [
        _GNU_HEADER.format("Affero General", 3),
        "GNU Affero General Public License Version 3, 19 November 2007",
    ],
    "Apache-2.0": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    ],
    "BSD-2-Clause": [_BSD_TERMS.format("")],
    "BSD-3-Clause": [_BSD_TERMS.format(_BSD_THIRD_CLAUSE)],
    "BSD-4-Clause": [
        _BSD_TERMS.format(f"{_BSD_ADVERTISING_CLAUSE} {_BSD_THIRD_CLAUSE}")
    ],
    "GFDL-1.2": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0": [
        _GNU_HEADER.format("General", 1),
        "GNU General Public License Version 1, February 1989",
    ],
    "GPL-2.0": [
        _GNU_HEADER.format("General", 2),
        "GNU General Public License Version 2, June 1991",
    ],
    "GPL-3.0": [
        _GNU_HEADER.format("General", 3),
        "GNU General Public License Version 3, 29 June 2007",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "LGPL-2.0": [
        _GNU_HEADER.format("Library General", 2),
        "GNU Library General Public License Version 2, June 1991",
    ],
    "LGPL-2.1": [
        _GNU_HEADER.format("Lesser General", 2.1),
        "GNU Lesser General Public License Version 2.1, February 1999",
    ],
    "LGPL-3.0": [
        _GNU_HEADER.format("Lesser General", 3),
        "GNU Lesser General Public License Version 3, 29 June 2007",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions:"
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

TEMPLATES: dict[str, list[str]] = {
    spdx_id: [
        *(
            f"SPDX-License-Identifier: {spdx_id}{suffix}"
            for suffix in (_GNU_SPDX_SUFFIXES if "GNU" in titles[0] else [""])
        ),
        *(notice.format(title) for title in titles for notice in _NOTICE_FORMATS),
        *_LICENSE_TEXTS.get(spdx_id, []),
    ]
    for spdx_id, titles in _TITLES.items()
} | {RIGHTS_RESERVED: ["All rights reserved."]}

# Patterns for usage restrictions, matched against lower-case words separated by single spaces.
RESTRICTION_PATTERNS = {
    "not commercial": r"(cc|commons|licenses) by nc|non ?commercial|(no|not for) commercial",
    "no derivatives": r"(cc|commons|licenses) by( nc)? nd|no ?deriv\w+",
    "limited purpose": r"(academic|educational|personal|research) (use|purposes) only|commons clause",
    "denied": r"(not|never|no longer) (available|distributed|licen[cs]ed|released) under",
}

# Phrases that distinguish similar licences, even when they barely affect cosine similarity.
MARKER_PATTERNS = RESTRICTION_PATTERNS | {
    "share alike": r"(cc|commons|licenses) by( nc)? sa|share ?alike",
    "advertising clause": r"advertising materials",
    "endorsement clause": r"endorse or promote",
    "Affero": r"agpl|affero",
    "Apache": r"apache",
    "Artistic": r"artistic",
    "Boost": r"bsl|boost software",
    "BSD": r"bsd",
    "CC BY": r"cc by|creative commons attribution",
    "CC0": r"cc 0",
    "CDDL": r"cddl|common development and distribution",
    "Eclipse": r"epl|eclipse public",
    "EUPL": r"eupl|european union public",
    "GFDL": r"g?fdl|free documentation licen[cs]e",
    "GPL": r"[al]?gpl|general public licen[cs]e",
    "ISC": r"isc",
    "Lesser": r"lgpl|(lesser|library) (gnu )?(general|gpl)",
    "MIT": r"mit (licen[cs]e|and|or)|(and|identifier|licen[cs]e|or|under) mit",
    "Mozilla": r"mpl|mozilla",
    "Unlicense": r"unlicense",
    "zlib": r"zlib",
}

# A number that follows one of these prefixes is treated as a licence version.
VERSION_PREFIX_PATTERN = (
    r"version|v|v \.|licen[cs]e|[al]?gpl|g?fdl|apache|artistic|bsd|bsl|cc 0|cddl|epl|eupl|mpl"
    r"|cc by|nc|nd|sa|attribution|(?:non)?commercial|(?:no)?deriv\w+(?: works)?|(?:share)?alike"
)
