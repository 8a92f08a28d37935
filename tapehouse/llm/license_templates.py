"""Text templates for detecting common licences."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or notice, with its SPDX id and usage category."""

    license: str
    category: str
    text: str


# Maps each SPDX id to its category and the licence names used in notices.
_LICENSES = {
    "MIT": ("permissive", ["the MIT License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    "BSD-2-Clause": ("permissive", ["the BSD 2-Clause License"]),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License"]),
    "ISC": ("permissive", ["the ISC License"]),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC0-1.0": ("public-domain", ["CC0 1.0"]),
    "Unlicense": ("public-domain", ["the Unlicense"]),
    "MPL-2.0": ("copyleft", ["the Mozilla Public License, version 2.0"]),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3"]),
    "LGPL-3.0": ("copyleft", ["the GNU Lesser General Public License, version 3"]),
    "AGPL-3.0": ("copyleft", ["the GNU Affero General Public License, version 3"]),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "CC BY-SA 4.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        [
            "CC BY-NC 4.0",
            "a Creative Commons Attribution-NonCommercial 4.0 International License",
        ],
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        [
            "CC BY-ND 4.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        [
            "CC BY-NC-SA 4.0",
            "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        ],
    ),
}

# Common one-line notices, each formatted with a licence name from `_LICENSES`.
_NOTICES = [
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
]

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:"""

_MIT_CONDITIONS = """The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY
OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software Foundation, either version {}
of the License, or (at your option) any later version."""

# Standard licence texts, file headers and identifying excerpts.
_LICENSE_TEXTS = [
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_CONDITIONS}"),
    ("Apache-2.0", _APACHE_GRANT),
    ("BSD-2-Clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_CONDITIONS} {_BSD_THIRD_CLAUSE} {_BSD_DISCLAIMER}"),
    ("ISC", _ISC_GRANT),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    ("GPL-2.0", _GNU_GRANT.format("General", 2)),
    ("GPL-3.0", _GNU_GRANT.format("General", 3)),
    ("LGPL-3.0", _GNU_GRANT.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU_GRANT.format("Affero General", 3)),
]


def _build_template_texts(spdx_id: str, names: list[str]) -> list[str]:
    # Skip notices that are mostly boilerplate, since they would also match unlisted licences.
    notices = [
        notice.format(name)
        for name in names
        for notice in _NOTICES
        if len(notice.split()) <= 2 * len(name.split())
    ]
    texts = [text for license_id, text in _LICENSE_TEXTS if license_id == spdx_id]
    return [f"SPDX-License-Identifier: {spdx_id}", *notices, *texts]


TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, text)
        for spdx_id, (category, names) in _LICENSES.items()
        for text in _build_template_texts(spdx_id, names)
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "proprietary", "All rights reserved."
    ),
)
