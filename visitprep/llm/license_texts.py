"""Default license catalog: full texts, standard headers and one-line notices."""

from collections.abc import Iterator
from itertools import product

# License usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_LICENSE_TEXTS = (
    ("MIT", "permissive", _MIT),
    ("ISC", "permissive", _ISC_GRANT + _ISC_CONDITION + _ISC_DISCLAIMER),
    ("0BSD", "permissive", _ISC_GRANT + _ISC_DISCLAIMER),
    ("BSD-2-Clause", "permissive", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    (
        "BSD-3-Clause",
        "permissive",
        _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    ("Apache-2.0", "permissive", _APACHE_HEADER),
    ("MPL-2.0", "copyleft", _MPL_HEADER),
    (
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "reserved", "All rights reserved."),
)

# Family, title and versions of the GNU licenses.
_GNU = (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
)

# Code, title and usage category of the Creative Commons licenses.
_CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "no_derivatives"),
    ("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"),
)

# One-line notices follow the template "<subject> <verb> under <article> <license name>".
_SUBJECTS = ("", "This work is", "This project is", "This software is", "This file is")
_VERBS = ("licensed", "released", "distributed")
_ARTICLES = ("", "a", "the", "the terms of the")


def known_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield the SPDX id, usage category and text of every known license text variant."""
    yield from _LICENSE_TEXTS
    for (family, name, versions), work in product(_GNU, ("program", "library")):
        for version in versions:
            header = _GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{family}-{version}-or-later", "copyleft", header
    for spdx_id, usage, aliases in _iter_license_aliases():
        yield spdx_id, usage, f"SPDX-License-Identifier: {spdx_id}"
        yield spdx_id, usage, f"License: {spdx_id}"
        all_names = [spdx_id, f"{spdx_id} License", *aliases]
        for subject, verb, article, name in product(
            _SUBJECTS, _VERBS, _ARTICLES, all_names
        ):
            yield spdx_id, usage, f"{subject} {verb} under {article} {name}"


def _iter_license_aliases() -> Iterator[tuple[str, str, list[str]]]:
    """Yield the SPDX id, usage category and aliases of each license."""
    for spdx_id in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        yield spdx_id, "permissive", []
    yield "Unlicense", "public_domain", []
    yield "CC0-1.0", "public_domain", ["CC0", "CC0 1.0 Universal"]
    yield "Apache-2.0", "permissive", _versioned_names(["Apache License"], "2.0")
    yield "MPL-2.0", "copyleft", _versioned_names(["Mozilla Public License"], "2.0")
    for family, name, versions in _GNU:
        for version in versions:
            yield f"{family}-{version}-only", "copyleft", _versioned_names(
                [name, family, f"GNU {family}"], version
            )
            yield f"{family}-{version}-or-later", "copyleft", []
    editions = [("3.0", "Unported"), ("4.0", "International")]
    for (code, title, usage), (version, scope) in product(_CREATIVE_COMMONS, editions):
        yield f"CC-{code}-{version}", usage, [
            f"Creative Commons {title} {version} {scope} License"
        ]


def _versioned_names(names: list[str], version: str) -> list[str]:
    version_variants = dict.fromkeys([version, version.removesuffix(".0")])
    return [
        " ".join(parts)
        for parts in product(names, ("", "v", "version"), version_variants)
    ]
