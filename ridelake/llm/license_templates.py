"""Text templates for licence detection, paired with their SPDX identifiers."""

from __future__ import annotations


def _build_gnu_names(title: str, abbrev: str, version: str) -> list[str]:
    version_variants = {version, version.removesuffix(".0")}
    prefixes = [
        f"GNU {title} version ",
        f"GNU {title} v",
        f"GNU {abbrev} v",
        f"{abbrev} ",
        f"{abbrev}v",
    ]
    return [
        prefix + variant for prefix in prefixes for variant in sorted(version_variants)
    ]


def _build_cc_names(code: str, version: str) -> list[str]:
    terms = "-".join(_CC_TERMS[part] for part in code.split("-"))
    scope = "International" if version == "4.0" else "Unported"
    return [
        f"CC {code} {version}",
        f"Creative Commons {terms} {version}",
        f"Creative Commons {terms} {version} {scope} License",
    ]


def _build_gnu_notice(title: str, version: str) -> str:
    return (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {title} as published by the Free Software Foundation, either version "
        f"{version.removesuffix('.0')} of the License, or (at your option) any later version."
    )


# Title, abbreviation and version of the GNU licences.
_GNU_LICENSES = [
    ("General Public License", "GPL", "2.0"),
    ("General Public License", "GPL", "3.0"),
    ("Lesser General Public License", "LGPL", "2.1"),
    ("Lesser General Public License", "LGPL", "3.0"),
    ("Affero General Public License", "AGPL", "3.0"),
]

# Creative Commons licence codes and the terms they abbreviate.
_CC_LICENSE_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}

# Aliases for each licence, as used in notices such as "Licensed under the ...".
_LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
        "Apache 2.0",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "MPL-2.0": [
        "Mozilla Public License, Version 2.0",
        "Mozilla Public License 2.0",
        "MPL 2.0",
    ],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal"],
    **{
        f"{abbrev}-{version}": _build_gnu_names(title, abbrev, version)
        for title, abbrev, version in _GNU_LICENSES
    },
    **{
        f"CC-{code}-{version}": _build_cc_names(code, version)
        for code in _CC_LICENSE_CODES
        for version in ("3.0", "4.0")
    },
}

# Published texts of the short licences, split into paragraphs that may be quoted separately.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
conditions:"""
_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
all copies."""
_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE
LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT
LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT
(INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

# The standard file headers of the long licences.
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""
_APACHE_DISCLAIMER = """Unless required by applicable law or agreed to in writing, software distributed under
the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under the
License."""
_MPL_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

TEMPLATES: list[tuple[str, str]] = [
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_TERMS}"),
    ("ISC", _ISC_GRANT),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", f"{_APACHE_NOTICE} {_APACHE_DISCLAIMER}"),
    ("MPL-2.0", _MPL_NOTICE),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    *(
        (f"{abbrev}-{version}", _build_gnu_notice(title, version))
        for title, abbrev, version in _GNU_LICENSES
    ),
    *(
        (license_id, f"Licensed under {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
]
