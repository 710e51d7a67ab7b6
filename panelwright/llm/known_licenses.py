"""Licence texts and notices for the built-in catalogue, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The Software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""
_ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies"
_ISC_DISCLAIMER = """The software is provided "as is" and the author disclaims all warranties with regard to this
software including all implied warranties of merchantability and fitness. In no event shall the author be liable for
any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or
profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with
the use or performance of this software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory
of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out
of the use of this software, even if advised of the possibility of such damage."""

_ZLIB = """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software
for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. This notice may not be removed or altered from any source distribution."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "as is"
basis, without warranties or conditions of any kind, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Full licence texts and standard file headers, each with the optional titles that may precede it.
FULL_TEXTS = {
    "MIT": (_MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    "ISC": (
        f"{_ISC_GRANT}, {_ISC_CONDITION}. {_ISC_DISCLAIMER}",
        ["ISC License", "The ISC License"],
    ),
    "0BSD": (
        f"{_ISC_GRANT}. {_ISC_DISCLAIMER}",
        ["BSD Zero Clause License", "Zero-Clause BSD"],
    ),
    "BSD-2-Clause": (f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}", ["BSD 2-Clause License"]),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT} {_BSD_DISCLAIMER}",
        ["BSD 3-Clause License"],
    ),
    "Zlib": (_ZLIB, ["zlib License"]),
    "Apache-2.0": (_APACHE_HEADER, []),
    "MPL-2.0": (_MPL_HEADER, []),
    "GPL-2.0-or-later": (_GPL_HEADER.format(2), []),
    "GPL-3.0-or-later": (_GPL_HEADER.format(3), []),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved.", []),
}

# ``build_digest_catalogue`` output for the published texts of long licences: identifier, size, prefix and digest.
# Where a licence has two entries, the second excludes the appendix on how to apply it.
LONG_LICENSES = """
Apache-2.0 8267 apachelicenseversion20ja 4426a547b4264070f686c0df9978fb807565f4df7c5d752101e55e4b893dfee4
Apache-2.0 7422 apachelicenseversion20ja 2c46a310bf49ee6562249dce3315af02734b9487d52d8267c3644481cc0a67c7
Artistic-1.0-Perl 4836 theartisticlicensepreamb e87cf48f8040b683df8b8b98961958631fd6508b0781da2fa5b56671df7b5301
CC0-1.0 5575 creativecommonslegalcode e90fb380c36c631702e334563b1873b1dba9a847c9bbd95fbb50a6f0bb1ce212
GFDL-1.2-only 16204 gnufreedocumentationlice f9b827d2b03789a0d26d7e9a4d77daefc6e49862525515019c8e7f9308fce72f
GFDL-1.3-only 18248 gnufreedocumentationlice 1734599e7eff000c83da6c1b4fdc7f2eb3c4186bc0bb3c1f5e5ee524f0982eca
GPL-1.0-only 9434 gnugeneralpubliclicensev 4b6fb02356672aa632d7f394384dcc5eb47231abf2e6148d3dd12bb968d17a7b
GPL-1.0-only 7651 gnugeneralpubliclicensev 04a4e136dfb0874c7655c4c5fa0ef8fa4c0cb3b456cce1d44e2faa9456a55911
GPL-2.0-only 13871 gnugeneralpubliclicensev 702d619f50264c43bfe01626874d63741a2917e8cc3121c149740ddbcb3de47d
GPL-2.0-only 11849 gnugeneralpubliclicensev a6b2000beac1456ba65c24bc19e4aabb379cc72df97313a7c3f71ca57fbb0c25
GPL-3.0-only 27387 gnugeneralpubliclicensev 43a52faf415e8793a342efb759b57ee5a81ee7b2ae4e99c6f76e6a6b9a7240aa
GPL-3.0-only 25522 gnugeneralpubliclicensev dc32c2613f7a445437be6bcfac3124c8eaef9cdf3e4b228ca172e68a8f5ce801
LGPL-2.0-only 19684 gnulibrarygeneralpublicl fe9db8ff99c585460c46bae938982a67ebf17374f7fab293e7cd7d94c6a77841
LGPL-2.0-only 18270 gnulibrarygeneralpublicl 5d8d5cec9940365cba8f9c592f97658ea4d63201fdff9147fa10982d1d647e4b
LGPL-2.1-only 20565 gnulessergeneralpublicli b8d783b32310afa0a2043ef5e7ee943ad1b734f3c16b0b25596279914a153975
LGPL-2.1-only 19153 gnulessergeneralpublicli e4f077f48d88b4d00773ae734249bcb1b12eefa8ef7553b08c23f1a73ff0d8c6
LGPL-3.0-only 5854 gnulessergeneralpublicli a8afee8633f22eb88d21e147d6d7a9211fd052364f78a1714bb6b148c385e4a4
MPL-1.1 18589 mozillapubliclicensevers f5c4c1a9d8717aea5dc850400df243579f12216199129d3eefc5089406b31670
MPL-2.0 11885 mozillapubliclicensevers ba2378e0f6c558da0fd838f8ef42949cf274c5f4e95102151dadfdc2cc406033
"""

_GNU_LICENSES = {
    "GPL": ("General", ["2.0", "3.0"]),
    "LGPL": ("Lesser General", ["2.1", "3.0"]),
    "AGPL": ("Affero General", ["3.0"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_NOTICE_SUBJECTS = (
    "",
    *(f"This {noun} is" for noun in ("work", "project", "software", "file", "code")),
)
_NOTICE_VERBS = ("licensed", "released", "distributed", "available")


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for every full text and every one-sentence notice generated from a licence name."""
    for license_id, (text, titles) in FULL_TEXTS.items():
        for title in ("", *titles):
            yield license_id, f"{title}\n{text}"
    for license_id, names in _iter_license_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, *names):
            yield license_id, f"License: {name}"
            for subject, verb, prefix in product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, ("", "a", "the", "the terms of the")
            ):
                yield license_id, f"{subject} {verb} under {prefix} {name}"


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    for license_id in (
        "MIT",
        "ISC",
        "0BSD",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Zlib",
        "CC0-1.0",
    ):
        yield license_id, [f"{license_id} License"]
    yield "Unlicense", []
    for license_id, name in (
        ("Apache-2.0", "Apache License"),
        ("MPL-2.0", "Mozilla Public License"),
    ):
        yield license_id, [
            f"{license_id} License",
            f"{name} 2.0",
            f"{name}, Version 2.0",
        ]
    for acronym, (kind, versions) in _GNU_LICENSES.items():
        for version, (id_suffix, name_suffix) in product(
            versions, (("only", ""), ("or-later", "or later"))
        ):
            name = f"GNU {kind} Public License"
            number = version.removesuffix(".0")
            aliases = (
                f"{acronym}v{number}",
                f"{acronym}-{version}",
                f"{name} v{version}",
                f"{name}, version {number}",
            )
            yield f"{acronym}-{version}-{id_suffix}", [
                f"{alias} {name_suffix}" for alias in aliases
            ]
    for terms, (version, scope) in product(
        _CREATIVE_COMMONS_LICENSES, (("3.0", "Unported"), ("4.0", "International"))
    ):
        name = f"Creative Commons {'-'.join(map(_CREATIVE_COMMONS_TERMS.get, terms.split('-')))} {version}"
        yield f"CC-{terms}-{version}", [
            f"CC {terms} {version} License",
            f"{name} License",
            f"{name} {scope} License",
        ]
