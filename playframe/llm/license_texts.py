"""Reference data for the default license catalog: license names, common notice templates and standard texts."""

from collections.abc import Iterator

# Maps category -> SPDX identifier -> aliases used in license notices.
LICENSE_NAMES_BY_CATEGORY = {
    "public-domain": {
        "CC0-1.0": ("CC0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"),
        "Unlicense": (),
    },
    "permissive": {
        "0BSD": ("Zero-Clause BSD", "BSD Zero Clause"),
        "Apache-2.0": (
            "Apache License, Version 2.0",
            "Apache Software License, Version 2.0",
        ),
        "BSD-2-Clause": ("2-Clause BSD", "Simplified BSD"),
        "BSD-3-Clause": ("3-Clause BSD", "Modified BSD", "New BSD"),
        "BSL-1.0": ("Boost Software License, Version 1.0",),
        "CC-BY-3.0": ("Creative Commons Attribution 3.0 Unported",),
        "CC-BY-4.0": ("Creative Commons Attribution 4.0 International",),
        "ISC": (),
        "MIT": ("MIT License (MIT)", "Expat"),
        "Zlib": (),
    },
    "copyleft": {
        "AGPL-3.0": (
            "GNU Affero General Public License, version 3",
            "GNU AGPL v3",
            "AGPL v3",
        ),
        "CC-BY-SA-3.0": ("Creative Commons Attribution-ShareAlike 3.0 Unported",),
        "CC-BY-SA-4.0": ("Creative Commons Attribution-ShareAlike 4.0 International",),
        "EPL-2.0": ("Eclipse Public License, Version 2.0",),
        "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
        "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
        "GPL-1.0": ("GNU General Public License, version 1",),
        "GPL-2.0": ("GNU General Public License, version 2", "GNU GPL v2", "GPL v2"),
        "GPL-3.0": ("GNU General Public License, version 3", "GNU GPL v3", "GPL v3"),
        "LGPL-2.0": ("GNU Library General Public License, version 2",),
        "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
        "LGPL-3.0": (
            "GNU Lesser General Public License, version 3",
            "GNU LGPL v3",
            "LGPL v3",
        ),
        "MPL-1.1": ("Mozilla Public License, Version 1.1",),
        "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    },
    "restricted": {
        "CC-BY-NC-4.0": (
            "Creative Commons Attribution-NonCommercial 4.0 International",
        ),
        "CC-BY-NC-ND-4.0": (
            "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International",
        ),
        "CC-BY-NC-SA-4.0": (
            "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International",
        ),
        "CC-BY-ND-4.0": (
            "Creative Commons Attribution-NoDerivatives 4.0 International",
        ),
    },
}

# One-line notices have the form "<subject> <verb> <connector> <name>", with or without the word "License".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
    "Content is",
    "Text is",
)
NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "published under",
    "available under",
)
NOTICE_CONNECTORS = ("", "the", "the terms of the")
NOTICE_TAGS = ("License:", "SPDX-License-Identifier:")

ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"

# Standard license texts and headers, without their copyright lines.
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

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

{third_clause}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(condition=""),
    "AGPL-3.0": _GNU.format(name="GNU Affero General Public License", version=3),
    "Apache-2.0": _APACHE,
    "BSD-2-Clause": _BSD.format(third_clause=""),
    "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    "GPL-2.0": _GNU.format(name="GNU General Public License", version=2),
    "GPL-3.0": _GNU.format(name="GNU General Public License", version=3),
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "LGPL-3.0": _GNU.format(name="GNU Lesser General Public License", version=3),
    "MIT": _MIT,
    "MPL-2.0": _MOZILLA,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# Long licenses are matched by the precomputed `digest` that `scan_licenses` returns for their published text.
FULL_TEXT_DIGESTS = {
    "Apache-2.0": "45932509c4efb0a0d123e788b6190fb88cd4f828cd0f04d11e70243e8ada3166",
    "CC0-1.0": "4e7330a3352cd0ed77637b32e568d81fd8871dc76cd17988bcca5907c09f8308",
    "GFDL-1.2": "903a90917d731d00cf668de4f80c0d44c3bcf878b20c0449f155c5603b87b692",
    "GFDL-1.3": "891e84692597354d331bbbd2544fd8d20fceab85f815f2ba1f1cf7e7cdced024",
    "GPL-1.0": "8c54d12cbf27236309a88593357023b0b251798569f57d763a51349d7b3c3f6e",
    "GPL-2.0": "0afa81124092908564ed189638116d64f259f000d3623b0b480bfc89ba86b528",
    "GPL-3.0": "855be35f6fc69200c88726c912f617822f07597086bf8d5d478b13bfcdfcf54a",
    "LGPL-2.0": "42ae11ad86646e76f294e876ee1ffe06d316315706d154b1e08f8c66efcf3c52",
    "LGPL-2.1": "41f4d7e27dd539fb6da42aff257851bdcd1bc0949a542df96892e4f240cc79e0",
    "LGPL-3.0": "c5827aee274a62149a79a22556f6bc4ef548bb510b8012aa1af0367cf43ab513",
    "MPL-1.1": "2504e4865555e4f188d6723cafbcd5ec84b931ad7ad2e2f3bb5e14f72cf1b9d3",
    "MPL-2.0": "b126c78b3ded0d01c2c360070e52c8a2da0267e4b1f67493bba8ca5c5ee1a4c7",
}
# Digests of copies that end at "END OF TERMS AND CONDITIONS" and omit the appendix on how to apply the license.
TERMS_DIGESTS = {
    "Apache-2.0": "65cdf8cb425cd3033bc094dadcd7de0eebdbc1228b49289580c6bfc0411e0f75",
    "GPL-1.0": "983e552ac10ae967208c640a58d4a9bb1b771498ceb3b90e2c47b89a8ba75669",
    "GPL-2.0": "02ba2c2f254aaf713c1199285f3b7992314905e7d9e51c0cebe2d60fabf60926",
    "GPL-3.0": "8bbb184fe38cae9e226ec7c24b841f152ef471e21384cac495137940ab141723",
    "LGPL-2.0": "3a01433785db2b54def189b2ff31d0814cd0e468732f54a8452e0524a4c93f0f",
    "LGPL-2.1": "a864aa225282ed7206f31f61cb6e89df47d564b4253fc697589711e63c1d2e65",
}


def _get_first_paragraph(text: str) -> str:
    return text.partition("\n\n")[0]


def _generate_text_variants(spdx_id: str, aliases: tuple[str, ...]) -> Iterator[str]:
    titles = [
        spdx_id,
        *aliases,
        *(f"{name} License" for name in (spdx_id, *aliases) if "License" not in name),
    ]
    # Allow "a" only in Creative Commons notices. Elsewhere it is ambiguous: "a GPL" normalizes to the same as "AGPL".
    connectors = (
        (*NOTICE_CONNECTORS, "a") if spdx_id.startswith("CC") else NOTICE_CONNECTORS
    )
    prefixes = [
        *NOTICE_TAGS,
        *(
            f"{subject} {verb} {connector}"
            for subject in NOTICE_SUBJECTS
            for verb in NOTICE_VERBS
            for connector in connectors
        ),
    ]
    yield from (f"{prefix} {title}" for prefix in prefixes for title in titles)
    if text := LICENSE_TEXTS.get(spdx_id):
        # A license file may start with a title, and its copyright line may include "All rights reserved."
        yield from (
            f"{title}\n{rights}\n{text}"
            for title in ("", *titles)
            for rights in ("", "All rights reserved.")
        )
        yield from (f"The {title}\n{text}" for title in titles)
        if (
            sum(
                _get_first_paragraph(other) == _get_first_paragraph(text)
                for other in LICENSE_TEXTS.values()
            )
            == 1
        ):
            yield _get_first_paragraph(text)


def list_known_digests() -> list[tuple[str, str, str]]:
    """Return (digest, license, category) for each long license text recognized by default."""
    category_by_id = {
        spdx_id: category
        for category, licenses in LICENSE_NAMES_BY_CATEGORY.items()
        for spdx_id in licenses
    }
    return [
        (digest, spdx_id, category_by_id[spdx_id])
        for spdx_id, digest in [*FULL_TEXT_DIGESTS.items(), *TERMS_DIGESTS.items()]
    ]


def list_known_text_variants() -> list[tuple[str, str, str]]:
    """Return (license, category, text) for each text variant recognized by default."""
    variants = [(ALL_RIGHTS_RESERVED_ID, "restricted", "All rights reserved.")]
    for category, licenses in LICENSE_NAMES_BY_CATEGORY.items():
        for spdx_id, aliases in licenses.items():
            variants += [
                (spdx_id, category, text)
                for text in _generate_text_variants(spdx_id, aliases)
            ]
    return variants
