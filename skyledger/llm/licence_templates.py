"""Standard notices, key clauses and full texts of common public licences, keyed by SPDX identifier."""

from __future__ import annotations

from importlib import resources

# Templates for one-line licence statements.
_STATEMENTS = (
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "Distributed under {}.",
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
_GNU = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}
_NAMES = {
    "Apache-2.0": ["the Apache License, Version 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0"],
    "Unlicense": ["the Unlicense"],
    **{
        licence: [f"the {name}, version {version}"]
        for licence, (name, version) in _GNU.items()
    },
    **{
        f"CC-{terms}-4.0": [
            f"CC {terms} 4.0",
            f"a Creative Commons {name} 4.0 International License",
        ]
        for terms, name in _CREATIVE_COMMONS.items()
    },
}

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {0} as
    published by the Free Software Foundation, either version {1} of the License, or (at your option) any later
    version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
    the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more details."""
_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or
        agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
        governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""{_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LicenseRef-Proprietary": "Copyright. All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at.""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    **{
        licence: _GNU_HEADER.format(name, version)
        for licence, (name, version) in _GNU.items()
    },
}

# The AGPL differs from GPL 3 only in its name and a few passages. Each replacement is keyed by the start marker and
# exclusive end marker of the GPL passage it replaces. The text is for matching only and is not an authoritative copy.
_AFFERO_PASSAGES = {
    (
        "software and other kinds of works.",
        "The licenses for most",
    ): """software and other kinds of works,
        specifically designed to ensure cooperation with the community in the case of network server software.""",
    ("We, the Free Software Foundation, use", "When we speak of free software"): "",
    (
        "To protect your rights, we need",
        "The precise terms and conditions",
    ): """Developers that use our General Public
        Licenses protect your rights with two steps: (1) assert copyright on the software, and (2) offer you this
        License which gives you legal permission to copy, distribute and/or modify the software. A secondary benefit
        of defending all users' freedom is that improvements made in alternate versions of the program, if they
        receive widespread use, become available for other developers to incorporate. Many developers of free software
        are heartened and encouraged by the resulting cooperation. However, in the case of software used on network
        servers, this result may fail to come about. The GNU General Public License permits making a modified version
        and letting the public access it on a server without ever releasing its source code to the public. The GNU
        Affero General Public License is designed specifically to ensure that, in such cases, the modified source code
        becomes available to the community. It requires the operator of a network server to provide the source code of
        the modified version running there to the users of that server. Therefore, public use of a modified version,
        on a publicly accessible server, gives the public access to the source code of the modified version. An older
        license, called the Affero General Public License and published by Affero, was designed to accomplish similar
        goals. This is a different license, not a version of the Affero GPL, but Affero has released a new version of
        the Affero GPL which permits relicensing under this license.""",
    (
        "13. Use with the GNU",
        "14. Revised Versions",
    ): """13. Remote Network Interaction; Use with the GNU General
        Public License. Notwithstanding any other provision of this License, if you modify the Program, your modified
        version must prominently offer all users interacting with it remotely through a computer network (if your
        version supports such interaction) an opportunity to receive the Corresponding Source of your version by
        providing access to the Corresponding Source from a network server at no charge, through some standard or
        customary means of facilitating copying of software. This Corresponding Source shall include the Corresponding
        Source for any work covered by version 3 of the GNU General Public License that is incorporated pursuant to
        the following paragraph. Notwithstanding any other provision of this License, you have permission to link or
        combine any covered work with a work licensed under version 3 of the GNU General Public License into a single
        combined work, and to convey the resulting work. The terms of this License will continue to apply to the part
        which is the covered work, but the work with which it is combined will remain governed by version 3 of the GNU
        General Public License.""",
    (
        "If the program does terminal",
        "You should also get your employer",
    ): """If your software can interact with users
        remotely through a computer network, you should also make sure that it provides a way for users to get its
        source. For example, if your program is a web application, its interface could display a "Source" link that
        leads users to an archive of the code. There are many ways you could offer source, and different solutions
        will be better for different programs; see section 13 for the specific requirements.""",
}

TEMPLATES = (
    *_HEADERS.items(),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in _NAMES),
    *(
        (licence, template.format(name))
        for licence, names in _NAMES.items()
        for name in names
        for template in _STATEMENTS
    ),
)


def load_full_texts() -> dict[str, str]:
    """Load the full texts of long licences, including older versions that would otherwise match the newer ones."""
    files = (resources.files(__package__) / "licence_texts").iterdir()
    texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".txt")
    }
    return {**texts, "AGPL-3.0": _build_affero_text(texts["GPL-3.0"])}


def _build_affero_text(gpl_text: str) -> str:
    text = gpl_text[: gpl_text.index("The GNU General Public License does not permit")]
    text = text.replace("GNU General", "GNU Affero General").replace(
        "GNU GENERAL", "GNU AFFERO GENERAL"
    )
    for (start_marker, end_marker), passage in _AFFERO_PASSAGES.items():
        text = f"{text[: text.index(start_marker)]}{passage}\n\n{text[text.index(end_marker) :]}"
    return text.replace("29 June 2007", "19 November 2007").replace(
        "GNU GPL", "GNU AGPL"
    )
