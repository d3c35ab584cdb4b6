"""Names and standard texts of common licenses, by SPDX identifier."""

from __future__ import annotations

#: Names by which notices call each license.
NAMES = {
    "MIT": ("MIT License", "MIT/X11 License", "Expat License"),
    "ISC": ("ISC License", "Internet Systems Consortium License"),
    "Zlib": ("zlib License", "zlib/libpng License"),
    "Unlicense": ("Unlicense",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0", "Boost License 1.0", "Boost Software License"),
    "Apache-2.0": (
        "Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache License v2", "Apache 2.0", "Apache-2.0",
        "Apache 2.0 License", "Apache 2 License", "Apache Software License 2.0",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "BSD-2-Clause", "Simplified BSD License", "two-clause BSD License"),
    "BSD-3-Clause": (
        "BSD 3-Clause License", "3-Clause BSD License", "BSD-3-Clause", "New BSD License", "Modified BSD License", "three-clause BSD License",
    ),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1", "MPL 1.1", "MPL-1.1"),
    "MPL-2.0": ("Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0", "MPL-2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0", "EPL 1.0", "EPL-1.0"),
    "EPL-2.0": (
        "Eclipse Public License, Version 2.0", "Eclipse Public License, v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0",
        "EPL 2.0", "EPL-2.0",
    ),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0", "Creative Commons Zero v1.0 Universal", "Creative Commons Zero 1.0"),
}
for family, title, versions in (
    ("GPL", "GNU General Public License", ("2.0", "3.0")),
    ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("AGPL", "GNU Affero General Public License", ("3.0",)),
):
    for version in versions:
        for short in dict.fromkeys((version, version.removesuffix(".0"))):
            NAMES[f"{family}-{version}"] = NAMES.get(f"{family}-{version}", ()) + (
                f"{title}, version {short}", f"{title} v{short}", f"{title} {short}", f"version {short} of the {title}",
                f"GNU {family}v{short}", f"{family}v{short}", f"{family} v{short}", f"{family} version {short}", f"{family}-{short}",
                f"GNU {family} version {short}", f"GNU {family} {short}", f"{family} {short}",
            )
for kind, title in (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
):
    for version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{kind}-{version}"] = (f"CC {kind} {version}", f"CC-{kind}-{version}", f"Creative Commons {title} {version}")

PERMISSIVE_WARRANTY = (
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
    "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
    "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction'
)
BSD_OPENING = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
)
BSD_CONDITIONS = (
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
    "the documentation and/or other materials provided with the distribution."
)
BSD_THIRD_CONDITION = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission."
)
BSD_WARRANTY = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
)
GNU_HEADER = "under the terms of the GNU {}General Public License as published by the Free Software Foundation{} version {}"

#: Whole texts of short licenses and the standard headers of long ones. A license that many copies quote
#: only in part also stands here with the part that tells it apart.
TEXTS = (
    (
        "MIT",
        f"{MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        f"{PERMISSIVE_WARRANTY}",
    ),
    ("MIT", MIT_GRANT),
    ("BSD-2-Clause", f"{BSD_OPENING} {BSD_CONDITIONS} {BSD_WARRANTY}"),
    ("BSD-3-Clause", f"{BSD_OPENING} {BSD_CONDITIONS} {BSD_THIRD_CONDITION} {BSD_WARRANTY}"),
    # The opening alone fits both.
    ("BSD-2-Clause OR BSD-3-Clause", BSD_OPENING),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
        'documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, '
        "and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
        "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
        "non-commercial, and by any means.",
    ),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and "
        "redistribute it freely, subject to the following restrictions:",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0."),
    *(
        (license, GNU_HEADER.format(kind, link, version) + end)
        for license, kind, version in (
            ("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
        )
        for link, end in ((", either", " of the License"), (";", " of the License"), (",", ""))
    ),
)
