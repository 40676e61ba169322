"""Templates for licence detection, as (SPDX identifier, text) pairs.

Square brackets mark required phrases that distinguish a licence from similar ones. These must match exactly.
"""

from itertools import product

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

# Licences cited by name and version, with the date from the title of the full licence text.
_VERSIONED_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "Apache-2.0": ("Apache License", "2.0", "January 2004"),
    "GFDL-1.1": ("GNU Free Documentation License", "1.1", "March 2000"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
    "MPL-1.1": ("Mozilla Public License", "1.1", ""),
    "MPL-2.0": ("Mozilla Public License", "2.0", ""),
}

# Licence names as they appear in notices.
_LICENSE_NAMES = (
    *(
        (license_id, f"the [{name}], [version {version}]")
        for license_id, (name, version, _) in _VERSIONED_LICENSES.items()
    ),
    ("Apache-2.0", "the [Apache 2.0] license"),
    ("BSD-2-Clause", "the [BSD 2-Clause] License"),
    ("BSD-3-Clause", "the [BSD 3-Clause] License"),
    ("ISC", "the [ISC License]"),
    ("LicenseRef-AGPL-Unversioned", "the [GNU Affero General Public License]"),
    ("LicenseRef-GFDL-Unversioned", "the [GNU Free Documentation License]"),
    ("LicenseRef-GPL-Unversioned", "the [GNU General Public License]"),
    ("LicenseRef-LGPL-Unversioned", "the [GNU Lesser General Public License]"),
    ("MIT", "the [MIT License]"),
)

# Creative Commons licence types, versions, and the spelling variants of each condition.
_CC_KINDS = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_CONDITIONS = {
    "BY": ("Attribution",),
    "NC": ("NonCommercial", "Non-Commercial"),
    "ND": ("NoDerivatives", "NoDerivs"),
    "SA": ("ShareAlike", "Share Alike"),
}
_CC_NAMES = [
    (f"CC-{kind}-{version}", f"[Creative Commons {'-'.join(conditions)} {version}]")
    for kind, version in product(_CC_KINDS, _CC_VERSIONS)
    for conditions in product(*map(_CC_CONDITIONS.get, kind.split("-")))
]

# Plain identifiers match anywhere in a text; tagged identifiers match only inside an SPDX tag.
_PLAIN_IDS = sorted(
    {*_VERSIONED_LICENSES, *dict(_CC_NAMES), "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"}
    - {"Apache-2.0"}
)
_TAGGED_IDS = (
    "0BSD",
    "Apache-2.0",
    "Artistic-2.0",
    "BSL-1.0",
    "EPL-1.0",
    "EPL-2.0",
    "ISC",
    "MIT",
    "Unlicense",
    "Zlib",
)

_SOFTWARE_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the [{}] as published by
    the Free Software Foundation, either [version {}] of the License, or (at your option) any later version."""

_DOCUMENT_HEADER = """
    Permission is granted to copy, distribute and/or modify this document under the terms of the [{}], [Version {}] or
    any later version published by the Free Software Foundation."""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or implied
    warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect,
    incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute
    goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of
    liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way
    out of the use of this software, even if advised of the possibility of such damage."""

# The full texts of the short licences, and the standard headers of the long ones.
STANDARD_TEXTS = {
    "Apache-2.0": """
        Licensed under the [Apache License], [Version 2.0] (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "as is" basis, without warranties or conditions of any kind, either express or implied. See
        the License for the specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
    **{
        license_id: _DOCUMENT_HEADER.format(*title)
        for license_id, title in _VERSIONED_LICENSES.items()
        if "GFDL" in license_id
    },
    **{
        license_id: _SOFTWARE_HEADER.format(*title)
        for license_id, title in _VERSIONED_LICENSES.items()
        if "GPL" in license_id
    },
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
        and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice shall be included in all copies or substantial portions
        of the Software.
        The Software is provided "as is", without warranty of any kind, express or implied, including but not limited
        to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall
        the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
        contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other
        dealings in the Software.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

TEMPLATES = (
    *(
        (license_id, f"{prefix} {name}")
        for license_id, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *_CC_NAMES,
    *((license_id, f"[{license_id}]") for license_id in _PLAIN_IDS),
    *(
        (license_id, f"[SPDX-License-Identifier: {license_id}]")
        for license_id in _TAGGED_IDS
    ),
    *(
        (license_id, "[{} Version {}, {}]".format(*title))
        for license_id, title in _VERSIONED_LICENSES.items()
    ),
    *STANDARD_TEXTS.items(),
)
