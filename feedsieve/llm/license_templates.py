"""Published texts of common licences and their notices, by SPDX identifier."""

from __future__ import annotations

# Grants no licence. Many licences also contain this phrase, so any grant takes precedence.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Prefix of the identifier in a one-line SPDX header.
SPDX_TAG = "SPDX-License-Identifier:"

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
    INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
    WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND
    CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
    IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
"""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
    WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License.
"""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version. This program is distributed in the hope that it
    will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY
    or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details.
"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
    https://mozilla.org/MPL/2.0/.
"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means.
"""

_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_TITLES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "the CC0 1.0 Universal Public Domain Dedication"),
    *[
        (key, f"the GNU {name}, version {ver}")
        for key, (name, ver) in _GNU_LICENSES.items()
    ],
    *[(f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS_TERMS],
    *[
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0 International License")
        for terms, name in _CREATIVE_COMMONS_TERMS.items()
    ],
]

_GRANTS = (
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD.format(third_clause="")),
    ("BSD-3-Clause", _BSD.format(third_clause=_BSD_THIRD_CLAUSE)),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    ("Unlicense", _UNLICENSE),
    *[
        (key, _GNU.format(name=name, version=ver))
        for key, (name, ver) in _GNU_LICENSES.items()
    ],
    *[(key, f"Licensed under {title}.") for key, title in _TITLES],
)

TEMPLATES = (
    *_GRANTS,
    *[(key, f"{SPDX_TAG} {key}") for key in dict(_GRANTS)],
    (RIGHTS_RESERVED, "All rights reserved."),
)
