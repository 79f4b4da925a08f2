"""Templates for common licence texts and licence notices.

As in the SPDX licence list, ``<<beginOptional>>`` and ``<<endOptional>>`` enclose optional text,
and ``<<var>>`` marks replaceable text. Labels are lowercase SPDX ids.
"""

from __future__ import annotations


def _optional(*phrases: str) -> str:
    return " ".join(f"<<beginOptional>>{phrase}<<endOptional>>" for phrase in phrases)


_HOLDER = '<<var;name="holder";words=20>>'
_BULLET = '<<var;name="bullet";words=1>>'
_UNDER_TERMS = f"under {_optional('the terms of', 'the', 'a', 'an')}"

_MIT = f"""
Permission is hereby granted, free of charge, to any person obtaining a copy of
<<var;name="work";words=12>> to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to
the following conditions: The above copyright notice and this permission notice
{_optional("(including the next paragraph)")}
shall be included in all copies or substantial portions
of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL {_HOLDER} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = f"""
Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND {_HOLDER} DISCLAIMS ALL WARRANTIES
WITH REGARD TO THIS SOFTWARE
"""
_BSD_CONDITIONS = f"""
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: {_BULLET} Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. {_BULLET}
Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_NO_ENDORSEMENT = f"""
{_BULLET} Neither the name of {_HOLDER} may be used to endorse or promote products derived from this
software without specific prior written permission.
"""
_BSD_DISCLAIMER = f'THIS SOFTWARE IS PROVIDED BY {_HOLDER} "AS IS"'

# GNU licences: label, name and versions.
_GNU = [
    ("gpl", "General Public License", ("2", "3")),
    ("lgpl", "Lesser General Public License", ("2.1", "3")),
    ("agpl", "Affero General Public License", ("3",)),
]
# Creative Commons licences: short and long name.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_PUBLISHER = _optional("as published by the Free Software Foundation", "either")

_LICENSE_TEXTS = (
    ("mit", _MIT),
    ("mit", f"{_UNDER_TERMS} MIT License"),
    ("isc", _ISC),
    ("isc", f"{_UNDER_TERMS} ISC License"),
    ("bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER),
    ("bsd-2-clause", f"{_UNDER_TERMS} BSD 2-Clause License"),
    ("bsd-3-clause", _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER),
    ("bsd-3-clause", f"{_UNDER_TERMS} BSD 3-Clause License"),
    ("apache-2.0", f"{_UNDER_TERMS} Apache License, {_optional('Version')} 2.0"),
    (
        "mpl-2.0",
        f"terms of the Mozilla Public License, {_optional('v.', 'version')} 2.0",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0-1.0", f"{_UNDER_TERMS} {_optional('Creative Commons')} CC0"),
    ("all-rights-reserved", "All rights reserved."),
    *(
        (
            f"{label}-{float(version)}",
            f"{_UNDER_TERMS} GNU {name} {_PUBLISHER} version {version}",
        )
        for label, name, versions in _GNU
        for version in versions
    ),
    *(
        (f"cc-{short}-{version}", f"{_UNDER_TERMS} {name} {version}")
        for short, long in _CREATIVE_COMMONS.items()
        for name in (f"CC {short}", f"Creative Commons {long}")
        for version in ("3.0", "4.0")
    ),
)
_SPDX_IDS = sorted({label for label, _ in _LICENSE_TEXTS} - {"all-rights-reserved"})

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_LICENSE_TEXTS,
    *((label, f"SPDX-License-Identifier: {label}") for label in _SPDX_IDS),
)
