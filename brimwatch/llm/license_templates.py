"""Default licence scan templates: the public text of common licences and notices, keyed by SPDX id.

Short licences are included in full. Long ones are identified by their title, length and standard notice. To match
more licences, or to match the long ones by full text, pass a larger set of templates to the scan.
"""

RIGHTS_RESERVED = "LicenseRef-AllRightsReserved"

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software. The Software is provided "as is", without warranty of any kind, express or implied, including but
not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no
event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an
action of contract, tort or otherwise, arising from, out of or in connection with the Software or the use or other
dealings in the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. The
software is provided "as is" and the author disclaims all warranties with regard to this software including all
implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether
in an action of contract, negligence or other tortious action, arising out of or in connection with the use or
performance of this software."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in
any way out of the use of this software, even if advised of the possibility of such damage."""

_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "as is" basis, without warranties or conditions of any kind, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_MOZILLA_NOTICE = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def _build_gnu_templates(name: str, version: str, release_date: str) -> tuple[str, ...]:
    return (
        f"{name} Version {version}, {release_date}",
        f"Licensed under the {name}, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option)
        any later version.""",
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        f"Creative Commons {name} 4.0 International Public License",
    )


TEMPLATES = {
    "MIT": (
        _MIT,
        "MIT License",
        "Released under the MIT License.",
        "Licensed under the MIT License.",
    ),
    "ISC": (_ISC, "ISC License"),
    "BSD-2-Clause": (f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}", "BSD 2-Clause License"),
    "BSD-3-Clause": (
        f"{_BSD_CONDITIONS} {_BSD_NO_ENDORSEMENT} {_BSD_DISCLAIMER}",
        "BSD 3-Clause License",
    ),
    "Apache-2.0": (
        _APACHE_NOTICE,
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "Licensed under the Apache License, Version 2.0.",
    ),
    "MPL-2.0": (_MOZILLA_NOTICE, "Mozilla Public License Version 2.0"),
    "GPL-2.0": _build_gnu_templates("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": _build_gnu_templates("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.1": _build_gnu_templates(
        "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    "LGPL-3.0": _build_gnu_templates(
        "GNU Lesser General Public License", "3", "29 June 2007"
    ),
    "AGPL-3.0": _build_gnu_templates(
        "GNU Affero General Public License", "3", "19 November 2007"
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal",
        "Creative Commons Legal Code CC0 1.0 Universal",
        "Dedicated to the public domain under CC0 1.0.",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    RIGHTS_RESERVED: ("All rights reserved.",),
}

# Approximate word counts of the long licences.
FULL_TEXT_LENGTHS = {
    "Apache-2.0": 1_550,
    "MPL-2.0": 2_350,
    "GPL-2.0": 2_900,
    "GPL-3.0": 5_650,
    "LGPL-2.1": 4_350,
    "LGPL-3.0": 1_250,
    "AGPL-3.0": 5_550,
    "CC0-1.0": 1_050,
}
