"""Text templates for detecting common licences, keyed by SPDX identifier.

A licence has a template for each form in which it appears: a one-line notice, the header that its
steward recommends, the title of a long licence, or the full text of a short one.
"""

_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
    of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_NO_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
    including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
    disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
    special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
    services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
    whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the
    use of this software, even if advised of the possibility of such damage."""
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation
    the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
    permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
    notice and this permission notice shall be included in all copies or substantial portions of the Software. The
    Software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
    warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors
    or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or
    otherwise, arising from, out of or in connection with the Software or the use or other dealings in the Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies. The software is
    provided "as is" and the author disclaims all warranties with regard to this software including all implied
    warranties of merchantability and fitness. In no event shall the author be liable for any special, direct,
    indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits."""
_APACHE_HEADER = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
    applicable law or agreed to in writing, software distributed under the License is distributed on an "as is" basis,
    without warranties or conditions of any kind, either express or implied. See the License for the specific language
    governing permissions and limitations under the License."""
_MOZILLA_HEADER = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
    distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _build_gnu_templates(name: str, version: str, published: str) -> tuple[str, ...]:
    return (
        f"Licensed under the {name}, version {version}.",
        f"{name} Version {version}, {published}",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
        published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but without any warranty;
        without even the implied warranty of merchantability or fitness for a particular purpose.""",
    )


def _build_creative_commons_templates(code: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {code} 4.0.",
        f"Licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "MIT License",
        _MIT,
    ),
    "ISC": ("Licensed under the ISC License.", _ISC),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_HEADER,
    ),
    "MPL-2.0": ("Mozilla Public License Version 2.0", _MOZILLA_HEADER),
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
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC0-1.0": (
        "Licensed under CC0 1.0 Universal.",
        "CC0 1.0 Universal Public Domain Dedication",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "LicenseRef-Proprietary": ("All rights reserved.",),
}

# Licence names that are also ordinary words, such as "mit" in German.
HOMOGRAPHS = ("MIT",)

# "All rights reserved" often precedes an open licence, so it applies only when nothing else matches.
FALLBACK_LICENSE = "LicenseRef-Proprietary"
