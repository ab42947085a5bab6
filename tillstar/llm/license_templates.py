"""Standard templates for licence scanning, labelled with their SPDX identifiers."""

from __future__ import annotations

from collections.abc import Iterator
from importlib.resources import files
from importlib.resources.abc import Traversable
from itertools import product
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence text or notice. A passage only matches if it contains the ``required`` phrase.

    The phrase (two or more words) disambiguates short notices, which differ mainly in licence name.
    """

    license: str
    text: str
    required: str = ""


# Formats of one-line notices, filled in with the licence name.
_NOTICE_FORMATS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "Text is available under {}",
)
_SPDX_TAG_FORMAT = "SPDX-License-Identifier: {}"
# An identifier can be a single ambiguous word, so these notices must match in full.
_SHORT_NOTICE_FORMATS = (
    _SPDX_TAG_FORMAT,
    "Licensed under {}",
    "Licensed under the {}",
    "Released under {}",
    "Under {} license",
    "Under the {} license",
    "Under the terms of the {}",
    "Is {} licensed",
    "{} License Copyright",
    "{} license at your option",
    "OSI Approved :: {} License",
    "opensource.org/licenses/{}",
    "spdx.org/licenses/{}",
)
# Licences detected only by identifier or full text, with no name-based notice.
_EXTRA_SPDX_IDS = """
    0BSD AFL-3.0 Apache-1.1 Artistic-2.0 BSD-4-Clause BUSL-1.1 CDDL-1.0 CDDL-1.1 EPL-1.0 EUPL-1.2
    GFDL-1.1 GFDL-1.2 GFDL-1.3 MIT-0 MPL-1.1 MS-PL ODbL-1.0 PSF-2.0 SSPL-1.0 WTFPL Zlib
"""
# Canonical licence URLs. Web pages often declare their licence with only a link.
_LICENSE_URLS = {
    "Apache-2.0": "apache.org/licenses/LICENSE-2.0",
    "MPL-2.0": "mozilla.org/MPL/2.0",
    "CC0-1.0": "creativecommons.org/publicdomain/zero/1.0",
    "Unlicense": "unlicense.org",
}
_LICENSE_NAMES = {
    "MIT": ("the MIT License",),
    "ISC": ("the ISC License",),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License"),
    "Apache-2.0": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ),
    "MPL-2.0": (
        "the Mozilla Public License 2.0",
        "the Mozilla Public License, version 2.0",
    ),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "OFL-1.1": ("the SIL Open Font License, Version 1.1",),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0",),
}
_GNU_LICENSES = {
    "GPL-1.0": ("GNU General Public License", "1"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {grant} of the License, or (at your option) any later version.
    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
    without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the {name} for more details.
    You should have received a copy of the {name} along with this program.
"""
_GFDL_VERSIONS = ("1.1", "1.2", "1.3")
_GFDL_HEADER = """
    Permission is granted to copy, distribute and/or modify this document under the terms of {name}
    or any later version published by the Free Software Foundation; with no Invariant Sections, no
    Front-Cover Texts, and no Back-Cover Texts. A copy of the license is included in the section
    entitled "GNU Free Documentation License".
"""
# The Apache licence is often distributed without the appendix that contains its header.
_APACHE_GRANT = """
    Grant of Copyright License. Subject to the terms and conditions of this License, each
    Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free,
    irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display,
    publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or
    Object form.
"""
_CC_VARIANTS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_TERMS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
    "NC": "NonCommercial",
}
_CC_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}


def build_standard_templates() -> list[LicenseTemplate]:
    """Build templates for the texts, file headers and one-line notices of common open licences."""
    templates = read_templates(files(__package__) / "license_texts")
    templates.append(LicenseTemplate("Apache-2.0", _APACHE_GRANT))
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        grant = f"{name} as published by the Free Software Foundation, either version {version}"
        header = _GNU_HEADER.format(name=name, grant=grant)
        templates.append(LicenseTemplate(spdx_id, header, grant))
    for version in _GFDL_VERSIONS:
        name = f"the GNU Free Documentation License, Version {version}"
        header = _GFDL_HEADER.format(name=name)
        templates.append(LicenseTemplate(f"GFDL-{version}", header, name))
    names = list(_iter_license_names())
    for spdx_id, name in names:
        templates += [
            LicenseTemplate(spdx_id, notice.format(name), name)
            for notice in _NOTICE_FORMATS
        ]
        tag = _SPDX_TAG_FORMAT.format(name.removeprefix("the ").removeprefix("a "))
        templates.append(LicenseTemplate(spdx_id, tag, tag))
    for spdx_id in [*dict(names), *_EXTRA_SPDX_IDS.split()]:
        notices = (notice.format(spdx_id) for notice in _SHORT_NOTICE_FORMATS)
        templates += [LicenseTemplate(spdx_id, notice, notice) for notice in notices]
    templates += [
        LicenseTemplate(spdx_id, url, url) for spdx_id, url in _iter_license_urls()
    ]
    rights_notice = "All rights reserved"
    return [
        *templates,
        LicenseTemplate("LicenseRef-All-Rights-Reserved", rights_notice, rights_notice),
    ]


def read_templates(directory: Traversable) -> list[LicenseTemplate]:
    """Read one template per ``<identifier>.txt`` in a directory, such as a copy of the SPDX list."""
    text_files = sorted(
        (file for file in directory.iterdir() if file.name.endswith(".txt")), key=str
    )
    return [
        LicenseTemplate(file.name[:-4], file.read_text(encoding="utf-8"))
        for file in text_files
    ]


def _iter_license_names() -> Iterator[tuple[str, str]]:
    for spdx_id, names in _LICENSE_NAMES.items():
        yield from ((spdx_id, name) for name in names)
    for spdx_id, (name, version) in _GNU_LICENSES.items():
        acronym = spdx_id.partition("-")[0]
        short_prefixes = (
            f"{gnu}{acronym}{sep}v" for gnu in ("GNU ", "") for sep in (" ", "")
        )
        prefixes = (f"{name}, version ", f"{name} v", *short_prefixes)
        yield from ((spdx_id, f"the {prefix}{version}") for prefix in prefixes)
    for variant in _CC_VARIANTS:
        terms = "-".join(_CC_TERMS[term] for term in variant.split("-"))
        for version, jurisdiction in _CC_VERSIONS.items():
            spdx_id = f"CC-{variant}-{version}"
            yield spdx_id, f"CC {variant} {version}"
            yield spdx_id, f"a Creative Commons {terms} {version} {jurisdiction} License"
            yield spdx_id, f"the Creative Commons {terms} {version}"
            yield spdx_id, f"the Creative Commons {terms} License {version}"


def _iter_license_urls() -> Iterator[tuple[str, str]]:
    yield from _LICENSE_URLS.items()
    for spdx_id, url_path in product(
        _GNU_LICENSES, ("licenses", "licenses/old-licenses")
    ):
        yield spdx_id, f"gnu.org/{url_path}/{spdx_id}"
    for variant, version in product(_CC_VARIANTS, _CC_VERSIONS):
        yield f"CC-{variant}-{version}", f"creativecommons.org/licenses/{variant}/{version}"
