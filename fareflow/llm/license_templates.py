"""License text and notice templates for license scanning, labeled by SPDX identifier."""

from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import NamedTuple


class Template(NamedTuple):
    """Reference text that identifies a license. A license can have multiple templates."""

    license: str
    text: str


# License names as they appear in one-line notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GFDL-1.3": ("the GNU Free Documentation License, Version 1.3",),
    "GPL-1.0-or-later": ("the GNU General Public License",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the LGPLv3"),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License 2.0",),
    "Unlicense": ("the Unlicense",),
    "Zlib": ("the zlib License",),
}
NOTICE_PREFIXES = ("Distributed under", "Licensed under", "Released under", "terms of")
ALL_RIGHTS_RESERVED = Template("LicenseRef-All-Rights-Reserved", "All rights reserved.")

# Creative Commons license names combine a list of conditions with a version.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# The recommended GNU source file header and its placeholder values for each license.
GNU_HEADER = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the
    License, or (at your option) any later version.
"""
GNU_LICENSES = {
    "AGPL-3.0": {
        "work": "program",
        "name": "Affero General Public License",
        "version": "3",
    },
    "GPL-2.0": {"work": "program", "name": "General Public License", "version": "2"},
    "GPL-3.0": {"work": "program", "name": "General Public License", "version": "3"},
    "LGPL-2.1": {
        "work": "library",
        "name": "Lesser General Public License",
        "version": "2.1",
    },
    "LGPL-3.0": {
        "work": "program",
        "name": "Lesser General Public License",
        "version": "3",
    },
}


def read_templates(directory: Traversable) -> list[Template]:
    """Load a template from each ``<identifier>.txt`` in a directory, e.g. a ``pathlib.Path``."""
    text_files = [file for file in directory.iterdir() if file.name.endswith(".txt")]
    return sorted(
        Template(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in text_files
    )


def build_standard_templates() -> list[Template]:
    """Build templates for short licenses, headers of long ones, one-line notices and SPDX tags."""
    names = dict(LICENSE_NAMES)
    for code in CC_LICENSES:
        full_name = "-".join(CC_CONDITIONS[condition] for condition in code.split("-"))
        for version in CC_VERSIONS:
            aliases = (
                f"CC {code} {version}",
                f"a Creative Commons {full_name} {version}",
            )
            names[f"CC-{code}-{version}"] = aliases

    templates = [
        *read_templates(files(__package__) / "license_texts"),
        ALL_RIGHTS_RESERVED,
    ]
    templates += [
        Template(spdx_id, GNU_HEADER.format(**fields))
        for spdx_id, fields in GNU_LICENSES.items()
    ]
    for spdx_id, aliases in names.items():
        templates.append(Template(spdx_id, f"SPDX-License-Identifier: {spdx_id}"))
        templates += [
            Template(spdx_id, f"{prefix} {name}")
            for prefix in NOTICE_PREFIXES
            for name in aliases
        ]
    return templates
