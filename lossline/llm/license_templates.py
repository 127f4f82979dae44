"""Default licence notice templates for the licence scanner."""

from __future__ import annotations

from itertools import product
from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a licence. Its ``key_phrases`` distinguish it from similar licences and must match verbatim."""

    license: str
    text: str
    key_phrases: tuple[str, ...] = ()


# Creative Commons abbreviations mapped to full names, and versions mapped to their labels.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# SPDX identifiers mapped to the licence names used in one-line notices.
LICENSE_NAMES = {
    "MIT": "MIT License",
    "ISC": "ISC License",
    "Apache-2.0": "Apache License, Version 2.0",
    "MPL-2.0": "Mozilla Public License, Version 2.0",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSD-4-Clause": "BSD 4-Clause License",
    "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "AGPL-3.0": "GNU Affero General Public License, version 3",
}

# Standard grants and file headers for these licences, in their official wording.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
BSD_ADVERTISING_CLAUSE = """3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by"""
UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {}
as published by the Free Software Foundation, either {} of the License, or (at your option) any later version."""


def _named_templates(identifier: str, name: str) -> list[Template]:
    title, _, version = name.partition(", ")
    key_phrases = (f"the {title}", *version.split()[1:])
    prefixes = (
        "Licensed under the",
        "Released under the",
        "This work is licensed under the",
    )
    templates, tags = [
        Template(identifier, f"{prefix} {name}", key_phrases) for prefix in prefixes
    ], [identifier]
    if title.startswith("GNU"):
        templates.append(
            Template(identifier, GNU_HEADER.format(title, version), key_phrases)
        )
        tags += [f"{identifier}-only", f"{identifier}-or-later"]
    return templates + [_tag_template(identifier, tag) for tag in tags]


def _tag_template(identifier: str, tag: str) -> Template:
    return Template(
        identifier, f"SPDX-License-Identifier: {tag}", (f"Identifier: {tag}",)
    )


def _creative_commons_templates(short_name: str, version: str) -> list[Template]:
    full_name = (
        CREATIVE_COMMONS[short_name]
        if version == "4.0"
        else CREATIVE_COMMONS[short_name].replace("Derivatives", "Derivs")
    )
    identifier = f"CC-{short_name}-{version}"
    name = f"Creative Commons {full_name} {version}"
    notice = f"This work is licensed under a {name} {CREATIVE_COMMONS_VERSIONS[version]} License"
    short_template = Template(
        identifier, f"Licensed under CC {short_name} {version}", (identifier,)
    )
    return [
        short_template,
        Template(identifier, notice, (name,)),
        _tag_template(identifier, identifier),
    ]


def _default_templates() -> list[Template]:
    bsd_4_clause_text = (
        f"{BSD_GRANT} {BSD_ADVERTISING_CLAUSE} {BSD_THIRD_CLAUSE.replace('3', '4')}"
    )
    templates = [
        Template("MIT", MIT_GRANT),
        Template("ISC", ISC_GRANT),
        Template("Apache-2.0", APACHE_HEADER, ("the Apache License",)),
        Template("MPL-2.0", MOZILLA_HEADER, ("the Mozilla Public License",)),
        Template("BSD-2-Clause", BSD_GRANT),
        Template("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", ("endorse",)),
        Template("BSD-4-Clause", bsd_4_clause_text, ("advertising",)),
        Template("Unlicense", UNLICENSE_OPENING, ("unencumbered",)),
        Template("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication", ("CC0",)),
        Template(
            "All-Rights-Reserved", "All rights reserved.", ("all", "rights", "reserved")
        ),
        *(
            _tag_template(identifier, identifier)
            for identifier in ("Unlicense", "CC0-1.0")
        ),
    ]
    for identifier, name in LICENSE_NAMES.items():
        templates += _named_templates(identifier, name)
    for short_name, version in product(CREATIVE_COMMONS, CREATIVE_COMMONS_VERSIONS):
        templates += _creative_commons_templates(short_name, version)
    return templates


TEMPLATES = tuple(_default_templates())
