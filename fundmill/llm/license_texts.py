"""Standard notices and operative clauses of common public licenses, labeled with their SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text template. A passage can match several similar templates in one `family`; the closest is used.

    Braces in `text` mark required phrases, of three or more words, that a passage must contain to match.
    """

    name: str
    license: str
    family: str
    category: str
    text: str


# Operative clauses, quoted verbatim from the licenses.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
{endorse or promote} products derived from this software without specific prior written permission."""

UNLICENSE_GRANT = """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means."""

APACHE_GRANT = """Subject to the terms and conditions of this License, each Contributor hereby grants to You a
perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare
Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works
in Source or Object form."""

APACHE_NOTICE = "under the {Apache License, Version 2}.0"

MOZILLA_HEADER = "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2}.0."

GNU_HEADER = """you can redistribute it and/or modify it under the terms of the {{{title}}} as published by the Free
Software Foundation, either {{version {version} of}} the License"""

# SPDX identifier, title, version and release date of each GNU license.
GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

# The first sentence of each GNU license's terms.
GNU_TERMS = {
    "GPL-2.0": """{This License applies to any program} or other work which contains a notice placed by the copyright
    holder saying it may be distributed under the terms of {this General Public License}.""",
    "GPL-3.0": '"{This License" refers to version 3 of the GNU General} Public License.',
    "LGPL-2.1": """This License Agreement applies to {any software library} or other program which contains a notice
    placed by the copyright holder or other authorized party saying it may be distributed under the terms of
    {this Lesser General Public License}""",
    "LGPL-3.0": 'As used herein, "{this License" refers to version 3 of the GNU Lesser} General Public License',
    "AGPL-3.0": '"{This License" refers to version 3 of the GNU Affero} General Public License.',
}

# Short name, long name and category of each Creative Commons license.
CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_templates(
    spdx_id: str, family: str, category: str, **texts: str
) -> list[Template]:
    variants = texts | {"tag": f"{{SPDX-License-Identifier: {spdx_id}}}"}
    return [
        Template(f"{spdx_id} {variant}", spdx_id, family, category, text)
        for variant, text in variants.items()
    ]


def _gnu_templates(
    spdx_id: str, title: str, version: str, release_date: str
) -> list[Template]:
    texts = {
        "notice": f"under the {{{title}, version {version}}}",
        "header": GNU_HEADER.format(title=title, version=version),
        "title": f"{{{title} Version {version}}}, {release_date}",
        "terms": GNU_TERMS[spdx_id],
    }
    return _build_templates(spdx_id, "GNU", "copyleft", **texts)


def _creative_commons_templates(
    short_name: str, long_name: str, category: str
) -> list[Template]:
    notice = f"Licensed under {{CC {short_name} 4.0}}"
    header = f"Creative {{Commons {long_name} 4.0}} International"
    return _build_templates(
        f"CC-{short_name}-4.0", "CC", category, notice=notice, header=header
    )


TEMPLATES = (
    *_build_templates(
        "MIT", "MIT", "permissive", notice="under {the MIT License}", terms=MIT_GRANT
    ),
    *_build_templates(
        "ISC", "ISC", "permissive", notice="under {the ISC License}", terms=ISC_GRANT
    ),
    *_build_templates("BSD-2-Clause", "BSD", "permissive", terms=BSD_CONDITIONS),
    *_build_templates(
        "BSD-3-Clause", "BSD", "permissive", terms=f"{BSD_CONDITIONS} {BSD_ENDORSEMENT}"
    ),
    *_build_templates(
        "Apache-2.0", "Apache", "permissive", notice=APACHE_NOTICE, terms=APACHE_GRANT
    ),
    *_build_templates("Unlicense", "Unlicense", "public domain", terms=UNLICENSE_GRANT),
    *_build_templates("CC0-1.0", "CC0", "public domain", notice="CC0 1.0 Universal"),
    *_build_templates("MPL-2.0", "MPL", "copyleft", header=MOZILLA_HEADER),
    *(template for spec in GNU_LICENSES for template in _gnu_templates(*spec)),
    *(
        template
        for spec in CREATIVE_COMMONS
        for template in _creative_commons_templates(*spec)
    ),
    Template(
        "LicenseRef-Reserved notice",
        "LicenseRef-Reserved",
        "Reserved",
        "restricted",
        "All rights reserved",
    ),
)
