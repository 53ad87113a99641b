"""Standard notice templates for common public licenses."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier, if one exists."""

    license: str
    terms: str
    text: str


# Abbreviation, full name and category of each Creative Commons license.
CREATIVE_COMMONS = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)

# Identifier, name and version of each GNU license.
GNU = (
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)

BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software"""

APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at"""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies."""

MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0."""

UNLICENSE_OPENING = (
    "This is free and unencumbered software released into the public domain."
)


def build_default_templates() -> list[LicenseTemplate]:
    """Return all built-in notice templates, plus a tag template for each SPDX identifier."""
    notices = [
        LicenseTemplate("MIT", "permissive", "Released under the MIT License"),
        LicenseTemplate("MIT", "permissive", "Licensed under the MIT License"),
        LicenseTemplate("MIT", "permissive", MIT_GRANT),
        LicenseTemplate(
            "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0"
        ),
        LicenseTemplate("Apache-2.0", "permissive", APACHE_HEADER),
        LicenseTemplate("BSD-2-Clause", "permissive", BSD_CLAUSES),
        LicenseTemplate(
            "BSD-3-Clause", "permissive", f"{BSD_CLAUSES} {BSD_THIRD_CLAUSE}"
        ),
        LicenseTemplate("ISC", "permissive", ISC_GRANT),
        LicenseTemplate("MPL-2.0", "copyleft", MOZILLA_HEADER),
        LicenseTemplate("Unlicense", "public-domain", UNLICENSE_OPENING),
        LicenseTemplate("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    ]
    for short_name, full_name, category in CREATIVE_COMMONS:
        variants = (
            f"CC {short_name} 4.0",
            f"a Creative Commons {full_name} 4.0 International License",
        )
        notices += (
            LicenseTemplate(f"CC-{short_name}-4.0", category, f"Licensed under {v}")
            for v in variants
        )
    for spdx_id, name, version in GNU:
        variants = (
            f"licensed under the GNU {name}, version {version}",
            f"you can redistribute it and/or modify it under the terms of the GNU {name} as "
            f"published by the Free Software Foundation, either version {version} of the License",
        )
        notices += (
            LicenseTemplate(spdx_id, "copyleft", variant) for variant in variants
        )
    licenses = dict.fromkeys((notice.license, notice.terms) for notice in notices)
    spdx_tags = [
        LicenseTemplate(name, category, f"SPDX-License-Identifier: {name}")
        for name, category in licenses
    ]
    return [
        *notices,
        *spdx_tags,
        LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved"),
    ]
