"""Templates for common licence notices: one-line statements and standard licence headers."""

from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "proprietary",
)


class LicenseTemplate(NamedTuple):
    """A notice template. ``license`` is the SPDX id, if one exists; ``terms`` is one of ``LICENSE_CATEGORIES``."""

    license: str
    terms: str
    wording: str


_GNU_HEADER = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option)
    any later version."""
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_CREATIVE_COMMONS = {
    "BY": ("Attribution", "permissive"),
    "BY-SA": ("Attribution-ShareAlike", "copyleft"),
    "BY-ND": ("Attribution-NoDerivatives", "no_derivatives"),
    "BY-NC": ("Attribution-NonCommercial", "noncommercial"),
    "BY-NC-SA": ("Attribution-NonCommercial-ShareAlike", "noncommercial"),
    "BY-NC-ND": ("Attribution-NonCommercial-NoDerivatives", "noncommercial"),
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
    is hereby granted, provided that the above copyright notice and this permission notice appear in all
    copies."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form
    must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used
    to endorse or promote products derived from this software without specific prior written permission."""

TEMPLATES = (
    LicenseTemplate("MIT", "permissive", "under the MIT License"),
    LicenseTemplate("MIT", "permissive", _MIT),
    LicenseTemplate("ISC", "permissive", _ISC),
    LicenseTemplate(
        "Apache-2.0", "permissive", "under the Apache License, Version 2.0"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE),
    LicenseTemplate("BSD-2-Clause", "permissive", "under the BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD),
    LicenseTemplate("BSD-3-Clause", "permissive", "under the BSD 3-Clause License"),
    LicenseTemplate("BSD-3-Clause", "permissive", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    *(
        LicenseTemplate(
            license_id, "copyleft", wording.format(name=name, version=version)
        )
        for license_id, (name, version) in _GNU_LICENSES.items()
        for wording in ("under the {name}, version {version}", _GNU_HEADER)
    ),
    *(
        LicenseTemplate(f"CC-{code}-4.0", category, wording)
        for code, (name, category) in _CREATIVE_COMMONS.items()
        for wording in (f"licensed under CC {code} 4.0", f"Creative Commons {name} 4.0")
    ),
    LicenseTemplate(
        "CC0-1.0", "public_domain", "CC0 1.0 Universal Public Domain Dedication"
    ),
    LicenseTemplate(
        "Unlicense",
        "public_domain",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
