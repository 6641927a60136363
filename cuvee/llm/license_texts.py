"""Default notice templates for the license scan."""

# Common license names and the opening text of their standard notices, keyed by SPDX identifier.
NOTICES = {
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License.",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "GNU General Public License as published by the Free Software Foundation; either version 2 "
        "of the License",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License",
    ],
    "LGPL-2.1": [
        "Lesser General Public License, version 2",
        "GNU Lesser General Public License as published by the Free Software Foundation; either "
        "version 2.1 of the License",
    ],
    "LGPL-3.0": [
        "Lesser General Public License, version 3",
        "GNU Lesser General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ],
    "AGPL-3.0": [
        "Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
    ],
    "MPL-2.0": [
        "Mozilla Public License, version 2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0"],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}

# Creative Commons license names keyed by code, and the widely used versions.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")


def standard_templates() -> list[tuple[str, str]]:
    """Return the default (license, notice text) pairs, including SPDX tags."""
    notices = NOTICES | {
        f"CC-{code}-{version}": [
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
        ]
        for code, name in CREATIVE_COMMONS.items()
        for version in CREATIVE_COMMONS_VERSIONS
    }
    spdx_tags = [(name, f"SPDX-License-Identifier: {name}") for name in NOTICES]
    return [
        (name, text) for name, texts in notices.items() for text in texts
    ] + spdx_tags
