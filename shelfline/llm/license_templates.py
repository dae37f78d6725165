"""Templates for license detection: public license texts, standard notices and common short statements."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = [
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
]


class Template(NamedTuple):
    """A license text variant. Words in square brackets distinguish it from similar licenses and must all match."""

    license: str
    category: str
    wording: str


# Maps each SPDX identifier to its category and the names used for it in license statements.
LICENSES = {
    "CC0-1.0": (
        "public_domain",
        ["[CC0]", "[CC0] 1.0 Universal", "Creative Commons [Zero]"],
    ),
    "Unlicense": ("public_domain", ["the [Unlicense]"]),
    "Apache-2.0": (
        "permissive",
        ["the [Apache] License, Version [2].0", "the [Apache 2].0 License"],
    ),
    "BSD-2-Clause": (
        "permissive",
        ["the [BSD 2]-Clause License", "the [2]-Clause [BSD] License"],
    ),
    "BSD-3-Clause": (
        "permissive",
        ["the [BSD 3]-Clause License", "the [3]-Clause [BSD] License"],
    ),
    "CC-BY-4.0": (
        "permissive",
        ["[CC BY 4].0", "a Creative Commons [Attribution 4].0 International License"],
    ),
    "ISC": ("permissive", ["the [ISC] License"]),
    "MIT": ("permissive", ["the [MIT] License"]),
    "AGPL-3.0": (
        "copyleft",
        ["the GNU [Affero] General Public License, version [3]", "the [AGPLv3]"],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        [
            "[CC BY-SA 4].0",
            "a Creative Commons [Attribution-ShareAlike 4].0 International License",
        ],
    ),
    "GPL-2.0": (
        "copyleft",
        ["the GNU [General Public] License, version [2]", "the [GPLv2]"],
    ),
    "GPL-3.0": (
        "copyleft",
        ["the GNU [General Public] License, version [3]", "the [GPLv3]"],
    ),
    "LGPL-2.1": (
        "copyleft",
        ["the GNU [Lesser] General Public License, version [2.1]"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["the GNU [Lesser] General Public License, version [3]", "the [LGPLv3]"],
    ),
    "MPL-2.0": ("copyleft", ["the [Mozilla] Public License, version [2].0"]),
    "CC-BY-ND-4.0": (
        "no_derivatives",
        [
            "[CC BY-ND 4].0",
            "a Creative Commons [Attribution-NoDerivatives 4].0 International License",
        ],
    ),
    "CC-BY-NC-4.0": (
        "non_commercial",
        [
            "[CC BY-NC 4].0",
            "a Creative Commons [Attribution-NonCommercial 4].0 International License",
        ],
    ),
    "CC-BY-NC-ND-4.0": (
        "non_commercial",
        [
            "[CC BY-NC-ND 4].0",
            "a Creative Commons [Attribution-NonCommercial-NoDerivatives 4].0 International License",
        ],
    ),
    "CC-BY-NC-SA-4.0": (
        "non_commercial",
        [
            "[CC BY-NC-SA 4].0",
            "a Creative Commons [Attribution-NonCommercial-ShareAlike 4].0 International License",
        ],
    ),
}
STATEMENTS = [
    "Licensed [under] {}",
    "Released [under] {}",
    "Distributed [under] {}",
    "Available [under] {}",
]

# Grant clauses of the short licenses and standard notices of the long ones.
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution."
)
GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU [{} Public] "
    "License as published by the Free Software Foundation, either version [{}] of the License, or (at your option) any "
    "later version."
)
LICENSE_NOTICES = {
    "Unlicense": "This is free and [unencumbered] software released into the [public domain].",
    "Apache-2.0": (
        'Licensed under the [Apache] License, Version [2].0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": BSD_TERMS,
    "BSD-3-Clause": (
        f"{BSD_TERMS} Neither the name of the copyright holder nor the names of its contributors may be used to "
        "[endorse] or promote products derived from this software without specific prior written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software."
    ),
    "AGPL-3.0": GNU_NOTICE.format("Affero General", "3"),
    "GPL-2.0": GNU_NOTICE.format("General", "2"),
    "GPL-3.0": GNU_NOTICE.format("General", "3"),
    "LGPL-2.1": GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": GNU_NOTICE.format("Lesser General", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2].0.",
}

DEFAULT_TEMPLATES = (
    *(
        Template(spdx_id, category, statement.format(name))
        for spdx_id, (category, names) in LICENSES.items()
        for name in names
        for statement in STATEMENTS
    ),
    *(
        Template(spdx_id, category, f"[SPDX]-License-Identifier: [{spdx_id}]")
        for spdx_id, (category, _) in LICENSES.items()
    ),
    *(
        Template(spdx_id, LICENSES[spdx_id][0], notice)
        for spdx_id, notice in LICENSE_NOTICES.items()
    ),
    Template("LicenseRef-All-Rights-Reserved", "proprietary", "[All rights reserved]"),
)
