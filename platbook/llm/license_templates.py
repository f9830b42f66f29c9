"""Text templates for detecting common licenses, keyed by SPDX identifier."""

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# License names as they appear in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("CC0 1.0 Universal",),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}
_NOTICE_PREFIXES = (
    "Licensed under",
    "This work is licensed under",
    "Released under",
    "Distributed under the terms of",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version {} of the License, or (at your option) any "
    "later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_CC_PREAMBLE = (
    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
    'of this Creative Commons {} 4.0 International Public License ("Public License").'
)

# Standard headers and grant clauses, as published in each license.
_PARAGRAPHS = (
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", "3")),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD-2-Clause", _BSD_TERMS),
    (
        "BSD-3-Clause",
        f"{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to "
        "endorse or promote products derived from this software without specific prior written permission.",
    ),
    (
        "BSL-1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to "
        "permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    ),
    ("CC-BY-4.0", _CC_PREAMBLE.format("Attribution")),
    ("CC-BY-NC-4.0", _CC_PREAMBLE.format("Attribution-NonCommercial")),
    ("CC-BY-ND-4.0", _CC_PREAMBLE.format("Attribution-NoDerivatives")),
    ("CC-BY-SA-4.0", _CC_PREAMBLE.format("Attribution-ShareAlike")),
    (
        "CC0-1.0",
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related "
        'Rights (defined below) upon the creator and subsequent owner(s) (each and all, an "owner") of an original '
        'work of authorship and/or a database (each, a "Work").',
    ),
    (
        "EPL-2.0",
        "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
        'LICENSE ("AGREEMENT").',
    ),
    ("GPL-2.0", _GNU_HEADER.format("General", "2")),
    ("GPL-3.0", _GNU_HEADER.format("General", "3")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("LGPL-2.1", _GNU_HEADER.format("Lesser General", "2.1")),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", "3")),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
    (ALL_RIGHTS_RESERVED, "Copyright (c). All rights reserved."),
)

TEMPLATES: tuple[tuple[str, str], ...] = (
    *_PARAGRAPHS,
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in _LICENSE_NAMES
    ),
    *(
        (license_id, f"{prefix} {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for prefix in _NOTICE_PREFIXES
    ),
)

# Prefilter: every template contains one of these substrings (lowercase or capitalized), so other text can be skipped.
LICENSE_KEYWORDS = (
    "icens",
    "icenc",
    "ights reserved",
    "ights Reserved",
    "ed under",
    "ermission",
    "edistribut",
    "ublic domain",
    "urisdictions",
)
