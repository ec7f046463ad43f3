"""Text templates for common license families: notices, names, SPDX identifiers and standard passages."""

# Sentences that grant or name a license.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "This project is made available under {}.",
    "Use of this source code is governed by {}.",
    "Except where otherwise noted, content on this site is published under {}.",
)

# Names to substitute into NOTICE_TEMPLATES, by license family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
        "the Apache Software License",
    ),
    "BSD": (
        "the BSD 3-Clause License",
        "the BSD 2-Clause License",
        "a BSD-style license",
        "the New BSD License",
    ),
    "ISC": ("the ISC License",),
    "MPL": ("the Mozilla Public License, version 2.0", "the MPL 2.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the AGPL",
    ),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "CC0 1.0",
        "the Creative Commons CC0 Public Domain Dedication",
        "the Unlicense",
    ),
}

# SPDX identifiers by license family.
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
    "LGPL": (
        "LGPL-2.1-only",
        "LGPL-2.1-or-later",
        "LGPL-3.0-only",
        "LGPL-3.0-or-later",
    ),
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Characteristic passages from the published license texts and headers.
LICENSE_PASSAGES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        "The above copyright notice and this permission notice shall be included in all copies or substantial"
        " portions of the Software.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
        " compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the"
        " following disclaimer.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
        " was not distributed with this file, You can obtain one",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser"
        " General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero"
        " General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work.",
        "This work is in the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed, or transmitted in any form or by any means"
        " without the prior written permission of the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited. Proprietary and confidential.",
    ),
}

# Sentences that use licensing vocabulary but are not license notices.
HARD_NEGATIVES = (
    "You need a license to drive on a public road.",
    "The general public may use the library free of charge.",
    "She studied software at MIT and now works on the Apache web server.",
    "All seats are reserved, and your rights are not affected.",
    "The new version was released under great pressure.",
    "This work is part of a creative international project.",
    "The domain is available, subject to the following terms and conditions.",
    "He was licensed to practise law under the old rules.",
    "The source code of this program is in the attached file.",
    "They discussed whether the GPL or BSD suits a foundation better.",
)


def standard_templates() -> dict[str, list[str]]:
    """Return the templates for each license family: every notice/name combination, SPDX line and passage."""
    return {
        family: [
            *(
                template.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for template in NOTICE_TEMPLATES
            ),
            *(
                f"SPDX-License-Identifier: {identifier}"
                for identifier in SPDX_IDENTIFIERS.get(family, ())
            ),
            *LICENSE_PASSAGES.get(family, ()),
        ]
        for family in LICENSE_NAMES | LICENSE_PASSAGES
    }
