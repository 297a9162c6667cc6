"""Training text for the licence classifier."""

# Standard notices, opening lines and common short forms for each public licence family. They serve
# both as training examples and as the templates that confirm a prediction.
TEMPLATES = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "You may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "CC-BY": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License",
    ),
    "CC-BY-SA": (
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
        "International License",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "proprietary": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work has been dedicated to the public domain",
    ),
}

# Aliases for each licence family, and sentence templates commonly used to name a licence.
NAMES = {
    "Apache": ("the Apache License, Version 2.0", "Apache 2.0"),
    "BSD": ("the BSD 3-Clause License", "the BSD License"),
    "CC-BY": ("CC BY 4.0", "the Creative Commons Attribution License"),
    "CC-BY-NC": ("CC BY-NC 4.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"),
    "CC-BY-SA": ("CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike License"),
    "GPL": ("the GNU General Public License, version 3", "the GNU GPL", "the GPLv2"),
    "LGPL": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL"),
    "MIT": ("the MIT License", "MIT"),
    "MPL": ("the Mozilla Public License 2.0", "MPL 2.0"),
    "public-domain": ("CC0 1.0 Universal", "the Unlicense"),
}
SENTENCES = (
    "Licensed under {}",
    "Released under {}",
    "This work is licensed under {}",
    "Distributed under the terms of {}",
    "Text is available under {}",
)

# Training examples for the unknown class: other licences, and terms that name no known family.
OTHER_NAMES = (
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the Eclipse Public License, version 2.0",
    "the GNU Free Documentation License",
    "the Open Government Licence",
    "the zlib License",
    "a commercial license",
)
OTHER_TERMS = (
    "See the LICENSE file for details",
    "Use is subject to the terms of the end user license agreement",
    "SPDX-License-Identifier: EUPL-1.2",
)

# Negative training examples: ordinary sentences that share vocabulary with licence notices.
HARD_NEGATIVES = (
    "She lost her driving license under the seat of the car",
    "He studied at MIT and later worked in the public library",
    "The Apache people hold the rights to this land",
    "All tables are reserved for the general public this evening",
    "Version 2.0 of the program was released in May",
    "The bill on human rights passed the House of Commons",
    "You can obtain a copy of the report free of charge",
    "The software reads the source file and writes binary code",
    "This work was published by an international foundation",
    "They were granted permission to land under these conditions",
)

# Stop words that carry no licensing signal unless combined with an adjacent word.
FUNCTION_WORDS = frozenset(
    "a all an and any are as at be been by can for has he her in into is it may no not of or she "
    "that the these they this to v was were with without you".split()
)
