"""Reference text used to train the licence classifier and confirm its predictions."""

# Standard notices and the best-known sentences of the public licence texts, keyed by licence family.
TEMPLATES = {
    "AGPL": [
        "Licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "Apache": [
        "Licensed under the Apache License",
        "Apache License, Version 2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "under the BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution 3.0 Unported License",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "Creative Commons Attribution-NoDerivs",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "Creative Commons Attribution-ShareAlike",
    ],
    "GPL": [
        "Licensed under the GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License",
        "GNU Lesser General Public License, version 3",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ],
    "MPL": [
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ],
    "proprietary": [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "CC0 1.0 Universal",
        "dedicated to the public domain",
    ],
}

# Aliases that appear in notices, keyed by licence family.
NAMES = {
    "AGPL": ["AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public"],
    "Apache": ["Apache", "Apache 2.0", "Apache Software"],
    "BSD": ["BSD", "BSD 3-Clause", "BSD-style"],
    "CC-BY": [
        "CC BY 4.0",
        "Creative Commons Attribution",
        "Creative Commons Attribution 4.0",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-ShareAlike",
    ],
    "CC-BY-ND": ["CC BY-ND", "CC BY-ND 4.0", "Attribution-NoDerivatives"],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0",
        "Attribution-ShareAlike",
        "Attribution-Share Alike",
    ],
    "GPL": ["GPL", "GPLv3", "GNU GPL", "GNU General Public"],
    "ISC": ["ISC"],
    "LGPL": [
        "LGPL",
        "LGPLv3",
        "GNU LGPL",
        "GNU Lesser General Public",
        "GNU Library General Public",
    ],
    "MIT": ["MIT", "MIT-style", "Expat"],
    "MPL": ["MPL", "MPL 2.0", "Mozilla Public"],
    "public-domain": ["CC0", "Unlicense", "Creative Commons Zero"],
}

# Licences outside the supported families. OTHER_NAMES trains the unknown class; UNSEEN_NAMES is held out for calibration.
OTHER_NAMES = [
    "Artistic",
    "Boost Software",
    "Eclipse Public",
    "GNU Free Documentation",
    "Open Database",
    "zlib",
]
UNSEEN_NAMES = [
    "Common Public",
    "European Union Public",
    "GNU All-Permissive",
    "Open Software",
    "Python 2.0",
]

# NOTICE_FORMATS is used for training and to confirm predictions; UNSEEN_NOTICE_FORMATS is held out for calibration.
NOTICE_FORMATS = [
    "{} License",
    "License: {}",
    "{}-licensed",
    "Licensed under {}",
    "Released under the {}",
    "under the terms of the {}",
    "SPDX-License-Identifier: {}",
]
UNSEEN_NOTICE_FORMATS = [
    "Use of this code is governed by the {} license in the top folder",
    "We make these files available to everyone on a {} license",
]

# Examples of the unknown class that share vocabulary with licence notices but name no supported family.
HARD_NEGATIVES = [
    "Licensed under the Artistic License",
    "Licensed under the Eclipse Public License, Version 2.0",
    "Released under the Open Font License",
    "SPDX-License-Identifier: Zlib",
    "See the license file for the terms under which this work is licensed",
    "You may obtain a copy of your driving license free of charge",
    "The general public was admitted without permission",
    "All seats are reserved, and all human rights are universal",
    "Version 3.0 of the software was released as source code and in binary form",
    "The study was published by an international foundation at MIT",
    "The domain is dedicated to creative work on the commons",
    "An Apache helicopter flew over a gnu",
    "Smoking is strictly prohibited in any part of this building",
    "If you distribute copies or modified versions of the work, you must include a copy of this License",
    "The Free Software Foundation may publish new versions of this License from time to time",
    "Permission is granted to copy, distribute and modify this document under the terms of its license",
    "Die Lizenz wird mit der Software geliefert",
]

# Generic prefixes that can start any notice, so the model must not associate them with a family.
NOTICE_PREFIXES = [
    "",
    "This work is licensed under a",
    "This program is released under the terms of the",
    "Copyright 2001 The Authors.",
    "The software is",
]

# N-grams made up only of stop words are uninformative and excluded from the features. Numbers are normalized to 0.
STOP_WORDS = "0 a an and any are as at be by for in into is no of on or the this to was which with you".split()
