"""Training data for the license classifier: public names and text of common licenses."""

UNKNOWN = "unknown"
NO_LICENSE = "none"

# Names and aliases for each license family. Names in the unknown class are synthetic or rare.
LICENSE_NAMES = {
    "AGPL": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License, Version 2.0", "Apache License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-style license"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Attribution-NonCommercial",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "Creative Commons Attribution-NoDerivatives License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "Creative Commons Attribution-ShareAlike License",
    ],
    "GPL": [
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPLv3"],
    "MIT": ["MIT License", "Expat License"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "public-domain": ["CC0 1.0", "CC0", "Unlicense", "Public Domain Dedication"],
    UNKNOWN: [
        "Example Community License",
        "Sample Public License, version 2",
        "Eclipse Public License",
        "Open Font License",
        "Artistic License 2.0",
        "end user license agreement",
        "license in this folder",
    ],
}

# License grant templates, to be filled in with any license name.
GRANT_TEMPLATES = [
    "{}",
    "License: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "The text is available under a {}.",
    "SPDX-License-Identifier: {}",
]

# Excerpts from the license texts and their standard notices.
LICENSE_PASSAGES = {
    "Apache": [
        "you may not use this file except in compliance with the License",
        "Licensed to the Apache Software Foundation under one or more contributor license"
        " agreements",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of"
        " the GNU Lesser General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU Affero General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License"
    ],
    "proprietary": [
        "All rights reserved",
        "Copyright (c) Example Corporation. All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Proprietary and confidential. Unauthorized copying is strictly prohibited",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
}

# Synthetic sentences that share vocabulary with license notices but do not grant a license.
HARD_NEGATIVES = [
    "She renewed her driving license before the trip.",
    "The restaurant is licensed to sell wine.",
    "He studied at MIT and worked in software.",
    "The Apache server was released last spring, version 2 soon after.",
    "The general public has rights, and all seats are reserved.",
    "Creative work was common under the terms of the treaty.",
    "This program is available free of charge to any person.",
    "Use the following form to copy a file from the source folder.",
    "The international community published a notice on the conditions.",
]

# Phrases indicating that a paragraph is about licensing, regardless of the license.
LICENSE_CUES = [
    "licensed under",
    "released under",
    "terms of the license",
    "license agreement",
    "public license",
    "license identifier",
    "distributed under",
    "available under",
]

# Words too common to be informative on their own.
STOP_WORDS = (
    "a above all an and any are as be by can for from has he her in into is it may more must no not"
    " of on one or she that the this to under was with you"
).split()
