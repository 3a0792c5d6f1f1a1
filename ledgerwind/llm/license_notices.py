"""Common license notices, keyed by SPDX identifier where one exists."""

from __future__ import annotations

# Standard notice text, quoted from the licenses themselves.
_STANDARD_NOTICES = {
    "AGPL-3.0": "under the terms of the GNU Affero General Public License as published by the Free Software "
    "Foundation, either version 3 of the License",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "CC0-1.0": "has waived all copyright and related or neighboring rights to this work",
    "GFDL": "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
    "Documentation License",
    "GPL-2.0": "under the terms of the GNU General Public License as published by the Free Software Foundation; "
    "either version 2 of the License",
    "GPL-3.0": "under the terms of the GNU General Public License as published by the Free Software Foundation, "
    "either version 3 of the License",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction',
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}
# License names and verbs used to generate short notices such as "licensed under ...".
_LICENSE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "BSD": "the BSD License",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL": "the GNU Lesser General Public License",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License 2.0",
}
_NOTICE_VERBS = ("available", "distributed", "licensed", "released")

# (license id, notice text) pairs.
COMMON_NOTICES = (
    *_STANDARD_NOTICES.items(),
    *(
        (license_id, f"{verb} under {name}")
        for license_id, name in _LICENSE_NAMES.items()
        for verb in _NOTICE_VERBS
    ),
)
