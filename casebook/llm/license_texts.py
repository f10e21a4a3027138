"""Licence notices as they are commonly written, one name and text to a line.

Long licences are known by their titles and by the notice that they ask for.
"""

LICENSE_TEXTS = [tuple(line.split(": ", 1)) for line in """\
MIT: Released under the MIT License.
MIT: Licensed under the MIT License.
MIT: This project is licensed under the MIT License, see the LICENSE file for details.
MIT: Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
Apache-2.0: Licensed under the Apache License, Version 2.0.
Apache-2.0: Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
GPL-3.0: This work is licensed under the GNU General Public License, version 3.
GPL-3.0: This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
GPL-2.0: This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.
BSD-3-Clause: Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
ISC: Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
MPL-2.0: This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
Unlicense: This is free and unencumbered software released into the public domain.
CC-BY-4.0: Licensed under CC BY 4.0.
CC-BY-4.0: This work is licensed under a Creative Commons Attribution 4.0 International License.
CC-BY-SA-4.0: This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.
CC-BY-NC-4.0: Licensed under CC BY-NC 4.0.
CC-BY-NC-4.0: This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.
all-rights-reserved: All rights reserved.
MIT: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
BSD-2-Clause: Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
BSD-3-Clause: Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
LGPL-2.1: This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.
LGPL-3.0: This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
AGPL-3.0: This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.
EPL-2.0: This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/
CC0-1.0: To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.
Apache-2.0: Apache License Version 2.0, January 2004
GPL-2.0: GNU General Public License Version 2, June 1991
GPL-3.0: GNU General Public License Version 3, 29 June 2007
LGPL-2.1: GNU Lesser General Public License Version 2.1, February 1999
LGPL-3.0: GNU Lesser General Public License Version 3, 29 June 2007
AGPL-3.0: GNU Affero General Public License Version 3, 19 November 2007
CC0-1.0: Creative Commons Legal Code CC0 1.0 Universal
""".splitlines()]

# What follows "under the" in a sentence about the licence.
_NAMES = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 license", "GPL 2.0"],
    "GPL-3.0": ["GNU General Public License version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 license", "GPL 3.0"],
    "LGPL-2.1": ["GNU Lesser General Public License version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1", "LGPL 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3", "LGPLv3 license", "LGPL 3.0"],
    "AGPL-3.0": ["GNU Affero General Public License version 3", "GNU Affero General Public License v3.0", "GNU AGPL v3", "AGPLv3 license", "AGPL 3.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "EPL 2.0"],
    "Unlicense": ["Unlicense license"],
    "CC0-1.0": ["CC0 1.0 Universal", "CC0 1.0 license"],
}
_IDENTIFIERS = [*_NAMES, "EPL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC-BY-ND-4.0", "CC-BY-NC-SA-4.0", "CC-BY-NC-ND-4.0"]

LICENSE_TEXTS += [(license, f"under the {name}") for license, names in _NAMES.items() for name in names]
LICENSE_TEXTS += [(license, f"SPDX-License-Identifier: {license}") for license in _IDENTIFIERS]
