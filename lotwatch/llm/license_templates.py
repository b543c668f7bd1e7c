"""Header and licence file templates for common licences, keyed by SPDX identifier."""

# Identifier for texts with only an "all rights reserved" notice. Many open licences include it too.
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Full and short licence names used in one-line notices.
_LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License version 3", "AGPL-3.0"),
    "Apache-2.0": ("Apache License Version 2.0", "Apache-2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "BSD-2-Clause"),
    "BSD-3-Clause": ("BSD 3-Clause License", "BSD-3-Clause"),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
        "CC BY-NC-ND 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
        "CC BY-NC-SA 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal", "CC0-1.0"),
    "GPL-2.0": ("GNU General Public License version 2", "GPL-2.0"),
    "GPL-3.0": ("GNU General Public License version 3", "GPL-3.0"),
    "ISC": ("ISC License", "ISC"),
    "LGPL-2.1": ("GNU Lesser General Public License version 2.1", "LGPL-2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License version 3", "LGPL-3.0"),
    "MIT": ("MIT License", "MIT"),
    "MPL-2.0": ("Mozilla Public License Version 2.0", "MPL-2.0"),
}
_NOTICE_TEMPLATES = (
    "{name}",
    "This work is licensed under the {name}",
    "Released under the {name}",
    "Distributed under the terms of the {name}",
    "Licensed under {short}",
    "SPDX-License-Identifier: {short}",
)

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {kind} General Public License as published by the Free Software Foundation, either version
    {version} of the License, or (at your option) any later version.
"""
_BSD_CLAUSES = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
# The standard header or grant paragraph of each licence, as officially published.
_GRANTS = {
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero", version="3"),
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
    """,
    "BSD-2-Clause": _BSD_CLAUSES,
    "BSD-3-Clause": f"""
        {_BSD_CLAUSES} Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior
        written permission.
    """,
    "GPL-1.0": _GNU_HEADER.format(kind="", version="1"),
    "GPL-2.0": _GNU_HEADER.format(kind="", version="2"),
    "GPL-3.0": _GNU_HEADER.format(kind="", version="3"),
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
    """,
    "LGPL-2.0": _GNU_HEADER.format(kind="Library", version="2"),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser", version="2.1"),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser", version="3"),
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:
    """,
    "MPL-1.1": """
        The contents of this file are subject to the Mozilla Public License Version 1.1 (the
        "License"); you may not use this file except in compliance with the License. You may obtain
        a copy of the License at
    """,
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file, You can obtain one at
    """,
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES = (
    *_GRANTS.items(),
    *(
        (spdx_id, template.format(name=full_name, short=short_name))
        for spdx_id, (full_name, short_name) in _LICENSE_NAMES.items()
        for template in _NOTICE_TEMPLATES
    ),
)
