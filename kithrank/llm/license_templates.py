"""Default templates for the license scanner."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must contain the ``required`` words, which distinguish it from similar licenses."""

    license: str
    text: str
    required: str = ""


_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

# SPDX identifier, full name and version of the GNU licenses.
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]
# Short and full names of the Creative Commons licenses.
_CREATIVE_COMMONS_LICENSES = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

# Published license grants and standard notices, labeled with their SPDX identifiers.
TEMPLATES = (
    Template(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software.""",
    ),
    Template("MIT", "Released under the MIT License.", "MIT License"),
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
        "Apache 2",
    ),
    Template(
        "Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache 2"
    ),
    Template("BSD-2-Clause", _BSD_TERMS),
    Template("BSD-3-Clause", f"{_BSD_TERMS} {_BSD_ENDORSEMENT}", "endorse promote"),
    Template(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla 2",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    *(
        Template(
            spdx_id, notice.format(name=name, version=version), f"{name} {version}"
        )
        for spdx_id, name, version in _GNU_LICENSES
        for notice in (_GNU_NOTICE, "Licensed under the {name}, version {version}.")
    ),
    *(
        Template(f"CC-{short_name}-4.0", notice.format(name), f"{name} 4")
        for short_name, full_name in _CREATIVE_COMMONS_LICENSES
        for name, notice in (
            (short_name, "Licensed under CC {} 4.0."),
            (
                full_name,
                "Licensed under a Creative Commons {} 4.0 International License.",
            ),
        )
    ),
    Template("LicenseRef-Proprietary", "All rights reserved."),
)
