"""Notice templates for common licenses, keyed by SPDX identifier.

Words in [brackets] distinguish a license from similar ones and are required for a match.
"""

from __future__ import annotations

from itertools import product

# Names commonly used for each license in prose.
_LICENSE_NAMES = {
    "MIT": ["the [MIT] License"],
    "ISC": ["the [ISC] License"],
    "Apache-2.0": ["the [Apache] License, Version [2.0]", "the [Apache 2.0] License"],
    "MPL-2.0": ["the [Mozilla] Public License, Version [2.0]"],
    "BSD-2-Clause": ["the [BSD 2]-Clause License"],
    "BSD-3-Clause": ["the [BSD 3]-Clause License"],
    "CC0-1.0": ["[CC0] 1.0 Universal"],
}
_GNU_LICENSES = {
    "GPL-2.0": ("[GNU] General Public License", "2"),
    "GPL-3.0": ("[GNU] General Public License", "3"),
    "LGPL-2.1": ("[GNU Lesser] General Public License", "2.1"),
    "LGPL-3.0": ("[GNU Lesser] General Public License", "3"),
    "AGPL-3.0": ("[GNU Affero] General Public License", "3"),
}
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")
_NOTICE_PREFIXES = ("Licensed under", "Released under", "This work is licensed under")

# License grant paragraphs used in file headers.
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the {} as
    published by the Free Software Foundation, either version [{}] of the License, or (at your option) any later
    version."""
_BSD_GRANT = """[Redistribution] and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""
_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to
    [endorse] or promote products derived from this software without specific prior written permission."""
_GRANTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, [sublicense], and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions:""",
    "ISC": """[Permission] to use, copy, modify, and/or distribute this software for any purpose with or without [fee]
        is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Licensed under the [Apache] License, Version [2.0] (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla] Public License, v. [2.0]. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "BSD-2-Clause": _BSD_GRANT,
    "BSD-3-Clause": _BSD_GRANT + _BSD_THIRD_CLAUSE,
    "Unlicense": "This is free and [unencumbered] software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "All [rights reserved].",
}


def build_notice_templates() -> list[tuple[str, str]]:
    """Return ``(SPDX identifier, notice template)`` pairs."""
    names = dict(_LICENSE_NAMES)
    grants = dict(_GRANTS)
    for spdx, (title, version) in _GNU_LICENSES.items():
        names[spdx] = [f"the {title}, version [{version}]", f"the {title} [v{version}]"]
        grants[spdx] = _GNU_GRANT.format(title, version)
    for code, version in product(_CC_LICENSES, _CC_VERSIONS):
        title = "-".join(_CC_CONDITIONS[condition] for condition in code.split("-"))
        names[f"CC-{code}-{version}"] = [
            f"[CC {code} {version}]",
            f"a Creative [Commons {title} {version}] License",
        ]
    sentences = [
        (spdx, f"{prefix} {name}")
        for spdx in names
        for name in names[spdx]
        for prefix in _NOTICE_PREFIXES
    ]
    tags = [(spdx, f"[SPDX]-License-Identifier: [{spdx}]") for spdx in names]
    return [*sentences, *tags, *grants.items()]
