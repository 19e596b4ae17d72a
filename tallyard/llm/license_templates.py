"""Text templates for detecting common licences, keyed by SPDX identifier."""

# "All rights reserved" grants no rights, and often precedes the actual licence grant.
RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Creative Commons licence conditions and versions.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}

# Common names and aliases for each licence.
NAMES = {
    "MIT": ("MIT License",),
    "ISC": ("ISC License",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        "2-Clause BSD License",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "BSD-4-Clause": (
        "BSD 4-Clause License",
        "4-Clause BSD License",
        "Original BSD License",
    ),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "Artistic-1.0": ("The Artistic License",),
    "Artistic-2.0": ("The Artistic License 2.0",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0",),
    "EPL-1.0": ("Eclipse Public License, Version 1.0",),
    "EPL-2.0": ("Eclipse Public License, Version 2.0",),
    "GPL-1.0": ("GNU General Public License, Version 1",),
    "GPL-2.0": ("GNU General Public License, Version 2", "GNU GPL v2"),
    "GPL-3.0": ("GNU General Public License, Version 3", "GNU GPL v3"),
    "LGPL-2.0": ("GNU Library General Public License, Version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, Version 2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, Version 3", "GNU LGPL v3"),
    "AGPL-3.0": ("GNU Affero General Public License, Version 3", "GNU AGPL v3"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "Unlicense": ("Unlicense",),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal", "CC0 1.0 Universal"),
    **{
        f"CC-{kind}-{version}": (
            f"Creative Commons {'-'.join(map(_CC_CONDITIONS.get, kind.split('-')))} {version} {jurisdiction} License",
        )
        for kind in _CC_KINDS
        for version, jurisdiction in _CC_VERSIONS.items()
    },
}

# Common formats for one-line licence notices.
NOTICE_PHRASES = (
    "{}",
    "Licensed under the {}",
    "This work is licensed under the {}",
    "Released under the {}",
)

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option)
any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the copyright holder."""

_BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """This software is provided by the copyright holders and contributors "as is" and any express or
implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a
particular purpose are disclaimed."""

# Licence excerpts: the grant text for short licences, and the standard file header for long ones.
LICENSE_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": f"{_BSD_CONDITIONS}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "BSD-4-Clause": f"{_BSD_CONDITIONS}\n{_BSD_ADVERTISING}\n{_BSD_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "GPL-1.0": _GNU_NOTICE.format("General", "1"),
    "GPL-2.0": _GNU_NOTICE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE.format("General", "3"),
    "LGPL-2.0": _GNU_NOTICE.format("Library General", "2"),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_NOTICE.format("Affero General", "3"),
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary,
for any purpose, commercial or non-commercial, and by any means.""",
    RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES = (
    *LICENSE_TEXTS.items(),
    *[(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES],
    *[
        (spdx, phrase.format(name))
        for spdx, names in NAMES.items()
        for name in (spdx, *names)
        for phrase in NOTICE_PHRASES
    ],
)
