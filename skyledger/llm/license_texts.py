"""Templates for common licences: identifying phrases and the published text of their grants and notices."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text for the licence `label`. Phrases (`whole=True`) must match fully, longer texts only mostly."""

    label: str
    text: str
    whole: bool = False


PHRASES = tuple(
    LicenseTemplate(label, phrase, whole=True)
    for phrase, label in {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
        "cc by nd": "cc-by-nd",
        "cc by sa": "cc-by-sa",
        "cc by 4.0": "cc-by",
        "cc0 1.0 universal": "cc0",
        "creative commons attribution noncommercial": "cc-by-nc",
        "creative commons attribution sharealike": "cc-by-sa",
        "creative commons attribution 4.0": "cc-by",
        "gnu general public license version 2": "gpl-2",
        "gnu general public license version 3": "gpl-3",
        "gnu lesser general public license": "lgpl",
        "gnu affero general public license": "agpl",
        "gnu free documentation license": "gfdl",
        "mozilla public license version 2": "mpl-2",
        "all rights reserved": "all-rights-reserved",
    }.items()
)

_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""

_GPL = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software.
"""

_APACHE = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_MPL = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

TEMPLATES = (
    *PHRASES,
    LicenseTemplate("mit", _MIT),
    LicenseTemplate("apache-2", _APACHE),
    LicenseTemplate("bsd-2", _BSD),
    LicenseTemplate("bsd-3", _BSD + _BSD_THIRD_CLAUSE),
    LicenseTemplate("gpl-2", _GPL.format(2)),
    LicenseTemplate("gpl-3", _GPL.format(3)),
    LicenseTemplate("isc", _ISC),
    LicenseTemplate("mpl-2", _MPL),
    LicenseTemplate("unlicense", _UNLICENSE),
)
