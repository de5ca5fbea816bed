"""Reference text for common licenses and their notices, by license label."""

# Phrases that name a license. A mention matches only if all of the phrase's words appear consecutively.
PHRASES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)

_GNU_NOTICE = """
    This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version. This {work} is distributed in the hope that it will be useful, but WITHOUT
    ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.
    See the {name} for more details."""

_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution. {endorsement} THIS SOFTWARE IS
    PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED."""

_NO_ENDORSEMENT = """
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without specific prior written permission."""

_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including
    without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
    copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
    following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
    KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT."""

_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
    compliance with the License. You may obtain a copy of the License at
    http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
    software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
    CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
    permissions and limitations under the License."""

_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
    INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS."""

_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
    was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
    publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
    binary, for any purpose, commercial or non-commercial, and by any means."""

_CC0 = """
    To the extent possible under law, the author has dedicated all copyright and related and neighboring
    rights to this work to the public domain worldwide."""

_CREATIVE_COMMONS = (
    "This work is licensed under a Creative Commons {terms} 4.0 International License."
)

# Notice templates, which allow partial matches. A label can have both a long form and a one-line form.
NOTICES = (
    (
        "agpl-3.0",
        _GNU_NOTICE.format(
            work="program", name="GNU Affero General Public License", version="3"
        ),
    ),
    ("all-rights-reserved", "All rights reserved."),
    ("apache-2.0", _APACHE),
    ("apache-2.0", "Apache License, Version 2.0"),
    ("bsd-2-clause", _BSD.format(endorsement="")),
    ("bsd-3-clause", _BSD.format(endorsement=_NO_ENDORSEMENT)),
    ("cc-by-4.0", _CREATIVE_COMMONS.format(terms="Attribution")),
    ("cc-by-4.0", "CC BY 4.0"),
    ("cc-by-nc-4.0", _CREATIVE_COMMONS.format(terms="Attribution-NonCommercial")),
    ("cc-by-nc-4.0", "CC BY-NC 4.0"),
    (
        "cc-by-nc-sa-4.0",
        _CREATIVE_COMMONS.format(terms="Attribution-NonCommercial-ShareAlike"),
    ),
    ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
    ("cc-by-nd-4.0", _CREATIVE_COMMONS.format(terms="Attribution-NoDerivatives")),
    ("cc-by-nd-4.0", "CC BY-ND 4.0"),
    ("cc-by-sa-4.0", _CREATIVE_COMMONS.format(terms="Attribution-ShareAlike")),
    ("cc-by-sa-4.0", "CC BY-SA 4.0"),
    ("cc0-1.0", _CC0),
    (
        "gpl-2.0",
        _GNU_NOTICE.format(
            work="program", name="GNU General Public License", version="2"
        ),
    ),
    ("gpl-2.0", "GNU General Public License, version 2"),
    (
        "gpl-3.0",
        _GNU_NOTICE.format(
            work="program", name="GNU General Public License", version="3"
        ),
    ),
    ("gpl-3.0", "GNU General Public License, version 3"),
    ("isc", _ISC),
    (
        "lgpl-2.1",
        _GNU_NOTICE.format(
            work="library", name="GNU Lesser General Public License", version="2.1"
        ),
    ),
    (
        "lgpl-3.0",
        _GNU_NOTICE.format(
            work="library", name="GNU Lesser General Public License", version="3"
        ),
    ),
    ("mit", _MIT),
    ("mit", "under the MIT License"),
    ("mpl-2.0", _MOZILLA),
    ("unlicense", _UNLICENSE),
)
