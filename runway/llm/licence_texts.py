"""Known licences and notices: public texts, by SPDX identifier.

Long licences lie in ``licence_files``, one file for each edition.
"""

import re
from importlib.resources import files

_END = "END OF TERMS AND CONDITIONS"
#: Addresses of the Free Software Foundation, which its licences name.
_ADDRESS = r"51\s+Franklin\s+St(?:reet)?,\s+Fifth\s+Floor,\s+Boston,\s+MA\s+02110-1301,?\s+USA"
_OTHER_ADDRESSES = ["51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "675 Mass Ave, Cambridge, MA 02139, USA"]
#: Words that differ between editions of a licence.
_EDITIONS = {"GPL-2.0-only": ("GNU Lesser General", "GNU Library General"), "GPL-3.0-only": ("licenses/why-not-lgpl", "philosophy/why-not-lgpl")}


def _full(name: str) -> list[str]:
    """The full text as it is usually copied: with the advice on how to apply it, filled in or not, and without."""
    text = files(__package__).joinpath("licence_files", f"{name}.txt").read_text("utf-8")
    texts = [text, text.replace("Copyright [yyyy]", "Copyright 2004")]
    if _END in text:
        terms = text[: text.index(_END)]
        texts += [terms, terms + _END]
    if name in _EDITIONS:
        texts += [t.replace(*_EDITIONS[name]) for t in texts]
    texts += [re.sub(_ADDRESS, address, t) for t in texts for address in _OTHER_ADDRESSES]
    return list(dict.fromkeys(texts))


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM
LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR
OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation
and/or other materials provided with the distribution.
"""

_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without
specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

#: Full texts and usual notices of each licence; of CC-BY-4.0 and CC-BY-NC-4.0 only notices.
LICENCES: dict[str, list[str]] = {
    "Apache-2.0": [_APACHE_HEADER, "Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0", *_full("Apache-2.0")],
    "BSD-2-Clause": [_BSD_CONDITIONS + _BSD_DISCLAIMER, "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": [_BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER, "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": _full("CC-BY-SA-4.0"),
    "CC0-1.0": ["SPDX-License-Identifier: CC0-1.0", *_full("CC0-1.0")],
    "GPL-2.0-only": ["SPDX-License-Identifier: GPL-2.0-only", *_full("GPL-2.0-only"), *_full("GPL-2.0-only_short"), *_full("GPL-2.0-only_web")],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-only", *_full("GPL-3.0-only"), *_full("GPL-3.0-only_short")],
    "ISC": [_ISC, "ISC License\n\n" + _ISC, "SPDX-License-Identifier: ISC"],
    "LGPL-2.0-only": ["SPDX-License-Identifier: LGPL-2.0-only", *_full("LGPL-2.0-only")],
    "LGPL-2.1-only": ["SPDX-License-Identifier: LGPL-2.1-only", *_full("LGPL-2.1-only")],
    "LGPL-3.0-only": ["SPDX-License-Identifier: LGPL-3.0-only", *_full("LGPL-3.0-only")],
    "MIT": [_MIT, "MIT License\n\n" + _MIT, "The MIT License (MIT)\n\n" + _MIT, "Released under the MIT License.", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["SPDX-License-Identifier: MPL-2.0", *_full("MPL-2.0")],
}
