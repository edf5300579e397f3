"""Texts of common licences, and the one-line notices that stand for a licence.

Long licences lie in ``licence_files``, one file for each, named by its id.
"""

from importlib.resources import files

_WARRANTY = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN
NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_MIT_TERMS = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
""" + _WARRANTY

_ISC_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE
LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_TERMS = (
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:""",
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the {holder} nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
)
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE {holders} AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE {liable} OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def _bsd(conditions: int) -> tuple[str, ...]:
    """The BSD licence with so many conditions: numbered or not, with and without its title."""
    parties = [("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT HOLDER"), ("copyright holder", "COPYRIGHT HOLDERS", "COPYRIGHT OWNER"),
               ("University", "REGENTS", "REGENTS")]
    titles = ["", f"BSD {conditions}-Clause License\n"] + ['The 3-Clause BSD License\n', '"New" BSD License\n'] * (conditions == 3)
    texts = []
    for holder, holders, liable in parties:
        for number in ("{}. ", "* "):
            items = [number.format(k) + term for k, term in enumerate(_BSD_TERMS[1 : conditions + 1], 1)]
            text = "\n".join([_BSD_TERMS[0], *items, _BSD_DISCLAIMER]).format(holder=holder, holders=holders, liable=liable)
            texts += [title + text for title in titles]
    return tuple(texts)


def _whole_texts() -> dict[str, tuple[str, ...]]:
    """The texts of ``licence_files``, each also without the advice that follows its terms."""
    found = {}
    for file in files(__package__).joinpath("licence_files").iterdir():
        text, end = file.read_text("utf-8"), "END OF TERMS AND CONDITIONS"
        terms = text.partition(end)[0]
        found[file.name.removesuffix(".txt")] = (text,) if terms == text else (text, terms, terms + end)
    return found


_NOTICES: dict[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at

            http://www.apache.org/licenses/LICENSE-2.0

        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied. See the License for the specific language governing permissions and limitations under the
        License.""",
    ),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", _MIT_TERMS, "MIT License\n" + _MIT_TERMS),
    "ISC": (
        "Licensed under the ISC License.",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""" + _ISC_DISCLAIMER,
    ),
    "0BSD": (
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted.""" + _ISC_DISCLAIMER,
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "BSD-2-Clause": _bsd(2),
    "BSD-3-Clause": _bsd(3),
}

_WHOLE = _whole_texts()
LICENCES = {name: _NOTICES.get(name, ()) + _WHOLE.get(name, ()) for name in sorted(_NOTICES.keys() | _WHOLE.keys())}
