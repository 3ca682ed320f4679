"""License wording in texts, found by templates with optional and replaceable regions.

A template is license wording with markup, as license lists publish it:
``<<beginOptional>> ... <<endOptional>>`` encloses words that may be missing, and
``<<var;name="...";original="...";match="...">>`` stands for words that the pattern ``match``
allows; ``<<var;words=N>>`` is short for up to N words of any kind. Every other word is
mandatory. A template is compiled to an automaton over words, which accepts a stretch of text only if its
mandatory words stand there exactly and in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from haulmetrics.llm.common import word_slices

# ASCII letters become lower-case, digits and all bytes beyond ASCII stay, the rest separates words.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
MARKUP = re.compile(r'<<((?:"[^"]*"|.)*?)>>', re.S)
# Characters that a pattern without an upper limit stands for.
OPEN_ENDED = 5000

# Short phrases that name a license.
PHRASES = {"mit": "MIT License", "apache": "Apache License", "gpl": "General Public License"}

# Notices and grants, with the parts that differ between uses marked.
NOTICES = {
    "mit-notice": "<<beginOptional>>released<<endOptional>> under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of <<var;words=12>> "
                 "to deal in the Software without restriction",
    "apache-2.0": "Licensed under the Apache License <<beginOptional>>Version<<endOptional>> 2.0",
    "gpl-notice": "licensed under the <<beginOptional>>terms of the<<endOptional>> GNU General Public License "
                  "<<beginOptional>>version <<var;words=2>><<endOptional>>",
    "lgpl": "GNU Lesser General Public License",
    "bsd": "Redistribution and use in source and binary forms <<beginOptional>>with or without modification"
           "<<endOptional>> are permitted",
    "mpl": "Mozilla Public License <<beginOptional>>Version<<endOptional>> <<var;words=2>>",
    "cc": "Licensed under <<beginOptional>>a Creative Commons<<endOptional>> <<beginOptional>>CC<<endOptional>> "
          "BY <<beginOptional>>NC<<endOptional>> <<beginOptional>>SA<<endOptional>> <<beginOptional>>ND<<endOptional>> "
          '<<var;name="version";original="4.0";match="1.0|2.0|2.1|2.5|3.0|4.0">>',
    "spdx": "SPDX-License-Identifier",
}

_BULLET = '<<var;name="bullet";original="1.";match=".{0,20}">> '
_HOLDER = '<<var;name="holder";original="THE COPYRIGHT HOLDERS AND CONTRIBUTORS";match=".+">>'
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: " + _BULLET + "Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. " + _BULLET + "Redistributions in binary form must reproduce "
        "the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. ")
_BSD_DISCLAIMER = (
    "THIS SOFTWARE IS PROVIDED BY " + _HOLDER + ' <<var;name="quoted";original="AS IS";match="AS IS|\'\'AS IS\'\'">> AND ANY '
    "EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL " + _HOLDER + " BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; "
    "LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN "
    "CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS "
    "SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_GPL = ('<<var;name="program";original="This program";match=".{0,100}">> is free software<<beginOptional>>:<<endOptional>> you can '
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
        "Foundation<<beginOptional>>;<<endOptional>> ")
_LATER = " of the License, or (at your option) any later version."

# Whole licenses, and the notices that long licenses ask for.
LICENSES = {
    "mit-text":
        "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        '<<var;name="software";original="this software and associated documentation files";match=".{0,200}">> (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "<<beginOptional>>(including the next paragraph)<<endOptional>> shall be included in all copies or substantial portions "
        'of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
        "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
        '<<var;name="holder";original="THE AUTHORS OR COPYRIGHT HOLDERS";match=".+">> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER '
        "LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE "
        "OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "bsd-2-clause-text": _BSD + _BSD_DISCLAIMER,
    "bsd-3-clause-text":
        _BSD + _BULLET + 'Neither the name of <<var;name="organization";original="the copyright holder";match=".+">> '
        '<<var;name="nor";original="nor";match="nor|or">> the names of its contributors may be used to endorse or promote products '
        "derived from this software without specific prior written permission. " + _BSD_DISCLAIMER,
    "isc-text":
        'Permission to use, copy, modify, <<var;name="and";original="and/or";match="and/or|and">> distribute this software for any '
        "purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
        'appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name="holder";original="THE AUTHOR";match=".+">> '
        "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. "
        'IN NO EVENT SHALL <<var;name="holder";original="THE AUTHOR";match=".+">> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR '
        "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF "
        "CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.",
    "zlib-text":
        "This software is provided 'as-is', without any express or implied warranty. In no event will the "
        '<<var;name="authors";original="authors";match="authors|author">> be held liable for any damages arising from the use of '
        "this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions: " + _BULLET + "The origin of this "
        "software must not be misrepresented; you must not claim that you wrote the original software. If you use this software "
        "in a product, an acknowledgment in the product documentation would be appreciated but is not required. " + _BULLET +
        "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. "
        + _BULLET + "This notice may not be removed or altered from any source distribution.",
    "apache-2.0-header":
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
        "License. You may obtain a copy of the License at "
        '<<var;name="address";original="http://www.apache.org/licenses/LICENSE-2.0";match="https?://www.apache.org/licenses/LICENSE-2.0">> '
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific '
        "language governing permissions and limitations under the License.",
    "gpl-2.0-or-later-notice": _GPL + "either version 2" + _LATER,
    "gpl-3.0-or-later-notice": _GPL + "either version 3" + _LATER,
    "cc-attribution-notice":
        "Creative Commons Attribution <<beginOptional>>NonCommercial<<endOptional>> <<beginOptional>>ShareAlike<<endOptional>> "
        "<<beginOptional>>NoDerivatives<<endOptional>> <<beginOptional>>NoDerivs<<endOptional>> "
        '<<var;name="version";original="4.0";match="1.0|2.0|2.1|2.5|3.0|4.0">>',
    "gpl-2.0-only-notice": _GPL + "version 2 <<beginOptional>>of the License<<endOptional>>",
}


def fold(text: str) -> list[bytes]:
    return text.encode().translate(FOLDED).split()


def _spellings(pattern: str) -> list[str]:
    """All texts that a pattern of letters, groups, ``|``, ``?`` and ``[...]`` matches."""
    tokens = re.findall(r"\\.|\[[^\]]+\]|\(\?:|.", pattern, re.S)

    def choice() -> list[str]:
        out, here = [], [""]
        while tokens and tokens[0] != ")":
            token = tokens.pop(0)
            if token == "|":
                out, here = out + here, [""]
                continue
            if token in ("(", "(?:"):
                part = choice()
                if not tokens:
                    raise ValueError(f"a group isn't closed in {pattern}")
                tokens.pop(0)
            else:
                part = list(token[1:-1]) if len(token) > 2 else [token[-1]]
            if tokens and tokens[0] == "?":
                tokens.pop(0)
                part = ["", *part]
            here = [a + b for a in here for b in part]
        return out + here

    found = choice()
    if tokens:
        raise ValueError(f"a group isn't open in {pattern}")
    return found


@dataclass
class Template:
    """The automaton of one template. State n stands before item n; the last state accepts.

    Sets of states are the bits of a number.
    """

    label: str
    items: list[bytes | None] = field(default_factory=list)  # a word, None for any word, or b"" for none
    skips: list[tuple[int, int]] = field(default_factory=list)  # a set of states, and a later state reached without a word
    size: int = 0  # words as published
    places: dict[bytes | None, int] = field(default_factory=dict)  # the states before each item

    @classmethod
    def compile(cls, label: str, wording: str) -> Template:
        made, opened = cls(label), []
        for k, part in enumerate(MARKUP.split(wording)):
            kind, _, rest = part.partition(";")
            values = {name: value.strip('"') for name, value in re.findall(r';\s*(\w+)=("[^"]*"|[^;]*)', f";{rest}")}
            if k % 2 == 0:
                made.items += fold(part)
                made.size += len(fold(part))
            elif kind == "beginOptional":
                opened.append(len(made.items))
            elif kind == "endOptional" and opened:
                made.skips.append((1 << opened.pop(), len(made.items)))
            elif kind == "var" and values.get("words", "").isdigit():
                made._any(int(values["words"]))
                made.size += int(values["words"])
            elif kind == "var" and "match" in values:
                made._replaceable(values["match"])
                made.size += len(fold(values.get("original", "")))
            else:
                raise ValueError(f"unknown markup <<{part}>> in {label}")
        if opened:
            raise ValueError(f"an optional region of {label} isn't closed")
        # All skips lead forward, so one pass in this order follows chains of them.
        made.skips.sort(key=lambda skip: skip[1])
        for state, item in enumerate(made.items):
            made.places[item] = made.places.get(item, 0) | 1 << state
        if made.reach(1) >> len(made.items):
            raise ValueError(f"{label} has no mandatory word")
        return made

    def _any(self, most: int):
        """Up to ``most`` words of any kind."""
        start, end = len(self.items), len(self.items) + most
        self.items += [None] * most
        self.skips.append(((1 << end) - (1 << start), end))

    def _replaceable(self, pattern: str):
        if wide := re.fullmatch(r"\(?\.(?:[*+]|\{\d*,?(\d+)?\})\??\)?", pattern):
            # A word has a letter and a blank at least.
            self._any((int(wide[1] or OPEN_ENDED) + 1) // 2)
            return
        if re.search(r"(?<!\\)[*+{]", pattern):
            raise ValueError(f"the pattern {pattern} of {self.label} isn't supported")
        start, ends = len(self.items), 0
        for words in sorted({tuple(fold(text)) for text in _spellings(pattern)}):
            self.skips.append((1 << start, len(self.items)))
            self.items += words
            ends |= 1 << len(self.items)
            self.items.append(b"")
        self.skips.append((ends, len(self.items)))

    def reach(self, states: int) -> int:
        """``states`` and all that follow without a word."""
        for sources, state in self.skips:
            if states & sources:
                states |= 1 << state
        return states

    def first_words(self) -> set[bytes]:
        """The words a match can start with; a replaceable region in front of them isn't part of it."""
        start = self.reach(1)
        return {item for item, places in self.places.items() if item and places & start}

    def match(self, words: list[bytes], at: int) -> int:
        """The number of words of the longest accepted stretch from ``at`` on; 0 if there is none."""
        anything, longest = self.places.get(None, 0), 0
        states = self.reach(1)
        for n, word in enumerate(words[at: at + len(self.items)], 1):
            states &= self.places.get(word, 0) | (anything if n > 1 else 0)
            if not states:
                break
            states = self.reach(states << 1)
            if states >> len(self.items):
                longest = n
        return longest


def compile_all(wordings: dict[str, str]) -> dict[bytes, list[Template]]:
    """The automata of some templates by the words that they can start with."""
    starts: dict[bytes, list[Template]] = {}
    for label, wording in wordings.items():
        template = Template.compile(label, wording)
        for word in template.first_words():
            starts.setdefault(word, []).append(template)
    return starts


def find(text: bytes | None, starts: dict[bytes, list[Template]]) -> tuple[int, list[tuple[str, int, int, float]]]:
    """A text's number of words and its matches: label, first word, words, and part of the template's words."""
    reach = max((len(t.items) for ts in starts.values() for t in ts), default=1)
    found, held, before = [], [], 0
    slices = word_slices((text or b"").translate(FOLDED))
    words = next(slices, None)
    while words is not None:
        following = next(slices, None)
        words = held + words
        # What starts near the end of a slice is looked at with the next one.
        done = len(words) if following is None else max(0, len(words) - reach)
        for at in [k for k, word in enumerate(words[:done]) if word in starts]:
            for template in starts[words[at]]:
                if n := template.match(words, at):
                    found.append((template.label, before + at, n, min(1.0, n / template.size)))
        before, held, words = before + done, words[done:], following
    return before + len(held), found


def license_matches(text: Column, wordings: dict[str, str]) -> Column:
    """A struct for each whole text: ``n_words``, and ``matches`` in text order.

    A match has ``label``, ``first_word`` (from 0), ``n_words`` and ``score``, the part of the
    template's words, replaceable ones included, that it covers. Every place is listed, also
    where templates overlap. Null and empty texts have no words and no matches.
    """
    @F.arrow_udf("n_words long, matches array<struct<label: string, first_word: long, n_words: long, score: double>>")
    def scan(texts: pa.Array) -> pa.Array:
        starts = compile_all(wordings)
        out = []
        for row in texts:
            n, found = find(row.as_py(), starts)
            out.append({"n_words": n, "matches": [
                {"label": a, "first_word": b, "n_words": c, "score": d} for a, b, c, d in found]})
        match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("score", pa.float64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("matches", pa.list_(match))]))

    return scan(text.cast("binary"))
