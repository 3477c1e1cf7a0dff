"""Licence scans: identifier tags and notice phrases by Aho-Corasick, licence expressions by shunting-yard.

One automaton holds every phrase and runs once over the words of a text. Where
it meets an identifier tag, the expression behind the tag is read from the
text itself, for example `(MIT OR GPL-2.0-only WITH Classpath-exception-2.0)`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tracklab.llm.batches import text_bytes

#: Notices that every scan looks for, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices with a licence id of their own.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license version 2 0": "apache-2.0",
    "gnu general public license version 2": "gpl-2.0",
    "gnu general public license version 3": "gpl-3.0",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
TAG_EXPRESSION = re.compile(rb"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")

#: How far a licence restricts reuse, by the start of its id; the longest start counts. Unknown ids are UNKNOWN.
RESTRICTION = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "zlib": 0.2, "apache": 0.2, "cc-by": 0.3, "cc-by-sa": 0.5,
    "mpl": 0.5, "epl": 0.5, "lgpl": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "reserved": 1.0,
}
UNKNOWN = 0.7
#: What an exception takes off the licence it is granted with.
EXCEPTION = 0.2

#: Word bytes stay, in lower case; all others become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
TOKEN = re.compile(r"\(|\)|[A-Za-z0-9.:+-]+")
BINDS = {"or": 1, "and": 2, "with": 3}


def restriction(licence: str) -> float:
    starts = [s for s in RESTRICTION if licence == s or licence.startswith((f"{s}-", f"{s}+"))]
    return RESTRICTION[max(starts, key=len)] if starts else UNKNOWN


def parse_expression(text: str) -> list[str]:
    """The licence expression at the start of text, in postfix order.

    `with` binds before `and`, `and` before `or`. Reading stops where the text
    no longer continues an expression; an operator or bracket left open there
    is dropped.
    """
    output: list[str] = []
    waiting: list[str] = []
    operand = True
    for token in (t.lower() for t in TOKEN.findall(text)):
        if operand and token == "(":
            waiting.append(token)
        elif operand and token not in BINDS and token != ")":
            output.append(token)
            operand = False
        elif not operand and token in BINDS:
            while waiting and waiting[-1] != "(" and BINDS[waiting[-1]] >= BINDS[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand = True
        elif not operand and token == ")" and "(" in waiting:
            while (top := waiting.pop()) != "(":
                output.append(top)
        else:
            break
    if operand and waiting and waiting[-1] in BINDS:
        waiting.pop()
    return output + [t for t in reversed(waiting) if t != "("]


def evaluate(postfix: list[str]) -> tuple[set[str], float | None]:
    """The licences an expression names and how far it restricts reuse.

    A choice (or) counts as its freest side, a sum (and) as its strictest; an
    exception (with) loosens its licence. No expression gives None.
    """
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token in BINDS and len(stack) >= 2:
            (right, b), (left, a) = stack.pop(), stack.pop()
            if token == "with":
                stack.append((left, max(0.0, a - EXCEPTION)))
            else:
                stack.append((left | right, min(a, b) if token == "or" else max(a, b)))
        elif token not in BINDS:
            stack.append(({token}, restriction(token)))
    return stack[-1] if stack else (set(), None)


def build_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for phrases, kind in ((BASE_PHRASES, "base"), (NOTICE_PHRASES, "notice"), ({TAG: ""}, "tag")):
        for phrase, label in phrases.items():
            automaton.add_word(f" {phrase} ", (kind, label, len(phrase) + 2))
    automaton.make_automaton()
    return automaton


def scan_text(automaton, text: bytes) -> dict:
    """Words, base notices with their places, labels and restriction of one UTF-8 text."""
    words = text.translate(WORD_BYTES).split()
    joined = b" " + b" ".join(words) + b" "
    starts: list[int] = []
    base, labels, levels = set(), set(), []
    at = word = 0
    tagged = False
    for end, (kind, label, length) in automaton.iter(joined.decode("latin-1")):
        if kind == "tag":
            tagged = True
            continue
        labels.add(label)
        levels.append(restriction(label))
        if kind == "base":
            base.add(label)
            start = end + 1 - length
            word += joined.count(b" ", at, start) if start >= at else -joined.count(b" ", start, at)
            at = start
            starts.append(word)
    if tagged:
        for match in TAG_EXPRESSION.finditer(text):
            named, level = evaluate(parse_expression(match[1].decode("utf-8", "replace")))
            labels |= named
            levels += [] if level is None else [level]
    return {
        "n_words": len(words),
        "n_base": len(starts),
        "first_word": min(starts, default=None),
        "last_word": max(starts, default=None),
        "base_labels": ",".join(sorted(base)),
        "labels": ",".join(sorted(labels)),
        "score": max(levels, default=0.0),
    }


SCAN_SCHEMA = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
])


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence findings of every whole text, one row per row of documents.

    Words are runs of ASCII letters and digits and of all other characters
    from U+0080; A-Z count as a-z. first_word and last_word are the first and
    last start of a base notice, counted in words from 0, NULL without one.
    score is the restriction of the strictest finding, 0 if there is none. A
    NULL text counts as empty; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton()
        for batch in batches:
            found = pa.RecordBatch.from_pylist([scan_text(automaton, t) for t in text_bytes(batch.column(1))], SCAN_SCHEMA)
            yield pa.record_batch([batch.column(0), *found.columns], names=[id_col, *SCAN_SCHEMA.names])

    rows = documents.select(id_col, text_col)
    id_type = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"`{id_col}` {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
