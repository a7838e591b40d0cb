"""Personal data: e-mail and network addresses, card and phone numbers, in plain and in disguised form.

Plain identifiers are matched in the text as it is.  Disguised ones are found
in a normalised copy that two transducers write, one after the other: the
first turns look-alike characters into plain ones, the second turns spelled
digits and spelled or bracketed "at" and "dot" into the characters they stand
for.  Each transducer remembers which source characters it replaced, so an
identifier found in the copy is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adspark.llm.batches import batch, by_bytes
from adspark.llm.secret_scan import spans_text

KINDS = ("email", "ip", "card", "phone")

# Text handled at once in a task.
SLICE_BYTES = 4 << 20

_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match always ends with a run of digits, so none can start inside one.
_ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")

# Letters of other alphabets followed by the Latin letter that they look like.
LOOK_ALIKES = ("аa вb еe кk мm нh оo рp сc тt уy хx іi јj ѕs ԁd һh ɡg ӏl АA ВB ЕE КK МM НH ОO РP СC ТT УY ХX ІI ЈJ ЅS "
               "αa οo ρp νv ιi υu ΑA ΒB ΕE ΖZ ΗH ΙI ΚK ΜM ΝN ΟO ΡP ΤT ΥY ΧX")

# The digits from zero to nine, in English, German, French and Spanish.
SPELLED_DIGITS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
AT_WORDS = ("at", "arobase", "arroba")
DOT_WORDS = ("dot", "punkt", "point", "punto")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, "@" and a dotted domain, in time linear in the text."""
    low, at = 0, text.find("@")
    while at >= 0:
        # The local part is the run of its characters that ends here and starts no earlier than the last match's end.
        start = low + len(text[low:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", at + 1)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the plain identifiers in a text, by start, then kind; kinds count along KINDS."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _ADDRESS.finditer(text):
        parts = (part.lstrip("0") for part in m[0].split("."))
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NO_DIGIT.sub("", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


@lru_cache(maxsize=1)
def look_alikes() -> tuple[list[re.Pattern], dict[int, str]]:
    """Characters that stand for a plain one: compatibility forms, foreign digits, dashes, spaces, look-alikes.

    Patterns that find any of them, and their plain characters by code point.
    """
    plain = {ord(pair[0]): pair[1] for pair in LOOK_ALIKES.split()}
    for code in (*range(0x80, 0x10000), *range(0x1D400, 0x1D800)):
        c = chr(code)
        kind = unicodedata.category(c)
        if kind == "Nd":
            plain[code] = str(unicodedata.decimal(c))
        elif kind in ("Pd", "Zs"):
            plain[code] = "-" if kind == "Pd" else " "
        elif len(form := unicodedata.normalize("NFKC", c)) == 1 and form.isascii():
            plain[code] = form
    plain |= {ord("\u3002"): ".", ord("\u2024"): "."}
    # Sets of characters are fast to search for while they stay below 0x10000; above lie the mathematical letters.
    low = "".join(chr(code) for code in plain if code < 0x10000)
    return [re.compile(f"[{low}]"), re.compile("[\U0001d400-\U0001d7ff]")], plain


class Transducer:
    """Rewrites the matches of its rules in lower-case text, leftmost first.

    A rule is a pattern and what to write for it: a text, or a function of the
    matched text.  Spaces in front of a match go with it when `closing` says so.
    Patterns start with a character or a set of them, which lets the search
    skip most of a text.
    """

    def __init__(self, rules: list):
        self.rules = rules
        # The empty group at the end of each rule tells which one matched.
        self.pattern = re.compile("|".join(f"{pattern}()" for pattern, *_ in rules))

    def rewrite(self, text: str) -> "Rewritten":
        pieces, marks, at, length = [], [], 0, 0
        for m in self.pattern.finditer(text):
            _, output, closing = self.rules[m.lastindex - 1]
            output = output if isinstance(output, str) else output(m[0])
            start = m.start()
            while closing and start > at and text[start - 1] == " ":
                start -= 1
            length += start - at
            marks.append((length, length + len(output), start, m.end()))
            pieces += (text[at:start], output)
            at, length = m.end(), length + len(output)
        return Rewritten("".join(pieces) + text[at:] if marks else text, marks)


class Rewritten:
    """A transducer's output, and where each stretch of it comes from."""

    def __init__(self, text: str, marks: list[tuple[int, int, int, int]]):
        self.text, self.marks = text, marks
        self.starts = [mark[0] for mark in marks]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters behind `text[start:end]`; a replaced stretch counts whole."""
        return self._place(start)[0], self._place(end - 1)[1]

    def _place(self, at: int) -> tuple[int, int]:
        k = bisect_right(self.starts, at) - 1
        if k < 0:
            return at, at + 1
        _, written, start, end = self.marks[k]
        return (start, end) if at < written else (end + at - written, end + at - written + 1)


@lru_cache(maxsize=1)
def spelled() -> Transducer:
    """The transducer of spelled digits and of spelled or bracketed "at" and "dot"."""
    digits = {word: str(value) for words in SPELLED_DIGITS for value, word in enumerate(words.split())}
    digit, at, dot = "|".join(sorted(digits, key=len, reverse=True)), "|".join(AT_WORDS), "|".join(DOT_WORDS)

    endings = [(c, "|".join(word[1:] for word in digits if word[0] == c)) for c in sorted({word[0] for word in digits})]

    def value(matched: str) -> str:
        return digits[matched.rstrip(" ,-")]

    return Transducer([
        ("[\u00ad\u200b-\u200f\u2060\ufeff]", "", False),
        (rf"[\[({{<] ?(?:{at}|@) ?[\])}}>] {{0,3}}", "@", True),
        (rf"[\[({{<] ?(?:{dot}|\.) ?[\])}}>] {{0,3}}", ".", True),
        # Unbracketed, "at" counts only where a spelled or bracketed dot follows the next word.
        (rf" (?:{at}) {{1,3}}(?=[a-z0-9-]++ {{0,3}}(?: |[\[({{<] ?)(?:{dot}|\.)\b)", "@", True),
        (rf" (?:{dot}) {{1,3}}(?=[a-z0-9])", ".", True),
        (rf"plus(?<!\wplus) {{1,3}}(?=[0-9]|(?:{digit})\b)", "+", False),
        # Spelled digits in a row are written as one number.
        *[(rf"{c}(?<!\w{c})(?:{rest})\b(?:[ ,-]{{1,2}}(?=(?:{digit})\b))?", value, False) for c, rest in endings],
    ])


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the normalised text shows, at their place in the source.

    One that overlaps a plain identifier of its kind is left to that one.
    """
    # The first transducer replaces characters one by one, so places stay as they are.
    patterns, replacements = look_alikes()
    odd = not text.isascii() and any(pattern.search(text) for pattern in patterns)
    unified = text.translate(replacements) if odd else text
    lower = unified.lower()
    rewritten = spelled().rewrite(lower if len(lower) == len(unified) else unified)
    if unified is text and not rewritten.marks:
        return []
    found = []
    for start, kind, end in identifiers(rewritten.text):
        start, end = rewritten.source(start, end)
        if not any(k == kind and a < end and start < b for a, k, b in plain):
            found.append((start, kind, end))
    return found


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `spans`, an array of (kind, start, end, disguised).

    Positions count code points, the end is exclusive, and spans are ordered
    by start, then kind.  Null and empty texts have no spans; repeated rows and
    repeated ids are each reported; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])

    def spans(text: str | None) -> list[dict]:
        plain = identifiers(text or "")
        both = sorted([(*s, False) for s in plain] + [(*s, True) for s in disguised(text or "", plain)])
        return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for a, k, b, d in both]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in by_bytes(batches, "text", SLICE_BYTES):
            schema = pa.schema([("id", part.schema.field("id").type), ("spans", pa.list_(span))])
            yield batch(schema, part.column("id"), [spans(t) for t in part.column("text").to_pylist()])

    found = source.mapInArrow(
        scan, f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint,disguised:boolean>>")
    return found.withColumnRenamed("id", id_col)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the plain identifiers of each kind, a digest of their places, and all spans as text."""
    plain = F.filter("spans", lambda s: ~s["disguised"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(kind).eqNullSafe)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(spans_text(plain), 256).alias("base_sha256"),
                                           spans_text(F.col("spans")).alias("spans"))
