"""Personal data in whole texts, plain or disguised, with exact source positions.

Plain e-mail addresses, IPv4 addresses, card numbers and phone numbers are found in the text as it is. A
chain of small transducers then rewrites disguises: look-alike letters and digits, invisible characters,
spelled-out digits, and "at"/"dot" in words or brackets. Every rewrite keeps an alignment to the text
before it, so that what is found in the rewritten text is reported as a span of the source.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from fuelflow.llm.shingles import small_batches

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]    # start and end (exclusive) in code points, kind

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# Runs of digits are taken whole (possessively), so that long ones cost linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for m in _DOMAIN.finditer(text):
        before = text[max(end, text.rfind("@", end, m.start()) + 1):m.start()]
        if local := len(before) - len(before.rstrip(_LOCAL)):
            end = m.end()
            yield m.start() - local, end


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly: leftmost matches per kind that pass the kind's check."""
    found = []
    if "@" in text:
        found += [(a, b, "email") for a, b in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append((*m.span(), "ip"))
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 12:
            digits = _NOT_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


# Cyrillic and Greek letters that look like Latin ones, each above the letter it imitates.
_LOOK_ALIKES = str.maketrans("асеорхуіјѕԁһќАВЕКМНОРСТХοανιρτυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                             "aceopxyijsdhkABEKMHOPCTXoavipTuABEZHIKMNOPTYX")


def _homoglyphs() -> dict[int, str]:
    """Single characters that stand for one ASCII letter, digit or sign of an identifier."""
    table = {c: s for c, s in _LOOK_ALIKES.items()}
    for start, stop in ((0x0660, 0x0970), (0x2000, 0x2500), (0xFE50, 0xFF60), (0x1D400, 0x1D800)):
        for c in range(start, stop):
            folded = unicodedata.normalize("NFKC", chr(c))
            if unicodedata.category(chr(c)) == "Nd":
                folded = str(unicodedata.digit(chr(c)))
            if len(folded) == 1 and (folded.isascii() and folded.isalnum() or folded in "@.+-_()"):
                table[c] = folded
    return {c: s if isinstance(s, str) else chr(s) for c, s in table.items()}


_HOMOGLYPHS = _homoglyphs()
_BEYOND_LATIN = re.compile(f"[{chr(min(_HOMOGLYPHS))}-{chr(max(_HOMOGLYPHS))}]")    # quick to search for
_INVISIBLE = re.compile("[­​-‏⁠-⁤﻿]+")

_DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
                "seven": "7", "eight": "8", "nine": "9"}
_DIGIT_WORD = "|".join(_DIGIT_WORDS)
# At least three digit words in a row: single ones are ordinary prose.
_SPELLED = re.compile(rf"\b(?:(?:{_DIGIT_WORD})(?:[ ,-]+|\b)){{3,}}", re.I)
_ONE_WORD = re.compile(rf"({_DIGIT_WORD})([ ,-]*)", re.I)
# "plus" and "at" are also plain words. They stand for signs only if more speaks for it: a word of contact shortly before,
# a number spelled out in digits, or a name before the "at" that is not a mere word.
_CONTACT = re.compile(r"\b(?:call|phone|tel|telephone|mobile|cell|dial|ring|text|fax|whatsapp|sms|e-?mail|mail|write|contact|reach|"
                      r"message|send|address)\b", re.I)
_NEAR = 40
_PLUS = re.compile(rf"\bplus (?=[0-9]|(?P<spelled>(?:(?:{_DIGIT_WORD})[ ,-]+){{3}}))", re.I)
_NAME = re.compile(r"(?:[0-9._%+-][A-Za-z0-9._%+-]*| dot [A-Za-z0-9]+)\Z", re.I)

_OPEN, _CLOSE = r"[ ]*[(\[{<][ ]*", r"[ ]*[)\]}>][ ]*"
_AT_SIGN = rf"{_OPEN}(?:at|@){_CLOSE}"
_DOT_SIGN = rf"{_OPEN}(?:dot|\.){_CLOSE}"
_LABEL = r"[A-Za-z0-9-]{1,63}"
# "name (at) host.tld", "name at host dot tld", "name@host dot tld": an address needs both of its signs.
_DISGUISED_ADDRESS = re.compile(
    rf"(?<=[A-Za-z0-9_%+-])(?:{_AT_SIGN}(?={_LABEL}(?:\.|{_DOT_SIGN}| dot ){_LABEL})"
    rf"|(?: at |@)(?={_LABEL}(?:{_DOT_SIGN}| dot ){_LABEL}))(?:{_LABEL}(?:\.|{_DOT_SIGN}| dot )(?={_LABEL}))+", re.I)
_DISGUISED_LOCAL = re.compile(rf"(?<=[A-Za-z0-9])(?:{_DOT_SIGN}| dot )(?=[A-Za-z0-9._%+-]{{1,64}}@)", re.I)
_DISGUISED_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{_DOT_SIGN}| dot )[0-9]{{1,3}}){{3}}(?![0-9])", re.I)
_SIGNS = re.compile(rf"({_AT_SIGN}| at )|({_DOT_SIGN}| dot )", re.I)
_MAY_DISGUISE = re.compile(r"\bdot\b|[(\[{<] ?(?:at|dot|@|\.) ?[)\]}>]", re.I)


class Aligned:
    """A rewritten text and, for every piece of it, where that piece came from in the source."""

    def __init__(self, text: str):
        self.text = text
        self.changed: list[tuple[int, int]] = []    # rewritten source spans, in order
        self._out, self._src = [0], [(0, 0, True)]   # piece starts; source start, source end, copied as is

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span behind ``text[start:end]``."""
        def piece(at: int) -> tuple[int, int, int, bool]:
            i = bisect_right(self._out, at) - 1
            return (self._out[i], *self._src[i])
        out, src, _, copied = piece(start)
        first = src + start - out if copied else src
        out, src, stop, copied = piece(end - 1)
        return first, src + end - out if copied else stop

    def rewrite(self, edits: list[tuple[int, int, str]]) -> Aligned:
        """Replace the given spans of the current text, which are in order and do not overlap."""
        if not edits:
            return self
        new = Aligned("")
        new._out, new._src = [], []
        parts, at, length = [], 0, 0

        def copy(a: int, b: int) -> None:
            nonlocal length
            i = bisect_right(self._out, a) - 1
            while a < b:
                stop = min(b, self._out[i + 1] if i + 1 < len(self._out) else b)
                src, src_end, copied = self._src[i]
                new._out.append(length)
                new._src.append((src + a - self._out[i], src_end, True) if copied else (src, src_end, False))
                parts.append(self.text[a:stop])
                length += stop - a
                a, i = stop, i + 1

        for a, b, put in edits:
            copy(at, a)
            if put:
                new._out.append(length)
                new._src.append((*self.source(a, b), False))
                parts.append(put)
                length += len(put)
            at = b
        copy(at, len(self.text))
        new.text = "".join(parts)
        if not new._out:
            new._out, new._src = [0], [(0, 0, True)]
        return new


def _spelled_edits(text: str) -> list[tuple[int, int, str]]:
    return [(run.start() + w.start(), run.start() + w.end(1) + (len(w[2]) if w.end() < len(run[0]) else 0),
             _DIGIT_WORDS[w[1].lower()])
            for run in _SPELLED.finditer(text) for w in _ONE_WORD.finditer(run[0])]


def _contact_before(text: str, at: int) -> bool:
    return _CONTACT.search(text, max(0, at - _NEAR), at) is not None


def _plus_edits(text: str) -> list[tuple[int, int, str]]:
    return [(*m.span(), "+") for m in _PLUS.finditer(text) if m["spelled"] or _contact_before(text, m.start())]


def _sign_edits(pattern: re.Pattern, text: str) -> list[tuple[int, int, str]]:
    return [(run.start() + s.start(), run.start() + s.end(), "@" if s[1] else ".")
            for run in pattern.finditer(text)
            if run[0][:4].lower() != " at " or _NAME.search(text, max(0, run.start() - _NEAR), run.start())
            or _contact_before(text, run.start())
            for s in _SIGNS.finditer(run[0])]


def normalised(text: str) -> Aligned:
    """``text`` with its disguises undone, aligned to the source."""
    if not text.isascii() and _BEYOND_LATIN.search(text):
        new = Aligned(text.translate(_HOMOGLYPHS))    # one character for one: positions stay
    else:
        new = Aligned(text)
    if not new.text.isascii():
        new = new.rewrite([(*m.span(), "") for m in _INVISIBLE.finditer(new.text)])
    new = new.rewrite(_plus_edits(new.text))
    new = new.rewrite(_spelled_edits(new.text))
    if _MAY_DISGUISE.search(new.text):
        for pattern in (_DISGUISED_ADDRESS, _DISGUISED_LOCAL, _DISGUISED_IP):
            new = new.rewrite(_sign_edits(pattern, new.text))
    return new


def find_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Plain spans, and all spans: the plain ones and those that only the normalised text shows."""
    plain = plain_spans(text)
    clear = normalised(text)
    if clear.text == text:
        return plain, plain
    covered = [(a, b) for a, b, _ in plain]
    added = []
    for a, b, kind in plain_spans(clear.text):
        a, b = clear.source(a, b)
        i = bisect_right(covered, (a, float("inf"))) - 1
        if not any(x <= a and b <= y for x, y in covered[max(0, i - len(KINDS)):i + 1]):
            added.append((a, b, kind))
    return plain, in_order(plain + added)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every stretch of personal data replaced by the kind of its first span, as in ``[EMAIL]``."""
    parts, at, open_kind = [], 0, None
    for a, b, kind in spans:
        if open_kind is None or a >= at:
            parts += [text[at:a], f"[{kind.upper()}]"]
        at, open_kind = max(at, b), kind
    return "".join(parts) + text[at:]


_COUNTS = ", ".join(f"n_{kind} long" for kind in KINDS)
REPORT_SCHEMA = f"id long, {_COUNTS}, plain_sha256 string, spans string"


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        columns: list[list] = [[] for _ in range(len(KINDS) + 2)]
        for text in batch.column("text"):
            plain, spans = find_spans(text.as_py() or "")
            kinds = [k for _, _, k in plain]
            row = (*map(kinds.count, KINDS), hashlib.sha256(written(plain).encode()).hexdigest(), written(spans))
            for column, value in zip(columns, row, strict=True):
                column.append(value)
        types = [pa.int64()] * len(KINDS) + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *map(pa.array, columns, types)],
            names=["id", *(f"n_{k}" for k in KINDS), "plain_sha256", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: one row per input row.

    Returns ``id``, the number of plainly written identifiers of each kind (``n_email``, ``n_ip``, ``n_card``,
    ``n_phone``), the SHA-256 of their list (``plain_sha256``), and ``spans``, the list of all identifiers,
    disguised ones included, as ``kind:start:end`` in order of their start. A NULL text is empty.
    """
    return docs.selectExpr(f"cast(`{id_col}` as long) as id", f"`{text_col}` as text").mapInArrow(_report, REPORT_SCHEMA)


def _mask(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, text_col):
        at = batch.schema.get_field_index(text_col)
        texts = [t if t is None else masked(t, find_spans(t)[1]) for t in (x.as_py() for x in batch.column(at))]
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows with all personal data in ``text_col`` replaced by ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``.

    NULL stays NULL; every other column passes unchanged.
    """
    return docs.mapInArrow(partial(_mask, text_col=text_col), docs.schema)
