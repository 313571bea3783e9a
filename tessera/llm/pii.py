"""Personal data in texts, found by anchors and local expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
URL schemes and cues such as ``IBAN`` or ``password=``. A small parser for
each anchor then expands to the exact boundaries and validates what it found.

Kinds, in listed order: ``email``, ``ip``, ``card`` and ``phone`` (plain forms,
leftmost and non-overlapping for each kind), then ``login`` (user and password
inside a URL), ``iban`` (after its cue, check digits valid), ``account`` (digits
after an account or social-security cue), ``access_key`` and ``password``.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import small, texts, with_columns_of, worker_cache

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "iban", "account", "access_key", "password")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#:@]+:[^\s/?#@]+(?=@[A-Za-z0-9])")
_IBAN = re.compile(r"[\s:#]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_ACCOUNT = re.compile(r"(?:\s?(?:number|no\.?|nr\.?|#))?\s?[:#=]?\s?([0-9](?:[ -]?[0-9]){5,17})(?![0-9])", re.IGNORECASE)
_ACCESS_KEY = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
_PASSWORD = re.compile(r"""\s?[:=]\s?(?:"(?P<double>[^"\n]{6,}+)"|'(?P<single>[^'\n]{6,}+)'|["']?(?P<plain>[^\s,;"'<>]{6,}))""")

#: Cues, in upper or lower case, and the kind of identifier that may follow them.
CUES = {
    "iban": "iban", "account": "account", "acct": "account", "ssn": "account", "social security": "account",
    "password": "password", "passwd": "password", "api_key": "password", "api-key": "password", "secret": "password",
    "token": "password",
}


def _automaton() -> ahocorasick.Automaton:
    kept = worker_cache("pii")
    if "anchors" not in kept:
        found = ahocorasick.Automaton()
        for sign, kind in {"@": "email", "+": "phone", "://": "login", "akia": "access_key", "asia": "access_key"}.items():
            found.add_word(sign, kind)
        for digit in "0123456789":
            found.add_word(digit, "number")
        for cue, kind in CUES.items():
            found.add_word(cue, kind)
        found.make_automaton()
        kept["anchors"] = found
    return kept["anchors"]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Whether the check digits of an international bank account number are right."""
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def find_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans ``(start, end, kind)`` by start, then kind as listed; ends are exclusive."""
    spans = []
    email = ip = card = 0  # where the next search of each kind may begin
    # İ is the one letter that becomes longer in lower case, which would shift all places after it.
    for last, kind in _automaton().iter(text.replace("İ", "i").lower()):
        after = last + 1
        if kind == "number":
            if last >= ip:
                if m := _IP.match(text, last):
                    ip = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
                        spans.append((last, ip, "ip"))
                else:
                    ip = _DIGITS.match(text, last).end()
            if last >= card:
                card = after
                if m := _CARD.match(text, last):
                    card = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and passes_luhn(digits):
                        spans.append((last, card, "card"))
        elif kind == "email":
            start = last
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < last and (m := _DOMAIN.match(text, after)):
                email = m.end()
                spans.append((start, email, "email"))
        elif kind == "phone":
            if (m := _PHONE.match(text, last)) and 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((last, m.end(), "phone"))
        elif kind == "login":
            if m := _LOGIN.match(text, after):
                spans.append((after, m.end(), "login"))
        elif kind == "access_key":
            start = last - 3
            if text[start:after].isupper() and (start == 0 or not text[start - 1].isalnum()) and (m := _ACCESS_KEY.match(text, after)):
                spans.append((start, m.end(), "access_key"))
        elif kind == "iban":
            if (m := _IBAN.match(text, after)) and passes_mod_97(m[1]):
                spans.append((*m.span(1), "iban"))
        elif m := (_ACCOUNT if kind == "account" else _PASSWORD).match(text, after):
            spans.append((*m.span(m.lastindex), kind))
    order = {kind: i for i, kind in enumerate(KINDS)}
    return sorted(set(spans), key=lambda s: (s[0], order[s[2]], s[1]))


def mask_spans(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names the whole."""
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Spans of personal data and the masked text of every document.

    Returns ``(key, spans array<struct<start, end, kind>>, masked)``, one row for
    each input row; a null text counts as empty. The key may have any type, a struct of
    the whole row too. Other columns are ignored.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def search(batches):
        for batch in small(batches):
            rows = texts(batch.column(1))
            found = [find_spans(x) for x in rows]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in f] for f in found], pa.list_(span)),
                pa.array([mask_spans(x, f) if f else x for x, f in zip(rows, found)], pa.string()),
            ], names=[key, "spans", "masked"])

    plain = docs.select(F.col(key), F.col(text).cast("string").alias("text"))
    return plain.mapInArrow(search, with_columns_of(plain, key, "spans array<struct<start:bigint,end:bigint,kind:string>>, masked string"))


def span_digest(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Counts of the plain kinds, a digest of their spans, and all spans as text."""
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    return found.select(
        key,
        *(F.size(F.array_remove(F.transform("spans", lambda s: F.when(s["kind"] == kind, s["kind"]).otherwise("")), "")).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
