"""Find personal identifiers in texts, also disguised ones, and redact them.

E-mail and IP addresses, card and phone numbers are found as written.  Then a few
transducers rewrite disguises: letters and digits of other scripts that look like
Latin ones, digits spelled as words, and "at" and "dot" in place of their signs.
Each rewritten character remembers its source, so what is found in the rewritten
text maps back to exact spans of the original.  Disguised finds are added to the
plain ones and never replace them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources.files import read_table

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# a match never begins within a run of digits, which keeps long runs linear
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Look-alikes of Latin letters in the Cyrillic and Greek alphabets, and the letters they pass for.
_LOOKALIKES = dict(zip("аеорсухіјѕԁһкмтнвАЕОРСУХІЈЅКМТНВ" "οναρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhkmthbAEOPCYXIJSKMTHB" "ovapABEZHIKMNOPTYX", strict=True))
#: Full-width forms of the printed ASCII characters.
_LOOKALIKES |= {chr(0xFEE0 + c): chr(c) for c in range(0x21, 0x7F)}
_LATIN = str.maketrans(_LOOKALIKES)
#: The words for 0 to 9 in English, German, French and Spanish.
_DIGITS = [words.split() for words in (
    "zero|oh one two three four five six seven eight nine",
    "null eins zwei|zwo drei vier fünf|fuenf sechs sieben acht neun",
    "zéro|zero un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)]


def _word(words: list[str]) -> str:
    """A pattern for any of ``words`` with no letter next to it."""
    return r"(?<![^\W\d_])(?:" + "|".join(words) + r")(?![^\W\d_])"


def _spelled(words: list[str]) -> tuple[re.Pattern, list[re.Pattern]]:
    """A digit word, whose group tells the digit, and the runs of such words that may be digits: any
    run, those of two words or more, and those between digits.  A number next to a mere "one" needs the last two."""
    word = _word(words)
    run = f"{word}(?:[ -]+{word})"
    inside = r"(?:(?<=[0-9])|(?<=[0-9][ ().-])|(?<=[0-9][ ().-]{2}))" + run + r"*(?=[ ().-]{0,2}[0-9])"
    return re.compile("(?i)" + "|".join(f"({w})" for w in map(_word, ([w] for w in words)))), [re.compile("(?i)" + r) for r in (run + "*", run + "+", inside)]


_SPELLED = [_spelled(words) for words in _DIGITS]
#: White space before the bracket counts from where it begins, so a long run of it is read once.
_SIGNS = re.compile(r"(?i)(?:(?<!\s)\s++)?[\[({<]\s*(?:(at)|(dot)|plus)\s*[\])}>]\s*")
#: "first dot last at host dot name".  A match without ``host`` is no address.
_BARE = re.compile(r"(?i)[a-z0-9._%+-]++(?: dot [a-z0-9._%+-]++)*+(?P<host>(?: at |@)[a-z0-9-]+(?:(?: dot |\.)[a-z0-9-]+)*(?: dot |\.)[a-z]{2,}\b)?+")
_BARE_SIGN = re.compile(r"(?i) (?:(at)|dot) ")
_ANY_DIGIT = "(?i:" + _word(sorted({w for words in _DIGITS for w in words})) + ")"
_HINT = re.compile("[" + "".join(_LOOKALIKES) + "]|" + r"[\[({<]\s*(?i:at|dot|plus)\s*[\])}>]| (?i:dot) ")
#: A digit word with another digit or digit word next to it.
_DIGIT_HINT = re.compile(f"[0-9][ ().-]*{_ANY_DIGIT}|{_ANY_DIGIT}[ ().-]*(?:[0-9]|{_ANY_DIGIT})")

Span = tuple[int, int, str]
_SPAN = T.StructType().add("kind", "string").add("start", "integer").add("end", "integer").add("plain", "boolean")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    least = 0  # the local part begins behind the last match and the last @
    for sign in re.finditer("@", text):
        at = sign.start()
        before = text[least:at]
        start = least + len(before.rstrip(_LOCAL))
        if start < at and (found := _DOMAIN.match(text, at)):
            yield start, found.end(), "email"
            least = found.end()
        else:
            least = max(least, at + 1)


def plain_spans(text: str) -> list[Span]:
    """``start, end, kind`` of the identifiers that stand in ``text`` as such."""
    spans = list(_emails(text)) if "@" in text else []
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


class Rewritten:
    """A text under rewriting; ``source[i]`` is the span of the original that character ``i`` stands for."""

    def __init__(self, text: str, source: list[tuple[int, int]] | None = None):
        self.text, self.source = text, source or [(i, i + 1) for i in range(len(text))]

    def replaced(self, matches: Iterable[re.Match], by: Callable[[re.Match], str]) -> Rewritten:
        parts, source, at = [], [], 0
        for m in matches:
            new = by(m)
            origin = self.source[m.start()][0], self.source[m.end() - 1][1]
            parts += [self.text[at : m.start()], new]
            source += self.source[at : m.start()] + [origin] * len(new)
            at = m.end()
        return Rewritten("".join([*parts, self.text[at:]]), source + self.source[at:]) if at else self

    def spans(self) -> Iterator[Span]:
        return ((self.source[a][0], self.source[b - 1][1], kind) for a, b, kind in plain_spans(self.text))


def _bare_signs(new: Rewritten) -> Iterator[re.Match]:
    """Each bare "at" and "dot" of an address.  A bare "at" needs a disguised dot behind it: "shop at example.com" is none."""
    for m in _BARE.finditer(new.text):
        host = m["host"]
        if host and (host[0] == "@" or " dot " in host.lower() or any(b - a > 1 for a, b in new.source[m.start("host") : m.end()])):
            yield from _BARE_SIGN.finditer(new.text, *m.span())


def disguised_spans(text: str) -> list[Span]:
    """``start, end, kind`` of the identifiers that only rewriting reveals."""
    if not _HINT.search(text) and not _DIGIT_HINT.search(text):
        return []
    new = Rewritten(text.translate(_LATIN))  # one character for one
    new = new.replaced(_SIGNS.finditer(new.text), lambda m: "@" if m[1] else "." if m[2] else "+")
    new = new.replaced(_bare_signs(new), lambda m: "@" if m[1] else ".")
    found = set(new.spans())
    for digit, runs in _SPELLED:
        for run in runs:
            found.update(new.replaced(run.finditer(new.text), lambda m: "".join(str(d.lastindex - 1) for d in digit.finditer(m[0]))).spans())
    # of finds of one kind within each other, the longest counts
    longest, reach = [], dict.fromkeys(KINDS, 0)
    for a, b, kind in sorted(found, key=lambda s: (s[0], -s[1])):
        if b > reach[kind]:
            longest.append((a, b, kind))
            reach[kind] = b
    return longest


def all_spans(text: str | None) -> list[dict]:
    """All identifiers by start and kind; ``plain`` marks those that stand in the text as such.
    A disguised find that overlaps a plain one is dropped."""
    if not text:
        return []
    plain = plain_spans(text)
    more = [s for s in disguised_spans(text) if not any(a < s[1] and s[0] < b for a, b, _ in plain)]
    spans = [(a, KINDS.index(k), b, True) for a, b, k in plain] + [(a, KINDS.index(k), b, False) for a, b, k in more]
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for a, k, b, p in sorted(spans)]


@F.pandas_udf(T.ArrayType(_SPAN))
def identifiers(text: pd.Series) -> pd.Series:
    """The identifiers of a text, in code points with exclusive ends; none for NULL."""
    return text.map(all_spans, na_action=None)


def _redacted(text: str | None) -> str | None:
    if not text:
        return text
    parts, at = [], 0
    for s in all_spans(text):
        if s["start"] >= at:
            parts += [text[at : s["start"]], f"<{s['kind']}>"]
        at = max(at, s["end"])
    return "".join([*parts, text[at:]])


@F.pandas_udf(T.StringType())
def redacted(text: pd.Series) -> pd.Series:
    """The text with ``<email>``, ``<ip>``, ``<card>`` or ``<phone>`` in place of identifiers."""
    return text.map(_redacted, na_action=None)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with redacted texts and, if there is such a column, their new ``n_chars``."""
    done = docs.withColumn("text", redacted("text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_identifiers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal identifiers of every document: plain ones counted by kind, and all spans."""
    found = read_table(spark, tables_dir, "documents").select("doc_id", identifiers("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["plain"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
