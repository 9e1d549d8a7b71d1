"""Personal data, disguised or not, with exact places in the source text.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text as it stands. A
transducer then rewrites disguises (look-alike letters, wide or other digits, spelled-out digits, "at" and
"dot") and keeps, for every character it writes, the source characters that it stands for. What the same patterns
find in the rewritten text is mapped back, and joins the plain finds unless it overlaps one.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from bosun.llm.words import rows

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһԛԝАВЕКМНОРСТХІЈЅοαικνρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhqwABEKMHOPCTXIJSoaiknptuxABEZHIKMNOPTYX", strict=True))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
NUMBER = "|".join(DIGITS)
# Disguised signs of an address: in brackets or spoken.
AT = r"(?:\s*(?:\[\s*(?:at|@)\s*\]|\(\s*(?:at|@)\s*\)|\{\s*(?:at|@)\s*\})\s*|\s+at\s+)"
DOT = r"(?:\s*(?:\[\s*(?:dot|\.)\s*\]|\(\s*(?:dot|\.)\s*\)|\{\s*(?:dot|\.)\s*\})\s*|\s+dot\s+)"
SIGN = re.compile(rf"(?P<at>{AT})|(?P<dot>{DOT})", re.IGNORECASE)
# Disguises, each with a name; a match is rewritten as a whole. Each sign of an address can be plain or disguised.
# A name of 64 letters, the most there can be, has at most 32 dots. Spelled digits count from four in a row.
DISGUISE = re.compile(
    rf"""(?P<address>(?<![\w@.%+-])[\w.%+-]++(?:{DOT}[\w.%+-]++){{0,32}}+(?:@|{AT})[\w-]++(?:(?:\.|{DOT})[\w-]++)++)
    |(?P<digits>(?<!\w)(?:plus[\s-]+)?(?:{NUMBER})(?:[\s,.-]+(?:{NUMBER}|dot|point)){{3,}}(?!\w))""",
    re.IGNORECASE | re.VERBOSE,
)
# What every disguise has: a bracketed sign, the word "dot", "at" before a host, or two spelled digits in a row.
HINT = re.compile(rf"[\[({{]\s*(?:at|@|dot|\.)\s*[\])}}]|\bdot\b|\bat\s+[\w-]++\.\w|\b(?:{NUMBER})[\s,.-]+(?:{NUMBER})\b", re.IGNORECASE)
# "at" is also said of web sites and before a sentence without a space: "see us at example.com", "at noon.Then".
SITE = re.compile(
    r"(?:us|me|him|her|them|it|is|are|was|were|be|been|look|looking|available|found|hosted|located|published|posted|site|website|page|online|"
    r"here|there|more|out|up|live|now|read|see|buy|shop|order|register|apply|work|works|working|worked|met|and|or|that|this|one)\s+at\s.*"
    r"|.*\.(?![a-z]{2,}\Z|[A-Z]{2,}\Z)[^.]*",
    re.DOTALL,
)
WORD = re.compile(r"\w+|\s+|[^\w\s]+")


def simple_character(c: str) -> str:
    """The ASCII character that `c` stands for, or `c`."""
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    wide = unicodedata.normalize("NFKC", c)
    if len(wide) == 1 and wide.isascii():
        return wide
    return str(unicodedata.digit(c)) if unicodedata.category(c) == "Nd" else c


# Characters whose reading differs: look-alikes, digits of other scripts and the full-width and mathematical forms.
STRANGE = re.compile("[" + "".join(LOOKALIKES) + "٠-٩۰-۹०-९！-～﹒﹫\U0001D400-\U0001D7FF]")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    twice = str.maketrans("0123456789", "0246813579")
    both = digits[::-1][::2] + digits[::-1][1::2].translate(twice)
    return sum(map(int, both)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, sought from each @ so that long runs of letters cost nothing."""
    done = 0
    for m in HOST.finditer(text):
        begin, size = m.start(), 64
        while begin > done:  # look back in growing steps for the start of the local part
            low = max(done, m.start() - size)
            begin = low + len(text[low : m.start()]) - len(x[0] if (x := LOCAL.search(text[low : m.start()])) else "")
            if begin > low or low == done:
                break
            size *= 4
        if begin < m.start():
            done = m.end()
            yield begin, done


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of undisguised finds, by kind, then start; offsets count code points."""
    found = [("email", a, b) for a, b in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if len(m[0]) >= 13 and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append(("phone", *m.span()))
    return found


def disguised(address: str) -> bool:
    """Whether signs of the address are disguised, and it isn't likely a web site after the word "at"."""
    signs = [m[0].strip().lower() for m in SIGN.finditer(address)]
    return bool(signs) and not (signs == ["at"] and SITE.fullmatch(address))


def rewritten(text: str) -> tuple[str, list[int], list[int]] | None:
    """The text without disguises, with the source start and end of each character; None if there are none."""
    matches = [m for m in DISGUISE.finditer(text) if m["digits"] or disguised(m[0])] if HINT.search(text) else []
    if not matches and not STRANGE.search(text):
        return None
    out: list[str] = []
    starts: list[int] = []
    ends: list[int] = []

    def put(piece: str, start: int, end: int, each: bool = False) -> None:
        out.append(piece)
        starts.extend(range(start, end) if each else [start] * len(piece))
        ends.extend(range(start + 1, end + 1) if each else [end] * len(piece))

    def copy(start: int, end: int) -> None:
        put(STRANGE.sub(lambda m: simple_character(m[0]), text[start:end]), start, end, each=True)

    at = 0
    for m in matches:
        copy(at, m.start())
        at = m.end()
        if m["address"]:
            done = m.start()
            for sign in SIGN.finditer(text, m.start(), m.end()):
                copy(done, sign.start())
                put("@" if sign["at"] else ".", *sign.span())
                done = sign.end()
            copy(done, m.end())
            continue
        for w in WORD.finditer(m[0]):
            low = w[0].lower()
            put({"plus": "+", "dot": ".", "point": "."}.get(low, DIGITS.get(low, "")), m.start() + w.start(), m.start() + w.end())
    copy(at, len(text))
    return "".join(out), starts, ends


def all_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain finds, and those that only the rewritten text shows, as places in the source."""
    plain = plain_spans(text)
    if not (changed := rewritten(text)):
        return plain, []
    simple, starts, ends = changed
    taken = sorted((a, b) for _, a, b in plain)
    added: list[tuple[str, int, int]] = []
    for kind, a, b in plain_spans(simple):
        a, b = starts[a], ends[b - 1]
        if not any(x < b and a < y for x, y in taken):
            added.append((kind, a, b))
            taken.append((a, b))
    return plain, added


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and `spans`, an array of (kind, start, end, disguised) by kind, then start.

    One row for each row of `docs`; a null text is empty and has no spans. Spans of one kind don't
    overlap. `end` is exclusive; offsets count code points.
    """
    kind = docs.schema["doc_id"].dataType
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())])
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("spans", pa.list_(span))])

    def found(text: str) -> list[dict]:
        plain, added = all_spans(text)
        both = sorted([(KINDS.index(k), a, b, False) for k, a, b in plain] + [(KINDS.index(k), a, b, True) for k, a, b in added])
        return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in both]

    def search(batches):
        for block in rows(batches):
            yield pa.RecordBatch.from_pylist([{"doc_id": r["doc_id"], "spans": found(r["text"] or "")} for r in block], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {kind.simpleString()}, spans array<struct<kind: string, start: long, end: long, disguised: boolean>>")


def masked(docs: DataFrame) -> DataFrame:
    """The same rows and columns with every find in `text` replaced by its kind in brackets, like [email]."""

    def clean(text: str | None) -> str | None:
        if not text:
            return text
        plain, added = all_spans(text)
        out, at = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in plain + added):
            if end > at:
                out += [text[at:start], f"[{kind}]"] if start >= at else []  # a find that runs on from the last one is masked with it
                at = end
        return "".join([*out, text[at:]])

    @F.udf("string", useArrow=True)
    def clean_text(text: str | None) -> str | None:
        return clean(text)

    return docs.withColumn("text", clean_text("text"))
