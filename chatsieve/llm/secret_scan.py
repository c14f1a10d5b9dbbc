"""Finding credentials in texts by known forms and by character entropy."""

from __future__ import annotations

import hashlib
import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.common import map_texts, read_table

# Spans are listed by start and then in this order.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

WINDOW = 20
# Least entropy, in bits per character, of a window whose characters are all of
# one class.  Random text of 20 characters lies well above, words and counters
# below.
CLASSES = (
    ("hexadecimal", re.compile(r"[0-9a-fA-F-]+"), 2.9),
    ("one case", re.compile(r"[0-9a-z_-]+|[0-9A-Z_-]+"), 3.6),
    ("mixed", re.compile(r".+"), 3.8),
)

# High-entropy strings that are no secrets: identifiers (UUID), numbers with their
# signs, and one repeated character.
ALLOWED = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9+/=_-]+|(.)\2*")
# Words, slugs and paths are made of these parts, joined by "-", "_" or "/": short
# numbers, and letters in the cases of words, which are one case, capitalised, or
# camel case whose parts have several letters, with at most one abbreviation.
JOINTS = re.compile(r"[-_/]")
PART = re.compile(r"""[0-9]{1,4} | [a-z]+ | [A-Z]+
    | (?:[A-Z]?[a-z]{2,})? (?:[A-Z][a-z]{2,})*+ (?:[A-Z]{2,5})? (?:[A-Z][a-z]{2,})*+""", re.VERBOSE)


def reads_as_words(text: str) -> bool:
    """True for words, slugs and paths.  Each part is looked at once."""
    first, *others = JOINTS.split(text)
    return first[:1].isalpha() and all(part and PART.fullmatch(part) for part in (first, *others))


def window_entropy(text: str, size: int = WINDOW) -> float:
    """The highest Shannon entropy, in bits per character, of any ``size``
    neighbouring characters.  Each step updates two counts."""
    counts: dict[str, int] = {}
    weighted = highest = 0.0  # sum of count * log2(count); its lowest value decides
    part = lambda n: n * math.log2(n) if n else 0.0
    lowest = math.inf
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char] = n + 1
        weighted += part(n + 1) - part(n)
        if i >= size:
            n = counts[text[i - size]]
            counts[text[i - size]] = n - 1
            weighted += part(n - 1) - part(n)
        if i >= size - 1:
            lowest = min(lowest, weighted)
    if lowest < math.inf:
        highest = math.log2(size) - lowest / size
    return highest


def looks_random(text: str) -> bool:
    """True if a string is no allowed form and as random as its class asks."""
    if ALLOWED.fullmatch(text) or reads_as_words(text):
        return False
    needed = next(least for _, form, least in CLASSES if form.fullmatch(text))
    return window_entropy(text) >= needed


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of all spans in code points, sorted; ``kind`` counts
    in ``KINDS``.  Known forms always count.  A random-looking string counts
    where none of them overlaps it."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, _, b in known):
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its numbers of known forms and all spans.

    A null text is empty and has no spans.  Repeated rows and null ids stay.
    """
    def make():
        def compute(texts):
            rows = []
            for text in texts:
                spans = find_secrets(text.decode("utf-8", "replace"))
                base = [s for s in spans if s[1] < 3]
                rows.append((*(sum(s[1] == k for s in base) for k in range(3)),
                             hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            return list(zip(*rows))
        return compute

    return map_texts(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text",
                     "n_assign long, n_access long, n_hex long, base_sha256 string, spans string", make)


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return scan(read_table(spark, folder, "documents"))


def masked(text: str, mask: str) -> str:
    """A text with every secret replaced; overlapping spans become one."""
    out, done = [], 0
    for start, _, end in find_secrets(text):
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the secrets in ``text``; all rows and columns stay.

    ``n_chars``, where the table has it, follows the new text.  A null text
    stays null.
    """
    def make():
        return lambda texts: [[masked(t.decode("utf-8", "replace"), mask) for t in texts]]

    renamed = docs.withColumn("__given", F.col("text").isNull())
    found = map_texts(renamed, "text", "__masked string", make)
    text = F.when(~F.col("__given"), F.col("__masked"))
    changed = {"text": text} | ({"n_chars": F.when(F.col("n_chars").isNotNull(), F.char_length(text))
                                 .cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*(changed.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))
