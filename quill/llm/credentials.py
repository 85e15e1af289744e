"""Find credentials in texts, and link parts that give access only together.

Three kinds of span count by themselves: an assigned secret (``token = ...``),
an access identifier and a long hexadecimal run.  Three weaker kinds turn up in
harmless text as well: a named account identifier, an opaque token and an
endpoint.  They are reported only where complementary parts stand within one
scope, a stretch of ``reach`` characters: an identifier next to a secret, and
an endpoint next to both or around them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("assign", "access", "hex")
#: All kinds in the order in which spans with one start are listed.
KINDS = (*BASE_KINDS, "account", "opaque", "endpoint")
IDENTIFIERS, SECRETS = {"access", "account"}, {"assign", "hex", "opaque"}
REACH = 400

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
ACCOUNT = re.compile(r"""(?:client|account|user|tenant)_?id["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.-]{6,}""",
                     re.IGNORECASE | re.ASCII)
#: Long runs that mix digits with letters of both cases, as random keys do.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
                    r"[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]{4,}""", re.ASCII)

#: Maps bytes of hexadecimal digits to one letter, all others to a blank: long runs are then quick to find.
HEX_MARKS = bytes(104 if chr(b) in "0123456789abcdef" else 32 for b in range(256))

SPANS = "array<struct<kind:string,start:int,end:int>>"


def base_spans(raw: bytes) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points for the kinds that count by themselves.

    Most texts hold none, which a look for fixed bytes shows at once; only the
    others are decoded and matched.
    """
    small = raw.lower()
    kinds = (any(word in small for word in ASSIGN_WORDS), b"AKIA" in raw, b"h" * 24 in raw.translate(HEX_MARKS))
    if not any(kinds):
        return []
    text = raw.decode()
    found = []
    if kinds[0]:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if kinds[1]:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if kinds[2]:
        found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


def _near(span: tuple, starts: list[int], ends: list[int], reach: int) -> bool:
    """True if a span ends within ``reach`` before ``span`` or starts within ``reach`` after it; both lists ascend.

    An endpoint may also hold or overlap the other span, as urls carry credentials.
    """
    if span[2] == "endpoint":  # of the spans that begin early enough, some do not end too early
        return bisect_right(starts, span[1] + reach) > bisect_left(ends, span[0] - reach)
    before, after = bisect_left(ends, span[0] - reach), bisect_left(starts, span[1])
    return before < len(ends) and ends[before] <= span[0] or after < len(starts) and starts[after] <= span[1] + reach


def linked_spans(text: str, base: list[tuple[int, int, str]], reach: int = REACH) -> list[tuple[int, int, str]]:
    """Weak spans of ``text`` that complementary parts in their scope turn into findings."""
    weak = [(*m.span(), kind) for kind, pattern in (("account", ACCOUNT), ("opaque", OPAQUE), ("endpoint", ENDPOINT))
            for m in pattern.finditer(text)]
    parts = sorted(base + weak)
    identifiers, secrets = ([p for p in parts if p[2] in kinds] for kinds in (IDENTIFIERS, SECRETS))
    if not identifiers or not secrets:
        return []
    by_identifier, by_secret = (([p[0] for p in group], sorted(p[1] for p in group)) for group in (identifiers, secrets))
    return [p for p in weak if (p[2] in IDENTIFIERS or _near(p, *by_identifier, reach))
            and (p[2] in SECRETS or _near(p, *by_secret, reach))]


def find_secrets(raw: bytes | None, reach: int = REACH) -> list[tuple[int, int, str]]:
    """All findings in one UTF-8 text, by start and then by kind."""
    base = base_spans(raw or b"")
    small = (raw or b"").lower()
    # Without a base span, only an account and an opaque token can complement each other.
    if base or b"_id" in small or b"tid" in small or b"rid" in small:
        base = base + linked_spans(raw.decode(), base, reach)
    return sorted(base, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def secret_spans(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end; code points, end exclusive) for each row of ``docs``.

    Null and empty texts have no spans; repeated rows each get their own row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(raw, reach)]
                     for raw in batch.column("text").cast(pa.binary()).to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(scan, f"doc_id bigint, spans {SPANS}")


def redact_secrets(docs: DataFrame, reach: int = REACH, mark: str = "[secret]") -> DataFrame:
    """``docs`` with ``mark`` in place of every finding in ``text``; overlapping findings become one mark.

    ``n_chars``, where there is such a column, follows the new text.  Texts
    without findings, null ones included, stay as they are.
    """
    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        def one(text):
            if text is None:
                return None
            out, done = [], 0
            for start, end, _ in find_secrets(text.encode(), reach):
                if start >= done:
                    out += [text[done:start], mark]
                done = max(done, end)
            return "".join(out) + text[done:] if out else text

        return pa.array((one(text.as_py()) for text in texts), pa.string())

    out = docs.withColumn("text", redact("text"))
    return out.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else out


def joined(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
