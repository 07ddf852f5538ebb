"""Finds and masks personal data with built-in column functions only.

Regular expressions propose spans, validators confirm them (octets of addresses, Luhn for cards,
digit counts of phone numbers, mod-97 for IBANs), and words just before a span raise its score.

The patterns match what their plain forms in the comments match, but in linear time and without
recursion, so texts of any length are safe: possessive repeats never give back characters, and
a run of characters is tried from its first character or from the end of the last match only.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,score:double>"
CONTEXT = 40
BLOCK = 64


class Kind(NamedTuple):
    """One kind of personal data: where it can occur, what it looks like, what confirms it."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def _digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def _luhn(hit: Column) -> Column:
    """14 to 19 digits whose sum is a multiple of ten, every second from the right counted double."""
    digits = F.reverse(_digits(hit))
    value = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + (d := F.substring(digits, i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
        - F.when(d > 9, 9).otherwise(0))
    return F.when(F.length(digits).between(14, 19), value % 10 == 0).otherwise(False)


def _mod97(hit: Column) -> Column:
    """15 to 34 characters that, the first four moved to the end and letters read as 10 to 35, leave 1."""
    plain = F.regexp_replace(hit, " ", "")
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(moved)), F.lit(0),
        lambda r, i: (r * F.when((c := F.ascii(F.substring(moved, i, F.lit(1)))) > 57, 100).otherwise(10)
                      + c - F.when(c > 57, 55).otherwise(48)) % 97)
    return F.when(F.length(plain).between(15, 34), rest == 1).otherwise(False)


BASE_KINDS = (
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda hit: F.lit(True), 0.9, r"mail|contact|write|kontakt|correo|courriel"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    Kind("ip", "[0-9][.][0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda hit: hit.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?){3}\z"),
         0.6, r"\bip\b|address|host|server|login"),
    # [0-9]([\x20-]?[0-9])+
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", _luhn, 0.8, r"card|visa|master|credit|pay|karte|tarjeta|carte"),
    # \+[0-9][\x20().0-9-]+[0-9]
    Kind("phone", "[+][0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(10, 15),
         0.7, r"phone|call|tel|mobile|fax|anruf"),
)
IBAN = Kind("iban", "[A-Z][A-Z][0-9][0-9]",
            r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
            _mod97, 0.9, r"iban|account|bank|konto|cuenta|compte")
KINDS = (*BASE_KINDS, IBAN)


def _parts(text: Column, kind: Kind) -> Column:
    """Each match with the text before it; the last entry has the rest of the text and no match."""
    return F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _block_starts(blocks: Column) -> Column:
    """Position at which each block of parts starts, and where the last one ends."""
    def length(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda n, p: n + F.length(p["gap"]) + F.coalesce(F.length(p["hit"]), F.lit(0)))

    return F.aggregate(blocks, F.array(F.lit(0)), lambda starts, b: F.concat(starts, F.array(F.element_at(starts, -1) + length(b))))


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind; positions count characters, the end is exclusive.

    A list that grows by one span at a time is copied each time. Matches are therefore located in
    blocks of ``BLOCK``, which keeps the time in proportion to their number.
    """
    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        near = F.lower(F.right(part["gap"], F.lit(CONTEXT))).rlike(kind.context)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"),
                        (F.lit(kind.score) + F.when(near, (1 - kind.score) / 2).otherwise(0.0)).alias("score"))
        found = F.when(part["hit"].isNotNull() & kind.valid(part["hit"]),
                       F.concat(state["found"], F.array(span).cast(f"array<{SPAN}>"))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    found_in = lambda block, at: F.aggregate(block, F.struct(at.alias("at"), none.alias("found")), add, lambda s: s["found"])
    in_blocks = lambda parts: F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK)), lambda i: F.slice(parts, i, BLOCK))
    located = _once(_once(_parts(text, kind), in_blocks), lambda blocks: F.flatten(
        F.zip_with(blocks, F.slice(_block_starts(blocks), F.lit(1), F.size(blocks)), found_in)))
    return F.when(text.rlike(kind.hint), located).otherwise(none)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts per kind, ``base_sha256``, ``spans`` and ``scored_spans``.

    ``spans`` lists ``kind:start:end`` by start, then kind (email, ip, card, phone, iban);
    ``base_sha256`` is the SHA-256 of the same list without IBANs. ``scored_spans`` has the same
    spans as structs with a score from 0 to 1. A null text counts as empty: no spans. Other
    columns are ignored and repeated rows are searched each on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long"), *[_spans(text, k, i).alias(k.name) for i, k in enumerate(KINDS)])
    merged = found.withColumn("scored_spans", F.array_sort(F.concat(*[k.name for k in KINDS])))
    return merged.select(
        "doc_id", *[F.size(k.name).cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(_listed(F.filter("scored_spans", lambda s: s["kind"] != IBAN.name)), 256).alias("base_sha256"),
        _listed(F.col("scored_spans")).alias("spans"), F.size(IBAN.name).cast("long").alias("n_iban"), "scored_spans")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each confirmed span replaced by its kind in brackets, such as ``[EMAIL]``.

    Kinds are masked one after the other, so overlapping spans are masked once. Null texts stay
    null; all other columns are kept as they are.
    """
    def masked(text: Column, kind: Kind) -> Column:
        parts = F.transform(_parts(text, kind), lambda p: F.concat(p["gap"], F.when(
            p["hit"].isNotNull() & kind.valid(p["hit"]), f"[{kind.name.upper()}]").otherwise(F.coalesce(p["hit"], F.lit("")))))
        return F.when(text.rlike(kind.hint), F.array_join(parts, "")).otherwise(text)

    return reduce(lambda d, kind: d.withColumn(text_col, masked(F.col(text_col), kind)), KINDS, docs)
