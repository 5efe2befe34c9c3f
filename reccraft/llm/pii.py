"""Personal data in text: patterns propose, checksums confirm, context weighs.

Each detector has a regular expression that proposes spans, a test that a
span must pass (octet ranges, digit counts, Luhn for card numbers, mod-97 for
IBANs) and a starting score. Words that go with the kind within
``CONTEXT`` code points of the span raise its score. Kinds whose form is
distinctive start above ``MIN_SCORE``, so context never removes them; a bare
nine-digit identity number only counts beside a word that names it.

Everything is a SQL expression, so the work stays in the JVM and needs no
shuffle. Null and empty texts have no spans.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reccraft.llm.spans import cut, in_blocks, matches, running, spans_of, with_value

MIN_SCORE = 0.5
CONTEXT = 40
_BOOST = 0.35

# Characters of an IBAN by country code.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG DJ FR GA GQ GR IT KM MC MG MR SM TD CM",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_pattern() -> str:
    """An IBAN from its start, in groups of four with or without spaces. The
    country code says where it ends; without a known length, any may do."""
    forms = []
    for length, codes in _IBAN_LENGTHS.items():
        groups, rest = divmod(length - 4, 4)
        forms.append(f"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{groups}}}"
                     + (f"\\x20?[A-Z0-9]{{{rest}}}" if rest else ""))
    known = "|".join(_IBAN_LENGTHS.values()).replace(" ", "|")
    forms.append(rf"(?!{known})[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?")
    return rf"^(?:{'|'.join(forms)})\b"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """Doubling every second digit from the right makes a multiple of ten."""
    digits = F.filter(F.split(F.reverse(_digits(value)), ""), lambda c: c != "")
    weighed = F.transform(digits, lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(weighed, F.lit(0), lambda total, d: total + d) % 10 == 0


def iban_valid(value: Column) -> Column:
    """With the first four characters moved to the end and letters read as 10
    to 35, the number leaves 1 when divided by 97."""
    code = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    characters = F.filter(F.split(moved, ""), lambda c: c != "")
    figures = F.transform(characters, lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    remainder = F.aggregate(figures, F.lit(0), lambda r, x: (r * F.when(x > 9, 100).otherwise(10) + x) % 97)
    return F.length(code).between(15, 34) & (remainder == 1)


def _is_octet(part: Column) -> Column:
    figures = F.regexp_replace(part, "^0+(?=.)", "")
    return (F.length(figures) <= 3) & (F.substr(figures, F.lit(1), F.lit(3)).cast("int") <= 255)


@dataclass(frozen=True)
class Detector:
    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    hint: str | None = None
    # Reads the whole span where ``pattern`` proposes its first characters only,
    # so that a failed proposal hides nothing that begins within it.
    whole: str | None = None


# A search that fails at the start of a run of characters fails at every later
# start in it too. Tying the start to a run's start, or to where the last match
# ended, keeps long runs linear without changing what is found.
DETECTORS = [
    Detector("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
             lambda v: F.lit(True), 0.9, "e-?mail|contact|write", "@"),
    Detector("ip", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
             lambda v: F.forall(F.split(v, r"\."), _is_octet),
             0.6, r"\bip\b|address|host|server", "."),
    Detector("card", r"[0-9](?:[\x20-]?+[0-9])++",
             lambda v: F.length(_digits(v)).between(14, 19) & luhn_valid(v),
             0.7, "card|visa|mastercard|credit|pay"),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
             lambda v: F.length(_digits(v)).between(10, 15), 0.6, "phone|tel|call|mobile|fax", "+"),
    Detector("iban", r"\b[A-Z]{2}[0-9]{2}(?=(?:\x20?[A-Z0-9]{4}){2})",
             iban_valid, 0.8, "iban|account|bank", whole=_iban_pattern()),
    Detector("identity", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
             lambda v: ~v.rlike("^(000|666|9..)|-00-|-0000$"), 0.3, r"\bssn\b|social security|identity|tax id", "-"),
]
KINDS = [d.kind for d in DETECTORS]
# More than any span that is read from its first characters.
_LONGEST = 50


def _confirmed(text: Column, blocks: Column, detector: Detector, found: Column) -> Column:
    def scored(span: Column) -> Column:
        around = F.concat_ws(" ", cut(blocks, F.greatest(span["start"] - CONTEXT, F.lit(0)), span["start"]),
                             cut(blocks, span["stop"], span["stop"] + CONTEXT))
        boost = F.when(F.lower(around).rlike(detector.context), _BOOST).otherwise(0.0)
        return F.struct(F.lit(detector.kind).alias("kind"), span["start"].alias("start"), span["stop"].alias("stop"),
                        F.least(F.lit(detector.score) + boost, F.lit(1.0)).alias("score"))

    def read(span: Column) -> Column:
        value = F.regexp_extract(cut(blocks, span["start"], span["start"] + _LONGEST), detector.whole, 0)
        return F.struct(span["start"].alias("start"), (span["start"] + F.length(value)).alias("stop"), value.alias("value"))

    spans = spans_of(text, detector.pattern, found)
    if detector.whole:
        spans = F.transform(spans, read)
    spans = F.filter(spans, lambda s: detector.confirm(s["value"]))
    return F.filter(F.transform(spans, scored), lambda s: s["score"] >= MIN_SCORE)


def personal_spans(text: Column, found: dict[str, Column]) -> Column:
    """Confirmed spans with kind and score; ``found`` has each kind's matches."""
    return with_value(in_blocks(text), lambda blocks: F.concat(*(
        _confirmed(text, blocks, d, found[d.kind]) for d in DETECTORS)))


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal") -> DataFrame:
    """Add ``into``: an array of (kind, start, stop, score) per row, by kind.

    Spans are in code points, ``stop`` exclusive; spans of different kinds may
    overlap. All other columns and rows stay as they are.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumn("_found", F.struct(*(matches(whole, d.pattern, d.hint).alias(d.kind) for d in DETECTORS)))
    return found.withColumn(into, F.when(
        F.greatest(*(F.size(f"_found.{k}") for k in KINDS)) > 0,
        personal_spans(whole, {k: F.col(f"_found.{k}") for k in KINDS})).otherwise(
            F.array().cast("array<struct<kind: string, start: int, stop: int, score: double>>"))).drop("_found")


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets.

    Of overlapping spans, the one that starts first names the replacement and
    all of their characters go.
    """
    def replaced(blocks: Column, ordered: Column, reached: Column) -> Column:
        """``reached`` is where each span and all before it have ended."""
        def piece(span: Column, i: Column) -> Column:
            begin = F.when(i > 0, F.get(reached, i - 1)).otherwise(0)
            return F.when(span["start"] >= begin, F.concat(
                cut(blocks, begin, span["start"]), F.lit("["), span["kind"], F.lit("]"))).otherwise("")

        return F.concat(F.array_join(F.transform(ordered, piece), ""),
                        cut(blocks, F.element_at(reached, -1), F.length(text)))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["stop"], s["kind"])))
    return F.when(F.size(spans) > 0, with_value(in_blocks(text), lambda blocks: with_value(in_order, lambda ordered: with_value(
        running(F.transform(ordered, lambda s: s["stop"]), F.greatest),
        lambda reached: replaced(blocks, ordered, reached))))).otherwise(text)
