"""Personal data in texts: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is built from Spark's own functions.  A pattern's matches come from
one scan for the matching strings and one for the text between them; the running sum of
both lengths gives the offsets, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Patterns start where a run of their first characters starts, or where the last match
#: ended, and never give characters back, so a long text takes linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
#: What every text with a match of the kind has; a cheap test before the full patterns.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]",
         "iban": "[A-Z]{2}[0-9]{2}"}
#: Words that make a span of the kind likelier when they stand shortly before it.
CONTEXT = {
    "email": r"(?i)\b(e-?mail|contact|correo|courriel|write to)\b",
    "ip": r"(?i)\b(ip|address|host|server|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(phone|call|tel|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\b",
    "iban": r"(?i)\b(iban|account|bank|konto|compte|cuenta)\b",
}
#: How sure a confirmed span is without any context.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
CONTEXT_WINDOW = 40
CONTEXT_GAIN = 0.1
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Every second digit from the right counts twice, less 9 if above 9; the sum ends in 0."""
    doubled = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def mod97_valid(iban: Column) -> Column:
    """The first four characters go last, letters count 10 to 35; the number leaves 1 divided by 97."""
    plain = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4))

    def step(left: Column, character: Column) -> Column:
        place = F.instr(F.lit(LETTERS), character)
        return F.when(character == "", left).when(place > 0, (left * 100 + place + 9) % 97).otherwise(
            (left * 10 + character.cast("int")) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def confirmed(kind: str, match: Column) -> Column:
    number = digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(number).between(13, 19) & luhn_valid(number)
    if kind == "phone":
        return F.length(number).between(9, 15)
    if kind == "iban":
        return mod97_valid(match)
    return F.lit(True)


def spans_of(kind: str, text: Column) -> Column:
    """All confirmed spans of one kind in order, as structs of kind, start, end and score."""
    pattern = PATTERNS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(found.alias("match"), F.split(text, pattern).alias("gap"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def place(state: Column, pair: Column) -> Column:
        """Move on over the gap and the match; keep the match if it is confirmed."""
        start = state["end"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["match"]), F.lit(0))
        near = F.right(pair["gap"], F.lit(CONTEXT_WINDOW)).rlike(CONTEXT[kind])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"),
                        (F.lit(PRIOR[kind]) + F.when(near, CONTEXT_GAIN).otherwise(0.0)).alias("score"))
        holds = pair["match"].isNotNull() & confirmed(kind, pair["match"])
        return F.struct(end.alias("end"), F.when(holds, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    placed = F.aggregate(pairs, F.struct(F.lit(0).alias("end"), none.alias("spans")), place)["spans"]
    return F.when(text.rlike(SIGNS[kind]), placed).otherwise(none)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """One column per kind, holding its spans, after the columns of ``docs``.

    Spans of one kind never overlap; those of different kinds may.  A null or
    empty text has none.  Offsets are code points, the end is exclusive.  The new
    columns are called spans_<kind>; columns of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({f"spans_{kind}": spans_of(kind, body) for kind in PATTERNS})


def listed(kinds) -> Column:
    """Spans as kind:start:end, joined by commas: by kind in the given order, then by start."""
    spans = F.concat(*(F.col(f"spans_{kind}") for kind in kinds))
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Where documents hold e-mail addresses, IP addresses, card, phone and account numbers."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs)
    return found.select(
        "doc_id", *(F.size(f"spans_{kind}").cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(BASE_KINDS).cast("binary"), 256).alias("base_sha256"), listed(PATTERNS).alias("spans"),
        F.size("spans_iban").cast("long").alias("n_iban"),
        F.array_max(F.transform(F.concat(*(F.col(f"spans_{kind}") for kind in PATTERNS)),
                                lambda s: s["score"])).alias("top_score"))
