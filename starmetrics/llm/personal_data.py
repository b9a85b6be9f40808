"""Finding and masking personal data with DataFrame expressions only.

Patterns propose spans, validators confirm them (value ranges, digit counts,
the Luhn check for cards, mod 97 for bank accounts) and words just before a
span adjust its score. E-mail and IP addresses, card numbers and international
phone numbers are accepted by pattern and validator alone; bank accounts and
national phone numbers also need a high enough score.

All patterns run in linear time on any text: repetitions are possessive where
backing off could not help, and an address is not tried again from each
character inside a run that has already failed. Most text holds no personal data,
so patterns begin with a look at the next characters that passes over it quickly,
and a text without a sign that all matches of a kind have is not searched.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmetrics.llm.batches import own_column, read_table, texts_of

#: Fewest and most digits of a card number.
CARD_DIGITS = (14, 19)
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40
#: Score from which a span is accepted.
ACCEPT_SCORE = 0.5

#: Matches whose offsets are added up together.
BLOCK_MATCHES = 256

_MAIL_NAME = r"[A-Za-z0-9._%+-]"

#: Countries by the number of characters in their bank accounts (IBAN).
ACCOUNT_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "AO|CV|GW|LY|MZ|PT|ST",
    26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD", 28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
# The length decides where an account ends: the next word can look like more of it.
_ACCOUNT = "|".join(rf"(?:{codes})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}" for size, codes in ACCOUNT_COUNTRIES.items())


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _small_parts(value: Column) -> Column:
    significant = lambda part: F.regexp_replace(part, "^0+", "")
    return F.forall(
        F.split(value, r"\."),
        lambda part: (F.length(significant(part)) <= 3)
        & (F.coalesce(significant(part).try_cast("int"), F.lit(0)) <= 255),
    )


def _card_number(value: Column) -> Column:
    return F.length(_digits(value)).between(*CARD_DIGITS) & F.call_function("luhn_check", _digits(value))


def _phone_digits(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _account_checksum(value: Column) -> Column:
    """Mod-97 check: the first four characters go last, letters count as 10 to 35."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is found, confirmed and scored."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    boost: float = 0.4
    #: Text that every match contains.
    sign: str = ""


#: In the order in which spans with the same start are listed.
KINDS = (
    Kind("email", rf"(?:(?<!{_MAIL_NAME})|\G){_MAIL_NAME}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write", sign="@"),
    Kind("ip", r"(?=[0-9])(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _small_parts, 0.6, "ip|host|server|address"),
    Kind("card", rf"[0-9](?:[\x20-]?[0-9]){{{CARD_DIGITS[0] - 1},}}+", _card_number, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _phone_digits, 0.7, "phone|tel|call|mobile|fax", sign="+"),
    Kind("iban", rf"(?=[A-Z]{{2}}[0-9]{{2}})(?<![A-Za-z0-9])(?:{_ACCOUNT})(?![A-Za-z0-9])", _account_checksum, 0.5, "iban|account|bank"),
    Kind("local_phone", r"(?=[(0-9])(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.2, "phone|tel|call|mobile|fax"),
)
#: These are accepted by pattern and validator alone.
BASE_KINDS = ("email", "ip", "card", "phone")


def _hits(text: str, kind: Kind) -> Column:
    """All matches of a kind in the column ``text``."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(kind.sign)), found).otherwise(F.array().cast("array<string>")) if kind.sign else found


def _accepted(kind: Kind, value: Column, before: Column) -> tuple[Column, Column]:
    """Whether a proposed value counts, and its score."""
    near = F.lower(before).rlike(rf"\b(?:{kind.context})")
    score = F.lit(kind.score) + F.when(near, kind.boost).otherwise(0.0)
    return kind.confirm(value) & (score >= ACCEPT_SCORE), F.least(score, F.lit(1.0))


def _before(hits: Column, gaps: Column, i: Column) -> Column:
    """The text just before match ``i``, earlier matches included."""
    gap = F.get(gaps, i)
    # Every match has two characters or more, so no more of them than this reach into the context.
    count = F.least(i, F.lit(CONTEXT_CHARS // 2))
    pieces = F.zip_with(F.slice(gaps, i - count + 1, count), F.slice(hits, i - count + 1, count), lambda g, h: F.concat(F.right(g, F.lit(CONTEXT_CHARS)), h))
    near = F.when(F.length(gap) < CONTEXT_CHARS, F.concat(F.array_join(pieces, ""), gap)).otherwise(gap)
    return F.right(near, F.lit(CONTEXT_CHARS))


def _running_starts(steps: Column) -> Column:
    """Where each match starts, from the ``gap`` before it and the ``size`` of every match.

    An array that grows by one is copied each time, so offsets are first added
    up in blocks and then over the blocks.
    """
    grown = lambda so_far, gap, size: F.struct((so_far["at"] + gap + size).alias("at"), F.array_append(so_far["starts"], so_far["at"] + gap).alias("starts"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    first = F.when(F.size(steps) > 0, F.sequence(F.lit(1), F.size(steps), F.lit(BLOCK_MATCHES))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(first, lambda k: F.aggregate(F.slice(steps, k, BLOCK_MATCHES), none, lambda so_far, x: grown(so_far, x["gap"], x["size"])))
    offsets = F.aggregate(blocks, none, lambda so_far, block: grown(so_far, F.lit(0), block["at"]), lambda so_far: so_far["starts"])
    return F.flatten(F.zip_with(blocks, offsets, lambda block, offset: F.transform(block["starts"], lambda start: start + offset)))


def _steps(hits: Column, gaps: Column) -> Column:
    """Every match with its length, that of the text between it and the match before, and its context."""
    return F.transform(
        hits,
        lambda hit, i: F.struct(F.length(F.get(gaps, i)).alias("gap"), F.length(hit).alias("size"), hit.alias("value"), _before(hits, gaps, i).alias("before")),
    )


def _spans(kind: Kind, order: int, steps: Column) -> Column:
    """Accepted spans from the matches."""
    placed = _running_starts(steps)
    scored = F.zip_with(
        steps, placed,
        lambda x, start: F.struct(
            start.alias("start"), F.lit(order).alias("kind_order"), (start + x["size"]).alias("end"), F.lit(kind.name).alias("kind"),
            _accepted(kind, x["value"], x["before"])[1].alias("score"), _accepted(kind, x["value"], x["before"])[0].alias("ok"),
        ),
    )
    return F.filter(scored, lambda s: s["ok"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All accepted spans of every text: ``doc_id`` and ``spans``.

    ``spans`` holds ``start``, ``kind_order``, ``end``, ``kind``, ``score`` and
    ``ok`` per span, ordered by start and kind; offsets count code points from
    0, the end is exclusive. Spans of one kind never overlap; a bank account or
    national phone number that overlaps another kind is left out. One row per
    input row; a null or empty text has no spans; other columns are not carried.
    """
    found = texts_of(docs, id_col, text_col)
    found = found.select("doc_id", "text", *(_hits("text", k).alias(f"hits_{k.name}") for k in KINDS))
    # Texts without a match of a kind, the large majority, are not split by it.
    found = found.select(
        "doc_id",
        *(f"hits_{k.name}" for k in KINDS),
        *(F.when(F.size(f"hits_{k.name}") > 0, F.split("text", k.pattern, -1)).otherwise(F.array().cast("array<string>")).alias(f"gaps_{k.name}") for k in KINDS),
    )
    # A column of its own: inside a lambda function the matches would be worked out again for each of them.
    found = found.select("doc_id", *(_steps(F.col(f"hits_{k.name}"), F.col(f"gaps_{k.name}")).alias(f"steps_{k.name}") for k in KINDS))
    found = found.select("doc_id", *(_spans(k, i, F.col(f"steps_{k.name}")).alias(k.name) for i, k in enumerate(KINDS)))
    found = found.select("doc_id", F.concat(*BASE_KINDS).alias("base"), *(k.name for k in KINDS if k.name not in BASE_KINDS))
    for kind in KINDS:
        if kind.name not in BASE_KINDS:
            free = F.filter(kind.name, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
            found = found.withColumn("base", F.concat("base", free))
    return found.select("doc_id", F.array_sort("base").alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the base spans and the list of all spans, one row per document."""
    spans = find_personal_data(docs)
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return spans.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every accepted span replaced by its kind in angle brackets.

    Kinds are masked one after the other in the order of ``KINDS``, so where
    two kinds overlap the earlier one wins. All columns stay; a null text stays
    null.
    """
    position = docs.columns.index(text_col)
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[position]
    masked = docs.toDF(*names)
    for kind in KINDS:
        hits = masked.withColumn("_hits", _hits(text, kind))
        split = hits.withColumn("_gaps", F.when(F.size("_hits") > 0, F.split(text, kind.pattern, -1)))
        pairs = F.transform(
            "_gaps",
            lambda gap, i: F.concat(
                gap,
                F.when(i == F.size("_hits"), "")
                .when(_accepted(kind, F.get("_hits", i), _before(F.col("_hits"), F.col("_gaps"), i))[0], f"<{kind.name.upper()}>")
                .otherwise(F.get("_hits", i)),
            ),
        )
        masked = split.withColumn(text, F.when(F.size("_hits") > 0, F.array_join(pairs, "")).otherwise(F.col(text))).drop("_hits", "_gaps")
    return masked.toDF(*docs.columns)


def personal_data_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data_report(read_table(spark, data_dir, "documents"))
