"""Replace personal data by format-preserving pseudonyms.

Found are card numbers (13 to 19 digits with a valid Luhn check digit), phone numbers in the
North American plan, US social security numbers, IPv4 addresses, dates of the years 1900 to
2099 and e-mail addresses. Each is validated before it is touched, then permuted within its
own format by a keyed Feistel network: digits stay digits, separators stay, a card keeps a
valid check digit and a date stays a date. The permutation depends on the key and the value
alone, so equal values stay equal, and different ones different, across all documents.

An e-mail address has no fixed range to permute; it becomes a keyed hash at example.invalid.

Other numbers may stand next to a card, such as its expiry date or security code, and only
the check digit tells where the card ends. So cards are looked for first, at every place and
in every usual grouping, and the valid ones are then matched as they are written.

Everything is column expressions: a text is split at the matches and joined again.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import let

ROUNDS = 8
DAYS, DAY_PARTS = 73_049, (17, 4_297)  # 1900-01-01 to 2099-12-31, and its factors

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}+"  # names have 127 labels at most
CARD = r"(?<![\w.-])[1-9](?:[ -]?\d){12,18}(?![\w-])"  # in any grouping, as long as it goes
GROUPINGS = ((4, 4, 4, 4), (4, 6, 5), (4, 6, 4), (4, 4, 4, 4, 3), (6, 13), (8, 8), (4, 4, 5), (4, 3, 3, 3))
CARD_SHAPES = [r"\d{13,19}", *["[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in GROUPINGS]]
PHONE = r"(?<![\w.-])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}(?![\w-])"
SOCIAL = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.-])\d{1,3}(?:\.\d{1,3}){3}(?![\w-]|\.\d)"
ISO_DATE = r"(?<![\w.-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\w-])"
SLASH_DATE = r"(?<![\w./-])[01]?\d/[0-3]?\d/(?:19|20)\d\d(?![\w/-])"
KINDS = {"email": EMAIL, "date": ISO_DATE, "us_date": SLASH_DATE, "ssn": SOCIAL, "ip": ADDRESS,
         "phone": PHONE}
OTHERS = "|".join(KINDS.values())


def permute(value: Column, left: int, right: int, key: str, domain: str) -> Column:
    """A keyed permutation of 0 .. left * right - 1 by an even number of Feistel rounds.

    The value is a pair (a, b) with a < left and b < right. In turn, each half gets a hash of
    the other added, modulo its own range, which can be undone and so never joins two values.
    """
    state = F.struct(F.floor(value / F.lit(right)).cast("bigint").alias("a"),
                     F.pmod(value, F.lit(right)).cast("bigint").alias("b"))
    steps = F.array(*[F.lit(i) for i in range(ROUNDS)])

    def turn(s: Column, step: Column) -> Column:
        hashed = F.sha2(F.concat_ws("/", F.lit(key), F.lit(domain), step.cast("string"),
                                    F.when(step % 2 == 0, s["b"]).otherwise(s["a"]).cast("string")), 256)
        add = F.conv(F.substring(hashed, 1, 15), 16, 10).cast("bigint")
        return F.struct(F.when(step % 2 == 0, F.pmod(s["a"] + add, F.lit(left))).otherwise(s["a"]).alias("a"),
                        F.when(step % 2 == 0, s["b"]).otherwise(F.pmod(s["b"] + add, F.lit(right))).alias("b"))

    return F.aggregate(steps, state, turn, lambda s: s["a"] * right + s["b"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def permute_digits(digits: Column, size: int, key: str, domain: str) -> Column:
    """Permute strings of ``size`` digits, leading zeros included."""
    half = 10 ** (size // 2)
    return F.lpad(permute(digits.cast("bigint"), 10 ** (size - size // 2), half, key, domain).cast("string"), size, "0")


def _weighted(digits: Column, doubled: int) -> Column:
    """Luhn sum; from the right, places with index % 2 == ``doubled`` count twice."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(F.filter(places, lambda v: v.isNotNull()), F.lit(0), lambda s, v: s + v)


def luhn_valid(digits: Column) -> Column:
    return _weighted(digits, 1) % 10 == 0


def _into(shape: Column, digits: Column) -> Column:
    """Put ``digits`` in order where ``shape`` has digits."""
    state = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(shape, ""), state, lambda s, c: F.when(
        c.rlike(r"^\d$"), F.struct(F.concat(s["text"], F.substr(digits, s["next"], F.lit(1))).alias("text"),
                                   (s["next"] + 1).alias("next"))).otherwise(
        F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))), lambda s: s["text"])


def _card(match: Column, key: str) -> Column:
    """Permute all but the first digit and the check digit, which is computed anew."""
    digits = _digits(match)
    by_size = None
    for size in range(13, 20):
        body = permute_digits(F.substring(digits, 2, size - 2), size - 2, key, f"card{size}")
        by_size = F.when(F.length(digits) == size, body) if by_size is None else by_size.when(F.length(digits) == size, body)
    start = F.concat(F.substring(digits, 1, 1), by_size)
    check = F.pmod(-_weighted(start, 0), F.lit(10))
    return F.when(luhn_valid(digits), _into(match, F.concat(start, check.cast("string"))))


def _phone(match: Column, key: str) -> Column:
    """Permute the ten digits of the number; the country code stays."""
    digits = _digits(match)
    return _into(match, F.concat(F.when(F.length(digits) == 11, "1").otherwise(""),
                                 permute_digits(F.right(digits, F.lit(10)), 10, key, "phone")))


def _social(match: Column, key: str) -> Column:
    digits = _digits(match)
    given = ~digits.rlike(r"^(?:000|666|9)|^...00|0000$")
    return F.when(given, _into(match, permute_digits(digits, 9, key, "ssn")))


def _address(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda s, p: s * 256 + p)
    new = permute(number, 1 << 16, 1 << 16, key, "ip")
    octets = [F.pmod(F.shiftright(new, shift), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda p: p < 256), F.concat_ws(".", *octets))


def _date(match: Column, key: str, pattern: str) -> Column:
    day = F.datediff(F.try_to_date(match, pattern), F.lit("1900-01-01").cast("date"))
    moved = F.date_add(F.lit("1900-01-01").cast("date"), permute(day.cast("bigint"), *DAY_PARTS, key, "date").cast("int"))
    return F.when(day.between(0, DAYS - 1), F.date_format(moved, "yyyy-MM-dd" if pattern[0] == "y" else "MM/dd/yyyy"))


def _email(match: Column, key: str) -> Column:
    hashed = F.sha2(F.concat(F.lit(f"{key}/email/"), F.lower(match)), 256)
    return F.concat(F.lit("user"), F.substring(hashed, 1, 16), F.lit("@example.invalid"))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match; null if it fails validation."""
    makers = {"email": _email, "date": lambda m, k: _date(m, k, "yyyy-MM-dd"),
              "us_date": lambda m, k: _date(m, k, "M/d/yyyy"), "ssn": _social, "ip": _address, "phone": _phone}
    out = None
    for kind, pattern in KINDS.items():
        applies, made = match.rlike(f"^(?:{pattern})$"), makers[kind](match, key)
        out = F.when(applies, made) if out is None else out.when(applies, made)
    return out.otherwise(_card(match, key))


def _all(text: Column, pattern: Column | str, group: int = 0) -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern) if isinstance(pattern, str) else pattern, F.lit(group))
    return F.coalesce(found, F.array().cast("array<string>"))


def valid_cards(text: Column) -> Column:
    """The different card numbers of a text as written, those to be preferred first.

    Usual shapes are tried from every place, also where they overlap. Digits in any other
    grouping count as one number, unless a card of usual shape is among them.
    """
    def valid(found: Column) -> Column:
        return F.array_distinct(F.filter(found, lambda m: luhn_valid(_digits(m))))

    usual = F.flatten(F.array(*[valid(_all(text, rf"(?<![\w.-])(?=({shape})(?![\w-]))", 1)) for shape in CARD_SHAPES]))
    longest = valid(F.filter(_all(text, f"{OTHERS}|{CARD}"), lambda m: m.rlike(f"^(?:{CARD})$")))
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), let(usual, lambda cards: F.concat(cards, F.filter(
        longest, lambda m: ~F.exists(cards, lambda card: F.contains(m, card)))))).otherwise(F.array().cast("array<string>"))


def mask_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with personal data in text replaced; column n_masked counts the places.

    Null and empty texts stay as they are, with count 0. Numbers that look like personal data
    but fail validation stay. All other columns pass through, so do repeated rows; an existing
    n_masked is replaced. Give a secret ``key``, or set ``tessera.pseudonymKey`` in the session, to
    have the same pseudonyms in every run; otherwise each call draws a key that nobody knows.
    """
    key = key or docs.sparkSession.conf.get("tessera.pseudonymKey", None) or secrets.token_hex(16)
    own = "_"
    while any(c.startswith(own) for c in docs.columns):
        own += "_"
    cards, expression, found, made = (f"{own}{n}" for n in ("cards", "pattern", "found", "made"))
    pattern = F.when(F.size(cards) == 0, OTHERS).otherwise(F.concat(
        F.lit(OTHERS + r"|(?<![\w.-])(?:"), F.array_join(cards, "|"), F.lit(r")(?![\w-])")))
    pairs = F.transform(found, lambda m: F.struct(m.alias("old"), pseudonym(m, key).alias("new")))
    between = F.split("text", F.col(expression), -1)
    joined = F.array_join(F.zip_with(between, made, lambda gap, m: F.concat(
        gap, F.coalesce(m["new"], m["old"], F.lit("")))), "")
    return (docs.withColumn(cards, valid_cards(F.col("text"))).withColumn(expression, pattern)
            .withColumn(found, _all(F.col("text"), F.col(expression))).withColumn(made, pairs)
            .withColumn("n_masked", F.size(F.filter(made, lambda m: m["new"].isNotNull())).cast("bigint"))
            .withColumn("text", F.when(F.col("n_masked") > 0, joined).otherwise(F.col("text")))
            .drop(cards, expression, found, made))
