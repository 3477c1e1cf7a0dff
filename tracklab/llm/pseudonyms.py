"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

A value that passes the check of its kind is replaced by another of the same
format: a Feistel network, keyed by a secret, permutes the values of a format,
so equal values get equal pseudonyms in every document and different ones stay
apart. Card numbers keep a valid check digit, dates stay dates. Values that
fail their check are ordinary numbers and stay.

All of it is Spark expressions: texts are cut at the values, the values are
permuted, and the parts are put together again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6
#: Country codes whose national phone numbers all have the same number of digits, by that number.
PHONE_CODES = {8: "45|47|65", 9: "27|31|33|34|41|48|61|351|380|420", 10: "1|7|30|44|52|57|90|91"}
BETWEEN = "[ ().-]{0,2}"
PHONE_PLANS = "|".join(rf"(?:{codes})(?:{BETWEEN}\(0\))?(?:{BETWEEN}\d){{{n}}}" for n, codes in PHONE_CODES.items())
#: Card numbers printed in groups. None begins like a year, which tables of years do.
GROUPED_CARD = r"(?!19|20)\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})(?!\d)"
CARD_LAYOUT = rf"\d{{13,19}}(?!\d)|{GROUPED_CARD}"
#: A card number in any other grouping.
LOOSE_CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])"
#: Patterns of the kinds of values, tried in this order at each place.
PATTERNS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,64}(?![0-9A-Za-z])",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?![\d/-]|\.\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "ipv6": r"(?<![0-9A-Za-z:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{0,4}(?![0-9A-Za-z:])",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "ssn": r"(?<![\d-])(?:\d{3}-\d\d-\d{4}(?![\d-])|(?<!\d )\d{3} \d\d \d{4}(?![\d-]| \d))",
}
#: A phone number ends where the plan of its country or an unbroken number does, and only else where the digits do.
PATTERNS["phone"] = (
    rf"\+(?:(?:{PHONE_PLANS}|\d{{11,15}})(?!\d)|\d(?:(?:{BETWEEN}(?!{GROUPED_CARD}|{PATTERNS['date']}))\d){{7,14}}(?!\d))"
    r"|\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
)
#: All numbers in a row, up to a value of another kind: which of them are a card shows only by the check digit.
PATTERNS["card"] = rf"(?<!\d)(?<!\d[.])\d(?:(?:[ -](?!{'|'.join(PATTERNS.values())}))?+\d){{12,}}+"
#: None starts inside a word, which is looked at first since it rules out most places.
ANY_VALUE = f"(?<![0-9A-Za-z])(?:{'|'.join(PATTERNS.values())})"
#: Days from 1901-01-01 to 2099-12-31 are 108 times 673.
FIRST_DAY, DATE_SIDES = "1901-01-01", (108, 673)
DATE_FORMATS = {
    r"^\d{4}-": "yyyy-MM-dd", r"^\d\d\.\d\d\.": "dd.MM.yyyy", r"^\d\d/\d\d/": "MM/dd/yyyy",
    r"^(?!\d\d\.\d\d\.)\d\d?\.": "d.M.yyyy", r"^(?!\d\d/\d\d/)\d\d?/": "M/d/yyyy",
}


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed once however often use refers to it."""
    return F.transform(F.array(value), use)[0]


def _keystream(key: str, kind: str | Column, turn: Column, other: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind) if isinstance(kind, str) else kind, turn.cast("string"), other.cast("string")), 512)


def _number(hex_digits: Column) -> Column:
    return F.conv(hex_digits, 16, 10).cast("long")


def permute_number(value: Column, sides: tuple[int, int], key: str, kind: str) -> Column:
    """Permute the numbers from 0 to sides[0] * sides[1] - 1."""
    a, b = sides

    def turn(state: Column, i: Column) -> Column:
        left = (state["l"] + _number(F.substring(_keystream(key, kind, i, state["r"]), 1, 12))) % a
        right = (state["r"] + _number(F.substring(_keystream(key, kind, i, state["l"]), 1, 12))) % b
        return F.when(i % 2 == 0, F.struct(left.alias("l"), state["r"].alias("r"))).otherwise(F.struct(state["l"].alias("l"), right.alias("r")))

    start = F.struct(F.floor(value / b).cast("long").alias("l"), (value % b).cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: s["l"] * b + s["r"])


def permute_signs(value: Column, key: str, kind: str | Column, letters: int = 26) -> Column:
    """Permute digits among digits and lower-case letters among the first `letters`; other signs stay."""

    def shifted(half: Column, stream: Column) -> Column:
        return _with(stream, lambda known: signs(half, known))

    def signs(half: Column, stream: Column) -> Column:
        def sign(c: Column, i: Column) -> Column:
            by = _number(F.substr(stream, (i % 32) * 4 + 1, F.lit(4)))
            code = F.ascii(c)
            return (
                F.when(code.between(48, 57), F.char(48 + (code - 48 + by) % 10))
                .when(code.between(97, 96 + letters), F.char(97 + (code - 97 + by) % letters))
                .otherwise(c)
            )

        return F.array_join(F.transform(F.split(half, ""), sign), "")

    def turn(state: Column, i: Column) -> Column:
        left, right = shifted(state["l"], _keystream(key, kind, i, state["r"])), shifted(state["r"], _keystream(key, kind, i, state["l"]))
        return F.when(i % 2 == 0, F.struct(left.alias("l"), state["r"].alias("r"))).otherwise(F.struct(state["l"].alias("l"), right.alias("r")))

    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1, F.length(value)).alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn, lambda s: F.concat(s["l"], s["r"]))


def check_digit(payload: Column) -> Column:
    """The digit that completes a card number (Luhn)."""

    def part(c: Column, i: Column) -> Column:
        digit = F.when(c == "", 0).otherwise(F.ascii(c) - 48)
        return F.when(i % 2 == 1, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), part), F.lit(0), lambda s, d: s + d)
    return ((10 - total % 10) % 10).cast("string")


def _fill(shape: Column, signs: Column) -> Column:
    """Put signs, in turn, where shape has letters and digits, in the case of shape."""

    def step(state: Column, c: Column, known: Column) -> Column:
        new = F.substr(known, state["at"], F.lit(1))
        put = F.when(c.rlike(r"^\p{Lu}$"), F.upper(new)).otherwise(new)
        taken = c.rlike(r"^[\p{L}\p{M}\p{N}]$")
        return F.struct(F.concat(state["out"], F.when(taken, put).otherwise(c)).alias("out"), (state["at"] + taken.cast("int")).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return _with(signs, lambda known: F.aggregate(F.split(shape, ""), start, lambda s, c: step(s, c, known), lambda s: s["out"]))


def _plain(value: Column) -> Column:
    return F.regexp_replace(F.lower(value), "[^0-9a-z]", "")


def _email(v: Column, key: str) -> Column:
    """Letters beyond a to z are told apart by what the name's keystream is made of, and replaced by letters from a to z."""
    name = F.substring_index(v, "@", 1)
    signs = F.regexp_replace(F.lower(name), r"[^\p{L}\p{M}\p{N}]", "")
    plain = F.array_join(F.transform(F.split(signs, ""), lambda c: F.when(c.rlike("^[^0-9a-z]$"), F.char(97 + F.ascii(c) % 26)).otherwise(c)), "")
    kind = F.concat(F.lit("email"), F.regexp_replace(signs, "[0-9a-z]+", ""))
    return F.concat(_fill(name, permute_signs(plain, key, kind)), F.lit("@"), F.substring_index(v, "@", -1))


def _secret(v: Column, key: str) -> Column:
    return F.when(v.rlike("[0-9]") & v.rlike("[a-fA-F]"), _fill(v, permute_signs(F.lower(v), key, "secret", 6)))


def _date(v: Column, key: str) -> Column:
    found = F.lit(None).cast("string")
    for start, pattern in DATE_FORMATS.items():
        day = F.datediff(F.try_to_timestamp(v, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        new = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), permute_number(day, DATE_SIDES, key, "date").cast("int")), pattern)
        found = F.when(v.rlike(start) & day.between(0, DATE_SIDES[0] * DATE_SIDES[1] - 1), new).otherwise(found)
    return found


def _ip(v: Column, key: str) -> Column:
    parts = F.transform(F.split(v, r"\."), lambda p: p.cast("long"))
    value = F.aggregate(parts, F.lit(0).cast("long"), lambda s, p: s * 256 + p)
    octets = F.array(*map(F.lit, (1 << 24, 1 << 16, 1 << 8, 1)))
    new = _with(
        permute_number(value, (1 << 16, 1 << 16), key, "ip"),
        lambda n: F.array_join(F.transform(octets, lambda by: (F.floor(n / by) % 256).cast("string")), "."),
    )
    return F.when(F.forall(parts, lambda p: p < 256), new)


def _ssn(v: Column, key: str) -> Column:
    area, group, serial = (F.substring(v, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    value = ((area - 1 - (area > 666).cast("long")) * 99 + group - 1) * 9999 + serial - 1
    first = lambda n: F.floor(n / (99 * 9999))
    new = _with(
        permute_number(value, (898, 99 * 9999), key, "ssn"),
        lambda n: F.format_string("%03d%02d%04d", first(n) + 1 + (first(n) >= 665).cast("long"), F.floor(n / 9999) % 99 + 1, n % 9999 + 1),
    )
    return F.when(valid, _fill(v, new))


def _ipv6(v: Column, key: str) -> Column:
    """Eight groups, or at least three around a gap: a time of day has neither."""
    groups = F.size(F.filter(F.split(v, ":"), lambda g: g != ""))
    valid = (groups == 8) | (v.contains("::") & (groups >= 3) & (groups < 8))
    return F.when(valid, _fill(v, permute_signs(F.lower(_plain(v)), key, "ipv6", 6)))


def _remainder(signs: Column) -> Column:
    """A number whose letters stand for 10 to 35, divided by 97."""

    def step(state: Column, c: Column) -> Column:
        digit = F.when(c == "", F.lit(None)).when(c.rlike("^[0-9]$"), F.ascii(c) - 48).otherwise(F.ascii(c) - 87)
        return F.coalesce((state * F.when(digit > 9, 100).otherwise(10) + digit) % 97, state)

    return F.aggregate(F.split(signs, ""), F.lit(0), step)


def _iban(v: Column, key: str) -> Column:
    """The country stays, the account is permuted, and the check digits follow."""
    plain = _plain(v)
    country, account = F.substring(plain, 1, 2), F.substr(plain, F.lit(5), F.length(plain))
    new = _with(
        permute_signs(account, key, "iban"),
        lambda a: F.concat(country, F.lpad((98 - _remainder(F.concat(a, country, F.lit("00")))).cast("string"), 2, "0"), a),
    )
    return F.when(_remainder(F.concat(account, F.substring(plain, 1, 4))) == 1, _fill(v, new))


def _phone(v: Column, key: str) -> Column:
    """The country code stays: one digit for 1 and 7, else two."""
    digits = _plain(v)
    code = F.when(~v.startswith("+"), 0).when(digits.rlike("^[17]"), 1).otherwise(2)
    return _fill(v, F.concat(F.substr(digits, F.lit(1), code), permute_signs(F.substr(digits, code + 1, F.length(digits)), key, "phone")))


def _replace(text: Column, pattern: str, use: Callable[[Column], Column]) -> Column:
    """text with every match of pattern replaced by use(match)."""
    values = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), use)
    parts = F.zip_with(F.split(text, pattern, -1), values, lambda part, value: F.concat(part, F.coalesce(value, F.lit(""))))
    return F.array_join(parts, "")


def _card(v: Column, key: str) -> Column:
    """The pseudonym of one card number, NULL if its check digit is wrong."""
    digits = _plain(v)
    payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = _with(permute_signs(payload, key, "card"), lambda p: F.concat(p, check_digit(p)))
    return F.when(check_digit(payload) == F.substring(digits, -1, 1), _fill(v, new))


def _cards(row: Column, key: str) -> Column:
    """Replace the card numbers in a row of numbers: those in a usual layout wherever they begin, then others in what is left."""
    numbers = F.regexp_extract_all(row, F.lit(r"\d+[ -]?"), F.lit(0))
    layouts = F.regexp_extract_all(row, F.lit(rf"(?=({CARD_LAYOUT})?)\d+[ -]?"), F.lit(1))
    found = F.zip_with(numbers, layouts, lambda n, v: F.struct(n.alias("number"), F.length(v).alias("length"), F.when(v != "", _card(v, key)).alias("new")))

    def step(state: Column, at: Column) -> Column:
        begins = (state["covered"] == 0) & at["new"].isNotNull()
        covered = F.when(begins, at["length"]).otherwise(state["covered"])
        new = F.when(begins, F.concat(F.lit("<"), at["new"], F.lit(">"))).otherwise("")
        rest = F.substr(at["number"], covered + 1, F.length(at["number"]))
        return F.struct(F.concat(state["out"], new, rest).alias("out"), F.greatest(covered - F.length(at["number"]), F.lit(0)).alias("covered"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("covered"))
    marked = _with(found, lambda all_: F.when(F.exists(all_, lambda at: at["new"].isNotNull()), F.aggregate(all_, start, step, lambda s: s["out"])).otherwise(row))
    others = lambda v: F.when(v.startswith("<"), F.regexp_replace(v, "[<>]", "")).otherwise(F.coalesce(_card(v, key), v))
    return _with(marked, lambda text: _replace(text, f"<[^>]*>|{LOOSE_CARD}", others))


KINDS = {"email": _email, "secret": _secret, "date": _date, "ip": _ip, "ipv6": _ipv6, "iban": _iban, "ssn": _ssn, "phone": _phone, "card": _cards}


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value; a value that fails its check stays."""
    new = F.lit(None).cast("string")
    for kind, replace in reversed(KINDS.items()):
        new = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), replace(value, key)).otherwise(new)
    return F.coalesce(new, value)


def pseudonymize(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """documents with the personal values in text_col replaced, and every other column as it was.

    A NULL text stays NULL, an empty one empty. Rows are handled one by one, so
    repeated rows stay equal, and the whole text is searched whatever its length.
    """
    return documents.withColumn(text_col, _replace(F.col(text_col), ANY_VALUE, lambda v: pseudonym(v, key)))
