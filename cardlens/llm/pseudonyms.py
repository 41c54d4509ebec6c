"""Replace personal data by format-preserving pseudonyms.

Validated values (card numbers, phone numbers, addresses, dates and so on) go through a
keyed Feistel network over their own digits and letters: a digit stays a digit, separators
stay in place, a card number keeps a valid check digit and a date stays a date. The mapping
is one to one, so equal values stay linked across documents, and nobody without the key can
go back. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: Quantifiers around groups are bounded and runs start at their first character, so a match
#: takes linear time and a bounded stack on any text.
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
IP_ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]?\d)"
DATE = r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
BANK_ACCOUNT = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
CARD = r"(?<![\d-])\d(?:[ -]?\d){12,18}(?!-?\d)"
#: Phone numbers have a country code, an area code in brackets or after a zero, or groups of
#: 3, 3 and 4 digits; other grouped digits are quantities.
PHONE = (
    r"(?<![\w+.-])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?|\(\d{2,5}\) ?|0\d{2,4}[ /-])\d{2,4}(?:[ -]?\d{2,4}){1,3})(?!\w)"
)
#: A long value with a digit, after the word that says what it is.
SECRET = r"(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\x22\x27]?\s{0,3}[=:]\s{0,3}[\x22\x27]?(?=[A-Za-z_+/-]{0,64}\d)[\w+/-]{20,}+"
ACCESS_KEY = r"(?<!\w)(?:A[KS]IA[A-Z0-9]{16}|(?:sk|pk|ghp|gho|xoxb|xoxp)[-_][\w-]{16,128})(?!\w)"
ANY = "|".join((EMAIL, IP_ADDRESS, DATE, SOCIAL_SECURITY, BANK_ACCOUNT, CARD, PHONE, SECRET, ACCESS_KEY))

#: Dates are permuted within 200 times 365 days from this one.
FIRST_DATE = "1900-01-01"


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _digest(key: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), turn.cast("string"), half.cast("string")), 256)


def _number(digest: Column, size: int) -> Column:
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long") % size


def _turns(left: Column, right: Column, change) -> Column:
    """Alternately change one half by the other; each turn can be undone, so the whole is a
    permutation."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.alias("left"), right.alias("right")),
        lambda s, turn: F.when(turn % 2 == 1, F.struct(change(s["left"], s["right"], turn, 0).alias("left"), s["right"].alias("right"))).otherwise(
            F.struct(s["left"].alias("left"), change(s["right"], s["left"], turn, 1).alias("right"))
        ),
    )


def permuted_number(value: Column, low: int, high: int, key: str) -> Column:
    """A keyed permutation of the whole numbers from 0 to ``low * high - 1``."""
    sizes = (high, low)
    change = lambda half, other, turn, side: (half + _number(_digest(key, turn, other), sizes[side])) % sizes[side]
    return _once(_turns(F.floor(value / low).cast("long"), (value % low).cast("long"), change), lambda s: s["left"] * low + s["right"])


def permuted_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts with the same kinds of characters in the same
    places: digits, small letters, capitals; anything else stays."""

    def change(half, other, turn, _):
        def shifted(digest):
            def one(char, i):
                code = F.ascii(char)
                by = F.conv(F.substr(digest, (i * 2) % 62 + 1, F.lit(2)), 16, 10).cast("int")
                kinds = ((r"[0-9]", 48, 10), (r"[a-z]", 97, 26), (r"[A-Z]", 65, 26))
                out = char
                for kind, first, n in kinds:
                    out = F.when(char.rlike(f"^{kind}$"), F.chr(F.lit(first) + (code - first + by) % n)).otherwise(out)
                return out

            return F.array_join(F.transform(F.split(half, ""), one), "")

        return _once(_digest(key, turn, other), shifted)

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _turns(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1, F.length(value)), change)
    return _once(halves, lambda s: F.concat(s["left"], s["right"]))


def _refilled(shape: Column, characters: Column) -> Column:
    """``shape`` with its letters and digits replaced in turn by ``characters``."""
    return F.aggregate(
        F.split(shape, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
        lambda s, char: F.when(
            char.rlike("^[A-Za-z0-9]$"),
            F.struct(F.concat(s["text"], F.substr(characters, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")),
        ).otherwise(F.struct(F.concat(s["text"], char).alias("text"), s["next"].alias("next"))),
        lambda s: s["text"],
    )


def _remainder(account: Column) -> Column:
    """An account number's remainder by 97, its first four characters last and letters read
    as 10 to 35. It is 1 if the check digits are right."""
    characters = F.split(F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4))), "")

    def read_on(rest, char):
        code = F.ascii(char)
        return F.when(char == "", rest).when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(characters, F.lit(0), read_on)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value, or the value itself if it is not valid."""
    compact = F.regexp_replace(value, "[^A-Za-z0-9]", "")
    is_a = lambda pattern: value.rlike(f"^(?:{pattern})$")

    def card(digits):
        body = permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
        return _once(body, lambda b: F.concat(b, F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(b, d.cast("string"))))[0].cast("string")))

    def account(old):
        country = F.substr(old, F.lit(1), F.lit(2))
        other = permuted_text(F.substr(old, F.lit(5)), key)
        return _once(other, lambda o: F.concat(country, F.lpad((98 - _remainder(F.concat(country, F.lit("00"), o))).cast("string"), 2, "0"), o))

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    address = _once(octets, lambda o: ((o[0] * 256 + o[1]) * 256 + o[2]) * 256 + o[3])
    address = _once(permuted_number(address, 65536, 65536, key), lambda n: F.concat_ws(".", *(F.floor(n / 256**i).cast("long") % 256 for i in (3, 2, 1, 0))))
    days = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DATE).cast("date"))
    other_day = F.date_add(F.lit(FIRST_DATE).cast("date"), permuted_number(days, 365, 200, key).cast("int")).cast("string")
    local = F.substring_index(value, "@", 1)
    n_digits = F.length(F.regexp_replace(value, r"\D", ""))
    return (
        F.when(value.contains("@"), F.concat(permuted_text(local, key), F.substr(value, F.length(local) + 1, F.length(value))))
        .when(is_a(IP_ADDRESS), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(value))
        .when(is_a(DATE), F.when(days.between(0, 365 * 200 - 1), other_day).otherwise(value))
        .when(is_a(CARD) & F.call_function("luhn_check", compact), _refilled(value, card(compact)))
        .when(is_a(ACCESS_KEY), F.concat(F.substr(value, F.lit(1), F.lit(4)), permuted_text(F.substr(value, F.lit(5), F.length(value)), key)))
        .when(is_a(SECRET), F.concat(F.regexp_replace(value, r"[\w+/-]+$", ""), permuted_text(F.regexp_extract(value, r"[\w+/-]+$", 0), key)))
        .when(is_a(BANK_ACCOUNT), F.when(F.length(compact).between(15, 34) & (_remainder(compact) == 1), _refilled(value, account(compact))).otherwise(value))
        .when(is_a(SOCIAL_SECURITY), _refilled(value, permuted_text(compact, key)))
        .when(is_a(PHONE) & n_digits.between(9, 15), _refilled(value, permuted_text(compact, key)))
        .otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and ``replaced_values`` (int).

    All columns are kept (but an older ``replaced_values``); only ``text`` changes. Null and empty texts stay as they are and
    count 0. ``key`` is a secret: whoever has it can undo the mapping, and it stands in the
    query plan, so keep plans and event logs as safe as the key. It must not be empty.
    """
    if not key:
        raise ValueError("the key of the pseudonyms is empty")

    def replaced(found):
        return F.transform(found, lambda value: pseudonym(value, key))

    text = F.col("text")
    found = F.when(text.rlike("[0-9@]|[ps]k[-_]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    # One pass finds the values; most texts have none and are passed through.
    both = _once(found, lambda f: F.when(F.size(f) > 0, F.struct(f.alias("old"), replaced(f).alias("new"))))
    marked = docs.select(F.struct("*").alias("row"), both.alias("values"))
    text, some = F.col("row.text"), F.col("values").isNotNull()
    whole = F.array_join(F.zip_with(F.split(text, ANY), F.col("values.new"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("values.old", "values.new", lambda a, b: a != b), lambda x: x))
    kept = [c for c in docs.columns if c != "replaced_values"]
    columns = [F.when(some, whole).otherwise(text).alias("text") if c == "text" else F.col("row")[c].alias(c) for c in kept]
    return marked.select(*columns, F.when(some, changed).otherwise(0).alias("replaced_values"))
