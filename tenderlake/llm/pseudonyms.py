"""Format-preserving pseudonyms for personal data, by column expressions alone.

Finds card and bank account numbers (IBAN), telephone, social-security and Norwegian
national numbers, IP addresses, dates, e-mail addresses and access keys in texts, and
replaces each valid one by another of the same format.  The replacement is a keyed permutation (a Feistel network), so
equal values get equal pseudonyms in every document, different values different
ones, and numbers with check digits still pass them.

Dates are those in digits with a four-digit year, before or after day and month; one
that can be read as day/month/year is.  Telephone numbers are international ones with
a +, national ones with a leading 0 and separators, and ten digits grouped 3-3-4.

A number that fails its validation is no such number and stays as it is, as does
all other text.  A null text stays null.  Who holds the key can undo the pseudonyms;
keep it apart from the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters of any script, digits and the underscore, inside a character class.
LETTERS = r"\p{L}\p{M}\p{N}_"
PATTERNS = {
    "email": rf"(?<![{LETTERS}.+-])[{LETTERS}+-][{LETTERS}.+-]*@[{LETTERS}][{LETTERS}-]*(?:\.[{LETTERS}-]+)+",
    "iban": r"(?<![0-9A-Za-z])[A-Z]{2}\d\d ?[0-9A-Z]{4}(?: ?(?=[A-Z]{0,3}\d)[0-9A-Z]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
    "national": r"(?<![\w.+-])[0-3]\d[01]\d{3} ?\d{5}(?![\w-]|\.\d)",
    "secret": r"(?<![0-9A-Za-z])[0-9a-fA-F]{32,}(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?![\d]|\.\d)",
    "date": r"(?<![\d/-])(?<!\d\.)(?:"
    + "|".join(rf"(?:19|20)\d\d{s}[01]?\d{s}[0-3]?\d|[0-3]?\d{s}[0-3]?\d{s}(?:19|20)\d\d" for s in ("-", "/", r"\."))
    + r")(?![\d/-]|\.\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
    "grouped": r"(?<![\w+-])(?<!\d[.)])(?:1[ .-])?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)",
    "trunk": r"(?<![\w+-])(?<!\d[.)])(?=\(?0[1-9](?:\)?[ /.-]{0,2}\d){7,10}(?![\w-]|[ .]\d))(?:\(0\d{1,4}\)[ /-]?|0\d{1,4}[ /.-])\d{2,8}(?:[ .-]\d{2,8}){0,4}(?![\w-]|[ .]\d)",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])",
}
# All but these begin with a digit, + or (, which is looked for once.
WORDLIKE = ("email", "secret", "iban")
ANY = "|".join([*(PATTERNS[kind] for kind in WORDLIKE), "(?=[0-9+(])(?:" + "|".join(p for kind, p in PATTERNS.items() if kind not in WORDLIKE) + ")"])
ROUNDS = 8
CHUNK = 20
FIRST_DAY, DATE_SIDES = "1900-01-01", (240, 305)
# Four days in ten are up to the 12th; no row of moves ends on such days this often.
LATE_TURNS = 40
# National numbers are a day of a century, a number below 1000 and two check digits with these weights.
CENTURY_DAYS, FIRST_WEIGHTS, SECOND_WEIGHTS = 36525, (3, 7, 6, 1, 8, 9, 4, 5, 2), (5, 4, 3, 2, 7, 6, 5, 4, 3, 2)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _digest(key: str, tweak: Column, turn: Column, side: Column) -> Column:
    """A keyed pseudo-random number below 2**60."""
    mixed = F.sha2(F.concat_ws("|", F.lit(key), tweak, turn.cast("string"), side.cast("string")), 256)
    return F.conv(F.substring(mixed, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, tweak: Column) -> Column:
    """Permute pairs (left, right) with left < left_size and right < right_size."""
    start = F.struct(left.alias("x"), right.alias("y"), left_size.alias("nx"), right_size.alias("ny"))

    def turn(pair: Column, i: Column) -> Column:
        moved = F.pmod(pair["x"] + _digest(key, tweak, i, pair["y"]), pair["nx"])
        return F.struct(pair["y"].alias("x"), moved.alias("y"), pair["ny"].alias("nx"), pair["nx"].alias("ny"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permuted(characters: Column, radix: int, key: str, kind: str) -> Column:
    """Permute a string over the first ``radix`` of the characters 0-9 and a-z."""

    def chunk(part: Column, at: Column) -> Column:
        half = F.floor(F.length(part) / 2).cast("int")
        number = lambda text: F.coalesce(F.conv(F.when(text != "", text), radix, 10).cast("long"), F.lit(0).cast("long"))
        size = lambda n: F.pow(F.lit(float(radix)), n).cast("long")
        text = lambda value, n: F.when(n > 0, F.lpad(F.lower(F.conv(value.cast("string"), 10, radix)), n, "0")).otherwise("")
        left, right = F.substring(part, F.lit(1), half), F.substring(part, half + 1, F.length(part))
        rest = F.length(part) - half
        tweak = F.concat_ws("/", F.lit(kind), F.length(part).cast("string"), at.cast("string"))
        return bind(
            feistel(number(left), number(right), size(half), size(rest), key, tweak),
            lambda pair: F.concat(text(pair["x"], half), text(pair["y"], rest)),
        )

    starts = F.sequence(F.lit(1), F.greatest(F.length(characters), F.lit(1)), F.lit(CHUNK))
    return F.array_join(F.transform(starts, lambda at: bind(F.substring(characters, at, F.lit(CHUNK)), lambda part: chunk(part, at))), "")


def refilled(original: Column, kept: str, characters: Column) -> Column:
    """Put new characters in the places of those that match the class ``kept``."""
    place = lambda i: F.length(F.regexp_replace(F.substring(original, F.lit(1), i + 1), f"[^{kept}]", ""))
    each = lambda c, i: F.when(c.rlike(f"[{kept}]"), F.substring(characters, place(i), F.lit(1))).otherwise(c)
    return F.array_join(F.transform(F.split(original, ""), each), "")


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid when put after ``digits``."""
    doubled = lambda d, i: F.when((F.length(digits) - i) % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)
    values = F.transform(F.filter(F.split(digits, ""), lambda c: c != ""), lambda c: c.cast("int"))
    total = F.aggregate(F.transform(values, doubled), F.lit(0), lambda s, d: s + d)
    return ((10 - total % 10) % 10).cast("string")


def _card(found: Column, key: str) -> Column:
    def renumbered(digits: Column) -> Column:
        payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
        new = bind(permuted(payload, 10, key, "card"), lambda p: F.concat(p, check_digit(p)))
        return F.when(check_digit(payload) == F.right(digits, F.lit(1)), refilled(found, "0-9", new)).otherwise(found)

    return bind(F.regexp_replace(found, "[^0-9]", ""), renumbered)


def _digits(found: Column, fixed: Column, key: str, kind: str) -> Column:
    """Permute the digits after the first ``fixed`` characters."""
    rest = F.substring(found, fixed + 1, F.length(found))
    return F.concat(F.substring(found, F.lit(1), fixed), bind(rest, lambda r: refilled(r, "0-9", permuted(F.regexp_replace(r, "[^0-9]", ""), 10, key, kind))))


def _ip(found: Column, key: str) -> Column:
    def renumbered(parts: Column) -> Column:
        part = lambda i: F.get(parts, F.lit(i))
        size = F.lit(65536).cast("long")
        pair = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key, F.lit("ip"))
        octets = lambda p: F.concat_ws(".", *[x.cast("string") for side in ("x", "y") for x in (F.floor(p[side] / 256), p[side] % 256)])
        return F.when(F.exists(parts, lambda x: x > 255), found).otherwise(bind(pair, octets))

    return bind(F.transform(F.split(found, "\\."), lambda x: x.cast("long")), renumbered)


def _date(found: Column, key: str) -> Column:
    """Another day, with year, month and day in the same order and padded alike."""
    sides = [F.lit(n).cast("long") for n in DATE_SIDES]
    first = F.to_date(F.lit(FIRST_DAY))

    def moved(day: Column) -> Column:
        n = F.datediff(day, first).cast("long")
        pair = feistel(F.floor(n / DATE_SIDES[1]), n % DATE_SIDES[1], *sides, key, F.lit("date"))
        return bind(pair, lambda p: F.date_add(first, (p["x"] * DATE_SIDES[1] + p["y"]).cast("int")))

    def moved_late(day: Column) -> Column:
        """Move on until the day is above 12, so that it can't be read as a month."""
        again = lambda new, turn: F.when((turn > 1) & (F.day(new) > 12), new).otherwise(moved(new))
        return F.aggregate(F.sequence(F.lit(1), F.lit(LATE_TURNS)), day, again)

    def renumbered(parts: Column) -> Column:
        read = lambda *places: F.concat_ws("-", *[F.get(parts, F.lit(i)) for i in places]).try_cast("date")
        short = found.rlike(r"(?<!\d)\d(?!\d)")
        number = lambda n: F.when(short, n.cast("string")).otherwise(F.lpad(n.cast("string"), 2, "0"))
        written = lambda new, *order: bind(new, lambda d: F.array_join(F.array(*[{"y": F.year(d).cast("string"), "m": number(F.month(d)), "d": number(F.day(d))}[x] for x in order]), "-"))
        return (
            F.when(F.length(F.get(parts, F.lit(0))) == 4, F.when(read(0, 1, 2).isNotNull(), written(moved(read(0, 1, 2)), *"ymd")))
            .when(read(2, 1, 0).isNotNull(), written(moved(read(2, 1, 0)), *"dmy"))
            .when(read(2, 0, 1).isNotNull(), written(moved_late(read(2, 0, 1)), *"mdy"))
        )

    new = bind(F.split(found, "[-/.]"), renumbered)
    return F.coalesce(F.replace(new, F.lit("-"), F.regexp_extract(found, "[-/.]", 0)), found)


def _email(found: Column, key: str) -> Column:
    """The name before the @ changes; the domain stays.

    A name with letters beyond a-z becomes its permuted bytes in hexadecimal after an
    "ü", which no other name's pseudonym has.
    """
    name = F.lower(F.substring_index(found, "@", 1))
    plain = lambda n: refilled(n, "0-9a-z", permuted(F.regexp_replace(n, "[^0-9a-z]", ""), 36, key, "email"))
    wide = lambda n: F.concat(F.lit("ü"), permuted(F.lower(F.hex(F.encode(n, "UTF-8"))), 16, key, "email bytes"))
    new = bind(name, lambda n: F.when(n.rlike(r"[^\x00-\x7F]"), wide(n)).otherwise(plain(n)))
    return F.concat(new, F.lit("@"), F.substring_index(found, "@", -1))


def _remainder(account: Column) -> Column:
    """The remainder by 97 of an account number whose letters count from 10."""
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    characters = F.filter(F.split(account, ""), lambda c: c != "")
    return F.aggregate(characters, F.lit(0), lambda sum_, c: (sum_ * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)


def _iban(found: Column, key: str) -> Column:
    """Country and letters stay, all digits change."""

    def checked(country: Column, rest: Column) -> Column:
        check = F.lpad((98 - _remainder(F.concat(rest, country, F.lit("00")))).cast("string"), 2, "0")
        return refilled(found, "0-9A-Z", F.concat(country, check, rest))

    def renumbered(account: Column) -> Column:
        country, check, rest = F.left(account, F.lit(2)), F.substring(account, 3, 2), F.substring(account, F.lit(5), F.length(account))
        new = bind(refilled(rest, "0-9", permuted(F.regexp_replace(rest, "[^0-9]", ""), 10, key, "iban")), lambda x: checked(country, x))
        return F.when(_remainder(F.concat(rest, country, check)) == 1, new).otherwise(found)

    return bind(F.replace(found, F.lit(" "), F.lit("")), renumbered)


def _control(nine: Column) -> Column:
    """The check digits of a national number's first nine; null if it can have none."""

    def digit(digits: Column, weights: tuple[int, ...]) -> Column:
        return F.pmod(-sum(F.substring(digits, i + 1, 1).cast("int") * w for i, w in enumerate(weights)), F.lit(11))

    second = lambda first: bind(digit(F.concat(nine, first.cast("string")), SECOND_WEIGHTS), lambda x: F.when(x < 10, F.concat(first.cast("string"), x.cast("string"))))
    return bind(digit(nine, FIRST_WEIGHTS), lambda first: F.when(first < 10, second(first)))


def _birthday(nine: Column) -> Column:
    return F.concat_ws("-", F.concat(F.lit("20"), F.substring(nine, 5, 2)), F.substring(nine, 3, 2), F.substring(nine, 1, 2)).try_cast("date")


def is_national(found: Column) -> Column:
    """Whether the check digits and the day of a national number are right."""
    valid = lambda digits: F.coalesce((_control(F.left(digits, F.lit(9))) == F.right(digits, F.lit(2))) & _birthday(digits).isNotNull(), F.lit(False))
    return bind(F.replace(found, F.lit(" "), F.lit("")), valid)


def _national(found: Column, key: str) -> Column:
    """Another day and number, moved on until there are check digits for them."""
    first = F.to_date(F.lit("2000-01-01"))

    def moved(nine: Column) -> Column:
        day, number = F.datediff(_birthday(nine), first).cast("long"), F.substring(nine, 7, 3).cast("long")
        pair = feistel(day, number, F.lit(CENTURY_DAYS).cast("long"), F.lit(1000).cast("long"), key, F.lit("national"))
        return bind(pair, lambda p: F.concat(F.date_format(F.date_add(first, p["x"].cast("int")), "ddMMyy"), F.lpad(p["y"].cast("string"), 3, "0")))

    again = lambda nine, turn: F.when((turn > 1) & _control(nine).isNotNull(), nine).otherwise(moved(nine))
    new = F.aggregate(F.sequence(F.lit(1), F.lit(LATE_TURNS)), F.left(F.replace(found, F.lit(" "), F.lit("")), F.lit(9)), again)
    return bind(new, lambda nine: refilled(found, "0-9", F.concat(nine, _control(nine))))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one found value."""
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    lower = F.lower(found)
    cases = [
        (found.contains("@"), _email(found, key)),
        (whole("secret") & found.rlike("[A-Fa-f]"), permuted(lower, 16, key, "secret")),
        (whole("iban"), _iban(found, key)),
        (whole("national") & is_national(found), _national(found, key)),
        (whole("ip"), _ip(found, key)),
        (whole("date"), _date(found, key)),
        (found.startswith("+"), _digits(found, F.length(F.regexp_extract(found, "^\\+(?:\\d{1,3}(?=[ .(-])|\\d)", 0)), key, "phone")),
        (whole("grouped"), _digits(found, F.length(F.regexp_extract(found, "^1[ .-]", 0)), key, "phone")),
        (whole("trunk"), _digits(found, F.length(F.regexp_extract(found, "^\\(?0", 0)), key, "phone")),
        (whole("social"), _digits(found, F.lit(0), key, "social")),
        (whole("card"), _card(found, key)),
    ]
    return reduce(lambda rest, case: F.when(case[0], case[1]).otherwise(rest), reversed(cases), found)


def pseudonymised(text: Column, key: str) -> Column:
    """The text with all personal data replaced by pseudonyms."""
    values = F.transform(F.regexp_extract_all(text, F.lit(f"({ANY})"), F.lit(0)), lambda found: pseudonym(found, key))
    joined = F.zip_with(F.split(text, ANY), values, lambda before, new: F.concat(before, F.coalesce(new, F.lit(""))))
    return F.when(text.rlike(ANY), F.array_join(joined, "")).otherwise(text)
