"""Surrogates for personal data.

E-mail addresses, phone and card numbers, IP addresses, keys, passwords and
named persons are replaced by invented ones of the same kind and format. A
secret key defines a one-to-one mapping within each format: the second half of
an entity is turned by a keyed hash of the first one, then the first half by a
hash of the new second one. Every letter and digit changes, different entities so have
different surrogates, and the same entity has the same surrogate in every
document, without looking any up. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relfeat.llm.quality import bind

# Forms of address with the gender they tell, and a script whose letters follow.
TITLES = {"f": ("Mrs", "Ms", "Miss", "Frau", "Mme", "Madame", "Señora", "Sra", "г-жа"),
          "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н")}
# Endings that tell the gender of a given name, by script.
ENDINGS = {"f": ("na", "на"), "m": ("ro", "ро")}
# Characters are exchanged within these sets only, any others within 16 neighbouring code points, which keeps their script.
SIGNS = ("0123456789", "abcdef", "ABCDEF", "ghijklmnopqrstuvwxyz", "GHIJKLMNOPQRSTUVWXYZ")
NAME_LETTERS = ("aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ")
_ALL_TITLES = "|".join([*TITLES["f"], *TITLES["m"]])
_PASSWORD_WORDS = "(?i:password|passwd|pwd)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "person": rf"(?:{_ALL_TITLES})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
    "ip": rf"{_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "card": r"\d{4}[ \-]?\d{4}[ \-]?\d{4}[ \-]?\d{4}(?!\d)",
    "phone": r"(?:\+\d{1,3}[ .\-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .\-]\d{3,4}[ .\-]\d{3,4}(?!\d)",
    # A mask such as **** is no secret.
    "password": rf"{_PASSWORD_WORDS}\s?[=:]\s?(?=\S*[\p{{L}}\p{{N}}])\S+",
    "key": r"(?:AKIA[0-9A-Z]{16}|[0-9A-Fa-f]{32,64})(?![0-9A-Za-z])",
}
ENTITY = r"(?<![\p{L}\p{N}._%+\-])(?:" + "|".join(PATTERNS.values()) + ")"
# A text without any of these holds no entity, which is quick to tell.
HINT = rf"[0-9@]|{_PASSWORD_WORDS}|AKIA|[A-Fa-f]{{32}}|\b(?:{_ALL_TITLES})\b"


def kind_of(entity: Column) -> Column:
    return reduce(lambda rest, k: F.when(entity.rlike(rf"^(?:{PATTERNS[k]})$"), k).otherwise(rest),
                  reversed(PATTERNS), F.lit("key"))


def canonical(entity: Column) -> Column:
    """One spelling for an entity: numbers without separators, the rest in lower case, except for passwords themselves."""
    word, country = F.regexp_extract(entity, f"^{_PASSWORD_WORDS}", 0), F.regexp_extract(entity, r"^\+\d{1,3}", 0)
    return bind(kind_of(entity), lambda kind: F.concat(kind, F.lit(":"), F.when(
        kind.isin("card", "phone"), F.concat(country, F.lit(":"), F.regexp_replace(F.substr(entity, F.length(country) + 1), r"\D", "")))
        .when(kind == "password", F.concat(F.lower(word), F.substr(entity, F.length(word) + 1))).otherwise(F.lower(entity))))


def _noise(key: str, label: str, other: Column) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(key), F.lit(label), F.lower(other)), 512)


def _byte(noise: Column, place: Column | int) -> Column:
    """A number from 0 to 255."""
    return F.conv(F.substr(noise, place % 64 * 2 + 1 if isinstance(place, Column) else F.lit(place * 2 + 1), F.lit(2)), 16, 10).cast("int")


def _turned(part: Column, noise: Column, sets: tuple[str, ...]) -> Column:
    """Exchange every character of the sets, and every one beyond ASCII, for another of its set."""
    def turn(c: Column, by: Column) -> Column:
        code = F.conv(F.hex(F.encode(c, "UTF-32")), 16, 10).cast("int")
        other = F.decode(F.unhex(F.lpad(F.hex(code.bitwiseXOR(by % 15 + 1)), 8, "0")), "UTF-32")
        out = F.when(F.octet_length(c) > 1, other).otherwise(c)
        for letters in sets:
            place = (F.instr(F.lit(letters), c) + by % (len(letters) - 1)) % len(letters)
            out = F.when(F.lit(letters).contains(c), F.substr(F.lit(letters), place + 1, F.lit(1))).otherwise(out)
        return out

    def exchanged(noise: Column) -> Column:
        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(part)), lambda k: turn(
            F.substr(part, k, F.lit(1)), _byte(noise, k))), "")

    return F.when(F.length(part) > 0, bind(noise, exchanged)).otherwise("")


def _mapped(text: Column, key: str, label: str, sets: tuple[str, ...] = SIGNS) -> Column:
    """Another text of the same format; different texts stay different, in either case of letters alike."""
    def second_half(text: Column) -> Column:
        half = F.ceil(F.length(text) / 2).cast("int")
        first, last = F.substr(text, F.lit(1), half), F.substr(text, half + 1)
        return bind(_turned(last, _noise(key, label + " last", first), sets), lambda new: F.concat(
            _turned(first, _noise(key, label + " first", new), sets), new))

    return bind(text, second_half)


def _digits_into(pattern: Column, digits: Column) -> Column:
    """Put digits in the place of the pattern's own, in order."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(pattern)), lambda k: F.when(
        F.substr(pattern, k, F.lit(1)).rlike("[0-9]"),
        F.substr(digits, F.length(F.regexp_replace(F.substr(pattern, F.lit(1), k), "[^0-9]", "")), F.lit(1)))
        .otherwise(F.substr(pattern, k, F.lit(1)))), "")


def _address(entity: Column, key: str) -> Column:
    """Another IP address, by the same two steps on its numbers."""
    parts = F.split(entity, r"\.")

    def turned(numbers: list[Column], other: Column, label: str) -> Column:
        noise = _noise(key, label, other)
        return F.concat_ws(".", *[((n.cast("int") + 1 + _byte(noise, k) % 255) % 256).cast("string") for k, n in enumerate(numbers)])

    return bind(turned([parts[2], parts[3]], F.concat_ws(".", parts[0], parts[1]), "ip last"), lambda new: F.concat_ws(
        ".", turned([parts[0], parts[1]], new, "ip first"), new))


def _name(entity: Column, key: str) -> Column:
    """A person of the gender that the title tells, in the script of the entity. Each surname has one surrogate, with and without given names."""
    title = F.regexp_extract(entity, rf"^(?:{_ALL_TITLES})\.? ", 0)
    female = entity.rlike(rf"^(?:{'|'.join(TITLES['f'])})\b").cast("int")
    names = F.split(F.substr(entity, F.length(title) + 1), " ")
    cyrillic = names[0].rlike(r"\p{IsCyrillic}").cast("int")
    ending = F.array(*[F.lit(ENDINGS[g][script]) for g in "mf" for script in (0, 1)])[female * 2 + cyrillic]
    given = F.when(F.size(names) > 1, F.concat(_mapped(names[0], key, "given", NAME_LETTERS), ending, F.lit(" "))).otherwise("")
    return F.concat(title, given, _mapped(F.element_at(names, -1), key, "surname", NAME_LETTERS))


def surrogate(entity: Column, key: str) -> Column:
    """The replacement of one entity."""
    def replaced(kind: Column) -> Column:
        head = F.regexp_extract(entity, rf"^(?:\+\d{{1,3}}|AKIA|{_PASSWORD_WORDS}\s?[=:]\s?)", 0)
        rest = F.substr(entity, F.length(head) + 1)
        return (F.when(kind == "email", F.concat(_mapped(F.substring_index(entity, "@", 1), key, "mailbox"), F.lit("@"),
                                                 _mapped(F.substring_index(entity, "@", -1), key, "host"), F.lit(".example.net")))
                .when(kind == "ip", _address(entity, key))
                .when(kind == "person", _name(entity, key))
                .when(kind.isin("card", "phone"), F.concat(head, bind(rest, lambda rest: bind(
                    _mapped(F.regexp_replace(rest, "[^0-9]", ""), key, "number"), lambda digits: _digits_into(rest, digits)))))
                .otherwise(F.concat(head, _mapped(rest, key, "secret"))))

    return bind(kind_of(entity), replaced)


def coinciding_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Surrogates that different entities (column ``entity``) share: none, unless the mapping is broken."""
    drawn = entities.distinct().select(canonical(F.col("entity")).alias("form"), bind(surrogate(F.col("entity"), key), canonical).alias("new"))
    return drawn.groupBy("new").agg(F.min("form").alias("form"), F.max("form").alias("other")).where("form <> other")


def with_surrogates(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace all personal data in the text; add ``n_entities``, the number of replacements.

    ``key`` is secret: who knows it can test guesses. A person named with title,
    given name and surname is also replaced where the text repeats both names without the title. Null and empty texts,
    and masks such as ``****``, stay as they are. Texts may repeat, and get
    equal results. Texts are read twice, the first time to check that no two entities share a surrogate, and never shuffled.
    """
    text = F.col(text_col)
    found = F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), 0)).otherwise(F.array().cast("array<string>"))
    if shared := coinciding_surrogates(docs.select(F.explode(found).alias("entity")), key).first():
        raise ValueError(f"two {shared['form'].split(':')[0]} entities share a surrogate")
    between = F.split(text, ENTITY, -1)

    def whole(pairs: Column) -> Column:
        joined = F.array_join(F.zip_with(between, pairs, lambda a, b: F.concat(a, F.coalesce(b["new"], F.lit("")))), "")
        bare = rf"^(?:{_ALL_TITLES})\.? "
        full = F.filter(pairs, lambda p: p["old"].rlike(bare + r"\p{L}+ \p{L}+$"))
        return F.aggregate(full, joined, lambda done, p: F.regexp_replace(
            done, F.concat(F.lit(r"(?<!\p{L})"), F.regexp_replace(p["old"], bare, ""), F.lit(r"(?!\p{L})")), F.regexp_replace(p["new"], bare, "")))

    replaced = bind(F.transform(found, lambda e: F.struct(e.alias("old"), surrogate(e, key).alias("new"))), whole)
    count = F.coalesce(F.size(found), F.lit(0)).alias("n_entities")
    return docs.select(*[F.when(F.size(found) > 0, replaced).otherwise(text).alias(c) if c == text_col else F.col(f"`{c}`")
                         for c in docs.columns if c != "n_entities"], count)
