"""Replacement of personal data by keyed surrogates of the same form.

E-mail addresses, phone numbers, payment card and bank account numbers (IBAN),
United States social security numbers, IPv4 addresses and names are found by
patterns. Every surrogate is the image of its original
under a keyed permutation of all values of the same format, so equal entities
stay equal across the corpus, different ones stay different without any shared
table, and no entity maps to itself. Candidates that would break a format's
rules, or collide with values that other rules produce, are permuted again
until they fit, which keeps the mapping one to one.

Phone numbers are found with a country code after ``+``, and in the national
forms of North America, France, Germany, the United Kingdom and Spain. Nine
digits without any space are no phone number, as they may be any count.

Surrogate names are made of vowels and consonants where the original has them
and keep its last letter, which tells the gender of most given names and of
Slavic surnames. Letters of other scripts are replaced within their script.

Names are found after a title only, up to two words, and wherever a word found
this way comes again in the same text. Not detected are people who are never
mentioned with a title, third and later words of a name, what follows a hyphen
or an apostrophe or a combining mark in it, and, after Dr, Prof, M., Sr and the like, names
written in lower case. Words of more than 64 letters are neither names nor
parts of an address, so the time taken grows with the text's length only.
"""

from __future__ import annotations

import hashlib
import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]{1,64}+@[\w-]{1,63}(?:\.[\w-]{1,63}){0,8}\.[^\W\d_]{2,24}",
    "iban": r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){1,2}(?: ?\d{4}){2}(?: ?[A-Z\d]{4}){0,4}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "ssn": r"(?<![\w.-])\d{3}-\d\d-\d{4}(?![\w-])",
    "card": r"(?<![\w.+-])(?:\d{4}[ -]?){3}\d{1,7}(?![\w-])",
    "phone": r"(?<![\w.])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d{2,4}){2,5}"
    r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}"
    # Ten digits in pairs; an area code from 0 and a number; nine digits from 6 to 9. No part of a longer row of figures.
    r"|(?<!\d[ -])(?<!-)(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4}|\d{8})"
    r"|(?:0[1-9]\d{1,3}(?: ?/ ?|[ -])|\(0[1-9]\d{1,3}\) ?)(?:\d{5,8}(?:-\d{1,4})?|\d{2,4}(?:[ -]\d{2,4}){1,3})"
    r"|[6-9]\d\d(?: \d{3} \d{3}|-\d{3}-\d{3}|(?: \d\d){3})|9\d \d{3} \d\d \d\d)(?! \d))(?![\w-]|\.\d)",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)",
    "name": r"\b(?P<title>Mrs|Mr|Ms|Miss|Herr|Frau|Mme|Monsieur|Madame|Señora|Señor|Господин|Госпожа"
    # These are also words or initials, so a capital must follow.
    r"|(?:Dra?|Profa?|Sra?|Srta|Mlle|M(?=\.))(?=\.? [A-ZÀ-ÖØ-ÞŒŠŽА-ЯЁ]))\b\.? (?:(?:Dra?|Profa?)\b\.? )*"
    r"(?P<given>[^\W\d_]{1,64}+)(?![^\W\d_])(?: (?P<family>[^\W\d_]{1,64}+)(?![^\W\d_]))?",
}
FEMALE_TITLES = {"Mrs", "Ms", "Miss", "Frau", "Mme", "Mlle", "Madame", "Señora", "Sra", "Srta", "Dra", "Profa", "Госпожа"}
# Surrogate given names by script and gender; any list works, as long as names are distinct.
GIVEN_NAMES = {
    ("latin", "female"): "Anna Clara Diana Elena Emma Eva Helena Ida Julia Laura Lena Maria Nina Nora Olivia Sara".split(),
    ("latin", "male"): "Adam Anton Daniel David Emil Felix Hugo Jonas Leo Lucas Martin Oscar Paul Robert Simon Victor".split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга".split(),
    ("cyrillic", "male"): "Антон Борис Виктор Иван Максим Олег Павел Роман".split(),
}
ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
    "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)
VOWELS = "aeiouyAEIOUYаеиоуыэюяАЕИОУЫЭЮЯ"
_ALPHABET_OF = {letter: alphabet for alphabet in ALPHABETS for letter in alphabet}
RESERVED_DOMAIN = re.compile(r"(?:^|(?<=\.))example\.[a-z]+$", re.IGNORECASE)


@cache
def alphabet_of(letter: str) -> str:
    """The characters that may stand for a letter or digit; empty for any other character.

    Outside the listed alphabets these are the letters of the same kind, such
    as capitals, among the 256 code points around it, which share its script.
    """
    if letter in _ALPHABET_OF or not letter.isalnum():
        return _ALPHABET_OF.get(letter, "")
    first = ord(letter) & ~255
    near = (chr(code) for code in range(first, first + 256))
    kind = unicodedata.category(letter)
    return "".join(c for c in near if c not in _ALPHABET_OF and unicodedata.category(c) == kind)


@cache
def name_alphabet_of(letter: str) -> str:
    """Vowels for a vowel and consonants for a consonant of the Latin and Cyrillic alphabets."""
    alphabet = alphabet_of(letter)
    if not any(vowel in alphabet for vowel in VOWELS):
        return alphabet
    return "".join(c for c in alphabet if (c in VOWELS) == (letter in VOWELS))


class KeyedPermutation:
    """A keyed permutation of the integers below ``size`` without fixed points.

    A Feistel network permutes a square of at least that size; values outside
    are permuted again. Moving one step in that secret order maps no value to
    itself and is one to one.
    """

    def __init__(self, key: bytes, kind: str, size: int):
        self.size, self.half = size, math.isqrt(size - 1) + 1
        self.key, self.salt = key, kind.encode()

    def _round(self, number: int, value: int) -> int:
        text = b"%d:%d:%d:%s" % (self.size, number, value, self.salt)
        return int.from_bytes(hashlib.blake2b(text, key=self.key).digest(), "big") % self.half

    def _walk(self, value: int, rounds: range, sign: int) -> int:
        while True:
            left, right = divmod(value, self.half)
            for number in rounds:
                if sign > 0:
                    left, right = right, (left + self._round(number, right)) % self.half
                else:
                    left, right = (right - self._round(number, left)) % self.half, left
            value = left * self.half + right
            if value < self.size:
                return value

    def __call__(self, value: int) -> int:
        return self._walk((self._walk(value, range(6), 1) + 1) % self.size, range(5, -1, -1), -1)


def permute_text(
    key: bytes,
    kind: str,
    text: str,
    fits: Callable[[str], bool] = lambda _: True,
    alphabet: Callable[[str], str] = alphabet_of,
) -> str:
    """Replace letters and digits by others of their alphabet, one to one among texts of a format.

    Characters without an alphabet stay. ``fits`` must accept ``text``.
    """
    alphabets = [alphabet(letter) for letter in text]
    size = 1
    for alphabet in alphabets:
        size *= len(alphabet) if alphabet else 1
    if size == 1:
        return text
    shape = "".join(a[0] if a else letter for a, letter in zip(alphabets, text))
    permutation = KeyedPermutation(key, f"{kind}:{shape}", size)
    out = text
    while True:
        value = 0
        for alphabet, letter in zip(alphabets, out):
            if alphabet:
                value = value * len(alphabet) + alphabet.index(letter)
        value, letters = permutation(value), []
        for alphabet, letter in zip(reversed(alphabets), reversed(out)):
            if alphabet:
                value, place = divmod(value, len(alphabet))
                letter = alphabet[place]
            letters.append(letter)
        out = "".join(reversed(letters))
        if fits(out):
            return out


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits)))
    return sum(doubled) % 10 == 0


def _valid_iban(value: str) -> bool:
    """Whether the check digits are right: letters count from 10, and the first four characters go last."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


class Surrogates:
    """Surrogates of each type under one key."""

    def __init__(self, key: bytes):
        self.key = hashlib.blake2b(key).digest()
        self.names = {name for names in GIVEN_NAMES.values() for name in names}
        self.is_phone = re.compile(PATTERNS["phone"]).fullmatch

    def email(self, value: str) -> str:
        """New letters and digits in the local part and the domain; the top level and reserved domains stay."""
        local, _, domain = value.lower().partition("@")
        reserved = RESERVED_DOMAIN.search(domain)
        cut = reserved.start() if reserved else domain.rindex(".")
        return permute_text(self.key, "email" + domain[cut:], f"{local}@{domain[:cut]}") + domain[cut:]

    def card(self, value: str) -> str:
        """Keeps grouping, the issuer's first digit, and whether the check digit is valid."""
        valid = _luhn(re.sub(r"\D", "", value))
        check = lambda rest: _luhn(re.sub(r"\D", "", value[0] + rest)) == valid
        return value[0] + permute_text(self.key, "card" + value[0], value[1:], check)

    def iban(self, value: str) -> str:
        """Keeps grouping, the country, and whether the check digits are valid."""
        country, valid = value[:2], _valid_iban(value)
        return country + permute_text(self.key, "iban" + country, value[2:], lambda rest: _valid_iban(country + rest) == valid)

    def ssn(self, value: str) -> str:
        return permute_text(self.key, "ssn", value)

    def phone(self, value: str) -> str:
        """Keeps punctuation and the country code, and is again a phone number."""
        code = re.match(r"\+\d{1,3}(?=\D)|", value).group()
        return code + permute_text(self.key, "phone" + code, value[len(code) :], lambda rest: bool(self.is_phone(code + rest)))

    def ip(self, value: str) -> str:
        number = 0
        for part in value.split("."):
            number = number * 256 + int(part)
        number = KeyedPermutation(self.key, "ip", 1 << 32)(number)
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))

    def given(self, value: str, female: bool) -> str:
        """A given name of the same script and gender; listed names permute among themselves.

        Other words do not depend on the gender, which titles like Dr leave open.
        """
        script = "cyrillic" if value[0] in ALPHABETS[3] + ALPHABETS[4] else "latin"
        gender = "female" if female else "male"
        listed = GIVEN_NAMES[script, gender]
        if value in listed:
            return listed[KeyedPermutation(self.key, f"given:{script}:{gender}", len(listed))(listed.index(value))]
        return self.word(value)

    def word(self, value: str) -> str:
        """New letters of the same script and case before the last one, never a listed given name."""
        if value in self.names:
            return self.given(value, any(value in GIVEN_NAMES[s, "female"] for s in ("latin", "cyrillic")))
        kept = value[-1] if len(value) > 1 and value[-1] in _ALPHABET_OF else ""
        rest = value[: len(value) - len(kept)]
        return permute_text(self.key, "name" + kept, rest, lambda new: new + kept not in self.names, name_alphabet_of) + kept


def entity_finder() -> re.Pattern:
    """All patterns in one. None starts inside a word, so only starts of words are tried."""
    return re.compile(r"(?<!\w)(?:" + "|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()) + ")")


def replace_entities(text: str, surrogates: Surrogates, finder: re.Pattern) -> tuple[str, int]:
    """The text with all personal data replaced, and the number of replacements."""
    names: dict[str, str] = {}

    def swap(match: re.Match) -> str:
        kind = match.lastgroup if match.lastgroup in PATTERNS else "name"
        if kind != "name":
            return getattr(surrogates, kind)(match.group())
        out = match.group()[: match.start("given") - match.start()]
        names[match["given"]] = surrogates.given(match["given"], match["title"] in FEMALE_TITLES)
        out += names[match["given"]]
        if match["family"]:
            names[match["family"]] = surrogates.word(match["family"])
            out += " " + names[match["family"]]
        return out

    pieces, end, count = [], 0, 0
    for match in finder.finditer(text):
        pieces += [(text[end : match.start()], False), (swap(match), True)]
        end, count = match.end(), count + 1
    if not count:
        return text, 0
    pieces.append((text[end:], False))
    if names:
        # Later mentions of a found person without a title refer to the same person.
        again = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b")
        for i, (piece, done) in enumerate(pieces):
            if not done:
                piece, n = again.subn(lambda m: names[m.group()], piece)
                pieces[i], count = (piece, done), count + n
    return "".join(piece for piece, _ in pieces), count


def replace_pii(text: str | Column, key: str) -> Column:
    """A column of (text, n_replaced): whole texts with keyed surrogates for personal data.

    The same key gives the same surrogates in every run and document. Null
    stays null; texts without personal data are returned unchanged.
    """

    @F.pandas_udf(T.StructType().add("text", T.StringType()).add("n_replaced", T.LongType()))
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        surrogates = Surrogates(key.encode())
        finder = entity_finder()
        for texts in batches:
            rows = [(None, 0) if t is None else replace_entities(t, surrogates, finder) for t in texts]
            yield pd.DataFrame(rows, columns=["text", "n_replaced"])

    return replaced(text)
