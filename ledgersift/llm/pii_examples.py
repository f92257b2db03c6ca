"""Training examples for the detector of personal data, since corpora come without marked spans.

An example is a real excerpt with a phrase planted in it: an invented entity, or a harmless look-alike. In a
template, ``{field}`` is filled at random and ``<kind:...>`` marks an entity. All values are made up.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

from ledgersift.llm.pii_patterns import Span, passes_luhn

# Inclusive Unicode ranges of hiragana and Chinese characters, which are written without spaces between words.
UNSPACED_RANGES = (
    ("\u3041", "\u3096"),
    ("\u3400", "\u4dbf"),
    ("\u4e00", "\u9fff"),
    ("\U00020000", "\U000323af"),
)

_GIVEN_NAMES = """
    Ahmed Aisha Alice Amanda Ana Andrea Andrew Anna Anne Antonio Barbara Bob Brian Camille Carlos Carmen Charles Chen
    Chloé Christian Christopher Claire Daniel David Diego Elena Elizabeth Emily Emma Eric Fatima Felix François Frank
    George Hannah Hans Helen Henry Isabel Ivan Jack Jacques James Jane Javier Jean Jennifer Jessica John Jorge José
    Joseph Juan Julia Jürgen Karen Karl Kevin Klaus Laura Linda Lisa Louis Lucas Lucía Luis Manuel Margaret Maria Marie
    Martin Mary Matthew Michael Michel Miguel Mohamed Monika Nancy Nicolas Olga Oliver Olivia Omar Pablo Patricia Paul
    Pedro Peter Philippe Pierre Priya Rahul Richard Robert Sabine Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas
    Ursula Wei William Wolfgang Yuki
""".split()

_FIELD_CHOICES = {
    "given": "|".join(_GIVEN_NAMES),
    "family": "Smith|Miller|Garcia|Müller|Dubois|Nguyen|O'Brien|Meyer-Roth|McKay|{Word}|{Word}|{Word}|{Word}|{Word}",
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Mrs|Herr|Frau|Monsieur|Madame|Señor|Señora",
    "name_cue": "my name is|Name:|signed by|written by|ich heiße|je m'appelle|me llamo|Regards,|patient",
    "street": "Street|St|Avenue|Ave|Road|Rd|Lane|Drive|Boulevard|Court|Terrace",
    "place": "{Word}|{Word}|Oak|Main|Park|Baker|{Word} {Word}",
    "phone_cue": "call|call me at|phone|Phone:|Tel.|tel:|mobile|fax|Telefon|téléphone|teléfono|on|at",
    "birth_cue": "born on|born|DOB:|date of birth:|date of birth is|birthday|geboren am|né le|née le|nacido el",
    "date_cue": "on|since|until|updated|published on|released|Date:|am|le|el|{word}",
    "date": "{year}-{two}-{two}|{two}/{two}/{year}|{two}.{two}.{year}|{day} {month} {year}|{month} {day}, {year}",
    "month": "January|February|March|April|May|June|July|August|September|October|November|December",
    "id_cue": "SSN|SSN:|social security number|passport|passport number|tax ID|DNI|Ausweisnummer",
    "secret_cue": "token|TOKEN|api_key|API_KEY|apikey|secret|client_secret|password|access_token|key|auth",
    "key": "{hex32}|{hex40}|{HEX40}|{hex64}|{random}|{random}",
    "hash_cue": "commit|sha256|md5|checksum|revision|digest",
    "number_cue": "order|invoice|item|serial|ticket|page|room|no.|ISBN|total|{word}|{word}|{word}",
    "thing": "License|Public License|Foundation|University|Company|Edition|Version|Project|River|Act|Inc.",
    "mark": "!|!!|?|.|,|:| -| /|***",
    "known_family": "Smith|Miller|Garcia|Müller|Dubois|Nguyen|Jones|Johnson|Williams|Schmidt|López|Patel|Khan|Rossi",
    "small_word": "is|by|my|me|je|ich",
    "password_cue": "password|passphrase|passwd|pwd|Passwort|contraseña",
    "han_cue": "我叫|他叫|她叫|我的名字是|姓名：|联系人：",
    "han_family": "|".join("王李张刘陈杨黄赵吴周徐孙朱胡郭何林罗郑梁"),
    "han_given": "|".join([*"伟芳娜敏静丽强磊军洋勇艳杰娟涛明秀英华", *["{han}"] * 6]),
    "han_word": "|".join(
        [
            *"我们 他们 今天 天气 很好 的 是 在 了 和 工作 学习 明天 这个 人".split(),
            *["{han}{han}"] * 8,
        ]
    ),
    "arabic_cue": "اسمي|اسمه|اسمها|السيد|السيدة|الدكتور",
    "arabic_name": "محمد|أحمد|علي|فاطمة|خالد|مريم|عمر|حسن|يوسف|ليلى",
    "arabic_word": "في|من|إلى|هذا|اليوم|كان|مع|{arabic}|{arabic}|{arabic}|{arabic}",
    "hindi_cue": "मेरा नाम|उसका नाम|श्री|श्रीमती",
    "hindi_name": "राहुल|प्रिया|अमित|सीता|राज|अनिल|शर्मा|कुमार|सिंह|गुप्ता",
    "hindi_word": "है|में|और|यह|आज|का|से|{hindi}|{hindi}|{hindi}|{hindi}",
}

_ENTITY_TEMPLATES = (
    "<email:{word}.{two}@{word}.example.com>",
    "<email:{given}_{word}@example.org>",
    "<ip:{byte}.{byte}.{byte}.{byte}>",
    "<ip:2001:db8:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}:{hex4}>",
    "<card:{card}>",
    "<phone:+{day} ({three}) 555-{four}>",
    "<phone:+{two} {three} {three} {four}>",
    "(<phone:{three}) {three}-{four}>",
    "{phone_cue} (<phone:{three}) {three}-{four}>",
    "{phone_cue} <phone:{three}-{three}-{four}>",
    "{phone_cue} <phone:0{digit} {two} {two} {two} {two}>",
    "<phone:{three}-{three}-{four}>",
    "<name:{given} {family}>",
    "<name:{given} {family}>",
    "{Word} <name:{given} {family}>",
    "<name:{given} {LETTER}. {family}>",
    "{title} <name:{family}>",
    "{title} <name:{Word}>",
    "{title} <name:{given} {family}>",
    "{title} <name:{Word} {family}>",
    "{name_cue} <name:{Word} {family}>",
    "{name_cue} <name:{given} {family}>",
    "<name:{given} {family}>, <address:{house} {place} {street}>",
    "<name:{given} {family}>, <phone:{three}-{three}-{four}>",
    "<address:{house} {place} {street}>",
    "at <address:{house} {place} {street}, {Word}, {LETTER}{LETTER} {five}>",
    "<address:{Word}straße {day}, {five} {Word}>",
    "<address:{Word}straße {day}>",
    "<address:{day} rue {place}>",
    "<address:Calle {place} {day}>",
    "{birth_cue} <birth_date:{date}>",
    "{birth_cue} <birth_date:{date}>",
    "<national_id:{three}-{two}-{four}>",
    "{id_cue} <national_id:{three}-{two}-{four}>",
    "{id_cue} <national_id:{LETTER}{four}{four}>",
    "<iban:{LETTER}{LETTER}{two} {four} {four} {four} {four} {two}>",
    "IBAN <iban:{LETTER}{LETTER}{two} {four} {four} {four} {four} {four}>",
    "IBAN: <iban:{LETTER}{LETTER}{five}{five}{five}{five}>",
    "<iban:{LETTER}{LETTER}{five}{five}{five}{five}>",
    '{secret_cue} = "<secret:{key}>"',
    "{secret_cue}=<secret:{key}>",
    "{secret_cue}: <secret:{key}>",
    "Bearer <secret:{random}>",
    "<name:{given} {known_family}>",
    "{password_cue}: <secret:{word}{word}{word}>",
    "{password_cue}=<secret:{word}{word}>",
    "{password_cue} is <secret:{word}{word}{word}>",
    "{han_cue}<name:{han_family}{han_given}>，{han_word}{han_word}",
    "{han_cue}<name:{han_family}{han_given}{han_given}>。{han_word}",
    "{han_word}<name:{han_family}{han_given}>{han_word}{han_word}",
    "{arabic_cue} <name:{arabic_name} {arabic}> {arabic_word}",
    "{arabic_word} <name:{arabic_name} {arabic_name}> {arabic_word}",
    "{hindi_cue} <name:{hindi_name} {hindi}> {hindi_word}",
    "{hindi_word} <name:{hindi_name} {hindi_name}> {hindi_word}",
)

# Entities that are identifiable from their words or context cues even in lowercase, plus their hard negatives.
_LOWERCASE_TEMPLATES = (
    "<name:{given} {known_family}>",
    "{title} <name:{unknown}>",
    "{title} <name:{unknown}>",
    "{title} <name:{given} {unknown}>",
    "{name_cue} <name:{given} {unknown}>",
    "{name_cue} <name:{given} {known_family}>",
    "{name_cue} <name:{unknown} {unknown}>",
    "<address:{house} {place} {street}>",
    "<address:{Word}straße {day}>",
    "<address:{day} rue {Word}>",
    "<address:Calle {place} {day}>",
    "{birth_cue} <birth_date:{date}>",
    "{password_cue}: <secret:{unknown}{unknown}>",
    "{given} {word}",
    "{given} {word} {given} {word}{word}",
    "{small_word} {small_word} {word} {word}",
)

_HARD_NEGATIVE_TEMPLATES = (
    "{word}",
    "{Word}. {Word}. {Word}",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{Word}, {Word} {word}",
    "{name_cue}{mark} {Word}{mark}{mark} {Word}",
    "{word}. {Word} {word}",
    "{given} {word}",
    "{given}. {Word}",
    "{WORD} {WORD} {WORD}",
    "{WORD}{mark} {WORD}{mark} {WORD}{mark}",
    "the {place} {thing}",
    "the {WORD} {thing}",
    "{Word} {thing}, Version {digit}.{digit}",
    "{WORD} {WORD}-{WORD} {digit}.{digit}",
    "version {digit}.{two}.{digit}",
    "{four}.{three}.{four}.{two}",
    "{date_cue} {date}",
    "{date_cue} {date}",
    "in {year}, {Word}",
    "{day} {Word} {word}",
    "{day} {word} {Word}",
    "{Word} {day}",
    "{number_cue} {house}. {Word}",
    "{number_cue} {no_card}",
    "{number_cue} {five}{four}",
    "{number_cue} {LETTER}{four}{four}",
    "{number_cue} {three}-{digit}-{two}-{five}-{digit}",
    "{number_cue} {four}-{four}",
    "{three},{three}.{two}",
    "{two}:{two}:{two}",
    "{hash_cue} {hex40}",
    "{hash_cue}: {key}",
    "{password_cue} {word} {word}",
    "{word} is {word} {word}",
    "{word} by {word} {word}",
    "{han_word}{han_word}{han_word}，{han_word}{han_word}{han_word}。",
    "{arabic_word} {arabic_word} {arabic_word} {arabic_word}",
    "{hindi_word} {hindi_word} {hindi_word} {hindi_word}",
)

_HEX = "0123456789abcdef"
_RANDOM_STRING_SPECS = {
    **{
        name: (string.digits, size)
        for size, name in enumerate(("digit", "two", "three", "four", "five"), 1)
    },
    **{f"hex{size}": (_HEX, size) for size in (4, 32, 40, 64)},
    "HEX40": (_HEX.upper(), 40),
    "LETTER": (string.ascii_uppercase, 1),
}
# Random out-of-vocabulary words, as (first code point, last code point, min length, max length).
_RANDOM_WORD_SPECS = {
    "unknown": (0x61, 0x7A, 4, 10),
    "han": (0x4E00, 0x9FA5, 1, 1),
    "arabic": (0x627, 0x63A, 2, 7),
    "hindi": (0x915, 0x939, 2, 7),
}
_UNSPACED = "".join(map("-".join, UNSPACED_RANGES))
_WORD = re.compile(rf"[{_UNSPACED}]|\w[\w'\u0900-\u0963]*")
_NUMBER_RANGES = {
    "byte": (0, 255),
    "day": (1, 31),
    "house": (1, 1999),
    "year": (1930, 2029),
}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")
_ENTITY_MARKUP = re.compile(r"<(\w+):([^>]*)>")


def build_word_classes() -> dict[str, int]:
    """Map each lowercased literal word in ``_FIELD_CHOICES`` to a bitmask of the fields that contain it."""
    classes: dict[str, int] = {}
    for bit, choices in enumerate(_FIELD_CHOICES.values()):
        for word in _WORD.findall(_PLACEHOLDER.sub("", choices).lower()):
            classes[word] = classes.get(word, 0) | 1 << bit
    return classes


class SyntheticExampleGenerator:
    """Injects templated phrases between the two halves of excerpts, which also supply the filler vocabulary."""

    def __init__(self, excerpts: Sequence[tuple[str, str]], seed: int) -> None:
        self._excerpts = [*excerpts, ("", "")]
        self._words = re.findall(
            r"[^\W\d_]{2,20}", " ".join(map(" ".join, excerpts)).lower()
        ) or ["lorem", "ipsum"]
        self._random = random.Random(seed)

    def example(self) -> tuple[str, list[Span]]:
        """Generate a short text and the spans of its injected entities."""
        choice = self._random.choice
        (before, after), templates = choice(self._excerpts), choice(
            (_ENTITY_TEMPLATES, _HARD_NEGATIVE_TEMPLATES) * 2 + (_LOWERCASE_TEMPLATES,)
        )
        phrase = self._fill(choice(templates))
        plain_text, *parts = _ENTITY_MARKUP.split(
            phrase.lower() if templates is _LOWERCASE_TEMPLATES else phrase
        )
        text = choice((f"{before} ",) * 6 + (f"{before}\n", "")) + plain_text
        spans = []
        for kind, value, plain_text in zip(parts[::3], parts[1::3], parts[2::3]):
            spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + plain_text
        suffix = choice(
            (f" {after}",) * 4
            + (f", {after}", f". {after.capitalize()}", f"\n{after}", "")
        )
        return text + suffix, spans

    def _fill(self, template: str) -> str:
        return _PLACEHOLDER.sub(lambda match: self._value(match[1]), template)

    def _value(self, field: str) -> str:
        if field in _FIELD_CHOICES:
            return self._fill(self._random.choice(_FIELD_CHOICES[field].split("|")))
        if field in _RANDOM_STRING_SPECS:
            return self._string(*_RANDOM_STRING_SPECS[field])
        if field in _NUMBER_RANGES:
            return str(self._random.randint(*_NUMBER_RANGES[field]))
        if field in _RANDOM_WORD_SPECS:
            low, high, *length_range = _RANDOM_WORD_SPECS[field]
            return "".join(
                chr(self._random.randint(low, high))
                for _ in range(self._random.randint(*length_range))
            )
        if field == "random":
            return self._string(
                string.ascii_letters + string.digits, self._random.randint(16, 48)
            )
        if field in ("card", "no_card"):
            prefix = self._string(string.digits, 15)
            number = next(
                prefix + digit
                for digit in string.digits
                if passes_luhn(prefix + digit) == (field == "card")
            )
            return self._random.choice(("", "", " ", "-")).join(
                re.findall("....", number)
            )
        return {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[field](
            self._random.choice(self._words)
        )

    def _string(self, alphabet: str, size: int) -> str:
        return "".join(self._random.choices(alphabet, k=size))
