"""Synthetic labelled lines for training the PII model without manual annotations.

Synthetic PII and hard negatives that resemble it are inserted into text sampled from the corpus and into sequences of
dictionary words. All values are randomly generated and do not come from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from functools import cache
from random import Random

from millrace.llm import pii_words
from millrace.llm.pii_spans import (
    Span,
    iban_remainder,
    luhn_checksum,
    find_pattern_spans,
)

# Alternative formats are separated by a pipe or a newline.
# Placeholders: # is a digit, {n} a small number and {b} a number up to 255. {w} is a common word and {v} a pseudoword;
# {W} and {V} are their capitalised forms. {G} is a given name and {F} a family name, both mostly synthetic. {x8}, {u8},
# {m8} etc. are eight characters from `_ALPHABETS`, and the remaining letters sample from `_WORD_LISTS`.
_ALPHABETS = {
    "x": "0123456789abcdef",
    "X": "0123456789ABCDEF",
    "u": string.ascii_uppercase,
    "m": string.ascii_letters + string.digits,
    "p": "!#$%&*@?",
    "s": string.punctuation + '""(())__--==::..,,«»—…',
}
_WORD_LISTS = {
    "K": pii_words.GIVEN_NAMES,
    "P": [*pii_words.NAME_PARTICLES, "van der", "de la"],
    "S": pii_words.STREET_SUFFIXES,
    "R": pii_words.STREET_PREFIXES,
    "O": pii_words.ORGANISATION_WORDS,
    "L": pii_words.PLACE_PREFIXES,
    "C": pii_words.CALENDAR_WORDS,
    "M": pii_words.CALENDAR_WORDS[:12],
    "U": "http https https ftp sftp ssh smtp ldap postgres postgresql mysql mongodb redis amqp".split(),
    "f": [
        *pii_words.FUNCTION_WORDS,
        *"the the the of of and and to to in is was at".split(),
    ],
}
_PLACEHOLDER_PATTERN = re.compile(r"#|\{(\w)(\d*)\}")

# Syllable onsets, vowels and codas used to generate pseudowords.
_SYLLABLES = (
    [""] * 3
    + "b br ch d dr f g gr h j k kh kr l m n p ph r s sch sh st t th tr v w x y z".split(),
    "a a a e e i i o o u u ai ao ee ei ia ie oo ou y é ö".split(),
    [""] * 18 + "ck d k l ll m n n ng r rd rt s sh t v z".split(),
)

# Values in these formats are PII regardless of context.
_BASE_FORMATS = {
    "email": """{w}@{w}.com | {v}.{v}@{w}.org | {v}.##@{w}#.{w}.net | {v} [at] {w} [dot] com | {v}(at){w}.de
        {v}.{v} (at) {w} (dot) org | {v}[at]{v}[dot]net""",
    "ip": "{b}.{b}.{b}.{b} | {b}.{b}.{b}.{b} | 2001:db8:{x4}:{x4}:{x4}:{x4}:{x4}:{x4} | fe80::{x4}:{x3}:{x4}:{x2}",
    "card": "4############## | ############### | 5### #### #### ### | 4###-####-####-### | 37## ###### ####",
    "phone": """+1 (###) ###-#### | +## ### ### #### | +33 # ## ## ## ## | +########### | (###) ###-#### | ###-###-####
        ###.###.#### | 1-###-###-####""",
    "name": """{G} {F} | {G} {F} | {G} {F} | {G} {F} | {G} {F} | {G} {F} | {K} {W} | {G} {G} {F} | {G} {u1}. {F}
        {G} {F}-{F} | {G}-{G} {F} | {G} {P} {F} | {G} O'{V} | {G} Mc{V} | {u1}. {u1}. {F}""",
    "address": """{n} {W} {S} | {n} {V} {S} | {n} {W} {W} {S} | {n} {L} {V} {S} | {n}{u1} {F} {S} | {n} {W} {S}, Apt {n}
        {V}straße {n} | {W}strasse {n} | {V}weg {n} | {V}platz {n} | {R} {V} {n} | {R} {P} {V} {n} | {n} rue {V}
        {n} rue {P} {V} | {n} {u1} #th {S} | {n} {u1} #2nd {S} | {n} {L} #1st {S} | P.O. Box {n} | PO Box {n}""",
    "secret": """AKIA{u16} | AKIA{u7}#{u5}#{u2} | ghp_{m36} | sk-{m32} | sk_live_{m24} | AIza{m35}
        xoxb-###########-{m24} | eyJ{m17}.{m30}.{m25}""",
    "national_id": "###-##-####",
    "iban": """DE00################## | DE00 #### #### #### #### ## | ES00 #### #### #### #### ####
        {u2}00################ | {u2}00#################### | GB00{u4}############## | NL00 {u4} #### #### ##
        FR00 #### #### #### #### #### ###""",
    "device": "{x2}:{x2}:{x2}:{x2}:{x2}:{x2} | {X2}:{X2}:{X2}:{X2}:{X2}:{X2} | {X2}-{X2}-{X2}-{X2}-{X2}-{X2}",
}
_KEY_FORMATS = "{x16} | {x20} | {x32} | {x40} | {m12} | {m20} | {m24} | {m40} | {m13}/{m7}+{m18} | {x8}-{x4}-{x4}-{x4}-{x12}"
_WEAK_PASSWORD_FORMATS = """{w}## | {v}# | {W}####{p1} | {V}#{v}{p1}# | {W}{p1}{w}## | {m8}{p1}{W} | {w}{w}{w} | {w}-{w}-{w}
    {m10}"""
_LOCAL_PHONE_FORMATS = "0#### ###### | 0# ## ## ## ## | ### ### ### | ###-#### | ########## | 0## #### #### | ### ### ####"
_ID_NUMBER_FORMATS = "######### | {u2}####### | {u1}######## | ########{u1} | {u2}######{u1} | ### ## ####"
_DATE_FORMATS = """19##-0#-1# | 19##-1#-2# | 200#-0#-0# | 1#/0#/19## | 0#/2#/19## | 2#.0#.19## | 0#.1#.200# | # {M} 19##
    2# {M} 19## | {M} 1#, 19## | {M} #, 200#"""


def _fields(*names: str) -> str:
    """Build key-value templates for the given field names, as they appear in configs, records and requests."""
    templates = """%=~ | %: ~ | % = "~" | %: '~' | %: "~" | "%": "~" | "%": "~", | <%>~</%> | {w}?%=~&{w}={n} | #&%=~"""
    return " | ".join(templates.replace("%", name) for name in names)


_PASSWORD_FIELDS = _fields(
    "password", "{w}Password", "{w}.{w}.password", "{w}-password", "{w}_passwd"
)
_KEY_FIELDS = _fields(
    *"{w}Token {w}Secret apiKey {w}_token api_key key X-{W}-Key X-{W}-Token {w}-secret".split()
)
_NAME_PART_FIELDS = _fields(
    *"firstName lastName givenName familyName first_name last_name surname".split()
)
_NON_PII_FIELDS = _fields("{w}", "{w}{W}", "{w}_{w}", "{w}.{w}.{w}", "X-{W}-{W}")

# Tuples of (weight, kind, context templates, value formats). A template is a format in which ~ marks the value.
_PII_CONTEXTS = (
    *((2, kind, "~", formats) for kind, formats in _BASE_FORMATS.items()),
    (8, "name", "~", _BASE_FORMATS["name"]),
    (3, "secret", "~", _BASE_FORMATS["secret"]),
    (
        8,
        "name",
        """by ~ | with ~ | from ~ | to ~ | and ~ | ask ~ | Ask ~ | met ~ | thanks to ~ | according to ~ | Contact ~
        said ~ | ~ said | ~ wrote | ~ and | ~ was | ~, who | ~'s {w} | ~, a {w} | (~) | "~" | {w} ~ | {W} {w}: ~
        President ~ | Judge ~ | Officer ~ | Yesterday ~ | When ~ | Copyright 20## ~""",
        _BASE_FORMATS["name"],
    ),
    (
        6,
        "name",
        """Mr. ~ | Mr ~ | Mrs. ~ | Mrs ~ | Ms. ~ | Ms ~ | Miss ~ | Dr. ~ | Dr ~ | Prof. ~ | Professor ~ | Herr ~
        Frau ~ | Sr. ~ | Sra. ~ | Madame ~ | Monsieur ~ | Dear ~, | Hi ~, | Hello ~, | Regards, ~ | Sincerely, ~""",
        "{F} | {F} | {G} | {G} {F} | {F}-{F}",
    ),
    (
        3,
        "address",
        "lives at ~ | address: ~ | to ~, {V} | at ~ in {V} | ~, {W} | ~, ##### {V}",
        _BASE_FORMATS["address"],
    ),
    (
        4,
        "phone",
        """call ~ | call me at ~ | reach me on ~ | phone: ~ | Phone ~ | phone number is ~ | Tel. ~ | tel: ~ | fax ~
        telephone ~ | Telefon ~ | teléfono ~ | téléphone : ~ | mobile ~ | Mobile: ~ | my cell is ~ | ring ~ | dial ~""",
        f"{_LOCAL_PHONE_FORMATS} | {_LOCAL_PHONE_FORMATS} | {_BASE_FORMATS['phone']}",
    ),
    (
        3,
        "secret",
        """password=~ | password: ~ | Password: ~ | password = "~" | "password": "~" | passwd: ~ | pwd=~ | passphrase: ~
        {w}_password=~ | {u2}_PASSWORD='~' | Passwort: ~ | contraseña: ~ | mot de passe : ~""",
        f"{_WEAK_PASSWORD_FORMATS} | {{w}} | {{v}} | {{w}}{{w}} | {{m20}}",
    ),
    (
        1,
        "secret",
        "password is ~ | password was ~ | password ~ | password to ~ | passphrase is ~",
        _WEAK_PASSWORD_FORMATS,
    ),
    (
        4,
        "secret",
        """token = "~" | token=~ | token: ~ | token is ~ | api_key=~ | api_key = "~" | API key ~ | apikey: ~ | key is ~
        secret: ~ | secret = '~' | Bearer ~ | {w}_token=~ | {u3}_SECRET=~ | {w}_{w}_key = ~ | "{w}_secret": "~" """,
        f"{_KEY_FORMATS} | {_KEY_FORMATS} | {_BASE_FORMATS['secret']}",
    ),
    (
        3,
        "national_id",
        """SSN ~ | SSN: ~ | SSN is ~ | social security number is ~ | passport ~ | passport number ~ | Passport no. ~
        DNI ~ | national insurance number ~ | tax ID: ~ | driving licence number ~""",
        f"{_ID_NUMBER_FORMATS} | ###-##-####",
    ),
    (2, "secret", _PASSWORD_FIELDS, f"{_WEAK_PASSWORD_FORMATS} | {{w}} | {{v}}"),
    (3, "secret", _KEY_FIELDS, _KEY_FORMATS),
    (
        1,
        "secret",
        "{u3}_{u6}_KEY=~ | export {u3}_{u6}_{u4}_KEY=~ | {u5}_TOKEN=~ | --{w}-secret ~ | --token ~",
        _KEY_FORMATS,
    ),
    (
        2,
        "secret",
        "{U}://{w}:~@{w}:####/{w} | {U}://{v}:~@{w}/{w} | {U}://:~@{w}-#",
        f"{_WEAK_PASSWORD_FORMATS} | {{v}}",
    ),
    (
        1,
        "secret",
        "Authorization: Basic ~ | Authorization: Bearer ~",
        "{m22}== | {m27}= | {m24} | {m38}==",
    ),
    (
        1,
        "secret",
        "PIN ~ | PIN: ~ | PIN is ~ | PIN code ~ | CVV: ~",
        "#### | #### | ######",
    ),
    (3, "name", _NAME_PART_FIELDS, "{G} | {F}"),
    (
        1,
        "name",
        "First name: ~ | Last name: ~ | Surname: ~ | Given name: ~ | Maiden name: ~",
        "{G} | {F}",
    ),
    (
        2,
        "birth_date",
        "born ~ | born on ~ | Date of birth: ~ | DOB ~ | DOB: ~ | birthday is ~ | geboren ~",
        _DATE_FORMATS,
    ),
    (
        1,
        "birth_date",
        _fields("dob", "birthdate", "date_of_birth", "dateOfBirth"),
        _DATE_FORMATS,
    ),
    (1, "iban", "IBAN ~ | IBAN: ~ | account ~", _BASE_FORMATS["iban"]),
    (1, "card", "card ~ | card number ~ | Visa: ~", _BASE_FORMATS["card"]),
)
# Names that follow these cues may also be all uppercase or all lowercase.
_NAME_FIELDS = """my name is ~ | My name is ~ | Name: ~ | Full name: ~ | Patient: ~ | Customer: ~ | Author: ~
    Employee: ~ | Signed: ~ | Attn: ~ | Account holder: ~ | me llamo ~ | ich heiße ~ | m'appelle ~"""
_NAME_FIELD_FORMATS = "{G} {F} | {G} {F} | {G} {F} | {G} {G} {F} | {F}, {G} | {G}"

# Hard negatives: capitalised words, numbers and cue words that are not PII.
_NON_PII_FORMATS = (
    """{W} | {V} | {V} | {K} | {W} {W} | {W} {W} | {W} {W} {W} | the {W} {W}, {W} #.#. | {W} of {W}
    {u3} {W} {W} {W} | {V} {W} | {V} {W} {W} | the {V} {W} | the {V} {V} | {W} {V} | {V} {O} | {V} {V} {O} | {F} {O}
    {O} of {V} | {L} {V} | {L} {V} | {f} {L} {V} | {V} {W} | {W} {W} | in {V} | in {V} {V} | in {V}, {V} | to {V}
    from {V} | by {V} | with {V} | {V} and {V} | by {W} {W} | {V}. {V} | on {C} | {C} {n} | {n} {C} 20##
    {u2} {u2}-{u2} #.#. | {u4} | {u3} {u5} | {u12} | {V} {u3} | {W}{W}{W} | {W}{W} | {W}-{W} {W} | {W} {W}-{W}
    {W}ing {W}s | {u1} | {u1} {W} | {u1}. {W} {w} | {w}-{w} | {w}.{W}{W}
    {V} {P}. {V} | {V} {f}. {V} | {V} {v}. {V}""",
    """{n} | {n} {w} | {W} {n} | {V} {n} | {n} {W} | {n} {W} {W} | ({n}) | [{n}] | {n} {n} {n} {n} {n} {n} {n} | $###.##
    ##,### | ##.#% | in 19## | 20##-0#-1# | 1#/0#/20## | 1#:3# | 1#:3#:0# | 19##-20## | version #. | version #.#.#
    v#.## | order ######## | ISBN 978-#-###-#####-# | commit {x40} | {w}={n} | {w}# | {w}.com/{w}/{n} | {w}_{w}
    https://www.{v}.org/{w} | {w}.{w}({w}) | {w}::{w} | {w} = "{w}" | {W}: {w} | {W}: {W} {W} | {W}: {V}""",
    f"""3##.###.{{b}}.9## | ################ | ################ | #### #### #### #### | ####-####-####-####
    {_LOCAL_PHONE_FORMATS} | {_KEY_FORMATS} | {_ID_NUMBER_FORMATS} | {_WEAK_PASSWORD_FORMATS}""",
    """password is {w} | password is {f} {w} | password {w} | password {f} {w} | password. {W} | password to {w}
    token {w} | token = {w}() | token: {w} | key: {w} | key is {w} | secret {w} | secret is {w} | name is {w}
    name {f} {w} | name: {w} | patient {w} | customer {w} | author {f} {w} | Dear {w}, | Hello {w} | call {w}
    call {n} {w} | phone {w} | passport {w} | address {w} | account {w} | card {w} | at {w} {w} | {w} {S}
    {n} {w} way | born in {V} | born {f} {w} | Basic {w} | pin # | pin ## | Box {n}""",
    f"{_DATE_FORMATS} | on # {{M}} 19## | on {{M}} 1#, 19## | Date: 1#/0#/19## | {{U}}://{{w}}:####/{{w}}",
    # Fields that reference a secret without containing it, or whose name happens to end in a cue word.
    """password = {w}.{w}["{u2}_{u8}"] | password = {w}.{w}() | password = {w}["{w}"] | {w}_key = {w}["{w}_key"]
    {u2}_PASSWORD=${u5}_{u4} | {u3}_TOKEN=${u6} | token = {w}.{w}.{w}("{w}") | {w}Key: "{w}" | {w}_key={W}
    {w}Name = "{w}" | "{w}Name": "{w}" | {w}_name={w} | {w}.name = {w} | {w}.key = {w} | name. {W}
    key = {w}_{w}.{w}""",
    """{w}.{w}_{w}({w}.{w}, {w}) | {w}({w}.{w}) | {v}({w}.{w}_{w}, {w}) | {w}.{w}_{w}_{w}_{w} | {w}(password, {w})
    "{w}.{w}", "{w}.{w}_{w}" | "{W}-{W}" | '{W}-{W}#' | {w}("{W}-{W}#") | "{w}.{W}{u2}" | ('{w}', '{w}-####-#')
    {w}, {w}_{w}={W}) | '{W} {W}' | {w}('{w}###')""",
)
_NON_PII_VALUE_FORMATS = (
    "{w} | {v} | {W} | {V} | {W} {W}",
    "{n} | #### | ###### | ##.## | ##.##{u1} | {w}# | {w}## | {w}.{w} | {w}_{w} | {w}-{w} | {w}/{w} | {W}{W}",
    _DATE_FORMATS,
)
# Fragments of source code and other non-prose text.
_CODE_FORMATS = '{s1} | {s1} | {s1} | {s2} | {w} | {w} | {v} | {f} | {W} | {W}{W} | {u1} | # | {w}_{w} | "{w}" | __{w}__'

_CONTEXT_WORDS = 5
_NON_PII_RATIO = 0.48
_LIST_RATIO = 0.2
# Lines with a digit, an @ sign or a capitalised word mid-sentence may contain unlabelled PII.
_POSSIBLE_PII_PATTERN = re.compile(r"[0-9@]|[\w,:] [A-ZÀ-Þ][a-zß-ÿ]")


def extract_non_pii_words(corpus_lines: Sequence[str]) -> list[str]:
    """Return the words, in order, of lines that are unlikely to contain PII and so are safe to use as non-PII text."""
    return [
        word
        for line in corpus_lines
        if not _POSSIBLE_PII_PATTERN.search(line)
        for word in line.split()
    ]


def generate_labelled_lines(
    corpus_words: Sequence[str], dictionary: Sequence[str], n_lines: int
) -> Iterator[tuple[str, list[Span]]]:
    """Generate synthetic lines with all their PII spans. `corpus_words` is the output of `extract_non_pii_words`."""
    generator = _ExampleGenerator(corpus_words, dictionary)
    return (generator.line() for _ in range(n_lines))


class _ExampleGenerator:
    def __init__(self, corpus_words: Sequence[str], dictionary: Sequence[str]) -> None:
        self._random = Random(0)
        self._prose = corpus_words
        self._common_words = list(filter(str.islower, dictionary))
        self._proper_nouns = sorted(
            set(filter(str.istitle, dictionary))
            - set(map(str.title, self._common_words))
        )

    def line(self) -> tuple[str, list[Span]]:
        left_context = " ".join([*self._context(), ""])
        right_context = " ".join(
            [self._random.choice([*[""] * 6, *"...,,!?;)}"]), *self._context()]
        )
        if self._happens(_NON_PII_RATIO):
            line = self._harmless(left_context, right_context)
            # Resample on a pattern match, since random digits can form a valid card number by chance.
            return self.line() if find_pattern_spans(line) else (line, [])

        kind, templates, value = self._personal()
        prefix, _, suffix = self._filled(templates).partition("~")
        if kind not in ("name", "address") and self._happens(0.05):
            left_context, prefix, value, right_context = (
                part.upper() for part in (left_context, prefix, value, right_context)
            )
        line = left_context + prefix + value
        spans = [Span(kind, len(line) - len(value), len(line))]
        while kind in _BASE_FORMATS and not suffix and self._happens(_LIST_RATIO):
            value = _with_check_digits(kind, self._filled(_BASE_FORMATS[kind]))
            line += (
                self._random.choice((", ", ", ", " and ", " and ", " or ", "; "))
                + value
            )
            spans.append(Span(kind, len(line) - len(value), len(line)))
        return line + suffix + right_context, spans

    def _personal(self) -> tuple[str, str, str]:
        """Sample a PII kind, its context templates and a value."""
        if self._happens(0.08):
            apply_case = self._random.choice((str, str.upper, str.lower))
            return "name", _NAME_FIELDS, apply_case(self._filled(_NAME_FIELD_FORMATS))
        _, kind, templates, formats = self._random.choices(
            _PII_CONTEXTS, [weight for weight, *_ in _PII_CONTEXTS]
        )[0]
        return kind, templates, _with_check_digits(kind, self._filled(formats))

    def _harmless(self, left_context: str, right_context: str) -> str:
        if self._happens(0.06):
            return (
                left_context + self._filled("{w} {w} | {v} {f} {w}") + right_context
            ).upper()
        if self._happens(0.03):
            return " ".join(self._several("{w} | {w} | {f}", most=9)).title()
        generator_weights = {
            self._listed: 22,
            self._capitalised_prose: 4,
            self._repetition: 1,
        }
        generator_weights |= dict.fromkeys(
            (self._code, self._identifier, self._field), 3
        )
        return (
            left_context
            + self._random.choices(
                list(generator_weights), list(generator_weights.values())
            )[0]()
            + right_context
        )

    def _listed(self) -> str:
        return self._filled(
            self._random.choices(_NON_PII_FORMATS, (5, 3, 2, 2, 0.5, 1, 1))[0]
        )

    def _field(self) -> str:
        value = self._filled(self._random.choices(_NON_PII_VALUE_FORMATS, (2, 3, 1))[0])
        return self._filled(_NON_PII_FIELDS).replace("~", value)

    def _capitalised_prose(self) -> str:
        """Capitalise longer (typically rarer) corpus words so the model learns to distinguish them from names by spelling."""
        words = [
            word
            for word in self._random.sample(self._prose, min(6, len(self._prose)))
            if word.isalpha()
        ]
        return " ".join(
            word.capitalize() for word in words if word in sorted(words, key=len)[-2:]
        )

    def _code(self) -> str:
        return "".join(
            fragment + self._random.choice(("", " "))
            for fragment in self._several(_CODE_FORMATS, most=12)
        )

    def _identifier(self) -> str:
        parts = self._several("{w} | {w} | {v} | {W} | {W} | {u4} | #", most=4)
        template = self._filled('~ | ~ | "~" | {w} = ~ | {w}=~ | {w}: ~ | ~({w})')
        return template.replace(
            "~", self._random.choice(("", "", "_", "_", ".", "-", "/")).join(parts)
        )

    def _repetition(self) -> str:
        token = self._filled(
            "{W} | {V} | {v} | {G} | {P} | {f} | {s1}"
        ) + self._random.choice(("", " ", " ", " "))
        return token * self._random.randint(2, 14)

    def _several(self, formats: str, most: int) -> list[str]:
        return [self._filled(formats) for _ in range(self._random.randint(2, most))]

    def _context(self) -> list[str]:
        """Sample up to `_CONTEXT_WORDS` context words from the corpus or the dictionary."""
        n_words = self._random.randint(0, _CONTEXT_WORDS)
        if self._prose and self._happens(0.5):
            start = self._random.randrange(len(self._prose))
            return list(self._prose[start : start + n_words])
        words = [self._filled("{w} | {f}") for _ in range(n_words)]
        return " ".join(words).capitalize().split() if self._happens(0.15) else words

    def _filled(self, formats: str) -> str:
        return _PLACEHOLDER_PATTERN.sub(
            self._drawn, self._random.choice(_split_formats(formats))
        )

    def _drawn(self, placeholder: re.Match) -> str:
        rng = self._random
        match type_code := placeholder[1]:
            case None:
                return rng.choice(string.digits)
            case "n":
                return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
            case "b":
                return str(rng.randrange(256))
            case "G" | "F" if self._happens(0.3):
                return rng.choice(
                    pii_words.GIVEN_NAMES
                    if type_code == "G"
                    else pii_words.FAMILY_NAMES
                )
            case "w" | "W" if self._common_words:
                word = rng.choice(self._common_words)
            case "V" | "G" | "F" if self._proper_nouns and self._happens(0.4):
                word = rng.choice(self._proper_nouns)
            case "v" | "V" | "G" | "F" if self._happens(0.4):
                word = "".join(
                    rng.choices(string.ascii_lowercase, k=rng.randint(3, 11))
                )
            case "w" | "W" | "v" | "V" | "G" | "F":
                word = "".join(
                    map(rng.choice, _SYLLABLES * rng.choice((1, 2, 2, 2, 3, 3)))
                ).ljust(2, "n")
            case _ if type_code in _WORD_LISTS:
                return rng.choice(_WORD_LISTS[type_code])
            case _:
                return "".join(
                    rng.choices(_ALPHABETS[type_code], k=int(placeholder[2]))
                )
        return word.capitalize() if type_code.isupper() else word

    def _happens(self, probability: float) -> bool:
        return self._random.random() < probability


@cache
def _split_formats(listed: str) -> list[str]:
    return [fmt.strip() for fmt in re.split(r"[|\n]", listed)]


def _with_check_digits(kind: str, value: str) -> str:
    compact = value.replace(" ", "").replace("-", "")
    if kind == "card":
        return value + str(-luhn_checksum(compact + "0") % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(compact):02}{value[4:]}"
    return value
