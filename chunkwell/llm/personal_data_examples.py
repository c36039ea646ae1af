"""Synthetic lines with labelled PII, for training when real labelled data cannot be retained.

In a template, {kind:format} is a labelled entity and a bare {format} is non-PII filler. In a
format, # is any digit, % a digit from 2 to 9, ^ an uppercase letter or a digit (base32), ~ a
hexadecimal digit, and <name> a reference to another format.
All values are randomly generated; none comes from a real person.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator

from chunkwell.llm.personal_data_patterns import Span, luhn_sum
from chunkwell.llm.segments import iban_remainder

ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
}
VALUE_FORMATS = {
    "mailbox": "<word>|<word>.<word>|<word>.##|<word>_<word>#",
    "domain": "com|org|net|de|fr|es|io",
    "email": "<mailbox>@<word>.<domain>|<mailbox>@<word>#.<word>.<domain>",
    "spelled": (
        "<mailbox> [at] <word> [dot] <domain>|<mailbox>(at)<word>.<domain>|"
        "<mailbox> (at) <word> (dot) <domain>|<mailbox>[at]<word>[dot]<domain>|"
        "<mailbox> AT <word> DOT <domain>|<mailbox> at <word> dot <domain>"
    ),
    "octet": "#|%#|1##|24#",
    "ipv4": "<octet>.<octet>.<octet>.<octet>",
    "ipv6": "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~|2001:db8::~~~~:~~~|fe80::~~~~:~~~~:~~~:~~~~",
    "no_ip": "<octet>.<octet>.9##.<octet>|3##.<octet>.<octet>.<octet>|<octet>.%#.<octet>.7##",
    "plus_phone": "+1 (%##) %##-####|+4# %# #### ####|+3# % ## ## ## ##|+1-%##-%##-####",
    "phone": "(%##) %##-####|%##-%##-####|%##.%##.####",
    "loose_phone": "0%# #### ####|0% ## ## ## ##|0%## #######|%## ### ###|%##-####",
    "national_id": "%##-##-####",
    "month": "January|March|April|June|August|October|December",
    "date": (
        "19##-0%-1#|1#/0%/19##|0%/2#/19##|%/%/19##|%.%.200#|1#.0%.19##|% <month> 19##|"
        "<month> 1#, 19##|200#-1#-0%"
    ),
    "birth": "born|born on|was born on|date of birth:|date of birth|DOB:|DOB|birthday:|geboren am",
    "street": "Street|Road|Avenue|Lane|Drive|Boulevard|Way|Court|St|Rd|Ave|Blvd",
    "quarter": "NW|NE|SW|SE",
    "house": "<octet>|%###|1###",
    "address": (
        "<house> <Word> <street>|<house> <Word> <Word> <street>|<house> <Word> <street> <quarter>"
    ),
    "title": "Mr.|Mrs.|Ms.|Dr.|Prof.|Mr|Dr|Herr|Frau|Mme|Sra.",
    "given": (
        "James|John|Robert|Michael|David|William|Thomas|Daniel|Mary|Jennifer|Linda|Sarah|Susan|"
        "Emily|Emma|Maria|Carlos|Juan|Pierre|Sophie|Klaus|Olga|Ivan|Ahmed|Fatima|Priya"
    ),
    "full_name": "<Word> <Word>|<Word> <Word>|<given> <Word>|<Word> <Word>-<Word>",
    "known_name": "<given> <Word>",
    "person": "<Word>|<full_name>|<full_name>|<full_name>",
    "addressing": "contact|please contact|Dear|signed by|written by|Regards,|Attn:|Author:|ask for",
    "password": "password|passwd|pwd|passphrase|db_password",
    "setting": "<password>|token|secret|api_key|access_token|client_secret",
    "equals": "=|=| = |: |: ",
    "secret": "~~~~~~~~~~~~~~~~~~|<hash>|<Word>##<word>#|^^^^<word>##^^^^^^<word>",
    "weak_secret": "<word>#|<word>##|<Word>###|<word><word><word>",
    "access_key": "AKIA^^^^^^^^^^^^^^^^",
    "hash": "~" * 40 + "|" + "~" * 32,
    "time": "##:##:##|##:##:##.###|##:##:##,###",
    "stamp": "20##-0%-1# <time>|20##-1#-0%T<time>Z|[1#/<Word>/20##:<time> +0000]|17########",
    "level": "INFO|WARN|ERROR|DEBUG|GET /<word>/####|POST /<word>?id=###",
    "cell": "#|##|###|####|######|#.###|##.##|-#.####|###.##|0.######|20##-0%-1#",
    "cells": "<cell>,<cell>,<cell>,<cell>|<cell> <cell> <cell> <cell>|<cell>;<cell>;<cell>",
    "noise": "!!|.!!|***|$$$|&&&|,|;|?|)|/",
    "common": "the|of|and|to|in|is|on|at|with|for|by|or|as|a|de|es|la|Der",
    "term": "<Word> <Word>|<Word>-<Word> <Word>|<Word> <Word>-<Word>|<Word> <Word> <Word>|<Word>",
    "acronym": "^|^^|^^^|^^^^|____ <word>",
    "homonym": "key|secret|token|password|contact|call|born|drive|way|court|dot|dear",
    "number": (
        "#|##|###|####|19##|20##|#####|#######|##########|############|#.#|#.#|#.##.#|#,###.##|"
        "##:##|##:##:##|19##-20##|##-##|#/#|978-#-###-#####-#|-##.#####|+##|+# ###|+## ### ###|"
        "(19##)|[##]|$##.##|## ## ### #|#### ####|###-###|<word>#|<word>###|v#.#|^^-###|~~~~~~~"
    ),
}
ENTITY_TEMPLATES = (
    "{email:email}",
    "{email:spelled}",
    "{ip:ipv4}",
    "{ip:ipv6}",
    "{card:card}",
    "{card:card} {octet}",
    "{card:card} {card:card}",
    "{phone:plus_phone}",
    "{phone:plus_phone} {card:card}",
    "{ip:ipv4} {card:card}",
    "{phone:phone}",
    "call {phone:loose_phone}",
    "Tel. {phone:loose_phone}",
    "phone: {phone:loose_phone}",
    "{iban:iban}",
    "{national_id:national_id}",
    "{birth} {birth_date:date}",
    "{Word}, {birth} {birth_date:date}",
    "({birth} {birth_date:date})",
    "{address:address}",
    "lives at {address:address}",
    "{title} {person:person}",
    "with {title} {person:person},",
    "my name is {person:person}",
    "Name: {person:person}",
    "{addressing} {person:full_name}",
    "{word}. {addressing} {person:full_name}",
    "{person:known_name}",
    "{word} {person:known_name}",
    "{setting}{equals}{secret:secret}",
    '{setting} = "{secret:secret}"',
    "{password}{equals}{secret:weak_secret}",
    "{password}={secret:word}",
    "{secret:access_key}",
)
NEGATIVE_TEMPLATES = (
    "{number}",
    "{number} {number}",
    "{number} {word} {number}",
    "{Word} {number}.",
    "{Word} {Word}, Version {number}.",
    "{octet} {Word} {Word}",
    "{date}",
    "on {date}",
    "{no_card}",
    "order {no_card}",
    "{no_ip}",
    "{hash}",
    "{word}={number}",
    '{word} = "{secret}"',
    "@{word}",
    "(at {word})",
    "{stamp} {level} {word}={number} {cell}",
    "{cells},{cells}",
    "{cells} {cells}",
    "{term}",
    "{acronym}",
    "{common} {acronym}",
    "{word}.{word}.{domain}",
    "{word} {common} {term}",
    "{word} by {term}",
    "{Word}: {term}",
    "{word}, {term} {common} {term}",
    "{house} {term}",
    "{house} {Word} {term}",
    "{word}{noise} {common}{noise} {word}{noise} {common}{noise}",
    "{word}. At {word}. At {common} {common} {common}",
    "{Word} | {Word} {Word} | {word}",
    "{word} at {word} {word} {domain} {word}",
    "the {homonym} {word} {word}",
    "The {homonym}: {Word} {word} {word}",
    "{word}={word}",
    "{word}: {weak_secret}",
)
COMMON_WORDS = "the of and to in is on at with for my a was de la der".split()
FIELD_PATTERN = re.compile(r"\{(?:(\w+):)?(\w+)\}|[^{]+")
PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|[#%^~]")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield ``(line, entity spans)`` pairs, each a rendered template padded with filler words."""
    rng = random.Random(seed)
    for _ in range(count):
        template = rng.choice(
            ENTITY_TEMPLATES if rng.random() < 0.6 else NEGATIVE_TEMPLATES
        )
        text, spans = "".join(f"{word} " for word in _generate_filler(rng)), []
        for field in FIELD_PATTERN.finditer(template):
            value = _generate_value(rng, field[2]) if field[2] else field[0]
            if field[1]:
                spans.append(Span(field[1], len(text), len(text) + len(value)))
            text += value
        punctuation = rng.choice(["", "", "", ",", "."])
        suffix = " ".join(_generate_filler(rng))
        if not punctuation and spans and spans[-1].kind == "person":
            suffix = suffix.lower()
        line = f"{text}{punctuation} {suffix}".rstrip()
        preserve_case = any(span.kind in ("person", "address") for span in spans)
        yield line.upper() if rng.random() < 0.08 and not preserve_case else line, spans


def _generate_filler(rng: random.Random) -> Iterator[str]:
    for _ in range(rng.randrange(6)):
        words = [
            _generate_word(rng),
            _generate_word(rng),
            _generate_word(rng).title(),
            rng.choice(COMMON_WORDS),
        ]
        yield rng.choice(words) + rng.choice(["", "", "", "", "", ",", "."])


def _generate_value(rng: random.Random, format_name: str) -> str:
    if format_name in ("word", "Word"):
        return (
            _generate_word(rng).title()
            if format_name == "Word"
            else _generate_word(rng)
        )
    if format_name in ("card", "no_card"):
        payload = rng.choice("345")
        payload += "".join(rng.choices(string.digits, k=rng.choice([13, 14, 14])))
        checksum_error = 0 if format_name == "card" else rng.randrange(1, 10)
        checksum = (checksum_error - luhn_sum(f"{payload}0")) % 10
        return _format_in_groups_of_four(
            f"{payload}{checksum}", rng.choice(["", " ", "-"])
        )
    if format_name == "iban":
        country, length = rng.choice([("DE", 18), ("ES", 20), ("FR", 23), ("BE", 12)])
        account = "".join(rng.choices(string.digits, k=length))
        checksum = 98 - iban_remainder(f"{country}00{account}")
        return _format_in_groups_of_four(
            f"{country}{checksum:02d}{account}", rng.choice(["", " "])
        )
    return PLACEHOLDER_PATTERN.sub(
        lambda match: (
            _generate_value(rng, match[1])
            if match[1]
            else rng.choice(ALPHABETS[match[0]])
        ),
        rng.choice(VALUE_FORMATS[format_name].split("|")),
    )


def _generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def _format_in_groups_of_four(code: str, separator: str) -> str:
    return separator.join(code[start : start + 4] for start in range(0, len(code), 4))
