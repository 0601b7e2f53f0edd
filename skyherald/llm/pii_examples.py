"""A small, fully synthetic labelled dataset for bootstrapping a PII tagger.

Phrases are embedded in random filler words, so that the tagger learns word shapes and context cues
rather than vocabulary. Add labelled rows from your own corpus to cover the formats that are common there.
"""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

from pyspark.sql import DataFrame, SparkSession

from skyherald.sources.tables import literal_table

# Template placeholders: # digit, ^ uppercase letter, ~ word, * capitalised word, % number below 256, & hex digits.
_PII_TEMPLATES = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~##@~.net",
        "~ [at] ~ [dot] com",
        "~(at)~.org",
    ),
    "ip": ("%.%.%.%",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    "name": ("* *", "* *", "* ^. *", "* *-*"),
    "address": (
        "% * Street",
        "#### * Avenue",
        "% * Road",
        "% * Lane",
        "#### * Boulevard",
        "% * Drive",
    ),
    "id": ("###-##-####", "^^## #### #### #### #### ##"),
}
_CONTEXT_PREFIXES = {
    "email": ("", "", "write to ", "Email: "),
    "ip": ("", "", "from ", "IP: "),
    "card": ("", "", "card ", "Visa "),
    "phone": ("", "", "call ", "Phone: ", "Tel. "),
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Dr. ",
        "Prof. ",
        "my name is ",
        "Name: ",
        "Dear ",
        "signed by ",
    ),
    "address": ("", "lives at ", "Address: "),
    "id": ("", "SSN ", "account "),
}
# Hard negatives: numbers, titles and codes that look like PII but are not.
_NON_PII_TEMPLATES = (
    "####",
    "%",
    "##",
    "#.#",
    "#.#.#",
    "Version #.#",
    "####-##-##",
    "##/##/####",
    "##:##",
    "#,###",
    "$%.##",
    "####-####",
    "###,###,###",
    "(####)",
    "% ~",
    "% *",
    "* *",
    "* * *",
    "the * *",
    "is * *",
    "by * *",
    "^^^",
    "^^ ^^-^^ #.#",
    "^^^^ ^^^^^",
    "^^^^^!!",
    "~$$$",
    "~ | ~",
    "~-~",
    "*: *",
    "(c) #### * *",
    "+#",
    "######",
    "https://~.com/~/####",
    "~=&",
    '~ = "&&"',
    "^^^^#^^##^^^#^",
    "ISBN ###-#-##-######-#",
    "*-*-*: ^^^-#.#",
    "~.~",
    "*.~",
    "~.~.",
    "~.~ ~.~",
    "~,~",
    "~.com",
    "~_~",
    "*. * *",
    "*. * *.",
    "~. *. * * ~",
    "*: * *",
    "% * *",
    "% * *",
    "#### * *",
    "## * ~",
    "# * * *",
)
_COMMON_WORDS = (
    "the",
    "of",
    "and",
    "to",
    "a",
    "in",
    "is",
    "by",
    "at",
    "from",
    "my",
    "for",
    "de",
    "la",
)
_SCHEMA = "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 3_000, seed: int = 0
) -> DataFrame:
    """Generate short texts with labelled `spans` of kind email, ip, card, phone, name, address and id."""
    rng = Random(seed)
    return literal_table(spark, [_generate_example(rng) for _ in range(rows)], _SCHEMA)


def _generate_example(rng: Random) -> tuple[str, list[dict]]:
    text, spans = _random_filler(rng), []
    for _ in range(rng.randint(1, 4)):
        if rng.random() < 0.5:
            text += _fill_template(rng.choice(_NON_PII_TEMPLATES), rng)
        else:
            kind = rng.choice(list(_PII_TEMPLATES))
            text += rng.choice(_CONTEXT_PREFIXES[kind])
            value = _fill_template(rng.choice(_PII_TEMPLATES[kind]), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
            text += value
        text += _random_separator(rng)
        text += _random_filler(rng, text)
    return text, spans


def _random_filler(rng: Random, preceding_text: str = "") -> str:
    text = preceding_text
    is_headline = rng.random() < 0.15
    for _ in range(rng.choice((0, 0, 1, 2, 4, 8))):
        word = rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else _random_word(rng, 1)
        starts_sentence = not text or text.endswith((". ", "\n"))
        text += word.capitalize() if starts_sentence or is_headline else word
        text += _random_separator(rng)
    return text[len(preceding_text) :]


def _random_separator(rng: Random) -> str:
    noise = rng.choice(punctuation) * rng.randint(1, 3) if rng.random() < 0.1 else ""
    return (
        rng.choice(("", "", "", "", ",", ".", ".")) + noise + rng.choice(" " * 6 + "\n")
    )


def _random_word(rng: Random, min_length: int) -> str:
    return "".join(rng.choices(ascii_lowercase, k=rng.randint(min_length, 9)))


def _fill_template(template: str, rng: Random) -> str:
    generators = {
        "#": lambda: rng.choice(digits),
        "^": lambda: rng.choice(ascii_uppercase),
        "~": lambda: _random_word(rng, 4),
        "*": lambda: _random_word(rng, 4).capitalize(),
        "%": lambda: str(rng.randrange(rng.choice((10, 100, 256, 256)))),
        "&": lambda: rng.randbytes(9).hex(),
    }
    return re.sub(r"[#^~*%&]", lambda match: generators[match[0]](), template)
