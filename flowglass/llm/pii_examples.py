"""Generate training examples for an unlabelled corpus by inserting synthetic values into its passages.

Some values are labelled as PII and the rest are hard negatives that resemble it. No real values are used.
"""

import random
import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowglass.llm.documents import as_text_column
from flowglass.llm.pii_candidates import Span, iban_remainder, passes_luhn

NUM_EXAMPLES = 8000
MAX_BACKGROUND_TEXTS = 2000

Example = tuple[str, Sequence[Span]]

# In a template, ~ expands to a word from the passage, and each key below to a random character from its alphabet.
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_CARD_FORMATS = (
    "#" * 16,
    "#" * 16,
    "#### #### #### ####",
    "####-####-####-####",
    "####.####.####.####",
    "3### ###### #####",
)
_IBAN_FORMATS = (
    "DE00" + "#" * 18,
    "DE00 #### #### #### #### ##",
    "GB00 ^^^^ #### #### #### ##",
    "FR00" + "#" * 23,
)
_IP_FORMATS = (
    "1##.##.1##.#",
    "##[.]#[.]##[.]1##",
    "%%%%:%%%:%%%%:%%:%%%%:%%%%:%%%:%%%%",
    "2%%%:%%%::%%%%:%",
)
_SECRET_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "*" * 24, "*" * 40, "*" * 42 + "==")
# Each entry is (kind, value templates, context prefixes). The kind is None for non-PII values.
_TEMPLATES = (
    (
        "email",
        (
            "~.##@~.com",
            "~ @ ~.org",
            "~ [at] ~ [dot] net",
            "~(at)~.de",
            "~ at ~ dot com",
        ),
        ("", "", "mail "),
    ),
    ("ip", _IP_FORMATS, ("", "host ")),
    ("card", _CARD_FORMATS, ("", "", "", "card ", "visa: ")),
    (
        "phone",
        ("(###) ###-####", "###-###-####", "###.###.####", "+1 (###) ###-####"),
        ("", "", "call ", "tel: "),
    ),
    (
        "phone",
        ("0# ## ## ## ##", "0## ########", "0### ### ####", "+## ### #######"),
        ("", "phone ", "tel. "),
    ),
    (
        "phone",
        ("#" * 10, "### ### ###", "###-####"),
        ("call ", "tel: ", "phone: ", "mobile ", "fax "),
    ),
    ("national_id", ("###-##-####",), ("", "SSN ")),
    (
        "national_id",
        ("#" * 9, "### ## ####"),
        ("SSN: ", "social security ", "passport "),
    ),
    ("iban", _IBAN_FORMATS, ("", "IBAN ")),
    (
        "secret",
        _SECRET_FORMATS,
        (
            'token = "',
            "token: ",
            "api_key=",
            'key = "',
            "secret: ",
            "secret = '",
            "Bearer ",
        ),
    ),
    ("secret", ("*" * 10, "~##!***", "*" * 16), ("password: ", 'password = "', "pwd=")),
    (
        None,
        (*_CARD_FORMATS, "#" * 10, "###-###-####"),
        ("order ", "invoice ", "tracking ", "serial: ", "part "),
    ),
    (
        None,
        (
            "1" + "#" * 9,
            "1" + "#" * 12,
            "#" * 9,
            "#" * 12,
            "20" + "#" * 12,
            "#." + "#" * 16,
        ),
        ("", "", "time="),
    ),
    (
        None,
        (
            "20##-0#-1#",
            "##/0#/19##",
            "##.0#.20##",
            "1#:##:##",
            "19##-20##",
            "###.##",
            "## ### ###",
        ),
        ("", "on "),
    ),
    (
        None,
        (
            "978-#-###-#####-#",
            "978" + "#" * 10,
            "## ## ##",
            "19## 19## 20## 20##",
            "####-####",
        ),
        ("", "ISBN "),
    ),
    (None, ("#.#.##.#", "#.##.9##.##"), ("version ", "release ", "section ")),
    (
        None,
        _SECRET_FORMATS,
        ("", "commit ", "sha256: ", 'hash = "', "checksum=", 'md5 = "'),
    ),
    (
        None,
        ("%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%", "~/~/20##/~-~-~", "^^##" + "#" * 12),
        ("", "id="),
    ),
    (
        None,
        ("~~~", "~_~~", "//~.org/~", "~.~(#)"),
        ("note: ", 'name = "', "value=", "https:", ": "),
    ),
)


def generate_synthetic_examples(
    docs: DataFrame,
    num_examples: int = NUM_EXAMPLES,
    seed: int = 0,
    text_col: str = "text",
) -> list[Example]:
    """Return ``num_examples`` short texts, each paired with the spans of its synthetic PII values.

    The surrounding words come from at most ``MAX_BACKGROUND_TEXTS`` documents, sampled by hash.
    """
    passage = F.regexp_extract(
        as_text_column(text_col), r"(?<!\S)(?:\p{L}{1,30}[,.]? ){12}", 0
    ).alias("passage")
    passages_df = (
        docs.select(passage)
        .filter("passage != ''")
        .distinct()
        .orderBy(F.xxhash64("passage"), "passage")
    )
    passages = [
        row.passage.split() for row in passages_df.limit(MAX_BACKGROUND_TEXTS).collect()
    ] or [["word"] * 12]
    rng = random.Random(seed)
    return [_generate_example(rng.choice(passages), rng) for _ in range(num_examples)]


def _generate_example(words: list[str], rng: random.Random) -> Example:
    """Insert one synthetic value, or occasionally two consecutive values, into a passage."""
    insert_idx = rng.randrange(len(words) + 1)
    text = " ".join([*words[:insert_idx], ""])
    spans = []
    for kind, templates, prefixes in rng.choices(_TEMPLATES, k=rng.choice((1, 1, 2))):
        prefix = rng.choice(prefixes)
        value = _value(kind, rng.choice(templates), words, rng)
        text += prefix + value
        spans += [Span(kind, len(text) - len(value), len(text))] if kind else []
        text += (
            f"{prefix[-1]} "
            if prefix.endswith(("'", '"'))
            else rng.choice((*"    ", ". ", ", ", "! ", ") ", ".\n"))
        )
    text = (text + " ".join(words[insert_idx:])).rstrip()
    return text.upper() if text.isascii() and rng.random() < 0.1 else text, spans


def _value(
    kind: str | None, template: str, words: list[str], rng: random.Random
) -> str:
    alphabets = _PLACEHOLDER_ALPHABETS | {
        "~": [word.strip(",.").lower() for word in words]
    }
    value = "".join(
        rng.choice(alphabets.get(character, character)) for character in template
    )
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    # Fix the check digit only half the time: a mistyped card number fails its checksum but is still PII.
    if kind == "card" and rng.random() < 0.5:
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return value
