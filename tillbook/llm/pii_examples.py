"""Synthetic training data for users without labels: random PII and non-PII values in context."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tillbook.llm.columns import large_literal

# Each placeholder in a template is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "~": string.ascii_lowercase,
    "*": string.ascii_letters + string.digits,
}
_CARDS = ["#" * 16, "#### #### #### ####", "####-####-####-####", "#### ###### #####"]
_PHONES = [
    "(###) ###-####",
    "###-###-####",
    "+# (###) ###-####",
    "0## #### ####",
    "###.###.####",
]
_DATES = ["19##-0#-1#", "1#.0#.19##", "#/1#/19##"]
_HASHES = ["%" * 18, "%" * 32, "%" * 40, "%" * 64]
_PASSWORDS = ["*" * 8, "*" * 12, "*" * 24, "^" * 40, "~~~~~~##", *_HASHES]
_NUMBERS = [
    "######",
    "########",
    "#" * 10,
    "#" * 24,
    "19##-20##",
    "## ## ## ##",
    "# ### ###",
]

# Each entry is (PII kind or None for negative examples, value templates, context templates).
_EXAMPLE_TEMPLATES = [
    (
        "email",
        ["~~~~ [at] ~~~~~ [dot] org", "~~~.~~~(at)~~~~.com"],
        ["{}", "contact {}"],
    ),
    (
        "ip",
        ["2001:db8::%%%%:%%%", ":".join(["%%%%"] * 8), "fe80::%%%%:%%%%"],
        ["{}", "client {}"],
    ),
    ("card", _CARDS, ["{}", "card {}", "Visa: {}", "paid with {}"]),
    ("phone", _PHONES, ["{}", "call {}", "Tel. {}", "mobile: {}"]),
    ("phone", _PHONES[2:3], ["{} #########", "call {} 20## ######"]),
    ("national_id", ["###-##-####"], ["{}", "SSN {}", "social security no. {}"]),
    (
        "bank_account",
        ["DE## #### #### #### #### ##", "GB##^^^^" + "#" * 14],
        ["{}", "IBAN {}"],
    ),
    ("birth_date", _DATES, ["born {}", "born on {}", "date of birth: {}", "DOB {}"]),
    (
        "secret",
        _PASSWORDS,
        ['token = "{}"', "password={}", "api_key: {}", "SECRET='{}'"],
    ),
    ("secret", ["*" * 32, "%" * 40], ["Bearer {}", "with the key {}"]),
    (
        "secret",
        ["AKIA" + "^" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32],
        ["{}", "key {}"],
    ),
    (
        None,
        _CARDS + _PHONES[1:2] + ["###-##-####"],
        ["order {}", "tracking no. {}", "serial: {}"],
    ),
    (None, _NUMBERS, ["{}", "{}", "total {}", "pages {}", "({})"]),
    (None, ["978-#-####-####-#", "978" + "#" * 10], ["{}", "ISBN {}"]),
    (
        None,
        ["#.#.3##.####", "9##.###.##.#", "##:##:##", "0.#########"],
        ["{}", "version {}"],
    ),
    (None, _DATES, ["{}", "posted {}", "updated: {}"]),
    (None, _HASHES, ["{}", "commit {}", "sha256={}", "checksum: {}"]),
    (
        None,
        ["%%%%%%%%-%%%%-%%%%-%%%%-" + "%" * 12, "~~~~~-~~~-~~~~~~-20##"],
        ["{}", "id={}"],
    ),
    (
        None,
        ["~~~~~~~", "~~~~~~~~~~", "~~~~_~~~#"],
        ["Note: {}", "mode={}", 'name = "{}"'],
    ),
    (None, ["https://~~~~~.org/~~~/##"], ["{}", "the key is at {}"]),
]


def generate_pii_examples(
    spark: SparkSession, rows_per_template: int = 150
) -> DataFrame:
    """Generate a deterministic DataFrame of ``text`` and labelled ``spans``."""
    rng, rows = random.Random(0), []

    def fill_template(template: str) -> str:
        return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)

    for kind, value_templates, context_templates in _EXAMPLE_TEMPLATES:
        for _ in range(rows_per_template):
            prefix, suffix = fill_template(rng.choice(context_templates)).split("{}")
            prefix = (
                fill_template(rng.choice(["", "~~~ ~~~~~ ", "~~~~.\n", "~~~~~, "]))
                + prefix
            )
            suffix += fill_template(rng.choice(["", " ~~~~", ". ~~~", ", ~~", "\n~~~"]))
            value = fill_template(rng.choice(value_templates))
            span = {"kind": kind, "start": len(prefix), "end": len(prefix + value)}
            rows.append(
                {"text": prefix + value + suffix, "spans": [span] if kind else []}
            )
    schema = (
        "array<struct<text:string,spans:array<struct<kind:string,start:int,end:int>>>>"
    )
    return spark.range(1, numPartitions=1).select(inline(large_literal(rows, schema)))
