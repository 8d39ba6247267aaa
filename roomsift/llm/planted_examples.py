"""Generate labeled examples from an unlabeled corpus by injecting synthetic PII and hard negatives.

All values are randomly generated on demand, not taken from real people. The same formats are
injected as both PII and non-PII, so that only the preceding context can distinguish them.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roomsift.llm.candidates import (
    DIGIT_COUNTS_BY_KIND,
    PII_KINDS,
    MAX_DIGIT_GROUPS,
    thai_id_check_digit,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from roomsift.llm.documents import sample_by_id_hash
from roomsift.llm.tasks import whole_text

EXAMPLE_FIELDS = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)
DEFAULT_EXAMPLE_COUNT = 24_000

# Value templates. Placeholders: # is any digit, N a digit from 2 to 9, O an octet, H up to four hex
# digits, W a word from the excerpt, T a top-level domain, and ? a check digit.
FORMATS = {
    "email": (
        *(
            "W@W.T",
            "W.W##@W.W.T",
            "W @ W.T",
            "W [at] W [dot] T",
            "W.W(at)W.T",
            "W[at]W.W.T",
        ),
        *("W at W dot T", "W_W# at W dot W dot T", "W (at) W (dot) T", "W{at}W.T"),
    ),
    "ip": (
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "O.O.O[.]O",
        "2001:H:H:H:H:H:H:H",
        "2a0#:H::H:H",
        "fe80::H:H:H:H",
    ),
    "card": (
        *(
            "N##############?",
            "4### #### #### ###?",
            "5###-####-####-###?",
            "37## ###### ####?",
        ),
        *(
            "34############?",
            "4###########?",
            "36## ###### ###?",
            "N###.####.####.###?",
        ),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "+1 (###) N##-####",
        ),
        *(
            "0N#-###-####",
            "0N########",
            "0N ## ## ## ##",
            "0N# #### ####",
            "0N##/#######",
            "+N# N## ######",
        ),
    ),
    "national_id": (
        "4##-N#-N###",
        "1##-N#-N###",
        "5## N# N###",
        "N-####-#####-##-?",
        "1 #### ##### ## ?",
    ),
    "iban": (
        "DE?? #### #### #### #### ##",
        "ES??####################",
        "GB?? ABCD #### #### #### ##",
    ),
}
HARD_NEGATIVE_FORMATS = (
    *(
        "N###############",
        "N### #### #### ####",
        "N#########",
        "1#########",
        "N######",
        "1############",
    ),
    *(
        "20##-0N-1#",
        "1#/0N/19##",
        "0N.0N.20##",
        "20##-0N-1# 1#:3#",
        "1#:3#:4#",
        "19##-20##",
        "1#:3#:4#:##",
    ),
    *("978-#-###-#####-#", "N.###.###", "N# ### ###", "N##.###.###,##"),
    *("#.######", "N#.#######", "0.#########"),
    *(
        "#.#.N#.9##",
        "9##.O.O.4##",
        "1.3.6.1.#.#.O",
        "N# N# N# N# N# N#",
        "N## N## N### N#",
        "N### N### N###",
    ),
    *(
        "W at W.W",
        "W at W.T",
        "W@#.#.##",
        "W @ #.##",
        "AB## #### #### ####",
        "XY##########",
        "N####-####",
    ),
)

# Context words that may precede each PII kind. The None entry lists those that precede non-PII numbers.
CONTEXT_WORDS = {
    "email": "mail email write contact correo courriel อีเมล",
    "ip": "ip host client login server address",
    "card": "card visa amex mastercard credit debit karte carte tarjeta บัตรเครดิต",
    "phone": "tel phone telephone telefon teléfono call dial mobile cell fax whatsapp tél móvil โทร เบอร์",
    "national_id": "ssn social citizen national passport taxpayer ประชาชน",
    "iban": "iban account bank konto compte cuenta",
    None: """order invoice version release build isbn issn ean serial tracking ref sku section total price
             date time part model ticket patent item batch barcode population rechnung facture ราคา""",
}
_CONNECTORS = (
    " ",
    " ",
    " ",
    ": ",
    ": ",
    ":",
    ". ",
    " #",
    " no. ",
    " is ",
    " number ",
    " number is ",
    " me on ",
)
_CONNECTORS += (" 2: ", "-10: ")

_EXCERPT_LENGTH = 120
_TLDS = ("com", "org", "net", "edu", "de", "fr", "es", "th")


def generate_synthetic_examples(
    documents: DataFrame, num_examples: int = DEFAULT_EXAMPLE_COUNT
) -> DataFrame:
    """Generate ``num_examples`` rows of ``EXAMPLE_FIELDS`` from short excerpts of up to that many documents.

    Digits and @ signs are stripped from the excerpts so that they contain no PII of their own.
    If the corpus has no text, a short English phrase is used instead.
    """
    sampled_df = sample_by_id_hash(
        documents.select("doc_id", whole_text().alias("text")), num_examples
    )
    start = (
        F.pmod("draw", F.greatest(F.length("text") - _EXCERPT_LENGTH, F.lit(1))).cast(
            "int"
        )
        + 1
    )
    excerpt = F.regexp_replace(
        F.substring("text", start, _EXCERPT_LENGTH), r"[\p{Nd}@]", ""
    )
    sample = (
        sampled_df.select("draw", excerpt.alias("prose"))
        .orderBy("draw", "prose")
        .take(num_examples)
    )
    excerpts = [row.prose for row in sample if row.prose.strip()] or [
        "a few plain words to stand between"
    ]
    schema = to_arrow_schema(StructType.fromDDL(EXAMPLE_FIELDS))

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                generate_example(excerpts[n % len(excerpts)], Random(n))
                for n in batch["id"].to_pylist()
            ]
            yield pa.record_batch(list(zip(*rows)), schema)

    return documents.sparkSession.range(num_examples).mapInArrow(
        generate_batches, EXAMPLE_FIELDS
    )


def generate_example(
    excerpt: str, rng: Random
) -> tuple[str, list[tuple[str, int, int]]]:
    """Inject one or two synthetic values into ``excerpt``. Return the text and its PII spans."""
    words = excerpt.split(" ")
    vocabulary = re.findall(r"[^\W\d_]{2,12}", excerpt.lower()) or ["name"]
    insert_index = rng.randrange(len(words) + 1)
    text = "".join(f"{word} " for word in words[:insert_index])
    spans = []
    for _ in range(rng.choice([1, 1, 2])):
        prefix, value, kind = _generate_labeled_value(vocabulary, rng)
        text += prefix
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + rng.choice([" ", " ", " ", ". ", ", ", "\n", "! ", ") "])
    return (text + " ".join(words[insert_index:])).rstrip(), spans


def _generate_labeled_value(
    vocabulary: list[str], rng: Random
) -> tuple[str, str, str | None]:
    """Return a context prefix, a value, and its PII kind (None if it is not PII in that context)."""
    format_kind = rng.choice(
        [*PII_KINDS, *DIGIT_COUNTS_BY_KIND, "phone", "phone", *[None] * 6]
    )
    use_random_grouping = format_kind in DIGIT_COUNTS_BY_KIND and rng.random() < 0.5
    pattern = (
        _random_digit_pattern(format_kind, rng)
        if use_random_grouping
        else rng.choice(FORMATS.get(format_kind, HARD_NEGATIVE_FORMATS))
    )
    value = _fill_pattern(pattern, format_kind, vocabulary, rng)
    if rng.random() < (0.2 if use_random_grouping else 0.5):
        return "", value, None if use_random_grouping else format_kind
    kind = format_kind if any(map(str.isalpha, value)) or rng.random() < 0.6 else None
    context_word = rng.choice([str.lower, str.title, str.upper])(
        rng.choice(CONTEXT_WORDS[kind].split())
    )
    return (
        context_word + rng.choice(_CONNECTORS[:5] if ":" in value else _CONNECTORS),
        value,
        kind,
    )


def _random_digit_pattern(kind: str, rng: Random) -> str:
    """Return a randomly grouped pattern with a valid number of digits for ``kind``."""
    digits = (
        rng.choice("0N")
        + "#" * (rng.choice(DIGIT_COUNTS_BY_KIND[kind]) - 2)
        + "#?"[kind != "phone"]
    )
    num_splits = rng.randrange(min(MAX_DIGIT_GROUPS, len(digits) // 2))
    split_points = sorted(rng.sample(range(2, len(digits) - 1), num_splits))
    first_group, *other_groups = (
        digits[start:end] for start, end in pairwise([0, *split_points, len(digits)])
    )
    separator = rng.choice("   --./")
    if (
        other_groups
        and kind == "phone"
        and len(first_group) <= 4
        and rng.random() < 0.4
    ):
        return rng.choice(["({}) ", "({})", "{} ", "{}/"]).format(
            first_group
        ) + separator.join(other_groups)
    return separator.join([first_group, *other_groups])


def _fill_pattern(
    pattern: str, kind: str | None, vocabulary: list[str], rng: Random
) -> str:
    generators = {
        "#": lambda: str(rng.randrange(10)),
        "N": lambda: str(rng.randrange(2, 10)),
        "O": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.getrandbits(rng.choice([4, 16, 16])):x}",
        "W": lambda: rng.choice(vocabulary),
        "T": lambda: rng.choice(_TLDS),
    }
    value = "".join(
        generators[char]() if char in generators else char for char in pattern
    )
    match kind:
        case "card":
            return value.replace(
                "?", str(-luhn_remainder([*extract_digits(value), 0]) % 10)
            )
        case "national_id":
            return value.replace("?", str(thai_id_check_digit(extract_digits(value))))
        case "iban":
            return value.replace(
                "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
            )
    return value
