"""Synthetic test data: random text, random edits and edge-case strings."""

import re
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ne su ta ri vo pe du".split()

# Names that collide with the operators' intermediate and output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    """row group leaf tokens digest kept n_words ids count rest epoch spans line_no size
    text_hash doc_order block shard row_no host path component_id decoded a.b""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \x0b\x0c\r",
    "one",
    "it's THEY'RE we'll don't 'S '' 'x",
    "a  b   c \n d\n\n e   f  g \x85 h \x1c i　 j  k ",
    "ΟΔΟΣ İstanbul ǅ ß ẞ ﬁ é ́x Å K K",
    "日本語のテキスト 한국어 문장 हिन्दी पाठ 🙂👩‍👩‍👧 \x00 ￿ \U0010ffff",
    "x<|endoftext|>y  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext|",
    "12345 3.14 ½ ² 1,000 a1b2 ... ,,, a.b,c </w> a</w>",
    "aaaaaaa aaaaaaaa !!!!!!!!! ================= ababababab",
]


def split_on_whitespace(text: str | None) -> list[str]:
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: Random, num_words: int, syllables: int = 3, per_line: int = 25
) -> str:
    """Generate random words of about ``syllables`` syllables each, ``per_line`` words per line."""
    words = [
        "".join(rng.choices(SYLLABLES, k=syllables + rng.randint(-1, 1)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, num_words, per_line)
    )


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions to ``text``."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
