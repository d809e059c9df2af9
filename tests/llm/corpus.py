"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

UNSPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and temporary columns.
CONFLICTING_COLUMNS = "score key value count label target votes n_words hood row pool chunk a.b tree".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "?!... 123",
    "one",
    "Ünï çödé İstanbul ẞ 😀 日本語 no-break line",
    "nul\x00inside and\x1fcontrol",
    "x" * 100_000,
    "same same same same same same same same",
    "same same same same same same same same",
]


def words_of(text, pattern=UNSPACED):
    return pattern.findall((text or "").translate(_LOWER))


def prose(seed, n_words, syllables="ba de ki lo mu na pe ri so tu va we".split()):
    """Generate a text of random words with one to four syllables each."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words with new tokens."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


def table(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(2)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id is repeated"
    return rows_by_id
