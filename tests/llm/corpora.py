"""Small synthetic corpora for the tests."""

import random

from tests.support.dense import table

DOCUMENTS = "doc_id long, text string"
SYLLABLES = "ba de fi go ku la mé no pi ro sü ta ve wo xi yo".split()


def prose(seed, words=120):
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        word = "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3, 3))))
        starts_sentence = not parts or "." in parts[-1]
        separator = rng.choice([" "] * 16 + [", ", ". ", ".\n"])
        parts.append((word.title() if starts_sentence else word) + separator)
    return "".join(parts).strip()


def replace_random_words(text, num_replacements, seed):
    """Return the text with ``num_replacements`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "\n\nsame line\nsame line\nsame line \n \n \nsame line\r\n",
    "a a a a a a a a",
    "É é İ ß ΟΔΟΣ 漢字 😀😀 é no\xa0break  em \x00nul\x00 \x1c\x1f \x85",
    "it's  two  spaces ,  then...   three.\xa0 \n\n <|endoftext|> <b>#1</b> 100% $5 | *",
    "exactly8 exactly8x exactly8exactly8 exactly8exactly8x exactly8",
    "w" * 20_000,
    prose("very long", 120_000),
]


def edge_case_rows():
    """Return rows of regular and edge-case texts, including a duplicate row and a null id."""
    rows = list(
        enumerate([prose(seed) for seed in range(12)] + EDGE_CASE_TEXTS, start=-3)
    )
    return [*rows, rows[0], (None, prose("no id")), (2**62, rows[1][1])]


def documents(spark, rows, num_partitions=3):
    return table(spark, rows, DOCUMENTS).repartition(num_partitions)


def add_conflicting_columns(docs, *names):
    """Add columns whose names collide with an operator's output and internal columns."""
    internal_cols = ["id", "group", "label", "row", "node", "key", "a.b"]
    return docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in {*names, *internal_cols})
    )


def sort_by_id(rows):
    """Sort rows by the id in their first field, with nulls first."""
    return sorted(map(tuple, rows), key=lambda row: (row[0] is not None, row[0]))
