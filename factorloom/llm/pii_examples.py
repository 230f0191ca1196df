"""A small synthetic training set for the PII tagger, for corpora without labelled data.

Every name, number and credential is generated from the templates below. Each example embeds a few
phrases in filler words, so that the tagger learns shapes and cues rather than a vocabulary.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from factorloom.llm.pii_tagger import CUES, OUTSIDE

# In a template, # is a digit and ^ an uppercase letter. {word} and {Word} are filler words; {hex},
# {mixed}, {capitals} and {short} are random strings; any other name is a word from that cue class.
_DATE_TEMPLATES = [
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "## {Month} ####",
    "{Month} ##, ####",
]
# Maps each label to pairs of (prefix templates, value templates).
_PHRASE_TEMPLATES = {
    "name": [
        (["{Title}.", "{Title}", "Dear {Title}."], ["{Word}"]),
        (["{Title}.", "{Title}", "Dear {Title}."], ["{Word} {Word}", "{Given} {Word}"]),
        (
            [
                "my name is",
                "{Naming}:",
                "{naming}",
                "{Greeting}",
                "{Greeting},",
                "signed by",
            ],
            [
                "{Word} {Word}",
                "{Given} {Word}",
                "{Word} ^. {Word}",
                "{Word} {Word}-{Word}",
            ],
        ),
        ([""], ["{Given} {Word}", "{Given} ^. {Word}"]),
    ],
    "address": [
        (
            ["", "lives at", "Address:"],
            ["## {Word} {Street}", "### {Word} {Street}", "#### {Word} {Word} {Street}"]
            + ["# {Word} {Street}", "#### {Word} {Street}"],
        )
    ],
    "phone": [
        (
            ["", "{Calling}:", "{calling} me at"],
            ["(###) ###-####", "###-###-####", "###.###.####"],
        ),
        (
            ["{Calling}:", "{calling}", "{Calling}."],
            [
                "##########",
                "### ### ####",
                "###-####",
                "0## #### ####",
                "0# ## ## ## ##",
            ],
        ),
    ],
    "email": [
        (
            ["", "Email:", "write to"],
            [
                "{word} [at] {word} [dot] com",
                "{word}(at){word}(dot)org",
                "{word}[at]{word}.net",
            ]
            + ["{word}.{word} (at) {word}.com", "{word}.{word} at {word} dot com"]
            + ["{word}@{word}.com", "{word}.##@{word}#.{word}.org"],
        )
    ],
    "id_number": [
        (["", "SSN:", "social security number"], ["###-##-####"]),
        (
            ["{Identity}:", "{identity}", "{identity} number"],
            ["^########", "#########", "^^######^"],
        ),
    ],
    "account": [
        (
            ["", "IBAN", "{Banking}:"],
            [
                "^^## #### #### #### #### ##",
                "^^####################",
                "^^##^^^^##############",
            ]
            + ["^^## ^^^^ #### #### #### ##"],
        ),
        (["{Banking}:", "{banking} number"], ["########", "##########"]),
    ],
    "secret": [
        (
            [
                "{secret} =",
                "{secret}:",
                "{Secret}:",
                "{SECRET} =",
                "{secret}_{secret} =",
                "Bearer",
            ],
            [
                '"{hex}"',
                '"{mixed}"',
                "'{mixed}'",
                "{hex}",
                "{mixed}",
                "{short}",
                '"{short}"',
            ],
        ),
        (["password is"], ["{short}"]),
        ([""], ["{secret}={hex}", "{secret}={short}", "{SECRET}_{SECRET}={mixed}"]),
        (
            [""],
            [
                "{secret}={mixed}",
                '{secret}_{secret}="{hex}"',
                "sk-{mixed}",
                "{word}_{mixed}",
            ],
        ),
        ([""], ["^^^^{capitals}"]),
    ],
    "birth_date": [
        (
            ["born on", "born", "DOB:", "date of birth:", "{Birth}:"],
            _DATE_TEMPLATES,
        )
    ],
    OUTSIDE: [
        (
            [
                "",
                "on",
                "at",
                "is",
                "version",
                "page",
                "{Word}:",
                "{word} =",
                "{Word} {Word}",
            ],
            [
                "#",
                "##",
                "###",
                "####",
                "#####",
                "########",
                "##########",
                "################",
            ]
            + [
                "#.#",
                "#.#.#",
                "v#.##.#",
                "###.###.#.###",
                "$##.##",
                "##%",
                "#,###,###",
                "##:##",
            ]
            + [
                "(####)",
                "[##]",
                "###-#-##-######-#",
                "#### #### #### ####",
                "## ## ###",
                "^^-###",
            ],
        ),
        (["", "on", "{word} on", "{Word}:"], [*_DATE_TEMPLATES, "####-####"]),
        (
            ["", "the", "under the", "at", "is", "by", "##", "###", "{word}."],
            [
                "{Word} {Word}",
                "{Word} {Word} {Word}",
                "{WORD} {Word} {Word} {Word}, {word} #.",
            ]
            + [
                "{Word} {Word}, {Word} #.#.",
                "^^ ^^-^^ #.#.",
                "{WORD} {WORD}",
                "{Word} ^. {Word}",
            ],
        ),
        (["commit", "checksum", "sha256:", "{word}"], ["{hex}"]),
        (
            ["", "see"],
            [
                "https://{word}.org/{word}/##",
                "{word}_{word}.txt",
                "{word}={word}",
                "a#",
            ],
        ),
        (
            ["", "the", "{Word}", "{word}.", "{word}. {Word}"],
            [f"{{{cue}}}" for name in CUES for cue in (name, name.title())]
            + ["at {word} at"],
        ),
        (
            [""],
            [f"{{{name}}} " * count for name in ("Word", "WORD") for count in (5, 12)],
        ),
        (["", "at", "{word} at"], ["{word}.{word}", "{Word}.{word}"]),
        ([""], [f"{{word}}{separator}{{word}}" for separator in ".,-'/"]),
        (
            ["", "{word}."],
            ["^. {Word}", "^ {Word}", "{Word}. {Word}", "{Word}, {Word}."],
        ),
        (
            ["", "{word}."],
            ["{Street}", "{Word} {Street}", "{Word} {street}", "{Street}. {Word}"],
        ),
    ],
}
_FILLER_TEMPLATES = ["{word}"] * 14 + [
    "{word},",
    "{word}.",
    "{word}. {Word}",
    "{Word}",
    "at",
    "is",
    "on",
]
_NOISY_FILLER_TEMPLATES = [
    "{WORD}",
    "{WORD}!!",
    "{word}***",
    "{Word}.&&&",
    "{word}%%%",
    "|",
    "-",
    "^",
    "^.",
]


def create_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Return ``count`` synthetic ``(words, labels)`` rows, deterministic for a given ``seed``."""
    words, labels = make_examples(count, seed)
    list_type = pa.list_(pa.string())
    columns = {
        "words": pa.array(words, list_type),
        "labels": pa.array(labels, list_type),
    }
    return spark.createDataFrame(pa.table(columns))


def make_examples(count: int, seed: int) -> tuple[list[list[str]], list[list[str]]]:
    """Generate words and labels for ``count`` synthetic lines. Half of the phrases are non-PII."""
    rng = random.Random(seed)
    label_choices = [*_PHRASE_TEMPLATES, *[OUTSIDE] * (len(_PHRASE_TEMPLATES) - 2)]
    lines = []
    for _ in range(count):
        line = _generate_filler(rng, rng.randrange(3))
        for _ in range(rng.choice((1, 2, 3))):
            label = rng.choice(label_choices)
            prefix, value = (
                _expand_template(rng.choice(templates), rng)
                for templates in rng.choice(_PHRASE_TEMPLATES[label])
            )
            suffix = rng.choice(["", "", "", "", ",", ".", rng.choice(":;!?")])
            line += [(word, OUTSIDE) for word in prefix.split()]
            line += [(word, label) for word in (value.strip() + suffix).split()]
            if rng.random() < 0.2:
                break
            if suffix == ".":
                line.append((_expand_template("{Word}", rng), OUTSIDE))
            line += _generate_filler(rng, rng.randrange(not suffix, 3))
        non_pii_indices = [
            index for index, (_, label) in enumerate(line) if label == OUTSIDE
        ]
        if non_pii_indices and rng.random() < 0.1:
            # Long runs of a repeated word train the tagger to require evidence at each word of a span.
            index = rng.choice(non_pii_indices)
            line[index:index] = [
                (rng.choice([str, str.title])(line[index][0]), OUTSIDE)
            ] * 20
        lines.append(line)
    return tuple(
        [[pair[field_idx] for pair in line] for line in lines] for field_idx in (0, 1)
    )


def _generate_filler(rng: random.Random, count: int) -> list[tuple[str, str]]:
    templates = rng.choices(
        _NOISY_FILLER_TEMPLATES if rng.random() < 0.1 else _FILLER_TEMPLATES, k=count
    )
    return [
        (word, OUTSIDE) for word in _expand_template(" ".join(templates), rng).split()
    ]


def _expand_template(template: str, rng: random.Random) -> str:
    def random_string(alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    def expand_placeholder(found: re.Match[str]) -> str:
        name = found[1] or found[0]
        if name in ("#", "^"):
            return random_string(
                string.digits if name == "#" else string.ascii_uppercase, 1, 1
            )
        if name == "hex":
            return random_string("0123456789abcdef", 16, 48)
        if name == "mixed":
            return random_string(string.ascii_letters + string.digits, 20, 48)
        if name == "capitals":
            return random_string(string.ascii_uppercase + string.digits, 16, 16)
        if name == "short":
            return (
                random_string(string.ascii_letters, 4, 9)
                + random_string(string.digits, 1, 4)
                + random_string("!*", 0, 1)
            )
        cues = CUES.get(name.lower())
        word = (
            rng.choice(cues.split())
            if cues
            else random_string(string.ascii_lowercase, 2, 12)
        )
        if not cues and rng.random() < 0.05:
            word *= 3
        return (
            word.upper() if name.isupper() else word.title() if name.istitle() else word
        )

    return re.sub(r"\{(\w+)\}|[#^]", expand_placeholder, template)
