"""Small test corpora. All texts are synthetic."""

import random

# Extra columns whose names collide with the operators' output or internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "digest",
    "score",
    "kept",
    "count",
    "overlap",
    "length",
    "rank",
    "part",
    "spans",
)
EDGE_CASE_SCHEMA = ", ".join(
    [
        "doc_id bigint",
        "text string",
        *(f"{name} string" for name in CONFLICTING_COLUMNS),
    ]
)
SCHEMA = "doc_id bigint, text string"

EDGE_CASE_FRAGMENTS = (
    *(
        "'",
        "s",
        "t",
        "r",
        "e",
        "v",
        "l",
        "d",
        "m",
        "a",
        "aaaa",
        "The",
        "ing",
        "1",
        "!",
        ".",
    ),
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\N{NO-BREAK SPACE}",
        "\N{LINE SEPARATOR}",
    ),
    *("\N{OGHAM SPACE MARK}", "\N{MEDIUM MATHEMATICAL SPACE}", "\N{IDEOGRAPHIC SPACE}"),
    *(
        "\N{MONGOLIAN VOWEL SEPARATOR}",
        "\N{ZERO WIDTH SPACE}",
        "\N{COMBINING ACUTE ACCENT}",
    ),
    *("\N{ANGSTROM SIGN}", "é", "İ", "Σ", "ß", "٣", "中", "😀"),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "</w>"),
)


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def tricky_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(30)))
        for _ in range(count)
    ]


LONG_TEXT = generate_text(0, 60_000)
SHARED_TEXT = generate_text(1, 40)
EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, LONG_TEXT),
    (5, SHARED_TEXT),
    (5, SHARED_TEXT),
    (6, SHARED_TEXT),
    (7, "one id"),
    (7, "two texts"),
    (None, "no id"),
    (None, None),
    (-(2**63), "x" * 20_000),
    (2**63 - 1, "Größe 中文 😀"),
]
EDGE_CASE_ROWS = [
    (*row, *(None if row[0] == 2 else name for name in CONFLICTING_COLUMNS))
    for row in EDGE_CASE_DOCUMENTS
]
# The edge-case documents as seen by operators that require one text per ID.
EDGE_CASE_TEXT_BY_ID = {
    doc_id: text or "" for doc_id, text in EDGE_CASE_DOCUMENTS if doc_id is not None
}
