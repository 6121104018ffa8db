"""Small test corpora. All texts, languages, addresses and chat turns are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": "th er on an ing st ble wh".split(),
    "south": "ción que ll ar ue ga ñ mente".split(),
    "east": "sch keit ung ö pf ein ber tz".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Three short WORDS",
    "  ÉCOLE École\u00a0école\x1cx\x85y  ",
    "a b c a b c a b c\na b c\n\n \na b c\r\na b c",
    "糖尿病 😀😀 \U0001f9ff e\u0301 \x00 <s> ▁ \ufffd",
    "12 345 ... ### $%& |<>",
    "x" * 3000,
]


def prose(rng: random.Random, language: str, n_words: int) -> str:
    """Generate sentences totalling ``n_words`` words, with occasional line breaks."""
    syllables = SYLLABLES[language]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(
    count: int, seed: int = 0, lengths: tuple[int, int] = (60, 200)
) -> list[tuple]:
    """Generate clean documents, skewed so one language and one source each cover about half."""
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        language = rng.choice(["north", "north", "south", "east"])
        text = prose(rng, language, rng.randint(*lengths))
        rows.append(
            (doc_id, text, language, rng.choice(["web", "web", "books", "news"]))
        )
    return rows


def edge_case_documents(first_id: int) -> list[tuple]:
    """Generate unusual and very long texts, nulls in every column, and duplicate rows and ids."""
    rng = random.Random(first_id)
    rows = [
        (first_id + offset, text, "north", "web")
        for offset, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (first_id + 50, prose(rng, "south", 70), "south", "web")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 50, prose(rng, "south", 80), "south", "web"),
        (first_id + 51, prose(rng, "north", 70_000), "north", "web"),
        (first_id + 52, prose(rng, "east", 90), None, "web"),
        (first_id + 53, prose(rng, "east", 90), "east", None),
        (None, prose(rng, "east", 90), "east", "web"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def lower_words(text: str | None) -> list[bytes]:
    return [word.encode().lower() for word in split_words(text)]
