"""Small test corpora. All texts, names, numbers and keys in these tests are synthetic."""

import random

from hypothesis import strategies

from battedball.llm.tables import DOCUMENTS_SCHEMA
from battedball.sources.tables import create_local_dataframe

SYLLABLES = {
    "north": "sk or vi nd ga rt hu lm".split(),
    "south": "la mé ci ño ba zu pé ía".split(),
    "east": "да ни ко ле ту жи ра вы".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "word",
    "word",
    "1234 ... 5678",
    "It's  a test,\n\n\n of é — 漢字 😀 \x00\x1c <|endoftext|> ΟΔΟΣ.\r\n",
    "x" * 3000,
    "long text, " * 30_000,
]

# Characters that trigger edge cases in tokenizers, regular expressions and UTF-8 encoding.
edge_case_text_strategy = strategies.text(
    "abst'LĲİ 09\t\r\n\x0b\x1c\x85  　.,!=<|#éßàΣ̸́漢😀", max_size=40
)


def generate_prose(num_words, seed=0, language="north"):
    """Generate synthetic sentences from a Markov chain in which each word has a few successors."""
    syllables = SYLLABLES[language]
    rng = random.Random(f"{language} {seed}")
    word_id, parts = rng.randrange(512), []
    for _ in range(num_words):
        word_id = (word_id * 7 + rng.randrange(6)) % 512
        word = "".join(syllables[word_id >> shift & 7] for shift in (0, 3, 6))
        parts.append(word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0])
    return "".join(parts).strip()


def make_documents_df(spark, texts, languages=None):
    """Create a documents DataFrame with one row per text and sequential IDs starting at 0."""
    languages = languages or ["north"] * len(texts)
    return rows(spark, *zip(range(len(texts)), texts, languages, strict=True))


def rows(spark, *records):
    """Create a documents DataFrame from (doc_id, text, lang) tuples; trailing fields are optional."""
    row_dicts = (dict(zip(("doc_id", "text", "lang"), record)) for record in records)
    return create_local_dataframe(spark, row_dicts, DOCUMENTS_SCHEMA).coalesce(2)


def collect_by_doc_id(df, column=None):
    return {row.doc_id: row[column] if column else row for row in df.collect()}
