"""Builders for small test corpora. All text is synthetic."""

import random

from lanewise.session import create_small_dataframe

# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": "ta ri mo ku na se li po".split(),
    "bb": "schw ung eck ört zig keit pf ach".split(),
    "cc": "до ра ски но ви ла ме жу".split(),
}
ALL_SYLLABLES = [syllable for syllables in LANGUAGES.values() for syllable in syllables]

# Synthetic malformed and extreme inputs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "7",
    "one",
    "One  TWO\tthree",
    "one two three",
    "É é ß İ 語 😀 a\u00a0b \x00 \x1c e\u0301 <|endoftext|>",
    "x" * 300_000,
    "9" * 3_000,
    "again " * 20_000,
]


def words(seed, num_words, syllables=ALL_SYLLABLES):
    """Generate ``num_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, syllables=ALL_SYLLABLES):
    return " ".join(words(seed, num_words, syllables))


def replace_words(text, num_words, seed):
    """Replace ``num_words`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for i, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_words),
        words(f"edit {seed}", num_words),
    ):
        tokens[i] = word
    return " ".join(tokens)


def make_documents_df(spark, docs, partitions=3):
    """Create a documents DataFrame from a ``{doc_id: text}`` dict."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in docs.items()]
    return create_small_dataframe(spark, "doc_id long, text string", rows).repartition(
        partitions, "doc_id"
    )


def write_corpus(data_dir, **tables):
    """Write DataFrames as Parquet tables in ``data_dir`` and return the directory path."""
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)
