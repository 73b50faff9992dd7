"""Small synthetic corpora for the tests."""

import random
import re

from sandtable.session import create_literal_df

SCHEMA = "doc_id long, text string"

# Nulls, blank text, unusual whitespace, multibyte characters, boundary ids and a duplicate row.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-5, ""),
    (-4, " \t\n\v\f\r"),
    (-3, "no break and\x1c\x00control İß 漢字 🙂"),
    (-2, "twice over"),
    (-2, "twice over"),
    (None, "a row without an id"),
    (2**63 - 1, "x"),
]

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_NAMES = (
    """row kept node key score starts ends n_removed line_numbers size step digest
    content token_ids lang_pred word a.b""".split()
)


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random alphabetic words."""
    word_ids = (str(rng.randrange(vocabulary)) for _ in range(num_words))
    return " ".join(word_ids).translate(str.maketrans("0123456789", "aeioubdgkm"))


def mutate_text(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def corpus(spark, rows, schema=SCHEMA):
    """Create a DataFrame with three partitions from the rows."""
    return create_literal_df(spark, list(rows), schema).repartition(3)


def with_clashing_columns(docs):
    names = [name for name in CLASHING_NAMES if name not in docs.columns]
    return docs.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}
