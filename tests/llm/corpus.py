"""Small corpora, all made up for the tests, and plain-Python versions of what the operators share."""

import random
import re

from pyspark.sql.functions import lit

from tests.helpers import physical_plan, table

# Names that the operators use for their own output and intermediate columns.
CLASHING_NAMES = (
    *(
        "row",
        "count",
        "kept",
        "keep_id",
        "digest",
        "length",
        "size",
        "score",
        "tied",
        "text_key",
        "component",
    ),
    *(
        "node",
        "key",
        "group",
        "pattern",
        "draw",
        "word",
        "host",
        "site",
        "_salt",
        "odd.name",
    ),
)


def random_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "oNE"),
    (6, "École ÉCOLE école İ K"),
    (7, "école école école i̇ k"),
    (8, "no\u00a0break\u2003wide\x1cseparator\x00nul 😀 日本語"),
    (9, "a repeated row of some more words"),
    (9, "a repeated row of some more words"),
    (10, "one id"),
    (10, "with two texts"),
    (None, "a row without an id"),
    (None, "another row that has none"),
    (None, "One"),
    (-(2**63), "  padded \r\n\r\n text  "),
    (2**63 - 1, "padded text"),
    (11, random_text(1, 60_000)),
    (12, random_text(1, 60_000) + " end"),
    (13, "z" * 30_000),
]


def make_documents(spark, rows):
    return table(spark, rows, "doc_id long, text string").repartition(3)


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_components(num_nodes, edges):
    """Return each node's connected component as a set, with nodes numbered from 0."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return components


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", physical_plan(df)))
