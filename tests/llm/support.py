"""Synthetic documents and helpers for the tests."""

import random

from tests.support import create_df

# Edge-case inputs that every operator must handle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "İ ǅ ß 𝔘 é\x00\x85\N{NO-BREAK SPACE}\N{LINE SEPARATOR} 字",
]


def words(num_words, seed, vocab_size=5000):
    """Generate a list of random, pronounceable pseudo-words."""
    rng = random.Random(seed)
    word_ids = [str(rng.randrange(10, vocab_size)) for _ in range(num_words)]
    return [
        "".join(
            "ba de fi go hu ka le mi no pu".split()[int(digit)] for digit in word_id
        )
        for word_id in word_ids
    ]


def generate_text(num_words, seed):
    return " ".join(words(num_words, seed))


def documents(spark, texts, partitions=3):
    return create_df(spark, "doc_id long, text string", enumerate(texts)).repartition(
        partitions
    )


def collect_dicts(df, *sort_cols):
    """Collect the rows as dicts, optionally sorted by ``sort_cols``."""
    return (df.orderBy(*sort_cols) if sort_cols else df).toArrow().to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return any(
        node in get_physical_plan(df) for node in ("EvalPython", "InPandas", "InArrow")
    )
