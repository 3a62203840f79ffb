"""Builders for synthetic text and small document DataFrames."""

from pyspark.sql.functions import lit

from tickflow.session import create_local_dataframe

SYLLABLES = [
    "ba",
    "do",
    "fi",
    "gu",
    "ke",
    "lo",
    "mi",
    "nu",
    "pa",
    "re",
    "si",
    "to",
    "vé",
    "za",
]


def generate_text(rng, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows, *extra_columns):
    """Build a DataFrame from (doc_id, text) rows. Each extra column is filled with its own name as a literal."""
    df = create_local_dataframe(spark, rows, "doc_id long, text string")
    return df.select("*", *(lit(name).alias(name) for name in extra_columns))
