"""Small test corpora and helpers. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SYLLABLES = "ka lo mi ren tu sha vo nel dri pa su gon fe ri bal to".split()

# Synthetic texts covering null, whitespace, Unicode and tokenizer edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Two words",
    "  leading and   trailing \t\r\n",
    "İSTANBUL ǅ Straße ΣΊΣΥΦΟΣ é 中文没有空格 😀👩‍👩‍👧",
    "no break   em  space 　x next\u0085line \x1c\x1f nul\x00byte ﻿mark",
    "it's we're I'LL 'd ''s 12 345.67 <|endoftext|> tail ",
]


def prose(seed: int, num_words: int) -> str:
    """Generate random sentences. Texts from different seeds share no long substring."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return (
        " ".join(
            word + rng.choice([""] * 10 + [",", "."]) for word in words
        ).capitalize()
        + "."
    )


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a `(doc_id, text)` DataFrame with three partitions."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    return documents(spark, list(enumerate(texts)))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus one that needs quoting, each with its own name as the value."""
    return df.select("*", *(F.lit(name).alias(name) for name in (*names, "odd.name")))


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by `key`, asserting that the key is unique."""
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def brute_force_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component, by brute force."""
    roots = {}
    for start in sorted(set(nodes)):
        stack = [] if start in roots else [start]
        roots.setdefault(start, start)
        while stack:
            node = stack.pop()
            neighbors = {
                other for other in nodes if other not in roots and has_edge(node, other)
            }
            roots.update(dict.fromkeys(neighbors, start))
            stack += neighbors
    return roots


def edit_distance(source, target) -> int:
    """Return the Levenshtein distance between two sequences."""
    row = list(range(len(target) + 1))
    for i, left in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(target):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (left != right))
            )
    return row[-1]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
