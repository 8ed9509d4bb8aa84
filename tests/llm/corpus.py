"""Synthetic documents and simple reference implementations for the operator tests."""

import random
import re

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = [
    "owner",
    "text_hash",
    "row",
    "size",
    "salt",
    "node",
    "claim",
    "spans",
    "score",
    "removed",
    "shard",
    "a.b",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 19)))
        for _ in range(n_words)
    )


def replace_words(text, *positions):
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def words_of(text):
    return [word.encode().lower() for word in re.findall(r"[^ \t-\r]+", text or "")]


def components(nodes, is_linked):
    """Map each node to its connected component using brute-force pairwise comparison."""
    component_by_node = {node: {node} for node in nodes}
    for left in component_by_node:
        for right in component_by_node:
            if component_by_node[left] is not component_by_node[right] and is_linked(
                left, right
            ):
                merged = component_by_node[left] | component_by_node[right]
                component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
