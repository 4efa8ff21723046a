"""Synthetic test corpora and shared test helpers. All words, names and numbers are made up."""

import random

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "_work",
        "site",
        "node",
        "words",
        "original",
        "Spans",
        "n_removed",
        "removed_lines",
    ),
    *(
        "hit_words",
        "contaminated",
        "toxicity",
        "kept_bytes",
        "component_id",
        "label",
        "a.b c",
    ),
)
_SYLLABLES = "ka lo mi ne su ra té vo bü shi dan pel or iz um gra".split()


def generate_text(seed, num_words):
    """Generate `num_words` random words. Texts from different seeds are unlikely to overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return a copy of `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, rows):
    """Build a three-partition documents DataFrame from texts or (id, text[, source]) tuples."""
    rows_with_ids = [
        (i, row) if not isinstance(row, tuple) else row for i, row in enumerate(rows)
    ]
    records = [
        (i, t, "en", (*source, "site")[0], t and len(t) or 0)
        for i, t, *source in rows_with_ids
    ]
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).repartition(3).checkpoint()


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows():
    """Return null, empty, blank and very long texts, null and duplicate IDs, and a duplicate row."""
    return [
        (1, None, None),
        (2, "", "a"),
        (3, " \n\t ", "b"),
        (None, generate_text("no id", 90), "c"),
        (None, None, None),
        (4, generate_text("twice", 90), "d"),
        (4, generate_text("twice", 90), "d"),
        (5, generate_text("first use", 90), None),
        (5, generate_text("second use", 90), "e"),
        (6, generate_text("long", 60_000), "f"),
        (7, "x" * 30_000, "f"),
        (-8, "😀 ÉCOLE\x00 Σ 漢字\r\n", "g"),
    ]


def load_sample_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def rows_equal_unordered(actual, expected):
    """Return whether two collections contain the same rows, ignoring order."""
    return sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )


def reference_connected_components(num_nodes, edges):
    """Return the smallest node ID in each node's connected component."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
