"""Small synthetic corpora and related test helpers."""

import random

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = (
    *(
        "key",
        "Score",
        "target",
        "results",
        "spans",
        "matches",
        "vertex",
        "row",
        "label",
        "data",
        "copies",
    ),
    *(
        "n_lines",
        "n_removed",
        "kept",
        "column_0",
        "token_ids",
        "lang_pred",
        "had_text",
        "a.b",
    ),
)


def words(seed, count, letters="abcdefghé", lengths=(2, 7)):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(letters, k=rng.randint(*lengths))) for _ in range(count)
    ]


def random_text(seed, count, **options):
    return " ".join(words(seed, count, **options))


def replace_random_words(text, seed, n_edits):
    """Return the text with randomly chosen words replaced by new ones."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{i}"
    return " ".join(tokens)


def edge_case_rows():
    """Return rows covering nulls, blanks, unusual whitespace, duplicate rows, ids and texts, and a text of about 250 KB."""
    shared_text = random_text(1, 90)
    long_text = random_text(2, 45_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\n"),
        (4, shared_text),
        (4, shared_text),
        (5, f"{random_text(3, 30)}\n{shared_text}\n"),
        (5, random_text(4, 90)),
        (None, shared_text),
        (None, None),
        (6, shared_text.upper()),
        (7, shared_text.replace(" ", "\v\f", 3).replace(" ", " ", 1)),
        (8, long_text),
        (-9, f"{long_text[100_000:101_000]}\x00 🙂"),
        (10, "x"),
        (11, "ab" * 700),
        (12, random_text(5, 90)),
        (12, random_text(5, 90)),
    ]


def documents(spark, rows):
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def with_colliding_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in COLLIDING_COLUMNS)
    )


def assert_preserves_columns(result_df, *overwritten_columns):
    """Assert that each colliding column appears once and keeps its value, unless an output column overwrote it."""
    column_names = [name.lower() for name in result_df.columns]
    assert len(set(column_names)) == len(column_names)
    passthrough_columns = [
        f"`{name}`"
        for name in COLLIDING_COLUMNS
        if name.lower() not in overwritten_columns
    ]
    assert {
        value
        for row in result_df.select(*passthrough_columns).collect()
        for value in row
    } == {"mine"}


def sort_rows(rows):
    """Sort rows in the same order as ``collect_sorted``, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
