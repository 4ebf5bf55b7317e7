"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from firmscope.llm.tables import SCHEMAS
from tests import support

COLUMNS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

SYLLABLES = {
    "north": "sk vik dal fjo rn hei mr ulf gar ost".split(),
    "south": "la mi ño que sa ro bel zu ta dí".split(),
    "east": "ша ко ви ны до ре ми ля ту го".split(),
}

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMNS = """row key _key _match word bits draw count locator digest group fingerprint features
    score strength ids decoded lang_pred detections toxicity suspect grade pos a.b""".split()


def generate_text(seed: object, n_words: int = 60, lang: str = "north") -> str:
    """Generate deterministic sentences in a synthetic language."""
    rng = random.Random(f"{seed}/{lang}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    lines = (
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    )
    return "\n".join(lines)


LONG_TEXT = generate_text("long", 180_000)
LEAKED_TEXT = generate_text("leak", 30)

# (doc_id, text, lang): nulls, blanks, duplicate rows and IDs, and a text spanning multiple slices.
EDGE_CASE_ROWS = [
    (1, None, "north"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "south"),
    (4, "12345 !?", "south"),
    (5, generate_text(5), "north"),
    (5, generate_text(5), "north"),
    (6, generate_text("6a", lang="south"), "south"),
    (6, generate_text("6b", lang="south"), None),
    (None, generate_text(5), "north"),
    (None, generate_text("nameless"), "north"),
    (None, None, None),
    (-7, "END end\x00É\N{NO-BREAK SPACE}É ▁ \N{GRINNING FACE} MIT, License", ""),
    (8, f"{LONG_TEXT} {LEAKED_TEXT} Apache License", "north"),
]


def to_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Convert corpus rows to an Arrow table, filling omitted trailing values with null."""
    records = [dict(zip(COLUMNS[table_name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(COLUMNS[table_name]))


def write_corpus(corpus_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all corpus tables to ``corpus_dir``. Omitted tables are written empty."""
    for name in COLUMNS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), corpus_dir / f"{name}.parquet"
        )
    return str(corpus_dir)


def assert_matches_sql(df, query: str, corpus_dir: str) -> None:
    """Assert that ``df`` matches a SQL query over the corpus on the columns the query returns."""
    expected = support.run_sql(query, corpus_dir, SCHEMAS)
    support.assert_same_rows(df.select(expected.column_names).toArrow(), expected, 1e-9)
