"""Small test corpora and helpers. All text is synthetic, generated from random syllables."""

import random
from collections import Counter
from datetime import UTC, datetime
from decimal import Decimal

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from brimwatch.llm.tokenization import resolve_tokenizer_path

_SYLLABLES = "ba ke li mo nu pra sti vor wen zu é ün dal fi gro hes".split()
_FUNCTION_WORDS = "the of and to a in is that".split()

# Column names that the operators use internally, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = """record row id_key text_key draw bucket shard slot words lines digest node band size hash start
    kept items ends edit pieces folder group label score origin votes first owner candidates found runs vector spans
    _salt with.dot with`tick""".split()

# Extra corpus columns whose types do not round-trip unchanged through Arrow or pandas.
TYPED_COLUMNS = {
    "crawled_at": pa.scalar(
        datetime(2024, 3, 10, 10, 30, 0, 123456, UTC), pa.timestamp("us", "UTC")
    ),
    "price": pa.scalar(Decimal("12.50"), pa.decimal128(20, 2)),
    "headers": pa.scalar(
        [("etag", None), ("server", "x")], pa.map_(pa.string(), pa.string())
    ),
    "visits": pa.scalar(
        [{"at": datetime(2024, 11, 3, 9, 0, tzinfo=UTC), "status": 200}]
    ),
}


def prose(seed, n_words=120):
    """Generate language-like sentences. Texts from different seeds share no long passage."""
    rng = random.Random(str(seed))
    words = [
        (
            rng.choice(_FUNCTION_WORDS)
            if position % 3 == 1
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for position in range(n_words)
    ]
    sentences = (
        " ".join(words[start : start + 12]).capitalize()
        for start in range(0, n_words, 12)
    )
    return "".join(f"{sentence}.{rng.choice('  \n')}" for sentence in sentences).strip()


LONG_TEXT = prose("long", 200_000)

# Null, empty, blank and very long texts, duplicate rows, an id with two texts, and null ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, prose(5)),
    (5, prose(5)),
    (6, prose("six")),
    (6, prose("another six")),
    (None, prose("nameless")),
    (None, None),
    (-7, "容量 😀 \x00 İß"),
]


def documents(spark, rows, clashing=False):
    """Build a DataFrame of `doc_id` and `text`.

    With `clashing`, also add the conflicting columns, each holding its own name, and the typed columns.
    """
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
            if clashing
        },
        **{
            name: pa.array([value.as_py()] * len(rows), value.type)
            for name, value in TYPED_COLUMNS.items()
            if clashing
        },
    }
    return spark.createDataFrame(pa.table(columns))


def collect_tuples(df, *columns):
    table = df.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_preserved(df, expected_rows):
    """Assert that `df` holds exactly `expected_rows` and that the columns added by `clashing` are unchanged."""
    assert df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, *TYPED_COLUMNS]
    actual_rows = collect_tuples(df)
    extra_values = (
        *CONFLICTING_COLUMN_NAMES,
        *(value.as_py() for value in TYPED_COLUMNS.values()),
    )
    assert Counter(row[:2] for row in actual_rows) == Counter(expected_rows)
    assert all(row[2:] == extra_values for row in actual_rows)


def read_stored_texts(corpus_dir):
    table = pq.read_table(f"{corpus_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def reference_token_ids(tokenizer_name, texts, end_id=1):
    """Encode each full text directly with the tokenizers library and append `end_id`."""
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [[*encoding.ids, end_id] for encoding in encodings]


def run_sql(corpus_dir, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "source_files", "known_licenses"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{corpus_dir}/{name}.parquet'"
            )
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
