"""Helpers for building small test corpora. All texts here are synthetic."""

import math
import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "\x00",
    "12 34 !?",
    "É é 漢字 🙂 z\x1c\x85",
    "a\n\nb  c\r\n",
]

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0],
    [1.0, None],
    [math.nan, 1.0],
    [1.0, -math.inf],
    [-0.001] * 3,
    [0.5] * 300,
]

# Column names that the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMN_NAMES = "doc row node count size start label finding columns origin tokens lines seed anchor at shard".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words_of((text or "").translate(_LOWER))


def random_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a text of random words in which duplicates are unlikely."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(4, 8))) for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text, lang, source) tuples, plus conflicting columns. Trailing fields are optional."""
    table = pa.Table.from_pylist(
        [dict(zip(COLUMNS, row, strict=False)) for row in rows], pa.schema(COLUMNS)
    )
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def embeddings(spark, rows):
    """Build a DataFrame from (vec_id, embedding, label) tuples, plus conflicting columns. Trailing fields are optional."""
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).withColumns(
        dict.fromkeys("id key vector wave score rank".split(), F.lit("x"))
    )


def quantize_rows(rows):
    """Drop rows with null or non-finite values and quantize each vector component to floor(256 * x)."""
    return [
        (vec_id, tuple(math.floor(256 * x) for x in vector), *rest)
        for vec_id, vector, *rest in rows
        if None not in (vec_id, vector, *rest)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]


def rank_by_similarity(query, rows):
    """Return (id, score) for every row, sorted by descending dot product with `query`, then by id."""
    scores = [
        (vec_id, sum(a * b for a, b in zip(query, vector, strict=False)))
        for vec_id, vector, *_ in rows
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))


def collect_by_doc_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def read_sample_rows(data_dir, table_name="documents"):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_extra_columns_unchanged(df):
    assert df.select(*CONFLICTING_COLUMN_NAMES).distinct().collect() == [
        tuple(CONFLICTING_COLUMN_NAMES)
    ]
