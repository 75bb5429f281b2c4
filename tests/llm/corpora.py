"""Small synthetic corpora for the tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

# Column names that the operators use internally, added to the input to test for collisions.
CONFLICTING_COLUMN_NAMES = (
    "document spans key score row node root term position start end version result x y quality "
    "length ids bin pivot weight fingerprint matches"
).split()

_ASCII_LOWERCASE_MAP = {code: code + 32 for code in range(65, 91)}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWERCASE_MAP)
    )


def words(count, seed):
    """Generate random words that are almost certainly unique, both within and across seeds."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=7)) for _ in range(count)
    ]


def prose(count, seed):
    """Generate sentences that mix stop words with longer, rare words."""
    rng = random.Random(seed)
    tokens = [
        rng.choice(["the", "of", "and", "in", *[word] * 3])
        for word in words(count, seed)
    ]
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence[0].upper()}{sentence[1:]}." for sentence in sentences)


def junk(count, seed):
    tokens = prose(count, seed).split()
    variants = (
        "### ".join(tokens),
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        f"{tokens[0]} " * count,
    )
    return variants[seed % len(variants)]


def documents(spark, rows):
    """Create a multi-partition DataFrame from (doc_id, text) rows, adding the conflicting columns."""
    table = pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMN_NAMES
            },
        }
    )
    return spark.createDataFrame(table).repartition(3)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
