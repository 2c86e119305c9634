"""Small test corpora and related helpers. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.compare import assert_same_rows

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two  words",
    " padded\nlines\r\n\npadded\nlines\r\n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße ǅ e\u0301 \u0301x",
    "no\u00a0break\u00a0  and\u3000 wide\u2028 \x85 spaces\x1c \x00 nul",
    "漢字かな交じり文 😀👩\u200d👩\u200d👧 ١٢٣ 1234567 3.14",
    "it's they'RE 'll ''s <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> </w> a</w>",
    "a" * 3001,
    "ab " * 700,
    "#*$%&|<> !!! --- ..." * 5,
]

# Column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = "row_key key_row_key KEY_doc_id name level kept size item piece ids start root spans edits tree".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def documents(spark, rows, n_partitions=3):
    """Create a DataFrame from (doc_id, text) pairs, or from plain texts using their zero-based index as the ID."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=DOCUMENTS
    )
    return spark.createDataFrame(table).repartition(n_partitions)


def with_clashing_columns(docs_df):
    return docs_df.selectExpr(
        "*",
        *(f"'mine' AS {name}" for name in CLASHING_COLUMNS),
        "map(1, 2) AS `odd.name`",
    )


def read_texts(data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return [(row["doc_id"], row["text"]) for row in rows]


def assert_matches_sql(actual_df, sql, data_dir):
    connection = duckdb.connect(config={"threads": 2})
    connection.sql(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())
