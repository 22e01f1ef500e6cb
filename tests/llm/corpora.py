"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_NAMES = (
    "blob_id",
    "chosen",
    "count",
    "data",
    "digest",
    "doc",
    "host",
    "key",
    "label",
    "leaf",
    "lot",
    "n_bytes",
    "path",
    "position",
    "rank",
    "region",
    "safe",
    "score",
    "seed",
    "shard",
    "spans",
    "start",
    "terms",
    "token_ids",
    "words",
)

# Tokenizer edge cases: whitespace, contractions, punctuation, combining marks and special tokens.
TRICKY_PIECES = (
    *(" ", "  ", "\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "　", "\0"),
    *("'", "'s", "'re", "'ll", "'S", "r", "e", "l", "a", "aaaa", " the", "ing"),
    *("0", "123", "½", "!", "...", "é", "é", "日本", "🙂", "�"),
    *("<|endoftext|>", "<|", "endoftext", "|>"),
)

tricky_texts = st.lists(
    st.sampled_from(TRICKY_PIECES) | st.characters(codec="utf-8"), max_size=120
).map("".join)


def make_text(n_words, seed):
    """Generate ``n_words`` pseudo-random words, in a different sequence for each seed."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu ra se ti vo wu xe yo zi".split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def replace_words(text, positions, prefix="x"):
    """Replace the words of ``text`` at ``positions`` with placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_documents(spark, rows, id_col="doc_id", text_col="text"):
    """Build a DataFrame of (id, text) ``rows`` and clashing columns, in up to three partitions."""
    ids, texts = [[row[field] for row in rows] for field in (0, 1)]
    table = pa.table(
        {id_col: pa.array(ids, pa.int64()), text_col: pa.array(texts, pa.string())}
    )
    return with_clashing_columns(spark.createDataFrame(table).coalesce(3))


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(f"own {name}") for name in CLASHING_NAMES})


def read_columns(data_dir, table, *columns):
    """Read ``columns`` from a Parquet table as a list of tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df):
    plan = get_executed_plan(df)
    return any(
        marker in plan for marker in ("Python", "Pandas", "InArrow", "ExistingRDD")
    )
