"""Builders for small test corpora. All texts here are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql.functions import lit

from lossline.llm.corpus import SCHEMAS
from lossline.runtime.bounded import from_records
from tests.helpers import as_dicts

CLASHING_NAMES = "score label toxic quality count size length n row key shard group rank verdict matches _salt".split()
SYLLABLES = "ka lo mi ne su ra ti vo é ßu".split()


def random_text(seed, n_words, max_syllables=3):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, max_syllables)))
        for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "One",
    "İK Straße ÉTÉ 😀\x00z",
    "x" * 3000,
    "again " * 4000,
    random_text(0, 30_000),
]


def tokenize_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def make_corpus_table(spark, table_name, rows):
    """Build a corpus table from tuples of its leading columns, adding columns that clash with the operators' column names."""
    columns = [field.split()[0] for field in SCHEMAS[table_name].split(", ")]
    df = from_records(
        spark, [dict(zip(columns, row)) for row in rows], SCHEMAS[table_name]
    )
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in columns}
    )


def documents(spark, texts):
    return make_corpus_table(spark, "documents", enumerate(texts))


def make_docs_with_duplicates(spark, texts):
    """Build documents numbered from 0, plus a duplicate of the last row, a null text with its id and a row with a null id."""
    last_id = len(texts) - 1
    return make_corpus_table(
        spark,
        "documents",
        [*enumerate(texts), (last_id, texts[-1]), (last_id, None), (None, "no id")],
    )


def collect_by_id(df, key="doc_id"):
    rows = as_dicts(df, key)
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
