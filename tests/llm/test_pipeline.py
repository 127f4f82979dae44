"""End-to-end pipeline tests on synthetic texts; "snarfle" is a placeholder for toxic language."""

from __future__ import annotations

import corpus_pipeline
from lossline.llm.corpus import SCHEMAS
from lossline.runtime.scratch import stage
from lossline.sources.tables import table_path
from tests.llm.helpers import (
    make_corpus_table,
    documents,
    random_text,
    make_docs_with_duplicates,
)

QUESTION = " ".join(f"ask{letter}" for letter in "abcdefghijklmnopqrst")
TEXTS_BY_DROP_REASON = {
    "toxicity": [
        f"{random_text(n, 40)} snarfle {random_text(-n, 20)} snarfle"
        for n in range(1, 21)
    ],
    "quality": [random_text(n, 60).replace(" ", "$$$ ") for n in range(21, 51)]
    + [None, ""],
    "near_duplicates": [random_text(100, 60), random_text(101, 60) + " again"],
    "decontamination": [f"{random_text(60, 50)} {QUESTION}"],
}
CLEAN_TEXTS = [random_text(n, 60) for n in range(100, 180)] + [
    random_text(n, 9000, 6) for n in range(3)
]
TEXTS = (
    CLEAN_TEXTS[:-1]
    + [text for texts in TEXTS_BY_DROP_REASON.values() for text in texts]
    + CLEAN_TEXTS[-1:]
)


def write_corpus(spark, corpus_dir, docs):
    label_rows = [
        (
            n,
            int(text not in TEXTS_BY_DROP_REASON["quality"]),
            int(text in TEXTS_BY_DROP_REASON["toxicity"]),
        )
        for n, text in enumerate(TEXTS)
    ]
    labels_df = make_corpus_table(
        spark, "labels", [row for row in label_rows if row[0] % 4]
    )
    for name, df in zip(
        SCHEMAS,
        [
            docs,
            labels_df,
            make_corpus_table(spark, "benchmark", [(1, QUESTION), (2, None)]),
        ],
    ):
        df.write.parquet(table_path(corpus_dir, name))
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    docs = make_docs_with_duplicates(spark, TEXTS)
    corpus_dir = write_corpus(spark, tmp_path, docs)
    columns = docs.columns
    remaining_ids = set(range(len(TEXTS)))
    start_id = len(CLEAN_TEXTS) - 1
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(run_stage(spark, docs, corpus_dir))
        remaining_ids -= set(
            range(start_id, start_id := start_id + len(TEXTS_BY_DROP_REASON[name]))
        )
        assert (
            docs.columns == columns
            and {row.doc_id for row in docs.collect()} - {None} == remaining_ids
        )
    assert docs.count() == len(CLEAN_TEXTS) and {
        row.score for row in docs.collect()
    } == {"extra"}
    assert {
        row.doc_id for row in corpus_pipeline.pack(spark, docs, corpus_dir).collect()
    } == remaining_ids


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents(spark, []))
    )
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
