from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard

from lossline.llm import parcels
from lossline.llm.jaccard import near_duplicate_groups
from lossline.llm.suffix_tree import SuffixTree
from tests.llm.helpers import collect_by_id, documents, random_text
from tests.llm.test_suffix_tree import TRAINING_TEXTS, ReferenceSuffixTree


def test_bytes_per_record_stay_bounded_across_shard_counts():
    rng = np.random.default_rng(0)
    fields = [
        np.sort(rng.integers(-(2**63), 2**63, 600_000)),
        rng.integers(0, 1200, 600_000),
    ]
    for n_shards in (150, 4096, 15_000, 1_500_000, 150_000_000):
        packed = parcels.pack(parcels.assign_shards(fields[0], n_shards), fields)
        assert len(packed) <= parcels.MAX_FAN_OUT and packed.nbytes / 600_000 < 13


def test_multi_stage_shuffle_routes_records_to_shards_in_order(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 4)
    monkeypatch.setattr(parcels, "RELAY_FAN_OUT", 3)
    pack, gather = parcels.pack, parcels.gather

    def pack_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            yield from (
                pack(subset % 30, [subset])
                for subset in (ids[ids % 30 < 2], ids[ids % 30 >= 2])
            )

    def collect_ids(chunks):
        yield pa.record_batch({"ids": [gather(chunks)[0]]})

    packed_df = spark.range(0, 3000, 1, 3).mapInArrow(
        pack_batches, parcels.PARCELS_SCHEMA
    )
    shards = [
        row.ids
        for row in parcels.map_shards(
            packed_df, 30, collect_ids, "ids array<bigint>"
        ).collect()
    ]
    by_source_partition = sorted(sorted(ids, key=lambda n: n // 1000) for ids in shards)
    assert by_source_partition == [list(range(shard, 3000, 30)) for shard in range(30)]


def test_multi_stage_shuffle_does_not_change_operator_results(spark, monkeypatch):
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(parcels, "RELAY_FAN_OUT", 8)
    texts = TRAINING_TEXTS[:60]
    reference_tree = ReferenceSuffixTree(texts)
    docs = documents(spark, texts)
    scores = collect_by_id(SuffixTree.fit(docs, min_share=0.01).score(docs))
    assert scores == {n: reference_tree.row(n, text) for n, text in enumerate(texts)}
    groups = collect_by_id(
        near_duplicate_groups(
            documents(spark, [f"{random_text(n % 10, 90)} {n}" for n in range(30)])
        )
    )
    assert [row["component_id"] for row in groups.values()] == [
        n % 10 for n in range(30)
    ]


def test_unused_field_bytes_are_dropped_before_compression():
    fields = [
        np.arange(1000) * 3,
        np.arange(1000) % 200,
        np.zeros(1000, np.int64),
        np.arange(1000) << 40,
    ]
    packed = parcels.pack(np.zeros(1000, np.uint8), fields)
    assert len(zstandard.decompress(packed["payload"][0].as_py())) < 5 * 1000
    with_uncompressed = pa.concat_batches(
        [packed, parcels.pack(np.zeros(2, np.uint8), [-field[:2] for field in fields])]
    )
    ((*_, decoded),) = parcels._iter_chunks([with_uncompressed])
    assert decoded.tolist() == [[*field, *-field[:2]] for field in fields]
