import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list

from riskloom.llm.parcels import ShuffleBlockPacker

RECORD_DTYPE = np.dtype("<i8")


@pytest.mark.parametrize("most_direct", [4, 100])
def test_direct_and_two_stage_shuffles_route_each_record_exactly_once(
    spark, most_direct
):
    packer = ShuffleBlockPacker(
        RECORD_DTYPE, shards=30, most_pending=7, most_direct=most_direct
    )
    records = np.arange(-300, 300)
    batches = [
        packer.packed(records[sender::9] // 10, records[sender::9].copy(), sender)
        for sender in range(9)
    ]
    blocks_df = spark.createDataFrame(
        pa.Table.from_batches([*batches, packer.packed(records[:0], records[:0], 0)])
    )
    shard_rows = packer.by_shard(blocks_df).agg(collect_list("records")).collect()
    actual = {
        shard: sorted(np.frombuffer(b"".join(blocks), RECORD_DTYPE))
        for shard, blocks in shard_rows
    }
    assert actual == {
        shard: list(range(10 * shard, 10 * shard + 10)) for shard in range(-30, 30)
    }


def test_blocks_stay_large_when_shards_far_outnumber_records_per_task():
    packer = ShuffleBlockPacker(
        RECORD_DTYPE, shards=12_000_000, most_pending=1 << 21, most_direct=1 << 15
    )
    shard_ids = np.sort(np.random.default_rng(0).integers(0, packer.shards, 300_000))
    assert len(shard_ids) / len(packer.packed(shard_ids, shard_ids, sender=0)) > 80
