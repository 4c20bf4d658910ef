"""Check consumer lag across many offset buckets against reference SQL that scans every message."""

import random

from skyledger.plans.quality.transport import consumer_lag
from tests.comparison import assert_matches_sql
from tests.feed import NEW_YEAR_EPOCH, epoch_to_datetime, make_message, write_tables


def test_consumer_lag_for_many_groups_at_bucket_boundaries(spark, tmp_path):
    rng = random.Random(4)
    boundaries = [
        bucket * 2**16 + delta for bucket in (1, 2, 5, 2**40) for delta in (-1, 0, 1)
    ]
    offsets = {*boundaries, *(rng.randrange(6 * 2**16) for _ in range(300))}
    messages = [
        {
            **make_message(
                msg_id,
                "{}",
                NEW_YEAR_EPOCH + rng.randrange(1000),
                partition_no=msg_id % 2,
            ),
            "msg_offset": offset,
        }
        for msg_id, offset in enumerate(offsets)
    ]
    committed_offsets = [
        0,
        2**62,
        *boundaries,
        *boundaries,
        *(rng.randrange(7 * 2**16) for _ in range(40)),
    ]
    commits = [
        dict(
            commit_id=3 * group_index + partition,
            group_name=f"reader-{group_index}",
            partition_no=partition,
            next_offset=committed_offset,
            committed_at=epoch_to_datetime(NEW_YEAR_EPOCH),
        )
        for group_index, committed_offset in enumerate(committed_offsets)
        for partition in range(3)
    ]
    data_dir = write_tables(tmp_path, json_messages=messages, offset_commits=commits)
    assert_matches_sql(consumer_lag(spark, data_dir), consumer_lag, data_dir)
