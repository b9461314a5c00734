"""Tests for streams that track raw file names in a journal table. All responses are synthetic."""

import queue

import pytest
from pyspark.errors import StreamingQueryException

from kerbflow.sources.landing import RawLanding
from kerbflow.streaming import runner
from tests.compare import assert_rows_equal
from tests.samples import hour
from tests.site import expected_facts_at
from tests.test_raw_replies import land_file, make_live_star

FEEDS = ["vehicles", "weather"]


class StreamHarness:
    def __init__(self, spark, root):
        self.root = root
        self.batches = queue.SimpleQueue()
        self.landing = RawLanding(spark, str(root / "area [1]"))
        self.checkpoint = str(root / "at")

    def __call__(self, batch_df, _):
        if bodies := sorted(row.body for row in batch_df.collect()):
            self.batches.put(bodies)

    def land(self, **hours):
        for name, hour_offset in hours.items():
            land_file(
                self.root / "area [1]" / "vehicles" / name, name, hour(hour_offset)
            )

    def start(self, job=None, **options):
        return runner.start_raw_stream(
            self.landing, FEEDS, job or self, self.checkpoint, **options
        )

    def catch_up(self, **options):
        self.start(**options).awaitTermination()
        return [self.batches.get() for _ in range(self.batches.qsize())]


@pytest.fixture
def follower(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


def test_star_stream_keeps_response_file_names_out_of_source_log(spark, site):
    job = make_live_star(spark, site)
    job.start(site.folder("checkpoint")).awaitTermination()
    assert_rows_equal(job.warehouse.fact.read(), expected_facts_at(hour(8), 1))
    source_logs = [log.read_text() for log in site.root.glob("checkpoint/sources/*/0")]
    assert source_logs and not any(".json" in content for content in source_logs)


def test_files_are_processed_exactly_once_and_oldest_first_after_batch_failure(
    follower,
):
    follower.land(a=3, b=2, c=1)
    with pytest.raises(StreamingQueryException):
        follower.catch_up(job=lambda *_: 1 / 0, max_files=2)
    follower.land(restored=-9000)
    assert follower.catch_up(max_files=2) == [["b", "c"], ["a"], ["restored"]]
    assert follower.catch_up() == []


def test_running_stream_discovers_new_files(follower):
    assert follower.catch_up() == []
    query = follower.start(every="1 second")
    try:
        for name in "ab":
            follower.land(**{name: 0})
            assert follower.batches.get(timeout=120) == [name]
    finally:
        query.stop()


def test_resumes_from_checkpoint_created_without_journal(follower):
    follower.land(a=0)
    stream_df = runner.read_raw_stream(follower.landing, FEEDS)
    runner.start(stream_df, follower, follower.checkpoint).awaitTermination()
    follower.land(b=0)
    assert follower.catch_up() == [["a"], ["b"]]
