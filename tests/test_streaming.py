"""Streaming jobs must recover from a crash after a micro-batch is written but before Spark commits it."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from riskloom.streaming import runner
from riskloom.streaming.cards import CardProfiles, CardVelocities
from riskloom.streaming.identity import IdentityMerge
from riskloom.streaming.ingest import PaymentIngestion
from riskloom.streaming.rates import CategoryEncodings, HourlyFraudRates
from riskloom.streaming.replay import replay
from riskloom.streaming.scoring import PaymentScoring, RiskProfile
from tests.support import LINE_SCHEMA, assert_same_rows, collect_by_key, collect_column


class FileStreamSource:
    """A streaming source backed by a directory of Parquet files."""

    def __init__(self, spark, directory, schema):
        directory.mkdir()
        self.path = str(directory)
        self.stream = spark.readStream.schema(schema).parquet(self.path)

    def deliver(self, df):
        df.coalesce(1).write.mode("append").parquet(self.path)


@pytest.fixture
def run_and_crash(monkeypatch):
    original_start = runner.start

    def start_with_crash(stream, job_dir, process_batch, *args):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped")

        return original_start(stream, job_dir, process_then_crash, *args)

    def run(job, *streams):
        with monkeypatch.context() as patch:
            patch.setattr(runner, "start", start_with_crash)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job.start(*streams).awaitTermination()

    return run


@pytest.fixture
def feed(spark, six_payments, tmp_path, run_and_crash):
    """Stream the six payments through a job out of order, with duplicates and a crash in the second batch."""

    def run(job):
        source = FileStreamSource(spark, tmp_path / "inbox", six_payments.schema)
        source.deliver(six_payments.filter("transactionid IN (4, 5)"))
        job.start(source.stream).awaitTermination()
        source.deliver(six_payments.filter("transactionid IN (2, 4, 6)"))
        run_and_crash(job, source.stream)
        source.deliver(six_payments.filter("transactionid IN (1, 2, 3)"))
        job.start(source.stream).awaitTermination()
        return job

    return run


def test_late_payments_increase_stored_velocities(spark, feed, tmp_path):
    velocities = feed(CardVelocities(spark, f"{tmp_path}/job")).velocities
    assert collect_column(velocities.read(), "velocity_1h") == [1, 2, 3, 3, 1, 1]
    assert collect_column(velocities.read(), "velocity_24h") == [1, 2, 4, 4, 1, 1]
    assert collect_column(velocities.read(before=2), "velocity_1h") == [1, 2, 1, 1]
    assert collect_column(
        spark.read.parquet(f"{velocities.path}/increment=2"), "transactionid"
    ) == [1, 2, 3, 4]


def test_stored_profiles_are_updated_incrementally(spark, six_payments, feed, tmp_path):
    job = CardProfiles(spark, f"{tmp_path}/job")
    job.create(six_payments.filter("transactionid = 5"))
    profiles = collect_by_key(feed(job).read(), "card1")
    assert profiles[1000][1:] == pytest.approx(
        (4, 4, 37.5, 41.932485, 10, 100, 0, 3600)
    )
    assert profiles[2500][1:] == (2, 1, 19.99, 0, 19.99, 19.99, 432000, 432000)


def test_encodings_of_unchanged_categories_track_global_fraud_rate(
    spark, feed, tmp_path
):
    lookup_df = feed(
        CategoryEncodings(spark, f"{tmp_path}/job", ["p_emaildomain"])
    ).read()
    assert collect_column(lookup_df, "fraud_rate_smooth", "category") == pytest.approx(
        [7 / 13, 5 / 12]
    )


def test_late_payments_are_aggregated_by_event_time_hour(spark, feed, tmp_path):
    hourly_df = feed(HourlyFraudRates(spark, f"{tmp_path}/job")).hours.read()
    assert sorted(hourly_df.collect())[:2] == [
        (0, 2, 1, 0.5, 30, 20),
        (3600, 2, 1, 0.5, 120, 20),
    ]


def test_each_payment_is_scored_exactly_once(spark, six_payments, feed, tmp_path):
    profile = RiskProfile.fit(six_payments)
    profile.save(f"{tmp_path}/profile")
    job = feed(PaymentScoring(spark, f"{tmp_path}/job", f"{tmp_path}/profile"))
    assert_same_rows(job.scored.read(), profile.score(six_payments))


def test_identity_merge_handles_early_late_and_missing_records(
    spark, table, six_payments, tmp_path, run_and_crash
):
    schema = "transactionid bigint, devicetype string"
    payment_source = FileStreamSource(spark, tmp_path / "payments", six_payments.schema)
    identity_source = FileStreamSource(spark, tmp_path / "records", schema)
    job = IdentityMerge(spark, f"{tmp_path}/job")
    identity_source.deliver(table([(3, "early"), (9, "orphan")], schema))
    payment_source.deliver(six_payments.filter("transactionid < 3"))
    job.start(payment_source.stream, identity_source.stream).awaitTermination()
    assert collect_column(job.merged.read(), "has_identity") == [False, False]
    identity_source.deliver(table([(1, "late"), (1, "late")], schema))
    run_and_crash(job, payment_source.stream, identity_source.stream)
    payment_source.deliver(six_payments.filter("transactionid IN (1, 3)"))
    job.start(payment_source.stream, identity_source.stream).awaitTermination()
    merged_df = job.merged.read().select(
        "transactionid", "transactiondt", "has_identity", "devicetype"
    )
    assert sorted(merged_df.collect()) == [
        (1, 0, True, "late"),
        (2, 3599, False, None),
        (3, 3600, True, "early"),
    ]


def test_lines_are_ingested_exactly_once(spark, table, tmp_path, run_and_crash):
    # Synthetic input: a header, a duplicated record and two malformed lines.
    csv_lines = ["TransactionID,isFraud,Amount", "1,1,2.5", "1,1,2.5", "cut", "x,0,1"]
    lines_df = table(
        [(i, "a.csv", datetime(2024, 7, 1), line) for i, line in enumerate(csv_lines)],
        LINE_SCHEMA,
    )
    source = FileStreamSource(spark, tmp_path / "inbox", LINE_SCHEMA)
    schema = StructType.fromDDL(
        "transactionid bigint, isfraud int, transactionamt double"
    )
    job = PaymentIngestion(spark, f"{tmp_path}/job", schema)
    source.deliver(lines_df.filter("line_id != 2"))
    run_and_crash(job, source.stream)
    source.deliver(lines_df.filter("line_id = 2"))
    job.start(source.stream).awaitTermination()
    assert job.file_report().collect() == [("a.csv", 1, 1, 1, 2, 2, 5.0)]


def test_hot_key_is_partially_deduplicated_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 1000 = 0, id, 7) AS transactionid"
    )
    source = FileStreamSource(spark, tmp_path / "inbox", skewed_df.schema)
    batch_sizes = []
    source.deliver(skewed_df)
    deduplicated_df = runner.deduplicate_transactions(source.stream)
    query = runner.start(
        deduplicated_df,
        f"{tmp_path}/job",
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
    )
    query.awaitTermination()
    assert batch_sizes == [61]
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_replay_handles_empty_table(spark, six_payments, tmp_path):
    job = CardVelocities(spark, f"{tmp_path}/job")
    replay(job.start, six_payments.limit(0), deliveries=2)
    assert job.velocities.read().isEmpty()
