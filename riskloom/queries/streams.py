"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.queries.presets import CODING_INPUTS, open_inputs, get_run_options
from riskloom.sources.scratch import get_unique_location
from riskloom.streaming.claim_feed_monitor import ClaimFeedMonitor
from riskloom.streaming.gap_worklist import GapWorklistStream
from riskloom.streaming.hcc_capture import HccCaptureStream
from riskloom.streaming.hcc_history import HccHistoryStream
from riskloom.streaming.job import StreamJob
from riskloom.streaming.kidney_suspects import KidneySuspectStream


def _run_stream_to_completion(
    job: type[StreamJob], spark: SparkSession, folder: str, *required: str
) -> DataFrame:
    return job(
        open_inputs(spark, folder).require(*required),
        get_unique_location(spark, "stream"),
        get_run_options(),
    ).catch_up()


def stream_hcc_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each member's HCC coding history from the diagnosis stream."""
    return _run_stream_to_completion(
        HccHistoryStream, spark, folder, "diagnoses", "code_sets"
    )


def stream_hcc_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each risk-eligible HCC was captured, based on the claim and diagnosis streams."""
    return _run_stream_to_completion(HccCaptureStream, spark, folder, *CODING_INPUTS)


def stream_gap_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """Open and close recapture gaps for the prior year's chronic HCCs from the diagnosis stream."""
    return _run_stream_to_completion(GapWorklistStream, spark, folder, *CODING_INPUTS)


def stream_kidney_suspects(spark: SparkSession, folder: str) -> DataFrame:
    """Flag and retract kidney disease suspects based on the lab result stream."""
    return _run_stream_to_completion(
        KidneySuspectStream, spark, folder, "lab_results", "code_sets"
    )


def stream_claim_feed_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count received, new, resent, undated and late lines in the claim stream per feed and month."""
    return _run_stream_to_completion(ClaimFeedMonitor, spark, folder)
