"""Entry points that run the estimates and models on the tables in a data directory.

Model summaries (holdout accuracy, cluster profiles) are written to shared storage as tables and
logged.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyframe.models import clusters, flows, forecasts, sampling, sketches, transfers
from tallyframe.sinks.parquet import store_table
from tallyframe.sources.tables import read_table, read_tables
from tallyframe.workspace import new_scratch_path

logger = logging.getLogger(__name__)


def _log_summary(summary: DataFrame, label: str) -> None:
    path = new_scratch_path(summary.sparkSession, label)
    stored = store_table(summary, path)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%s, stored at %s: %s", label, path, stored.collect())


def _report_and_get_predictions(forecast: forecasts.Forecast, label: str) -> DataFrame:
    _log_summary(forecast.accuracy, f"{label}-accuracy")
    return forecast.predictions


def approx_candidate_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of sections and municipalities where each deputy candidate got votes."""
    return sketches.estimate_candidate_reach(read_table(spark, data_dir, "ballot_rows"))


def approx_turnout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of section turnout per state and round."""
    return sketches.estimate_turnout_quantiles(
        read_table(spark, data_dir, "ballot_rows")
    )


def approx_leading_deputies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deputy candidates with a large share of their state's vote."""
    return sketches.find_leading_deputies(read_table(spark, data_dir, "ballot_rows"))


def audit_sample_sections(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Draw a reproducible random sample of each state's sections for a manual recount."""
    return sampling.draw_audit_sample(
        read_table(spark, data_dir, "polling_sections"), seed=seed
    )


def swing_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap confidence interval for the front-runner's swing in each state."""
    return sampling.swing_intervals(read_table(spark, data_dir, "ballot_rows"))


def vote_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote transfer rates from first-round choices to runoff choices, per state."""
    return transfers.estimate_transfer_matrix(
        read_table(spark, data_dir, "ballot_rows")
    )


def infer_section_voter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate voter flows between each pair of choices per section, with uncertainty."""
    return flows.estimate_voter_flows(
        *read_tables(spark, data_dir, "ballot_rows", "polling_sections")
    )


def predict_section_runoff_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the front-runner's runoff share in each section from its first-round results."""
    forecast = forecasts.forecast_runoff_share(
        read_table(spark, data_dir, "ballot_rows")
    )
    return _report_and_get_predictions(forecast, "runoff-share")


def predict_section_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each section's leading candidate changes in the runoff."""
    forecast = forecasts.forecast_leader_flips(
        read_table(spark, data_dir, "ballot_rows")
    )
    return _report_and_get_predictions(forecast, "leader-flips")


def predict_runoff_abstention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each section's runoff abstention from its first-round results and voter profile."""
    tables = read_tables(spark, data_dir, "ballot_rows", "polling_sections")
    return _report_and_get_predictions(
        forecasts.forecast_runoff_abstention(*tables), "runoff-abstention"
    )


def project_result_from_early_returns(
    spark: SparkSession, data_dir: str, cutoff: datetime = forecasts.EARLY_CUTOFF
) -> DataFrame:
    """Project each state's runoff result from the bulletins received before `cutoff`."""
    return forecasts.project_from_early_returns(
        read_table(spark, data_dir, "ballot_rows"), cutoff
    )


def cluster_section_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each section to one of six clusters based on its first-round presidential vote."""
    clustering = clusters.cluster_profiles(read_table(spark, data_dir, "ballot_rows"))
    _log_summary(clustering.clusters, "cluster-profiles")
    return clustering.sections
