"""Entry points that run each report on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.comparison import (
    BY_MUNICIPALITY,
    BY_SECTION,
    STATE_RUNOFFS,
    RoundComparison,
)
from tallyframe.reports import (
    counting,
    deputies,
    forensics,
    geography,
    races,
    recounts,
    rounds,
    turnout,
)
from tallyframe.schema import GOVERNOR
from tallyframe.sources.tables import read_table, read_tables


def _load_round_comparison(
    spark: SparkSession, data_dir: str, **options
) -> RoundComparison:
    return rounds.compare_rounds(read_table(spark, data_dir, "ballot_rows"), **options)


def runoff_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presidential second-round choices: the finalists, blank and void."""
    return _load_round_comparison(spark, data_dir, rounds=[2]).runoff_choices()


def tally_round1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-round presidential votes per state for the choices that reached the runoff."""
    return _load_round_comparison(spark, data_dir).tally(1)


def tally_round2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return second-round presidential votes per state and choice."""
    return _load_round_comparison(spark, data_dir, rounds=[2]).tally(2)


def share_round1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each runoff choice's share of its state's first-round votes for runoff choices."""
    return _load_round_comparison(spark, data_dir).share(1)


def share_round2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each choice's share of its state's second-round presidential votes."""
    return _load_round_comparison(spark, data_dir, rounds=[2]).share(2)


def vote_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in votes between rounds, per state and runoff choice."""
    return _load_round_comparison(spark, data_dir).vote_swing()


def share_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage-point change between rounds, per state and runoff choice."""
    return _load_round_comparison(spark, data_dir).share_swing()


def runoff_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return presidential votes, shares and their changes between rounds, per state and choice."""
    return _load_round_comparison(spark, data_dir).scorecard()


def scorecard_all_offices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard across all offices, with choices keyed by name only."""
    return _load_round_comparison(spark, data_dir, offices=None).scorecard()


def share_swing_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 largest gains in share between rounds, across all offices."""
    return _load_round_comparison(spark, data_dir, offices=None).largest_gains(20)


def field_share_round1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each first-round presidential choice's share of its state's total vote."""
    return (
        _load_round_comparison(spark, data_dir, rounds=[1]).over_whole_field().share(1)
    )


def field_share_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each runoff choice's share of its state's total presidential vote."""
    return _load_round_comparison(spark, data_dir).over_whole_field().share_swing()


def state_vote_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denominators of the published shares and the votes for eliminated candidates."""
    return _load_round_comparison(spark, data_dir).region_totals()


def one_round_only_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (state, runoff choice) pairs found in only one round, which the scorecard omits."""
    return _load_round_comparison(spark, data_dir).one_round_only()


def municipality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presidential scorecard per municipality."""
    return _load_round_comparison(spark, data_dir, contest=BY_MUNICIPALITY).scorecard()


def section_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presidential scorecard per section."""
    return _load_round_comparison(spark, data_dir, contest=BY_SECTION).scorecard()


def governor_runoff_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the governor scorecard, where each state has its own finalists or no runoff."""
    return _load_round_comparison(
        spark, data_dir, contest=STATE_RUNOFFS, offices=[GOVERNOR]
    ).scorecard()


def certified_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard by ballot number, with bulletins deduplicated and recounts applied."""
    tables = read_tables(spark, data_dir, "ballot_rows", "ballot_corrections")
    return recounts.build_certified_comparison(*tables).scorecard()


def recount_impact_on_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader and margin of each single-winner race, before and after recounts."""
    return recounts.compute_recount_impact(
        *read_tables(spark, data_dir, "ballot_rows", "ballot_corrections")
    )


def swing_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the front-runner's swing into preference and turnout effects."""
    return rounds.decompose_swing(read_table(spark, data_dir, "ballot_rows"))


def top_gain_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five municipalities by vote gain, per finalist and state."""
    return rounds.find_top_gains(read_table(spark, data_dir, "ballot_rows"))


def swing_by_voter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the presidential swing by urban/rural status and voter education level."""
    return rounds.compute_swing_by_profile(
        *read_tables(spark, data_dir, "ballot_rows", "polling_sections")
    )


def abstention_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each state's abstention rate between rounds."""
    return turnout.abstention_swing(read_table(spark, data_dir, "ballot_rows"))


def municipality_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return turnout and failed fingerprint matches per municipality and round."""
    return turnout.compute_participation(read_table(spark, data_dir, "ballot_rows"))


def blank_and_void_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return blank and void vote rates per state, round and office."""
    return turnout.compute_spoilt_vote_rates(read_table(spark, data_dir, "ballot_rows"))


def race_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leader and runoff status of each race for president, governor and senator."""
    return races.compute_outcomes(read_table(spark, data_dir, "ballot_rows"))


def municipality_leader_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each municipality's presidential leader in both rounds."""
    return races.compute_leader_flips(read_table(spark, data_dir, "ballot_rows"))


def split_ticket_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the section-level gap between each party's votes for president and governor."""
    return races.compute_split_ticket_gaps(read_table(spark, data_dir, "ballot_rows"))


def party_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return party vote shares and fragmentation in the deputy races, per municipality."""
    return deputies.compute_party_shares(read_table(spark, data_dir, "ballot_rows"))


def allocate_deputy_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each deputy seat to a party and candidate."""
    return deputies.allocate_seats(
        *read_tables(spark, data_dir, "ballot_rows", "federal_units")
    )


def deputy_vote_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the geographic concentration of each deputy candidate's votes."""
    return deputies.compute_vote_concentration(
        read_table(spark, data_dir, "ballot_rows")
    )


def deputy_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each federal deputy candidate's top three state deputy matches by vote similarity."""
    return deputies.compute_pair_affinity(read_table(spark, data_dir, "ballot_rows"))


def count_progress_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national presidential running totals by minute."""
    return counting.compute_progress_curve(read_table(spark, data_dir, "ballot_rows"))


def runoff_call_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time the runoff was mathematically decided, per state and nationwide."""
    return counting.compute_call_times(
        *read_tables(spark, data_dir, "bulletin_feed", "polling_sections")
    )


def section_swing_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score sections by how far their swing deviates from the municipality median."""
    return forensics.score_swing_outliers(read_table(spark, data_dir, "ballot_rows"))


def turnout_share_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sections by turnout and front-runner share."""
    return forensics.compute_turnout_share_histogram(
        read_table(spark, data_dir, "ballot_rows")
    )


def last_digit_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the last digits of the reported counts are uniformly distributed."""
    return forensics.compute_last_digit_chi_square(
        read_table(spark, data_dir, "ballot_rows")
    )


def geographic_vote_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up presidential votes and shares by municipality, state, macro-area and nation."""
    return geography.compute_vote_rollup(
        *read_tables(spark, data_dir, "ballot_rows", "federal_units")
    )


def neighbour_share_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each section's runoff result with that of the other sections within a kilometre."""
    tables = read_tables(spark, data_dir, "ballot_rows", "polling_sections")
    return geography.compute_neighbour_gaps(*tables)


def contiguous_strongholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of neighbouring sections with the same runoff leader."""
    return geography.find_strongholds(
        *read_tables(spark, data_dir, "ballot_rows", "polling_sections")
    )
