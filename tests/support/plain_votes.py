"""Section-level reference results in pandas, computed without Spark to validate the estimates."""

from tallyframe.schema import SECTION_KEY
from tallyframe.specifications import build_specification_sql
from tests.support.checks import run_sql

KEY = list(SECTION_KEY)


def get_expected_table(name, data_dir):
    return run_sql(build_specification_sql(name), data_dir).to_pandas()


def get_presidential_votes(data_dir):
    return get_expected_table("presidential_section_votes", data_dir)


def pivot_by_section(votes, round_no):
    """Pivot to one row per section and one column per ballot number, sorted lexicographically."""
    round_votes = votes[votes.nr_turno == round_no]
    totals = (
        round_votes.astype({"qt_votos": float})
        .groupby([*KEY, "nr_votavel"])
        .qt_votos.sum()
    )
    return totals.unstack(fill_value=0).sort_index(axis=1)


def align_rounds(votes):
    return pivot_by_section(votes, 1).align(
        pivot_by_section(votes, 2), join="inner", axis=0
    )


def get_first_round_leader(votes):
    return pivot_by_section(votes, 1).sum().idxmax()


def compute_vote_shares(section_votes):
    return section_votes.div(section_votes.sum(axis=1), axis=0)


def to_indexed_pandas(df, key=KEY):
    """Convert a Spark DataFrame to pandas, indexed by `key`, and assert that the key is unique."""
    pdf = df.toArrow().to_pandas().set_index(key).sort_index()
    assert pdf.index.is_unique
    return pdf
