"""Reference SQL in DuckDB's dialect that defines the expected query results for tests.

Each statement is stored in the `sql` directory next to the code it specifies, and favors obvious
correctness over performance. A `-- uses: a, b` line makes other statements available as CTEs.
"""

import re
from pathlib import Path

from tallyframe.catalog import QUERIES

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Maps each query that has a reference statement to that statement's name, usually the same name.
SPECIFIED_QUERIES = {name: name for name in QUERIES if name in _SQL_FILES} | {
    "export_labelled_scorecard": "labelled_scorecard_cells",
    "merge_ballot_corrections": "corrected_votes",
    "stream_runoff_scorecard": "runoff_scorecard",
    "stream_live_tally": "live_tally",
    "stream_pair_rounds": "round_pairs",
    "stream_arrival_windows": "arrival_windows",
    "stream_reporting_progress": "reporting_progress",
    "stream_transmission_bursts": "transmission_bursts",
    "approx_leading_deputies": "leading_deputies",
}


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    statements = {}
    for line in _USES_PATTERN.findall(sql):
        for dependency in line.split(", "):
            statements.update(_resolve_dependencies(dependency))
    return {**statements, name: sql}


def build_specification_sql(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
