"""Export results with the column labels that downstream consumers expect."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import quote_identifier
from tallyframe.sinks.parquet import OVERWRITE, open_table, write_table

# The published label of each result column.
LABELS = {
    "sg_uf": "SG_UF",
    "nm_votavel": "NM_VOTAVEL",
    "votes_1t": "VotosUFCandidato-1T",
    "votes_2t": "VotosUFCandidato-2T",
    "pct_1t": "% Votos UF 1T",
    "pct_2t": "% Votos UF 2T",
    "pct_diff": "Dif. % Votos UF",
    "votes_diff": "Dif. VotosUFCandidato",
}
# The output folder where downstream consumers expect each result table.
LABELLED_FOLDERS = {
    "runoff_choices": "candidatos_2t",
    "tally_round1": "votosUFCandidato1t",
    "tally_round2": "votosUFCandidato2t",
    "share_round1": "votospercVotosCandidatoUF1t",
    "share_round2": "percVotosCandidatoUF2t",
    "vote_swing": "difVotosUFCandidato",
    "share_swing": "difPercVotosCandidatoUF",
    "scorecard": "tabela_final",
}
_KEY_COLUMNS_BY_LABEL = {LABELS[name]: name for name in ("sg_uf", "nm_votavel")}


def with_labels(df: DataFrame) -> DataFrame:
    """Rename result columns to their published labels and uppercase all other column names."""
    return df.toDF(*(LABELS.get(name, name.upper()) for name in df.columns))


def export_labelled(df: DataFrame, path: str, mode: str = OVERWRITE) -> DataFrame:
    """Write a table with its published labels and read it back with the stored schema."""
    write_table(with_labels(df), path, mode)
    return open_table(df.sparkSession, path)


def unpivot_measures(labelled_df: DataFrame) -> DataFrame:
    """Unpivot a labelled result to one row per measure value, with its column label and position."""
    measures = [
        F.struct(
            F.lit(label).alias("column_label"),
            F.lit(position).alias("column_no"),
            F.expr(f"CAST({quote_identifier(label)} AS DECIMAL(12, 2)) AS cell_value"),
        )
        for position, label in enumerate(labelled_df.columns, start=1)
        if label not in _KEY_COLUMNS_BY_LABEL
    ]
    keys = [F.col(label).alias(name) for label, name in _KEY_COLUMNS_BY_LABEL.items()]
    return labelled_df.select(*keys, F.inline(F.array(*measures)))
