"""Schema definitions for ballot-box bulletins: office codes, keys and column lists."""

from collections.abc import Collection, Iterable

# Office codes, as they appear in cd_cargo_pergunta.
PRESIDENT = 1
GOVERNOR = 3
SENATOR = 5
FEDERAL_DEPUTY = 6
STATE_DEPUTY = 7
OFFICES = (PRESIDENT, GOVERNOR, SENATOR, FEDERAL_DEPUTY, STATE_DEPUTY)
DEPUTY_OFFICES = (FEDERAL_DEPUTY, STATE_DEPUTY)

BOTH_ROUNDS = (1, 2)

# Vote types, as they appear in ds_tipo_votavel.
NOMINAL = "Nominal"
PARTY_LIST = "Legenda"
BLANK = "Branco"
VOID = "Nulo"

# Ballot numbers for blank and void votes.
SPOILT_NUMBERS = ("95", "96")

# Constituency value for nationwide races.
NATION = "ALL"

STATE_KEY = ("sg_uf",)
MUNICIPALITY_KEY = ("sg_uf", "nm_municipio")
SECTION_KEY = ("sg_uf", "nr_zona", "nr_secao")
BULLETIN_KEY = (*SECTION_KEY, "nr_turno")
BULLETIN_LINE_KEY = (*BULLETIN_KEY, "cd_cargo_pergunta", "nr_votavel")

# Bulletin file columns, in header order. The names are uppercase in the header.
RAW_COLUMNS = (
    "ano_eleicao",
    "nr_turno",
    "sg_uf",
    "nm_municipio",
    "nr_zona",
    "nr_secao",
    "cd_cargo_pergunta",
    "ds_cargo_pergunta",
    "nr_partido",
    "sg_partido",
    "dt_bu_recebido",
    "qt_aptos",
    "qt_comparecimento",
    "qt_abstencoes",
    "ds_tipo_votavel",
    "nr_votavel",
    "nm_votavel",
    "qt_votos",
    "nr_urna",
    "ds_observacao",
    "qt_eleitores_biometria_nh",
)
COUNTERS = tuple(name for name in RAW_COLUMNS if name.startswith("qt_"))
NUMERIC_COLUMNS = ("cd_cargo_pergunta", "nr_turno", *COUNTERS)

# Columns of the published fact table. Counters are integers; all other columns remain strings.
FACT_COLUMNS = (
    "ano_eleicao",
    "nr_turno",
    "sg_uf",
    "nm_municipio",
    "nr_zona",
    "nr_secao",
    "nr_partido",
    "sg_partido",
    "qt_aptos",
    "qt_comparecimento",
    "qt_abstencoes",
    "nm_votavel",
    "qt_votos",
    "qt_eleitores_biometria_nh",
)
FACT_SOURCE_COLUMNS = (*FACT_COLUMNS, "cd_cargo_pergunta")
SCORECARD_SOURCE_COLUMNS = (
    "cd_cargo_pergunta",
    "nr_turno",
    "sg_uf",
    "nm_votavel",
    "qt_votos",
)


def build_schema_ddl(columns: Iterable[str], integers: Collection[str] = ()) -> str:
    """Build a DDL schema string, using INT for columns in `integers` and STRING for the rest."""
    return ", ".join(
        f"`{name}` {'INT' if name in integers else 'STRING'}" for name in columns
    )
