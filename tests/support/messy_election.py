"""A small synthetic election dataset with deliberately dirty data in every table.

Low cardinality makes ties, duplicates and missing rounds common. About one cell in fifteen
holds a malformed or edge-case value.
"""

import itertools
import random

from tallyframe.schema import COUNTERS, RAW_COLUMNS
from tests.support.builders import (
    at,
    ballot,
    build_csv_bytes,
    make_message,
    section,
    build_zip_bytes,
    build_zip_with_bad_checksum,
)

INT_MAX = 2**31 - 1
STATES = ["AA", "NA", "ÉB", "ZQ"]
CHOICES = {
    "11": ("ANA CONCEIÇÃO", "Nominal"),
    "22": ('JO; "ZÉ" D\'ÁGUA', "Nominal"),
    "9": ("LU", "Nominal"),
    "33": ("ANA CONCEIÇÃO", "Nominal"),
    "44": ("PARTIDO QUATRO", "Legenda"),
    "95": ("Branco", "Branco"),
    "96": ("Nulo", "Nulo"),
}
DIRTY_NUMBERS = [
    None,
    "",
    " 2 ",
    "01",
    "+1",
    "\t3\x0b",
    "-1",
    "0",
    "12,0",
    "1.0",
    "2º",
    "\x011",
]
DIRTY_COUNTS = [*DIRTY_NUMBERS, "#NULO#", "99999999999", "1e2", "-700"]
DIRTY_TIMESTAMPS = [
    None,
    "31/09/2025 17:00:00",
    "05/10/2025",
    "5/10/2025 18:00:00",
    "01/01/1969 00:00:30",
]
DIRTY_NAMES = [
    None,
    "",
    "ana  conceicao ",
    "ANA CONCEIÇ",
    "NA COMCEIÇÃO",
    "L",
    "Nulo ",
    "ANA",
    "𝔸",
]


def _corrupt_row(row, rng):
    dirty_values = {
        **dict.fromkeys(COUNTERS, DIRTY_COUNTS),
        **dict.fromkeys(["nr_turno", "cd_cargo_pergunta"], DIRTY_NUMBERS),
        "dt_bu_recebido": DIRTY_TIMESTAMPS,
        "nm_votavel": DIRTY_NAMES,
    }
    return {
        name: (
            rng.choice(
                dirty_values.get(name, [None, "", f"{value} ", str(value).lower()])
            )
            if rng.random() < 1 / 15
            else value
        )
        for name, value in row.items()
    }


def _sections(rng):
    sections = []
    for state, number in itertools.product(STATES, range(1, 23)):
        x_coord = rng.choice([None, INT_MAX, -INT_MAX, *range(-1800, 1801, 200)])
        sections.append(
            section(
                len(sections) * 7 - 20,
                sg_uf=state,
                nr_zona=str(number % 2 + 1),
                nr_secao=str(number),
                nm_municipio="SÃO X" if number < 16 else f"VILA {number}",
                x_m=x_coord,
                y_m=rng.choice([None, *range(-1800, 1801, 200)]),
                urban=rng.choice([True, False, None]),
                registered=rng.choice([0, -5, 29, 100, 100, 300]),
                aged_under_25=rng.choice([None, 20]),
                graduates=rng.choice([None, -3, 0, 29, 30, 100, INT_MAX]),
            )
        )
    return sections


def _generate_ballot_rows(sections, rng):
    rows = []
    races = [(1, 1), (1, 3), (1, 5), (1, 6), (1, 7), (2, 1), (2, 3)]
    for section_row, (round_no, office) in itertools.product(sections, races):
        for number, (name, vote_type) in CHOICES.items():
            if rng.random() < 0.15 or (round_no == 2 and number in ("9", "33", "44")):
                continue
            day = 5 if round_no == 1 else 26
            row = ballot(
                **{
                    key: section_row[key]
                    for key in ("sg_uf", "nm_municipio", "nr_zona", "nr_secao")
                },
                nr_turno=round_no,
                cd_cargo_pergunta=office,
                nr_partido=rng.choice(["11", "22", "9"]),
                dt_bu_recebido=f"{day:02}/10/2025 {rng.choice([17, 18])}:0{rng.randrange(3)}:00",
                qt_comparecimento=rng.choice([87, 250, 250, 400]),
                ds_tipo_votavel=vote_type,
                nr_votavel=number,
                nm_votavel=name,
                qt_votos=(
                    0
                    if section_row["sg_uf"] == "ZQ"
                    else rng.choice([1, 2, 2, 8, 101, 137])
                ),
            )
            rows += [_corrupt_row(row, rng)] * rng.choice([1] * 9 + [3])
    int32_overflow_rows = [
        ballot(sg_uf="BIG", nr_turno=n, qt_votos=INT_MAX) for n in (1, 1, 2)
    ]
    null_vote_rows = [
        ballot(sg_uf="BIG", nr_turno=n, nm_votavel="Nulo") for n in (1, 2)
    ]
    return rows + int32_overflow_rows + null_vote_rows


def _generate_raw_file_contents(rows, rng):
    def sample_rows():
        return rng.sample(rows, 120)

    shuffled_columns = rng.sample(RAW_COLUMNS, len(RAW_COLUMNS))
    ragged_csv = (
        build_csv_bytes(sample_rows())
        + b'\n\r\n"2025";"1";"AA"\n \n'
        + b"1;" * 30
        + b"1\r"
    )
    return [
        build_csv_bytes(sample_rows()),
        build_csv_bytes(sample_rows(), quote_all=False, ending="\r\n")[:-2],
        build_csv_bytes(sample_rows(), shuffled_columns),
        build_csv_bytes(sample_rows(), ["nr_lote", *RAW_COLUMNS[:-1]]),
        build_csv_bytes(sample_rows()).decode("latin-1").encode("utf-8-sig"),
        ragged_csv,
        build_csv_bytes([]),
        b"",
    ]


def _generate_landing_objects(contents):
    a, b, c, d, e, f, header_only, empty = contents
    archives = {
        "landing/a.zip": build_zip_bytes(
            ("a.csv", a), ("shared.csv", b), ("readme.txt", b"note")
        ),
        "landing/b (1).zip": build_zip_bytes(
            ("shared.csv", c), ("shared.csv", d), ("upper.CSV", a)
        ),
        "landing/c.zip": build_zip_bytes(
            ("sub/", b""), ("sub/c.csv", a), ("k=v/c.csv", b)
        ),
        "landing/d.zip": build_zip_bytes(
            ("_d.csv", e), (".e:[*].csv", f), ("gone.csv", a)
        ),
        "landing/é.zip": build_zip_bytes(
            ("gone.csv", header_only), ("empty.csv", empty)
        ),
        "landing/escape.zip": build_zip_bytes(
            ("../up.csv", a), ("/root.csv", a), ("./here.csv", a)
        ),
        "landing/hollow.zip": build_zip_bytes(),
        "landing/x-checksum.zip": build_zip_with_bad_checksum(("a.csv", b)),
        "landing/y-cut.zip": build_zip_bytes(("a.csv", c))[:-30],
        "landing/z-empty.zip": b"",
        "landing/upper.ZIP": build_zip_bytes(("upper.csv", a)),
        "landing/late.zip.tmp": build_zip_bytes(("late.csv", a)),
        "landing/old/deep.zip": build_zip_bytes(("deep.csv", a)),
        "landing_old/other.zip": build_zip_bytes(("other.csv", a)),
    }
    return [
        dict(object_key=k, modified_at=at(), content=v) for k, v in archives.items()
    ]


def _generate_feed_messages(sections, rng):
    messages = []
    for section_row, round_no in itertools.product(sections, (1, 2, 2, 3)):
        if rng.random() < 0.2:
            continue
        ballot_numbers = rng.choices(
            ["11", "11", "11", "22", "9", "95", None], k=rng.randrange(6)
        )
        votes = [(n, rng.choice([None, -4, 0, 30, 30, 200])) for n in ballot_numbers]
        sent_at = at(minutes=5 * rng.randrange(-20, 60), microseconds=rng.randrange(2))
        messages += [
            make_message(
                len(messages),
                section_row["section_id"],
                rng.choice([votes] * 9 + [None]),
                sg_uf=rng.choice([section_row["sg_uf"]] * 9 + [None]),
                nr_turno=round_no,
                revision=rng.randrange(2),
                sent_at=rng.choice([sent_at] * 9 + [None]),
                received_at=at(minutes=5 * rng.randrange(60), seconds=rng.randrange(3)),
                qt_comparecimento=rng.choice([None, 250, INT_MAX]),
            )
        ] * rng.choice([1, 1, 1, 3])
    return rng.sample(messages, len(messages))


def _generate_corrections(sections, rng):
    corrections = [
        dict(
            {key: section_row[key] for key in ("sg_uf", "nr_zona", "nr_secao")},
            correction_id=correction_id,
            issued_at=at(days=rng.randrange(3)),
            change_kind=rng.choice(["set", "set", "remove", "SET", "review"]),
            nr_turno=rng.choice([1, 2]),
            cd_cargo_pergunta=1,
            nr_votavel=rng.choice(["11", "22", "70"]),
            qt_votos=rng.choice([None, -1, 0, 5, 6]),
        )
        for correction_id, section_row in enumerate(rng.choices(sections[::8], k=200))
    ]
    return corrections + corrections[:20]


def _generate_candidates(rng):
    candidacies = itertools.product(
        [1, 3, 6, 7], [None, "AA", "AA", "NA", ""], ["11", "22", "9"]
    )
    return [
        dict(
            candidate_id=100 - index,
            cd_cargo_pergunta=office,
            sg_uf=state,
            nr_votavel=number,
            ballot_name=CHOICES[number][0],
            standing=rng.choice(["valid", "barred", "withdrawn", None]),
        )
        for index, (office, state, number) in enumerate(candidacies)
        if rng.random() < 0.5
    ]


def generate_messy_election(seed=7):
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    sections = _sections(rng)
    rows = _generate_ballot_rows(sections[2:], rng)
    contents = _generate_raw_file_contents(rows, rng)
    names = [
        "a.csv",
        "_b.csv",
        ".c.csv",
        "d:1 [x].csv.gz",
        "é.csv",
        "f",
        "g.csv",
        "h.csv",
    ]
    files = dict(zip(names, contents), **{"a (1).csv": contents[0], "i.csv": b""})
    return dict(
        ballot_rows=rows,
        raw_files=[
            dict(file_name=name, modified_at=at(days=rng.randrange(2)), content=content)
            for name, content in files.items()
        ],
        landing_objects=_generate_landing_objects(contents),
        bulletin_feed=_generate_feed_messages(sections, rng),
        ballot_corrections=_generate_corrections(sections, rng),
        polling_sections=sections[:30] + sections[33:],
        candidates=_generate_candidates(rng),
        federal_units=[
            dict(
                sg_uf="AA",
                nm_uf="A",
                macro_area="COSTA",
                federal_seats=4,
                state_seats=19,
            ),
            dict(
                sg_uf="NA", nm_uf="N", macro_area=None, federal_seats=0, state_seats=3
            ),
            dict(
                sg_uf="ZQ",
                nm_uf="Z",
                macro_area="COSTA",
                federal_seats=2,
                state_seats=2,
            ),
        ],
    )
