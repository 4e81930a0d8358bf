"""Build a copy of the small tables with edge-case values and hot keys. All injected values are synthetic."""

import random

from tamiz.plans import tables
from tests.support import INF, NAN, read_records, write_table

EDGE_CASE_VALUES = {
    "string": [
        None,
        "",
        " ",
        "\xa0x\u2003",
        "NA",
        "nan",
        "Nulo (Sin dato)",
        "ÑANDÚ / É",
        "a'b\\c",
        'q"r,\r\ns',
        "😀",
        "${x}",
    ],
    "double": [None, NAN, INF, -INF, -0.0, 0.0],
    "bigint": [None],
    "boolean": [None],
}
EDGE_CASE_NUMERIC_STRINGS = [
    "1e2",
    "-.5",
    "5.",
    "+3",
    "1e400",
    "inf",
    "1e30",
    "180d",
    "\t46000\n",
    "4.6E4",
    "٣",
]

# Row identifier columns, which are always populated in the source data.
IDENTIFIER_COLUMNS = {"case_id", "row_no", "request_id", "statement_id", "request_kind"}


def make_edge_case_responses():
    """Return duplicates of one complete survey response, plus variants that each set one field to an edge-case value."""
    base_response = {
        name: "x" if sql_type == "string" else 3
        for name, sql_type in tables.FLIGHT_SURVEYS.content.items()
    }
    base_response.update(age=40, satisfaction="satisfied")
    values_by_type = {
        "string": [
            *EDGE_CASE_VALUES["string"],
            "X",
            "\x1f",
            "\x1b",
            "SATISFIED",
            "satisfied ",
            "neutral or dissatisfied",
        ],
        "double": EDGE_CASE_VALUES["double"],
        "bigint": [None, 0, -1, 17, 18, 33],
    }
    overrides = [
        {name: value}
        for name, sql_type in tables.FLIGHT_SURVEYS.content.items()
        for value in values_by_type[sql_type]
    ]
    overrides += [{}, {}, {"passenger_id": 2**63 - 1}, {"passenger_id": 2**63 - 2}]
    return [
        {**base_response, **override, "row_no": row_no}
        for row_no, override in enumerate(overrides)
    ]


def write_edge_case_dataset(source_dir, target_dir):
    rng = random.Random(7)

    def inject_edge_cases(table, fraction=0.02):
        records = read_records(source_dir, table)
        for record in records:
            for name, sql_type in table.columns.items():
                if (
                    name not in IDENTIFIER_COLUMNS
                    and sql_type in EDGE_CASE_VALUES
                    and rng.random() < fraction
                ):
                    record[name] = rng.choice(EDGE_CASE_VALUES[sql_type])
        return records

    cases = inject_edge_cases(tables.CASE_REGISTER)
    for case, text in zip(cases, EDGE_CASE_NUMERIC_STRINGS):
        case.update(cant_personas_a_cargo=text, fecha_fin_de_vigencia=text)
    cases[20].update(
        edad=1e30, nivel_educativo="Otros", red_vincular="amigos", vivienda="a.b`c"
    )
    write_table(target_dir, tables.CASE_REGISTER, cases)

    for table in (tables.SHOPPERS, tables.EYE_EXAMS, tables.BODY_MEASURES):
        write_table(target_dir, table, inject_edge_cases(table))
    write_table(
        target_dir,
        tables.FLIGHT_SURVEYS,
        inject_edge_cases(tables.FLIGHT_SURVEYS, fraction=0.01),
    )

    hot_key_row = next(
        row
        for row in read_records(source_dir, tables.ENROLMENTS)
        if row["estado"] == "Confirmada"
    )
    requests = list(
        {
            request["request_id"]: request
            for request in inject_edge_cases(tables.CLUB_REQUESTS)
        }.values()
    )
    for request in rng.sample(requests, len(requests) // 3):
        request.update(
            dni=hot_key_row["dni_socio"],
            cod_clase=hot_key_row["cod_clase"],
            nro_sesion=hot_key_row["nro_sesion"],
        )
    write_table(target_dir, tables.CLUB_REQUESTS, requests + rng.sample(requests, 50))

    unchanged_tables = (
        tables.CASE_RULES,
        tables.MEMBERS,
        tables.CLUB_CLASSES,
        tables.CLASS_SESSIONS,
        tables.ENROLMENTS,
    )
    for table in (*unchanged_tables, tables.SOURCE_FILES):
        write_table(target_dir, table, read_records(source_dir, table))
