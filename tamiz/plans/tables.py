"""Schema definitions for the jobs' input tables."""

from tamiz.sources.tables import Table


def _typed_columns(sql_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, sql_type)


# Boolean columns that flag the types of violence reported in a case.
VIOLENCE_FLAGS = (
    "fisica",
    "psicologica",
    "sexual",
    "economica",
    "simbolica",
    "ambiental",
    "politica",
    "digital",
)

# Manually entered intake records from a social-services office, one row per consultation.
CASE_REGISTER = Table(
    "case_register",
    {
        "case_id": "bigint",
        **_typed_columns(
            "string", "profesionales", "motivo_de_consulta", "medio_por_el_que_ingresa"
        ),
        **_typed_columns("string", "nacionalidad", "barrio", "municipio", "localidad"),
        "edad": "double",
        **_typed_columns(
            "string", "genero", "estado_civil", "nivel_educativo", "situacion_laboral"
        ),
        **_typed_columns(
            "string", "percibe_prestacion_estatal", "vivienda", "obra_social"
        ),
        **_typed_columns("string", "diagnostico", "tratamiento", "posee_cud"),
        **_typed_columns(
            "string",
            "cant_personas_a_cargo",
            "hijos_pea",
            "convivencia_pea",
            "modalidad_de_violencia",
        ),
        **_typed_columns("boolean", *VIOLENCE_FLAGS),
        "cant_tipos_violencias_por_persona": "double",
        **_typed_columns(
            "string", "denuncio", "medidas_de_proteccion", "fecha_fin_de_vigencia"
        ),
        **_typed_columns("string", "personas_a_cargo", "red_vincular"),
    },
    position="case_id",
)

# The office's rules for spelling corrections, category groupings and zone mappings.
CASE_RULES = Table(
    "case_rules",
    {
        "rule_id": "bigint",
        **_typed_columns(
            "string", "stage", "source_column", "test", "match_text", "outcome"
        ),
    },
)

# The services that passengers rate from 0 to 5.
RATINGS = (
    "inflight_wifi_service",
    "time_convenient",
    "ease_of_online_booking",
    "gate_location",
    "food_and_drink",
    "online_boarding",
    "seat_comfort",
    "inflight_entertainment",
    "on_board_service",
    "leg_room_service",
    "baggage_handling",
    "checkin_service",
    "inflight_service",
    "cleanliness",
)

# Airline satisfaction survey, one row per response.
FLIGHT_SURVEYS = Table(
    "flight_surveys",
    {
        **_typed_columns("bigint", "row_no", "passenger_id"),
        **_typed_columns("string", "gender", "customer_type"),
        "age": "bigint",
        **_typed_columns("string", "type_of_travel", "travel_class"),
        **_typed_columns("bigint", "flight_distance", *RATINGS, "departure_delay"),
        "arrival_delay": "double",
        "satisfaction": "string",
    },
    position="row_no",
)

# Retail sales export, one row per purchase.
SHOPPERS = Table(
    "shoppers",
    {
        **_typed_columns("bigint", "customer_id", "age"),
        **_typed_columns("string", "gender", "item_purchased", "category"),
        "purchase_amount_usd": "double",
        "season": "string",
        "review_rating": "double",
        **_typed_columns(
            "string",
            "subscription_status",
            "discount_applied",
            "promo_code_used",
            "frequency_of_purchases",
        ),
    },
)

# Children's eye exams: whether the child (mio) and the mother (ma) are myopic, four eye measurements, and weekly
# hours of sport and television.
EYE_EXAMS = Table(
    "eye_exams",
    {
        **_typed_columns("bigint", "row_no", "child_id"),
        **_typed_columns("string", "mio", "ma"),
        **_typed_columns("double", "spheq", "al", "acd", "vcd", "sporthr", "tvhr"),
    },
    position="row_no",
)

# Body fat percentage (grc), followed by height and circumferences from chest to wrist in centimetres.
BODY_MEASURES = Table(
    "body_measures",
    {
        "row_no": "bigint",
        **_typed_columns(
            "double",
            "grc",
            "altura",
            "pecho",
            "abdomen",
            "cadera",
            "muslo",
            "rodilla",
            "tobillo",
            "munieca",
        ),
    },
    position="row_no",
)

# Club members, keyed by national ID number (dni).
MEMBERS = Table(
    "members",
    {
        "dni": "bigint",
        **_typed_columns("string", "nombre", "apellido"),
        "fecha_nacimiento": "date",
        **_typed_columns("string", "email", "calle"),
        "numero": "int",
        "localidad": "string",
    },
)

CLUB_CLASSES = Table(
    "club_classes", _typed_columns("string", "cod_clase", "descripcion")
)

CLASS_SESSIONS = Table(
    "class_sessions", {"cod_clase": "string", "nro_sesion": "bigint"}
)

_ENROLMENT_VALUES = {
    "id_membresia": "string",
    "fecha_inscripcion": "timestamp_ntz",
    "estado": "string",
}

# Junction table between members and class sessions.
ENROLMENTS = Table(
    "enrolments", {"dni_socio": "bigint", **CLASS_SESSIONS.columns, **_ENROLMENT_VALUES}
)

# Pending requests to the club's database, each with the arguments for its request_kind. Delivery is at least
# once: rows with the same request_id are duplicates.
CLUB_REQUESTS = Table(
    "club_requests",
    {
        **_typed_columns("bigint", "request_id", "statement_id"),
        "requested_at": "timestamp_ntz",
        **_typed_columns("string", "db_login", "request_kind"),
        **MEMBERS.columns,
        **CLASS_SESSIONS.columns,
        **_ENROLMENT_VALUES,
    },
)

# Raw files from the landing directories, numbered in order of arrival.
SOURCE_FILES = Table(
    "source_files",
    {
        "file_id": "bigint",
        **_typed_columns("string", "folder", "file_name"),
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
)

STUDY_TABLES = (CASE_REGISTER, FLIGHT_SURVEYS, SHOPPERS, EYE_EXAMS, BODY_MEASURES)
CLUB_TABLES = (CLUB_REQUESTS, MEMBERS, CLUB_CLASSES, CLASS_SESSIONS, ENROLMENTS)
TABLES = {
    table.name: table
    for table in (*STUDY_TABLES, CASE_RULES, *CLUB_TABLES, SOURCE_FILES)
}
