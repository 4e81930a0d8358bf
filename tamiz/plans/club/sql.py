"""DuckDB reference queries for the club jobs."""

_WITH_REQUESTS = (
    "WITH requests AS (SELECT DISTINCT *, dni AS dni_socio FROM club_requests)"
)
_KEY = "dni_socio, cod_clase, nro_sesion"
_KEY_NOT_NULL = (
    "dni_socio IS NOT NULL AND cod_clase IS NOT NULL AND nro_sesion IS NOT NULL"
)

_WITH_REGISTRATIONS = f"""{_WITH_REQUESTS},
registrations AS (
    SELECT *, CASE WHEN incomplete THEN 'missing_field'
                   WHEN dni IN (SELECT dni FROM members) THEN 'duplicate'
                   WHEN request_id > min(request_id) OVER (PARTITION BY dni, incomplete) THEN 'duplicate'
                   ELSE 'inserted' END AS outcome
    FROM (SELECT *, dni IS NULL OR nombre IS NULL OR apellido IS NULL OR email IS NULL AS incomplete
          FROM requests WHERE request_kind = 'register_member'))"""

REGISTRATION_OUTCOMES = (
    f"{_WITH_REGISTRATIONS} SELECT request_id, dni, outcome FROM registrations"
)

MEMBERS_AFTER_REGISTRATIONS = f"""{_WITH_REGISTRATIONS}
SELECT *, CAST(NULL AS BIGINT) AS request_id FROM members
UNION ALL
SELECT dni, nombre, apellido, fecha_nacimiento, email, calle, numero, localidad, request_id
FROM registrations WHERE outcome = 'inserted'"""

MEMBERS_FOUND = """
SELECT localidad, dni, nombre, apellido, email, count(*) OVER (PARTITION BY localidad) AS n_members
FROM members WHERE localidad IN (SELECT localidad FROM club_requests WHERE request_kind = 'find_members')"""

AGE_REPORT = """
SELECT localidad, dni, CAST(year(report_date) - year(fecha_nacimiento) AS INTEGER) AS edad,
       'Socio: ' || nombre || ' ' || apellido || ' (DNI: ' || dni || ') - Edad: ' || edad || ' años.' AS report_line
FROM members
JOIN (SELECT localidad, max(requested_at) AS report_date
      FROM club_requests WHERE request_kind = 'age_report' GROUP BY 1)
USING (localidad)"""

MEMBER_COUNTS_AT_CALL = f"""{_WITH_REGISTRATIONS}
SELECT request_id, localidad,
       (SELECT count(*) FROM members m WHERE rtrim(lower(m.localidad), ' ') = rtrim(lower(s.localidad), ' '))
       + (SELECT count(*) FROM registrations r
          WHERE outcome = 'inserted' AND r.request_id < s.request_id
            AND rtrim(lower(r.localidad), ' ') = rtrim(lower(s.localidad), ' ')) AS n_members
FROM requests s WHERE request_kind = 'find_members'"""

DELETION_OUTCOMES = f"""{_WITH_REQUESTS}
SELECT request_id, cod_clase,
       CASE WHEN cod_clase IN (SELECT cod_clase FROM class_sessions) THEN 'blocked'
            WHEN cod_clase IN (SELECT cod_clase FROM club_classes)
                 AND request_id = min(request_id) OVER (PARTITION BY cod_clase) THEN 'deleted'
            ELSE 'not_found' END AS outcome
FROM requests WHERE request_kind = 'delete_class'"""

CLASS_INTEGRITY = """
WITH codes AS (
    SELECT cod_clase FROM club_classes UNION SELECT cod_clase FROM class_sessions
    UNION SELECT cod_clase FROM enrolments),
counts AS (
    SELECT cod_clase, cod_clase IN (SELECT cod_clase FROM club_classes) AS class_exists,
           (SELECT count(*) FROM class_sessions s WHERE s.cod_clase = c.cod_clase) AS n_sessions,
           (SELECT count(*) FROM enrolments e WHERE e.cod_clase = c.cod_clase) AS n_enrolments,
           (SELECT count(*) FROM enrolments e ANTI JOIN class_sessions USING (cod_clase, nro_sesion)
            WHERE e.cod_clase = c.cod_clase) AS n_unknown_session,
           (SELECT count(*) FROM enrolments e ANTI JOIN members ON dni_socio = dni
            WHERE e.cod_clase = c.cod_clase) AS n_unknown_member
    FROM codes c)
SELECT *, class_exists AND n_sessions = 0 AS deletable FROM counts"""

INSERT_AUDIT_LOG = f"""{_WITH_REQUESTS},
inserts AS (SELECT * FROM requests WHERE request_kind = 'insert_enrolment'),
faulty AS (
    SELECT statement_id FROM inserts GROUP BY statement_id, {_KEY} HAVING count(*) > 1 OR NOT ({_KEY_NOT_NULL})
    UNION SELECT statement_id FROM inserts JOIN enrolments USING ({_KEY})),
sound AS (SELECT * FROM inserts ANTI JOIN faulty USING (statement_id)),
late AS (SELECT statement_id FROM sound QUALIFY statement_id > min(statement_id) OVER (PARTITION BY {_KEY}))
SELECT row_number() OVER (ORDER BY request_id) AS log_id, {_KEY}, db_login AS usuario_accion,
       requested_at AS fecha_accion, 'Nueva Inscripción' AS accion
FROM sound ANTI JOIN late USING (statement_id)"""

_WITH_VIOLATIONS = f"""{_WITH_REQUESTS},
updates AS (SELECT * FROM requests WHERE request_kind = 'update_enrolment'),
violations AS (
    SELECT request_id, statement_id, db_login, {_KEY}, e.estado AS old_estado, u.estado AS new_estado
    FROM updates u JOIN enrolments e USING ({_KEY}) WHERE e.estado = 'Confirmada' AND u.estado != 'Confirmada')"""

STATE_VIOLATIONS = f"{_WITH_VIOLATIONS} SELECT * FROM violations"

DAILY_VIOLATIONS = f"""{_WITH_VIOLATIONS}
SELECT CAST(requested_at AS DATE) AS request_day, count(*) AS n_updates, count(old_estado) AS n_violations
FROM updates LEFT JOIN violations USING (request_id) GROUP BY 1"""

ENROLMENTS_AFTER_UPDATES = f"""{_WITH_VIOLATIONS},
refused AS (
    SELECT statement_id FROM violations
    UNION SELECT statement_id FROM updates WHERE {_KEY_NOT_NULL} GROUP BY statement_id, {_KEY} HAVING count(*) > 1),
winners AS (
    SELECT {_KEY}, id_membresia, fecha_inscripcion, estado, request_id AS last_request_id
    FROM updates ANTI JOIN refused USING (statement_id)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY {_KEY}))
SELECT * FROM winners SEMI JOIN enrolments USING ({_KEY})
UNION ALL SELECT *, NULL FROM enrolments ANTI JOIN winners USING ({_KEY})"""
