"""Brute-force reference implementations used to verify the library's Spark results."""

import csv
import html
import io
import json
import math
import re
import zipfile
from decimal import Decimal
from itertools import groupby

import numpy as np

KEY_COLUMNS = ("dni_socio", "cod_clase", "nro_sesion")
VALUE_COLUMNS = ("id_membresia", "fecha_inscripcion", "estado")
NULL_MARKERS = {"", "NA", "N/A", "NaN", "nan", "NULL", "null"}


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), np.asarray(x, dtype=float)])


def logistic(x, y):
    """Fit a logistic regression by IRLS and return the coefficients, covariance, fitted probabilities and deviance."""
    x = add_intercept(x)
    y = np.asarray(y, dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ beta))
        covariance = np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))
        beta = beta + covariance @ x.T @ (y - p)
    return beta, covariance, p, -2 * np.log(np.where(y == 1, p, 1 - p)).sum()


def ridge(x, y):
    x = add_intercept(x)
    return np.linalg.solve(
        x.T @ x + np.diag([0.0] + [1.0] * (x.shape[1] - 1)),
        x.T @ (2 * np.asarray(y, float) - 1),
    )


def bayes(train_df, test_df, label_col, numeric_cols, categorical_col):
    def log_joint(value):
        class_df = train_df[train_df[label_col] == value]
        z = (test_df[numeric_cols] - class_df[numeric_cols].mean()) / class_df[
            numeric_cols
        ].std()
        category_probs = test_df[categorical_col].map(
            class_df[categorical_col].value_counts(normalize=True)
        )
        return (-(z**2) / 2 - np.log(class_df[numeric_cols].std())).sum(
            axis=1
        ) + np.log(category_probs * len(class_df))

    return (1 / (1 + np.exp(log_joint(0) - log_joint(1)))).to_numpy()


def auc(labels, scores):
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        (
            np.sign(scores[labels == 1][:, None] - scores[labels == 0][None, :]).mean()
            + 1
        )
        / 2
    )


def confusion(labels, predicted):
    y_true = np.asarray(labels) == 1
    y_pred = np.asarray(predicted)
    return tuple(
        int(mask.sum())
        for mask in (
            y_true & y_pred,
            ~y_true & y_pred,
            y_true & ~y_pred,
            ~y_true & ~y_pred,
        )
    )


def replay_requests(enrolments, requests):
    """Apply the statements sequentially and return the final rows, per-request outcomes and accepted inserts."""
    table = {
        tuple(row[k] for k in KEY_COLUMNS): (*(row[v] for v in VALUE_COLUMNS), None)
        for row in enrolments
    }
    unique_requests = {
        row["request_id"]: {**row, "dni_socio": row.get("dni")} for row in requests
    }.values()
    changes = [
        row
        for row in unique_requests
        if row["request_kind"] in ("insert_enrolment", "update_enrolment")
    ]
    outcomes, inserted = {}, []

    def get_statement_key(row):
        return row["statement_id"], row["request_kind"]

    for (_, kind), group in groupby(
        sorted(changes, key=get_statement_key), get_statement_key
    ):
        rows = [(tuple(row.get(k) for k in KEY_COLUMNS), row) for row in group]
        keys = [key for key, _ in rows if None not in key]
        if kind == "insert_enrolment":
            accepted = len(set(keys)) == len(rows) and not any(
                key in table for key in keys
            )
            inserted += [row for _, row in rows if accepted]
        else:
            keys_to_unconfirm = [
                key
                for key, row in rows
                if row.get("estado") not in (None, "Confirmada")
            ]
            accepted = len(set(keys)) == len(keys) and all(
                table[k][2] != "Confirmada" for k in keys_to_unconfirm if k in table
            )
        for key, row in rows:
            outcomes[row["request_id"]] = "accepted" if accepted else "refused"
            if accepted and (kind == "insert_enrolment" or key in table):
                table[key] = (*(row.get(v) for v in VALUE_COLUMNS), row["request_id"])
    return [(*key, *values) for key, values in table.items()], outcomes, inserted


def find_connected_components(edges):
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def parse_csv_records(content):
    try:
        return [
            record
            for record in csv.reader(
                io.StringIO(content.decode("utf-8-sig"), newline="")
            )
            if record
        ]
    except UnicodeDecodeError:
        return []


def is_whole(text, bits=64):
    return bool(re.fullmatch(r"[+-]?[0-9]+", text)) and -(2 ** (bits - 1)) <= int(
        text
    ) < 2 ** (bits - 1)


def is_decimal(text):
    return bool(
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
    )


def cast_record(fields, types):
    """Cast each field to its SQL type, returning None if any cast fails."""
    values = []
    for text, sql_type in zip(fields, types):
        if text in NULL_MARKERS or sql_type == "string":
            values.append(None if text in NULL_MARKERS else text)
        elif sql_type == "bigint" and is_whole(text):
            values.append(int(text))
        elif sql_type == "double" and is_decimal(text) and math.isfinite(float(text)):
            values.append(float(text))
        else:
            return None
    return values


def parse_neighbourhoods(content):
    """Parse neighbourhoods from a JSON file, returning None if the file is invalid."""
    try:
        features = json.loads(content).get("features", [])
    except ValueError:
        return None
    rows = []
    for feature in features:
        key, name, comuna = (
            feature.get("properties", {}).get(field)
            for field in ("id", "nombre", "comuna")
        )
        if (
            not is_whole(str(key))
            or not (comuna is None or is_whole(str(comuna), 32))
            or len(name or "") > 100
        ):
            return None
        rows.append((int(key), name, None if comuna is None else int(comuna)))
    return rows if len({row[0] for row in rows}) == len(rows) else None


def parse_first_sheet(content):
    """Parse a workbook's first sheet with regexes into {row number: {column letters: value}}. Numbers are Decimals."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            parts = {name: archive.read(name).decode() for name in archive.namelist()}
    except zipfile.BadZipFile:
        return {}

    def extract_text(xml):
        return html.unescape(re.sub(r"<[^>]*>", "", xml))

    rel_id = re.search(r'<sheet [^>]*r:id="(\w+)"', parts["xl/workbook.xml"])[1]
    target = re.search(
        rf'Id="{rel_id}"[^>]*Target="([^"]*)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = [
        extract_text(item)
        for item in re.findall(r"<si>(.*?)</si>", parts["xl/sharedStrings.xml"], re.S)
    ]
    parsers = {
        "s": lambda v: shared_strings[int(v)],
        "inlineStr": str,
        "b": lambda v: v == "1",
        "": Decimal,
    }
    rows = {}
    cells = re.findall(
        r'<c r="([A-Z]+)(\d+)"(?: t="(\w+)")?>(.*?)</c>', parts[f"xl/{target}"], re.S
    )
    for col_letters, row_number, cell_type, xml in cells:
        if (value := parsers[cell_type](extract_text(xml))) != "":
            rows.setdefault(int(row_number), {})[col_letters] = value
    return rows


def typed_cell(value, sql_type):
    if sql_type == "double":
        return float(value) if isinstance(value, Decimal) else None
    if sql_type == "boolean":
        return {"true": True, "false": False, 1: True, 0: False}.get(
            value.lower() if isinstance(value, str) else value
        )
    return (
        None
        if value is None
        else str(value).lower() if isinstance(value, bool) else str(value)
    )
