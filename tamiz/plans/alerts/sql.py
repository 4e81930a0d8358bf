"""DuckDB SQL equivalent of the alert model table."""

from tamiz.plans.cases.sql import WITH_FEATURES


def _indicator_flag_expr(indicator: str) -> str:
    return (
        f"CAST(list_contains(names, '{indicator}') AS INTEGER) AS {indicator.lower()}"
    )


MODEL_TABLE = f"""{WITH_FEATURES}
SELECT case_id, {_indicator_flag_expr("VIV_DESCONOCIDO")}, psicologica, {_indicator_flag_expr("BA_DESCONOCIDO")}, {_indicator_flag_expr("NE_SECUNDARIO")},
       {_indicator_flag_expr("SL_INFORMAL")}, coalesce(convivencia_pea_bin, 0) AS convivencia_pea_bin, {_indicator_flag_expr("SL_DESCONOCIDO")},
       {_indicator_flag_expr("RV_parientes_convivientes")}, coalesce(tratamiento_bin, 0) AS tratamiento_bin,
       coalesce(diagnostico_bin, 0) AS diagnostico_bin, suma_violencia, fisica, {_indicator_flag_expr("RV_desconocido")},
       {_indicator_flag_expr("PER_desconocido")}, {_indicator_flag_expr("NE_OTROS")}, denuncio_target
FROM features"""
