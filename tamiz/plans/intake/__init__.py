"""Ingestion jobs that validate source files and load them into typed tables."""

from tamiz.plans.intake.barrios import (
    barrios_csv_reload,
    barrios_json_load,
    barrios_upsert_stream,
    whole_text_files,
)
from tamiz.plans.intake.exports import (
    case_workbook_ingest,
    csv_schema_inference,
    shopper_csv_ingest,
    survey_csv_ingest,
)
from tamiz.plans.intake.folders import source_folder_intake

__all__ = [
    "barrios_csv_reload",
    "barrios_json_load",
    "barrios_upsert_stream",
    "case_workbook_ingest",
    "csv_schema_inference",
    "shopper_csv_ingest",
    "source_folder_intake",
    "survey_csv_ingest",
    "whole_text_files",
]
