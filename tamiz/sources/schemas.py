"""Explicit schemas for streaming source tables and the clinics' CSV extracts."""

CSV_EXTRACT_SCHEMA = "edad double, hba1c double, imc double, colesterol_total double, tipo_diabetes string, riesgo_cardiovascular string"

STREAM_SCHEMAS = {
    "csv_files": "file_id bigint, dataset string, received_at timestamp, csv_text string",
    "diabetes_raw": """
        record_id bigint, clinic_id bigint, visit_date date, sexo string, edad double, weight double,
        height double, glucosa double, hba1c string, antecedentes string, actividad string, notas string,
        tipo_diabetes string""",
    "cardio_raw": """
        record_id bigint, clinic_id bigint, measured_at timestamp, received_at timestamp, gender string,
        age double, height double, weight double, ap_hi double, ap_lo double, cholesterol string,
        glucose string, smoke string, alco string, active string, riesgo_cardiovascular string, cardio int,
        notas string""",
    "risk_scores": """
        score_id bigint, patient_id bigint, clinic_id bigint, dataset string, model string,
        scored_at timestamp, received_at timestamp, probability double, margin double, verdict int,
        outcome int""",
}
