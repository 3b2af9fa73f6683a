-- The patients' measurements in population deviations from their means.
WITH patients AS (
    SELECT patient_id,
           if(isfinite(edad), edad, NULL) AS edad,
           if(isfinite(imc), imc, NULL) AS imc,
           if(isfinite(glucosa), glucosa, NULL) AS glucosa,
           if(isfinite(hba1c), hba1c, NULL) AS hba1c,
           if(isfinite(pas), pas, NULL) AS pas,
           if(isfinite(colesterol_total), colesterol_total, NULL) AS colesterol_total
    FROM model_input_table
)
SELECT patient_id,
       (COLUMNS(* EXCLUDE (patient_id)) - avg(COLUMNS(* EXCLUDE (patient_id))) OVER ())
           / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (patient_id))) OVER (), 0), 1)
FROM patients
