-- The patients' numeric measurements, with non-finite values as null.
SELECT patient_id,
       if(isfinite(edad), edad, NULL) AS edad,
       if(isfinite(imc), imc, NULL) AS imc,
       if(isfinite(glucosa), glucosa, NULL) AS glucosa,
       if(isfinite(hba1c), hba1c, NULL) AS hba1c,
       if(isfinite(pas), pas, NULL) AS pas,
       if(isfinite(colesterol_total), colesterol_total, NULL) AS colesterol_total
FROM model_input_table
