-- The combined records with medians and most frequent values in place of nulls.
WITH cardiabetes AS (
    SELECT DISTINCT * REPLACE (
        if(isfinite(edad), edad, NULL) AS edad,
        if(isfinite(cintura), cintura, NULL) AS cintura,
        if(isfinite(pas), pas, NULL) AS pas,
        if(isfinite(pad), pad, NULL) AS pad,
        if(isfinite(hba1c), hba1c, NULL) AS hba1c,
        if(isfinite(colesterol_total), colesterol_total, NULL) AS colesterol_total,
        if(isfinite(trigliceridos), trigliceridos, NULL) AS trigliceridos,
        if(isfinite(fumador), fumador, NULL) AS fumador,
        if(isfinite(imc), imc, NULL) AS imc)
    FROM cardiabetes_raw
), clean AS (
    SELECT record_id, clinic_id, visit_date, edad, cintura, pas, pad, hba1c, colesterol_total, trigliceridos,
           fumador, imc,
           nullif(regexp_replace(
               COLUMNS(['sexo', 'actividad', 'riesgo_cardiovascular', 'diabetes']),
               '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')
    FROM cardiabetes
), modes AS (
    SELECT name, first(value ORDER BY n DESC, value) AS value
    FROM (SELECT name, value, count(*) AS n
          FROM (UNPIVOT clean ON sexo, actividad, riesgo_cardiovascular, diabetes)
          GROUP BY ALL)
    GROUP BY name
), filled AS (
    SELECT record_id,
           coalesce(sexo, (SELECT value FROM modes WHERE name = 'sexo')) AS sexo,
           coalesce(edad, median(edad) OVER ()) AS edad,
           coalesce(cintura, median(cintura) OVER ()) AS cintura,
           coalesce(pas, median(pas) OVER ()) AS pas,
           coalesce(pad, median(pad) OVER ()) AS pad,
           coalesce(hba1c, median(hba1c) OVER ()) AS hba1c,
           coalesce(colesterol_total, median(colesterol_total) OVER ()) AS colesterol_total,
           coalesce(trigliceridos, median(trigliceridos) OVER ()) AS trigliceridos,
           coalesce(fumador, median(fumador) OVER ()) AS fumador,
           coalesce(imc, median(imc) OVER ()) AS imc,
           coalesce(actividad, (SELECT value FROM modes WHERE name = 'actividad')) AS actividad,
           coalesce(riesgo_cardiovascular, (SELECT value FROM modes WHERE name = 'riesgo_cardiovascular'))
               AS riesgo_cardiovascular,
           coalesce(diabetes, (SELECT value FROM modes WHERE name = 'diabetes')) AS diabetes
    FROM clean
), gained AS (
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM filled) ON COLUMNS(* EXCLUDE (record_id)))
    EXCEPT
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM clean) ON COLUMNS(* EXCLUDE (record_id)))
)
SELECT *, (SELECT count(*) FROM gained WHERE gained.record_id::BIGINT = filled.record_id)::INT AS n_imputed
FROM filled
