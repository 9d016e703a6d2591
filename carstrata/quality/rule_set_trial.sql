SELECT if(len(names) = 0, 'none', array_to_string(names, ',')) AS failed_rules,
    CAST(len(names) AS INTEGER) AS n_rules, count(*) AS n_rows
FROM (
    SELECT flatten([
        if(id IS NOT NULL, [], ['id_valido']), if(marca IS NOT NULL, [], ['marca valida']),
        if(emissioni_co2_gkm >= 0, [], ['co2_valida']), if(potenza_cv > 0, [], ['potenza_valida'])]) AS names
    FROM joined
)
GROUP BY names
