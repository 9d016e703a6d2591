SELECT marca, count(*) AS n_veicoli,
    count(*) FILTER (tipo_di_alimentazione = 'Elettrico') AS n_elettrico,
    count(*) FILTER (tipo_di_alimentazione = 'PHEV') AS n_phev,
    count(*) FILTER (tipo_di_alimentazione = 'Ibrido') AS n_ibrido,
    count(*) FILTER (tipo_di_alimentazione = 'Termico') AS n_termico,
    count(*) FILTER (zero_emissioni) AS n_zero_emissioni,
    count(*) FILTER (zero_emissioni) / count(*) AS zero_share
FROM silver GROUP BY marca
