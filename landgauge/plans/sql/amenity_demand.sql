-- The residents of each census block who need each category; null where a count is withheld.
SELECT zone_id, category, CASE
    WHEN category IN ('recreativo_club', 'recreativo_otro') THEN p_12a14 + pob15_64
    WHEN category = 'educacion_guarderia' THEN p_0a2 + p_3a5
    WHEN category = 'educacion_preescolar' THEN p_3a5
    WHEN category = 'educacion_primaria' THEN p_6a11
    WHEN category = 'educacion_secundaria' THEN p_12a14
    WHEN category = 'educacion_media_superior' THEN p_15a17
    WHEN category = 'educacion_superior' THEN p_18a24
    ELSE pobtot
END AS demand
FROM population JOIN categories ON true
