-- Each establishment's workers, estimated from its current staff-size label; null for an unknown label.
SELECT establishment_id, staff_bracket, CASE staff_bracket
    WHEN '0 a 5 personas' THEN 3
    WHEN '6 a 10 personas' THEN 8
    WHEN '11 a 30 personas' THEN 20
    WHEN '31 a 50 personas' THEN 40
    WHEN '51 a 100 personas' THEN 75
    WHEN '101 a 250 personas' THEN 175
    WHEN '251 y más personas' THEN 500
END AS num_workers
FROM current_establishments
