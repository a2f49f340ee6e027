-- The latest row of each establishment.
SELECT * FROM establishments QUALIFY row_number() OVER (PARTITION BY establishment_id ORDER BY updated_at DESC) = 1
