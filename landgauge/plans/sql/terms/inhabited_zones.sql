-- The valid zones that have residents.
SELECT valid_zones.*, pobtot FROM valid_zones JOIN population USING (zone_id) WHERE pobtot > 0
