-- Local Moran's I of temperature among the adjoining zones of each location.
WITH scored AS (
    SELECT zone_id, location_id, stddev_pop(temperature_c) OVER location AS deviation,
        if(deviation < 1e-6, NULL, (temperature_c - avg(temperature_c) OVER location) / deviation) AS z_score
    FROM valid_zones JOIN summer_temperatures USING (zone_id) WINDOW location AS (PARTITION BY location_id)
), corners AS (
    SELECT DISTINCT zone_id, location_id, crs, x, y, z_score FROM scored JOIN vertices USING (zone_id)
), neighbours AS (
    SELECT DISTINCT this.zone_id, other.zone_id AS other_id, other.z_score AS other_z
    FROM corners AS this JOIN corners AS other USING (location_id, crs, x, y) WHERE this.zone_id != other.zone_id
)
SELECT zone_id, count(other_id) AS neighbour_count, z_score, avg(other_z) AS neighbour_z,
    z_score * neighbour_z AS local_moran,
    if(local_moran IS NULL, NULL, if(z_score > 0, 'H', 'L') || if(neighbour_z > 0, 'H', 'L')) AS quadrant
FROM scored LEFT JOIN neighbours USING (zone_id) GROUP BY zone_id, z_score
