-- Every vertex of the valid zones in degrees. Zones with a missing or unknown CRS go to unknown_crs.
SELECT zone_id, polygon_no, ring_no, vertex_no, lon, lat FROM vertices SEMI JOIN valid_zones USING (zone_id)
