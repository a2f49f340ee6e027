-- The zones that are measured. Statements about requests put their features in this place.
SELECT zone_id, location_id, zone_ord, crs, polygons FROM zones
